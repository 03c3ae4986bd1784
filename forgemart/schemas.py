"""Table names and schemas. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and optional partition column."""

    name: str
    columns: str
    partition_by: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(",")]


# Raw layer.

RAW_EVENTS = Table(
    "raw_events",
    "id string, event_type string, actor_login string, repo_name string, "
    "created_at timestamp_ntz, payload string, source_file string",
)
MANIFEST = Table(
    "ingestion_manifest",
    "filename string, status string, row_count bigint, loaded_at timestamp_ntz, "
    "error_message string",
)
REJECTED_LINES = Table(
    "rejected_lines",
    "line_id bigint, source_file string, line_text string, reason string",
)
CLOSED_REJECTIONS = Table(
    "closed_rejections", "line_id bigint, source_file string, outcome string, id string"
)
RAW_EVENTS_BY_MONTH = Table(
    "raw_events_by_month",
    f"{RAW_EVENTS.columns}, event_month string",
    partition_by="event_month",
)

# Star schema.

DIM_TIME = Table(
    "dim_time",
    "time_id bigint, hour_bucket timestamp_ntz, day date, month int, year int",
)
DIM_USERS = Table("dim_users", "user_id bigint, login string")
DIM_REPOS = Table("dim_repos", "repo_id bigint, repo_name string, org_name string")
DIM_EVENT_TYPES = Table(
    "dim_event_types", "event_type_id bigint, event_type_name string"
)
FACT_EVENTS = Table(
    "fact_events",
    "event_id string, event_type_id bigint, user_id bigint, repo_id bigint, time_id bigint, "
    "org_name string, pr_action string, pr_merged boolean, month_start date",
    partition_by="month_start",
)
DIMENSION_TABLES = (DIM_TIME, DIM_USERS, DIM_REPOS, DIM_EVENT_TYPES)
STAR_TABLES = (*DIMENSION_TABLES, FACT_EVENTS)

# Inputs from upstream systems.

EVENT_LINES = Table(
    "event_lines", "line_id bigint, source_file string, line_text string"
)
REPAIRED_LINES = Table(
    "repaired_lines", "delivery_id bigint, line_id bigint, line_text string"
)
STAGED_EVENTS = Table("staged_events", f"stage_seq bigint, {RAW_EVENTS.columns}")
MANIFEST_UPDATES = Table(
    "manifest_updates",
    "update_id bigint, filename string, status string, row_count bigint, error_message string, "
    "marked_at timestamp_ntz",
)
TOOL_CALLS = Table(
    "tool_calls",
    "call_id bigint, tool string, range_start timestamp_ntz, range_end timestamp_ntz, top_n int, "
    "min_closed_prs int, on_day date, sql_text string",
)
