"""Standard reports, batched analyst requests and ad hoc SQL.

These queries read the raw table directly. To run one against a published star schema, pass
``StarFacts.published(warehouse.snapshot())`` to the underlying operator.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgemart.functions.clock import TimestampLike
from forgemart.jobs.console import (
    SqlConsole,
    validate_statement,
    find_referenced_tables,
)
from forgemart.operators import reports, requests
from forgemart.operators.events import PULL_REQUEST
from forgemart.operators.facts import RawFacts
from forgemart.operators.star import derive_star
from forgemart.plans.common_sql import LABELLED_COLUMNS, MERGE_RATES, RAW_FACTS, TIER
from forgemart.schemas import DIMENSION_TABLES, MANIFEST, RAW_EVENTS, TOOL_CALLS, Table
from forgemart.sources.tables import read_table

_TOP_REPOS_CTE = """leaders AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, repo_name))::INT AS place, repo_name,
           count(*) AS event_count
    FROM facts GROUP BY repo_name QUALIFY place <= 20
)"""


def repo_hourly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly running event totals for the 20 most active repositories."""
    return reports.repo_hourly_running_total(_read_facts(spark, data_dir))


REPO_HOURLY_RUNNING_TOTAL_SQL = f"""
WITH {RAW_FACTS}, {_TOP_REPOS_CTE}
SELECT DISTINCT repo_name, hour_bucket,
       count(*) OVER (PARTITION BY repo_name, hour_bucket) AS events_this_hour,
       count(*) OVER (PARTITION BY repo_name ORDER BY hour_bucket) AS running_total
FROM facts SEMI JOIN leaders USING (repo_name) ORDER BY ALL
"""


def top_repos_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 repositories by all-time event count."""
    return reports.top_repos(_read_facts(spark, data_dir))


TOP_REPOS_OVERALL_SQL = f"WITH {RAW_FACTS}, {_TOP_REPOS_CTE} SELECT * FROM leaders"


def events_of_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for the 20 most active repositories."""
    return reports.events_of_top_repos(_read_facts(spark, data_dir))


EVENTS_OF_TOP_REPOS_SQL = f"""
WITH {RAW_FACTS}, {_TOP_REPOS_CTE}
SELECT event_id, event_type_name, login, repo_name, hour_bucket
FROM facts SEMI JOIN leaders USING (repo_name)
"""


def user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per contribution tier, based on all-time activity."""
    return reports.user_tiers(_read_facts(spark, data_dir))


USER_TIERS_SQL = f"""
WITH {RAW_FACTS}, users AS (SELECT {TIER} AS tier FROM facts GROUP BY login)
SELECT tier, count(*) AS user_count FROM users GROUP BY ALL
"""


def top_orgs_by_merge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 organisations by merge rate among those with more than 10 closed PRs."""
    return reports.pr_merge_rate_by_org(
        _read_facts(spark, data_dir), limit=reports.LEADERBOARD_SIZE
    )


TOP_ORGS_BY_MERGE_RATE_SQL = f"""
WITH {RAW_FACTS}, {MERGE_RATES}
SELECT org_name, merge_rate_pct, total_closed FROM merge_rates WHERE total_closed > 10
ORDER BY merge_rate_pct DESC, org_name LIMIT 20
"""


def filter_fact_slice(
    spark: SparkSession,
    data_dir: str,
    event_type: str = PULL_REQUEST,
    hours: tuple[TimestampLike, TimestampLike] = (
        "2023-12-28 14:30",
        "2024-01-10 00:00",
    ),
) -> DataFrame:
    """Filter facts by event type and hour range, with names in place of surrogate keys."""
    return reports.fact_slice(_read_facts(spark, data_dir), event_type, hours=hours)


FILTER_FACT_SLICE_SQL = f"""
WITH {RAW_FACTS}
SELECT event_id, login, repo_name, org_name, hour_bucket, day, pr_action, pr_merged FROM facts
WHERE event_type_name = 'PullRequestEvent'
  AND hour_bucket BETWEEN TIMESTAMP '2023-12-28 14:30:00' AND TIMESTAMP '2024-01-10'
"""


def filter_day(
    spark: SparkSession, data_dir: str, day: TimestampLike = "2024-01-08"
) -> DataFrame:
    """Return all facts for one calendar day, with names in place of surrogate keys."""
    return _read_facts(spark, data_dir).on_day(day).labelled()


FILTER_DAY_SQL = f"""
WITH {RAW_FACTS} SELECT {LABELLED_COLUMNS} FROM facts WHERE day = DATE '2024-01-08'
"""


def top_repos_by_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top repositories by event count for each pending request's hour range."""
    calls_df = _read_tool_calls(spark, data_dir, "top_repos_by_event_count")
    return requests.answer_top_repos(_read_facts(spark, data_dir), calls_df)


TOP_REPOS_BY_EVENT_COUNT_SQL = f"""
WITH {RAW_FACTS}
SELECT call_id,
       (row_number() OVER (PARTITION BY call_id ORDER BY count(*) DESC, repo_name))::INT AS place,
       repo_name, count(*) AS event_count
FROM tool_calls JOIN facts ON hour_bucket BETWEEN range_start AND range_end
WHERE tool = 'top_repos_by_event_count'
GROUP BY call_id, top_n, repo_name
QUALIFY place <= least(greatest(coalesce(top_n, 10), 1), 500)
"""


def pr_merge_rate_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merge rates for organisations above each pending request's closed-PR threshold."""
    calls_df = _read_tool_calls(spark, data_dir, "pr_merge_rate_by_org")
    return requests.answer_merge_rates(_read_facts(spark, data_dir), calls_df)


PR_MERGE_RATE_BY_ORG_SQL = f"""
WITH {RAW_FACTS}, {MERGE_RATES}
SELECT call_id, org_name, merge_rate_pct, total_closed
FROM tool_calls JOIN merge_rates ON total_closed > coalesce(min_closed_prs, 10)
WHERE tool = 'pr_merge_rate_by_org'
QUALIFY 500 >= row_number()
    OVER (PARTITION BY call_id ORDER BY merge_rate_pct DESC NULLS FIRST, org_name)
"""


def user_contribution_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per contribution tier on the day given in each pending request."""
    calls_df = _read_tool_calls(spark, data_dir, "user_contribution_tiers")
    return requests.answer_contribution_tiers(_read_facts(spark, data_dir), calls_df)


USER_CONTRIBUTION_TIERS_SQL = f"""
WITH {RAW_FACTS}, users AS (SELECT day, {TIER} AS tier FROM facts GROUP BY day, login)
SELECT call_id, tier, count(*) AS user_count FROM tool_calls JOIN users ON day = on_day
WHERE tool = 'user_contribution_tiers' GROUP BY ALL
"""

DAILY_ACTIVITY_STATEMENT = """
SELECT day, event_type_name, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM fact_events JOIN dim_time USING (time_id) JOIN dim_event_types USING (event_type_id)
GROUP BY day, event_type_name
ORDER BY day, event_type_name
"""


def run_select_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = DAILY_ACTIVITY_STATEMENT,
    timeout: float = 24 * 3600,
) -> DataFrame:
    """Run a SQL statement against the seven tables. Defaults to daily activity by event type."""
    dimensions = find_referenced_tables(validate_statement(statement), DIMENSION_TABLES)
    return _create_console(spark, data_dir, dimensions).run(statement, timeout)


DAILY_ACTIVITY_SQL = f"""
WITH {RAW_FACTS}
SELECT day, event_type_name, count(*) AS event_count, count(DISTINCT login) AS user_count
FROM facts GROUP BY ALL ORDER BY ALL LIMIT 500
"""


def guarded_select_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run all pending SQL statements, returning the outcome of each."""
    calls_df = _read_tool_calls(spark, data_dir, "run_select_query")
    return _create_console(spark, data_dir, DIMENSION_TABLES).run_all(calls_df)


def _read_facts(spark: SparkSession, data_dir: str) -> RawFacts:
    return RawFacts(read_table(spark, data_dir, RAW_EVENTS))


def _read_tool_calls(spark: SparkSession, data_dir: str, tool: str) -> DataFrame:
    return read_table(spark, data_dir, TOOL_CALLS).filter(col("tool") == tool)


def _create_console(
    spark: SparkSession, data_dir: str, dimensions: Collection[Table]
) -> SqlConsole:
    def load_tables(session: SparkSession) -> dict[Table, DataFrame]:
        tables = {
            table: read_table(session, data_dir, table)
            for table in (MANIFEST, RAW_EVENTS)
        }
        return tables | derive_star(tables[RAW_EVENTS], dimensions)

    return SqlConsole(spark, load_tables)
