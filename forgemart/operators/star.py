"""Build the star schema (four dimensions and one fact table) from raw events.

Surrogate keys are deterministic rather than sequential: the time key is the number of hours since
the Unix epoch, and the other keys are 64-bit hashes of the name. They need no global sort and are
stable across rebuilds, and the fact table is a projection of the raw table with no join or shuffle.

Hash collisions are possible with a billion names. The first name keeps the hash and the other is
*displaced* to a key from a fallback hash function; only displaced members need a lookup join.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    lit,
    month,
    row_number,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
    year,
)

from forgemart.functions.binding import let
from forgemart.functions.clock import (
    day_of,
    from_epoch_hour,
    to_epoch_hour,
    month_start,
)
from forgemart.functions.documents import (
    allow_duplicate_keys,
    parse_json_document,
    parse_json_fields,
    prefilter_by_keys,
    spelled_boolean,
    truncate_long_keys,
)
from forgemart.functions.names import extract_org
from forgemart.operators.events import complete_events
from forgemart.operators.joins import KeySet
from forgemart.schemas import (
    DIM_EVENT_TYPES,
    DIM_REPOS,
    DIM_TIME,
    DIM_USERS,
    DIMENSION_TABLES,
    FACT_EVENTS,
    Table,
)
from forgemart.session import map_concurrently
from forgemart.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A name-based dimension: its table, surrogate key, natural key and raw source column."""

    label: str
    table: Table
    key: str
    name: str
    source: str

    @property
    def is_displaced(self) -> Column:
        """Whether a member's key differs from the hash of its name because of a collision."""
        return col(self.key) != xxhash64(self.name)

    @property
    def displaced_mark(self) -> str:
        """The metadata key for the displaced member count published with the table."""
        return f"displaced:{self.table.name}"


USERS = Dimension("user", DIM_USERS, "user_id", "login", "actor_login")
REPOS = Dimension("repo", DIM_REPOS, "repo_id", "repo_name", "repo_name")
EVENT_TYPES = Dimension(
    "event_type", DIM_EVENT_TYPES, "event_type_id", "event_type_name", "event_type"
)
NAMED_DIMENSIONS = (USERS, REPOS, EVENT_TYPES)


def build_time_dimension(events: DataFrame) -> DataFrame:
    """Build the time dimension, with one row per hour that has events."""
    hours = events.filter(col("created_at").isNotNull()).select(
        to_epoch_hour("created_at").alias("time_id")
    )
    bucket = from_epoch_hour(col("time_id"))
    return hours.distinct().select(
        "time_id",
        bucket.alias("hour_bucket"),
        day_of(bucket).alias("day"),
        month(day_of(bucket)).alias("month"),
        year(day_of(bucket)).alias("year"),
    )


def build_new_dimension_rows(
    dimension: Dimension, events: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build rows for names in ``events`` that are not in ``existing``, assigning unused keys."""
    name, key = dimension.name, dimension.key
    names = events.select(col(dimension.source).alias(name)).filter(
        col(name).isNotNull()
    )
    candidates = names.withColumn(key, lit(None).cast("bigint"))
    if existing is not None:
        name_hash = xxhash64(name).alias("hash")
        hash_matches = KeySet(names.select(name_hash)).narrow(
            existing.select(name, key, name_hash)
        )
        candidates = candidates.unionByName(hash_matches.drop("hash"))

    is_new = col(key).isNull()
    hash_window = Window.partitionBy(xxhash64(name)).orderBy(is_new, name)
    preferred_key = when(row_number().over(hash_window) == 1, xxhash64(name))
    return (
        candidates.groupBy(name)
        .agg(F.max(key).alias(key))
        .withColumn("new_key", coalesce(preferred_key, _fallback_hash(name)))
        .filter(is_new)
        .withColumns({key: col("new_key"), "org_name": extract_org(name)})
        .select(*dimension.table.column_names)
    )


def build_dimension(table: Table, events: DataFrame) -> DataFrame:
    """Build one of the four dimensions from all raw rows, including incomplete ones."""
    if table == DIM_TIME:
        return build_time_dimension(events)
    dimension = next(d for d in NAMED_DIMENSIONS if d.table == table)
    return build_new_dimension_rows(dimension, events)


def with_pull_request_fields(
    events: DataFrame, parse_boolean: Callable[[Column], Column] = spelled_boolean
) -> DataFrame:
    """Add ``pr_action`` and ``pr_merged`` from the payload, regardless of its size or event type.

    ``bad_merged`` holds the raw text of a merged value that is present but not a valid boolean.
    """
    allow_duplicate_keys(events.sparkSession)
    raw_merged = col("_fields.merged")
    parsed_merged = parse_boolean(raw_merged)
    return events.withColumn("_fields", _extract_action_and_merged()).select(
        *events.columns,
        col("_fields.action").alias("pr_action"),
        parsed_merged.alias("pr_merged"),
        when(parsed_merged.isNull(), raw_merged).alias("bad_merged"),
    )


def build_fact_rows(
    events: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build one fact row per complete event, with an extra ``bad_merged`` column.

    ``dimensions`` holds the dimensions that may have displaced members. Those members are safe to
    broadcast: 64-bit hashes produce only about three collisions among ten billion names.
    """
    facts = with_pull_request_fields(complete_events(events))
    for dimension in NAMED_DIMENSIONS:
        key = xxhash64(dimension.source)
        if dimension in dimensions:
            displaced = dimensions[dimension].filter(dimension.is_displaced)
            # Grouping proves the join key is unique, so Spark can prune an unused lookup join.
            lookup = displaced.groupBy(col(dimension.name).alias(dimension.source)).agg(
                F.min(dimension.key).alias(dimension.key)
            )
            facts = facts.join(broadcast(lookup), dimension.source, "left")
            key = coalesce(dimension.key, key)
        facts = facts.withColumn(dimension.key, key)
    return facts.withColumns(
        {
            "event_id": col("id"),
            "time_id": to_epoch_hour("created_at"),
            "org_name": extract_org("repo_name"),
            "month_start": month_start("created_at"),
        }
    ).select(*FACT_EVENTS.column_names, "bad_merged")


def derive_star(
    events: DataFrame, join_tables: Collection[Table] = ()
) -> dict[Table, DataFrame]:
    """Derive all five tables as views over the raw events, without a warehouse.

    Dimensions in ``join_tables`` are eagerly materialised as scratch tables, so that Spark plans
    joins using their actual sizes.
    """

    def prepare_dimension(table: Table) -> DataFrame:
        members = build_dimension(table, events)
        return materialize(members) if table in join_tables else members

    tables = dict(
        zip(
            DIMENSION_TABLES,
            map_concurrently(events.sparkSession, prepare_dimension, DIMENSION_TABLES),
        )
    )
    facts = build_fact_rows(
        events, {dim: tables[dim.table] for dim in NAMED_DIMENSIONS}
    )
    return tables | {FACT_EVENTS: facts.drop("bad_merged")}


@cache
def _extract_action_and_merged() -> Column:
    """Extract ``action`` and ``merged`` from the payload as a struct of strings.

    A payload is parsed more than once only if its ``pull_request`` is not an object.
    """

    def build_struct(fields: Column, merged: Column) -> Column:
        action = fields["action"].alias("action")
        return when(fields.isNotNull(), struct(action, merged.alias("merged")))

    def parse_payload(text: Column) -> Column:
        parsed = parse_json_fields(
            text, "action string, pull_request struct<merged: string>"
        )
        fallback_merged = parse_json_document(text).text("pull_request.merged")
        return coalesce(
            let(
                parsed,
                lambda fields: build_struct(fields, fields["pull_request"]["merged"]),
            ),
            let(
                parse_json_fields(text, "action string"),
                lambda fields: build_struct(fields, fallback_merged),
            ),
        )

    prefiltered = prefilter_by_keys(col("payload"), "action", "merged")
    return let(
        prefiltered,
        lambda text: when(
            text.isNotNull(), let(truncate_long_keys(text), parse_payload)
        ),
    )


def _fallback_hash(name: str) -> Column:
    return conv(substring(sha2(name, 256), 1, 15), 16, 10).cast("bigint")
