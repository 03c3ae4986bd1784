"""Fact sources for reports, backed by either the published star schema or the raw table.

Both sources expose the fact table's columns, so each report needs only one implementation. Reports
aggregate by key first and join dimension names last, when few rows remain.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date, xxhash64

from forgemart.functions.clock import (
    TimestampLike,
    day_of,
    ceil_epoch_hour,
    from_epoch_hour,
    to_epoch_hour,
    month_start,
    timestamp_literal,
)
from forgemart.functions.documents import as_boolean
from forgemart.functions.names import extract_org
from forgemart.operators.events import complete_events
from forgemart.operators.star import (
    EVENT_TYPES,
    NAMED_DIMENSIONS,
    Dimension,
    with_pull_request_fields,
)
from forgemart.schemas import DIM_TIME, DIMENSION_TABLES, FACT_EVENTS, Table
from forgemart.sources.warehouse import Snapshot

LABELLED_COLUMNS = (
    "event_id",
    "event_type_name",
    "login",
    "repo_name",
    "hour_bucket",
    "org_name",
    "pr_action",
    "pr_merged",
)


class Facts(ABC):
    """A fact source that supports filtering and dimension lookups."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the facts as a DataFrame with the fact table's columns."""

    @abstractmethod
    def of_type(self, event_type: str) -> Facts:
        """Filter to facts of one event type."""

    @abstractmethod
    def with_names(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        """Add the dimension's name column to a DataFrame that contains its key."""

    @abstractmethod
    def with_hours(self, df: DataFrame) -> DataFrame:
        """Add ``hour_bucket`` to a DataFrame that contains ``time_id``."""

    @abstractmethod
    def _in_hours(self, start_hour: Column, end_hour: Column) -> Facts:
        """Filter to facts whose ``time_id`` is between two constant epoch hours, inclusive."""

    def between(self, start: TimestampLike, end: TimestampLike) -> Facts:
        """Filter to facts whose hour bucket *starts* between ``start`` and ``end``, inclusive.

        For example, a start of 04:30 excludes all of hour 4, and a midnight end includes hour 0.
        """
        start_hour = ceil_epoch_hour(timestamp_literal(start))
        return self._in_hours(start_hour, to_epoch_hour(timestamp_literal(end)))

    def on_day(self, day: TimestampLike) -> Facts:
        """Filter to facts from one calendar day."""
        start_hour = unix_date(day_of(timestamp_literal(day))).cast("bigint") * 24
        return self._in_hours(start_hour, start_hour + 23)

    def labelled(self) -> DataFrame:
        """Return one denormalized row per fact, with keys replaced by names and ``hour_bucket``."""
        df = self.with_hours(self.rows())
        for dimension in NAMED_DIMENSIONS:
            df = self.with_names(df, dimension)
        return df.select(*LABELLED_COLUMNS)


@dataclass(frozen=True)
class RawFacts(Facts):
    """Facts derived from raw events, current as of the last load, with names as natural keys.

    These payloads have not been validated by a rebuild, so only ``true`` and ``false`` are accepted
    as values of ``merged``.
    """

    events: DataFrame

    def rows(self) -> DataFrame:
        return with_pull_request_fields(
            complete_events(self.events), as_boolean
        ).select(
            col("id").alias("event_id"),
            *(
                col(dimension.source).alias(dimension.key)
                for dimension in NAMED_DIMENSIONS
            ),
            to_epoch_hour("created_at").alias("time_id"),
            extract_org("repo_name").alias("org_name"),
            "pr_action",
            "pr_merged",
        )

    def of_type(self, event_type: str) -> Facts:
        return RawFacts(self.events.filter(col("event_type") == event_type))

    def with_names(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        return df.withColumn(dimension.name, col(dimension.key))

    def with_hours(self, df: DataFrame) -> DataFrame:
        return df.withColumn("hour_bucket", from_epoch_hour(col("time_id")))

    def _in_hours(self, start_hour: Column, end_hour: Column) -> Facts:
        created_at = col("created_at")
        in_range = (created_at >= from_epoch_hour(start_hour)) & (
            created_at < from_epoch_hour(end_hour + 1)
        )
        return RawFacts(self.events.filter(in_range))


@dataclass(frozen=True)
class StarFacts(Facts):
    """Facts read from the star schema, with narrow rows, no JSON parsing and file pruning.

    ``types_are_hashed`` is true when every event type's key is known to be the hash of its name.
    """

    fact: DataFrame
    dimensions: Mapping[Table, DataFrame]
    types_are_hashed: bool = False

    @classmethod
    def published(cls, snapshot: Snapshot, added_after: int = 0) -> StarFacts:
        """Read the published facts, optionally only those added after a given warehouse version."""
        dimensions = {table: snapshot.read(table) for table in DIMENSION_TABLES}
        types_are_hashed = snapshot.marks.get(EVENT_TYPES.displaced_mark) == 0
        return cls(
            snapshot.read(FACT_EVENTS, added_after), dimensions, types_are_hashed
        )

    def rows(self) -> DataFrame:
        return self.fact.drop(FACT_EVENTS.partition_by)

    def of_type(self, event_type: str) -> Facts:
        """Filter to facts of one event type.

        Parquet predicate pushdown requires a constant, so an unknown key is looked up first.
        """
        keys = [xxhash64(lit(event_type))]
        if not self.types_are_hashed:
            member = self.dimensions[EVENT_TYPES.table].filter(
                col(EVENT_TYPES.name) == event_type
            )
            keys = [row[EVENT_TYPES.key] for row in member.take(1)]
        return replace(self, fact=self.fact.filter(col(EVENT_TYPES.key).isin(keys)))

    def with_names(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        names = self.dimensions[dimension.table].select(dimension.key, dimension.name)
        return df.join(names, dimension.key)

    def with_hours(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.dimensions[DIM_TIME].select("time_id", "hour_bucket"), "time_id"
        )

    def _in_hours(self, start_hour: Column, end_hour: Column) -> Facts:
        months = (
            month_start(from_epoch_hour(bound)) for bound in (start_hour, end_hour)
        )
        in_range = col("time_id").between(start_hour, end_hour) & col(
            "month_start"
        ).between(*months)
        return replace(self, fact=self.fact.filter(in_range))
