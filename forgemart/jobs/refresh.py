"""Build the star schema from the raw table, as a full rebuild or an incremental refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from forgemart.jobs.load import SEED_FILES, load_files
from forgemart.operators import star
from forgemart.operators.audit import count_table_rows
from forgemart.operators.constraints import count_table_violations
from forgemart.schemas import (
    DIM_TIME,
    DIMENSION_TABLES,
    FACT_EVENTS,
    RAW_EVENTS,
    STAR_TABLES,
)
from forgemart.session import map_concurrently, run_concurrently
from forgemart.sources.views import register_views, warehouse_tables
from forgemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Reader name under which the warehouse checkpoints the star schema's position in the raw table.
STAR_READER = "star_schema"


class StarSchemaError(ValueError):
    """The new star schema was not committed. The previous version is still in place."""


class InvalidMergedValuesError(StarSchemaError):
    """Some events have a non-boolean value in the pull request's ``merged`` field."""

    def __init__(self, count: int, event_id: str):
        super().__init__(
            f"{count} events have a merged value that is no boolean, e.g. {event_id}"
        )
        self.count = count


def bootstrap(
    warehouse: Warehouse, landing_dir: str, filenames: Sequence[str] = SEED_FILES
) -> DataFrame:
    """Initialize a new warehouse: load the seed files, then build the star schema.

    Register all seven tables as views for ``spark.sql`` and return their row counts.
    """
    load_files(warehouse, landing_dir, filenames)
    rebuild_star(warehouse)
    tables = warehouse_tables(warehouse)
    register_views(tables)
    return count_table_rows(tables)


def rebuild_star(warehouse: Warehouse, strict: bool = True) -> None:
    """Rebuild all five tables from the raw table, validate constraints and commit atomically.

    A non-boolean ``merged`` value fails the rebuild, or is stored as null if not ``strict``.
    """
    warehouse.update(lambda txn: write_star(txn, strict))


def refresh_star(warehouse: Warehouse, strict: bool = True) -> None:
    """Append the events ingested since the last rebuild or refresh, without rewriting any files.

    New events are detected by ingestion order, not event time, so late arrivals are included.
    """

    def add_new_events(txn: Transaction) -> None:
        if not txn.has(FACT_EVENTS):
            write_star(txn, strict)
        elif (events := txn.take_unread(RAW_EVENTS, STAR_READER)) is not None:
            extend_dimensions(txn, events)
            _add_facts(txn, events, _get_dimensions_with_collisions(txn), strict)

    warehouse.update(add_new_events)


def write_star(txn: Transaction, strict: bool = True) -> None:
    """Write and validate all five tables within a transaction.

    Facts and dimensions are written concurrently. The facts are rewritten only if a dimension
    has a hash collision between names.
    """
    txn.take_unread(RAW_EVENTS, STAR_READER)
    events = txn.read(RAW_EVENTS)

    def write_facts(dimensions: Mapping[star.Dimension, DataFrame]) -> None:
        txn.clear(FACT_EVENTS)
        _add_facts(txn, events, dimensions, strict)

    run_concurrently(
        events.sparkSession,
        lambda: write_facts({}),
        lambda: write_dimensions(txn, events),
    )
    if dims_with_collisions := _get_dimensions_with_collisions(txn):
        write_facts(dims_with_collisions)
    checks = count_table_violations(
        {table: txn.read(table) for table in STAR_TABLES}
    ).collect()
    violations = [
        f"{table}.{rule} ({count} rows)" for table, rule, count in checks if count
    ]
    if violations:
        raise StarSchemaError(f"Broken rules: {', '.join(violations)}")


def write_dimensions(txn: Transaction, events: DataFrame) -> None:
    """Overwrite the four dimension tables with rows derived from ``events``."""
    for table in DIMENSION_TABLES:
        txn.clear(table)
    txn.marks |= {dimension.displaced_mark: 0 for dimension in star.NAMED_DIMENSIONS}
    extend_dimensions(txn, events)


def extend_dimensions(txn: Transaction, events: DataFrame) -> None:
    """Append new hours and names from ``events`` to the dimensions, preserving existing keys."""

    def add_hours() -> None:
        new_rows = star.build_time_dimension(events)
        if txn.folders(DIM_TIME):
            new_rows = new_rows.join(txn.read(DIM_TIME), "time_id", "left_anti")
        txn.append(DIM_TIME, new_rows)

    def add_names(dimension: star.Dimension) -> None:
        existing = txn.read(dimension.table) if txn.folders(dimension.table) else None
        new_rows = star.build_new_dimension_rows(dimension, events, existing)
        metrics = Observation()
        collision_count = count_if(dimension.is_displaced).alias("displaced")
        txn.append(dimension.table, new_rows.observe(metrics, collision_count))
        if dimension.displaced_mark in txn.marks:
            txn.marks[dimension.displaced_mark] += metrics.get["displaced"]

    spark = txn.warehouse.spark
    run_concurrently(
        spark,
        add_hours,
        lambda: map_concurrently(spark, add_names, star.NAMED_DIMENSIONS),
    )


def _get_dimensions_with_collisions(
    txn: Transaction,
) -> dict[star.Dimension, DataFrame]:
    """Return the dimensions whose hash collision count is nonzero or unknown."""
    candidates = (
        d for d in star.NAMED_DIMENSIONS if txn.marks.get(d.displaced_mark) != 0
    )
    return {dimension: txn.read(dimension.table) for dimension in candidates}


def _add_facts(
    txn: Transaction,
    events: DataFrame,
    dimensions: Mapping[star.Dimension, DataFrame],
    strict: bool,
) -> None:
    """Append fact rows, sorted by event type and hour so filters on either can skip row groups."""
    facts = star.build_fact_rows(events, dimensions)
    invalid_merged = Observation()
    observed = facts.observe(
        invalid_merged,
        F.count("bad_merged").alias("count"),
        F.min(when(col("bad_merged").isNotNull(), col("event_id"))).alias("event_id"),
    )
    sort_columns = (FACT_EVENTS.partition_by, "event_type_id", "time_id")
    txn.append(FACT_EVENTS, observed.sortWithinPartitions(*sort_columns))
    if invalid_merged.get["count"]:
        error = InvalidMergedValuesError(**invalid_merged.get)
        if strict:
            raise error
        log.warning("%s; stored as null", error)
