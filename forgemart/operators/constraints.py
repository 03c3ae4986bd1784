"""Validation of unique, foreign key and not-null constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from forgemart.functions.clock import to_epoch_hour
from forgemart.operators.joins import KeySet
from forgemart.operators.relational import union_all
from forgemart.schemas import (
    DIM_EVENT_TYPES,
    DIM_REPOS,
    DIM_TIME,
    DIM_USERS,
    FACT_EVENTS,
    MANIFEST,
    RAW_EVENTS,
    Table,
)
from forgemart.sources.scratch import materialize
from forgemart.sources.tables import inline_table


@dataclass(frozen=True)
class ColumnRule:
    """A not-null rule for a column that may also be ``unique`` or a foreign key to ``parent``."""

    table: Table
    column: str
    unique: bool = False
    parent: Table | None = None


RULES = (
    ColumnRule(MANIFEST, "filename", unique=True),
    ColumnRule(MANIFEST, "status"),
    ColumnRule(RAW_EVENTS, "id", unique=True),
    ColumnRule(RAW_EVENTS, "event_type"),
    ColumnRule(DIM_TIME, "time_id", unique=True),
    ColumnRule(DIM_TIME, "hour_bucket", unique=True),
    ColumnRule(DIM_TIME, "day"),
    ColumnRule(DIM_TIME, "month"),
    ColumnRule(DIM_TIME, "year"),
    ColumnRule(DIM_USERS, "user_id", unique=True),
    ColumnRule(DIM_USERS, "login", unique=True),
    ColumnRule(DIM_REPOS, "repo_id", unique=True),
    ColumnRule(DIM_REPOS, "repo_name", unique=True),
    ColumnRule(DIM_EVENT_TYPES, "event_type_id", unique=True),
    ColumnRule(DIM_EVENT_TYPES, "event_type_name", unique=True),
    ColumnRule(FACT_EVENTS, "event_id", unique=True),
    ColumnRule(FACT_EVENTS, "event_type_id", parent=DIM_EVENT_TYPES),
    ColumnRule(FACT_EVENTS, "user_id", parent=DIM_USERS),
    ColumnRule(FACT_EVENTS, "repo_id", parent=DIM_REPOS),
    ColumnRule(FACT_EVENTS, "time_id", parent=DIM_TIME),
)


def count_table_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``constraint_name`` and ``violations`` for each table's constraints.

    Each table is scanned once, with no joins between tables. Foreign key values are grouped with
    the parent key values they reference, so one aggregation finds nulls, duplicates and orphans.
    Partial aggregation reduces even a heavily skewed key to one shuffled row per task.
    """
    rules = [rule for rule in RULES if rule.table in tables]
    values = union_all(_column_values(table, df) for table, df in tables.items())
    value_counts = values.groupBy("domain", "number", "text").agg(
        count_if(~col("is_use")).alias("definitions"), count_if("is_use").alias("uses")
    )

    definition_count = col("definitions")
    reference_count = col("uses")
    is_null = col("number").isNull() & col("text").isNull()
    violations = value_counts.groupBy("domain").agg(
        F.sum(when(is_null, definition_count)).alias("null_definitions"),
        F.sum(when(is_null, reference_count)).alias("null_uses"),
        F.sum(when(~is_null & (definition_count > 1), definition_count - 1)).alias(
            "repeats"
        ),
        F.sum(when(~is_null & (definition_count == 0), reference_count)).alias(
            "orphans"
        ),
    )
    constraints = inline_table(
        values.sparkSession,
        (constraint for rule in rules for constraint in _expand_constraints(rule)),
        "table_name string, constraint_name string, domain int, fault string",
    )
    return constraints.join(
        violations.unpivot("domain", None, "fault", "count"),
        ["domain", "fault"],
        "left",
    ).select(
        "table_name", "constraint_name", coalesce("count", lit(0)).alias("violations")
    )


def count_batch_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows of a staged batch that would violate each constraint if loaded as is.

    A value is *known* if it appears in any stored event. One row can violate several constraints.
    """
    staged = materialize(_checked_values(batch).groupBy("field", "value").count())
    known = KeySet(staged.drop("count")).narrow(_checked_values(stored)).distinct()
    value_counts = staged.join(
        known.withColumn("known", lit(True)), ["field", "value"], "left"
    )

    row_count = col("count")
    is_null = col("value").isNull()
    is_known = col("known").isNotNull()

    def sum_for_field(field: str, count: Column) -> Column:
        return coalesce(F.sum(when(col("field") == field, count)), lit(0))

    violations = {
        "id_not_null": sum_for_field("id", when(is_null, row_count)),
        "event_type_not_null": sum_for_field("event_type", when(is_null, row_count)),
        "id_unique": sum_for_field("id", when(~is_null, row_count - 1)),
        "id_not_stored": sum_for_field("id", when(is_known, row_count)),
        **{
            f"{field}_known": sum_for_field(
                field, when(~is_null & ~is_known, row_count)
            )
            for field in ("event_type", "user", "repo", "hour")
        },
    }
    summary = value_counts.agg(
        sum_for_field("id", row_count).alias("checked_rows"),
        *(count.alias(name) for name, count in violations.items()),
    )
    by_rule = summary.unpivot(
        "checked_rows", list(violations), "constraint_name", "violations"
    )
    return by_rule.select("constraint_name", "violations", "checked_rows")


def _domain_id(rule: ColumnRule) -> int:
    """Return the id of a column's value domain. A foreign key shares its parent key's domain."""
    domain_rule = (
        ColumnRule(rule.parent, rule.column, unique=True) if rule.parent else rule
    )
    return RULES.index(domain_rule)


def _column_values(table: Table, df: DataFrame) -> DataFrame:
    """Unpivot the constrained columns. Bigint keys stay numeric, which is cheaper to aggregate."""
    dtypes, stack_rows = dict(df.dtypes), []
    for rule in (rule for rule in RULES if rule.table == table):
        is_bigint = dtypes[rule.column] == "bigint"
        number, text = (rule.column, "NULL") if is_bigint else ("NULL", rule.column)
        stack_rows.append(
            f"{_domain_id(rule)}, {bool(rule.parent)}, bigint({number}), string({text})"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)})"
    return df.selectExpr(f"{stack_expr} AS (domain, is_use, number, text)")


def _expand_constraints(rule: ColumnRule) -> list[tuple]:
    """Expand a rule into (table name, constraint name, domain id, violation type) tuples."""
    violation_types = {"not_null": "null_uses" if rule.parent else "null_definitions"}
    if rule.unique:
        violation_types["unique"] = "repeats"
    if rule.parent:
        violation_types["known"] = "orphans"
    return [
        (
            rule.table.name,
            f"{rule.column}_{constraint_type}",
            _domain_id(rule),
            violation_type,
        )
        for constraint_type, violation_type in violation_types.items()
    ]


def _checked_values(events: DataFrame) -> DataFrame:
    return events.select(
        "id",
        "event_type",
        col("actor_login").alias("user"),
        col("repo_name").alias("repo"),
        to_epoch_hour("created_at").cast("string").alias("hour"),
    ).unpivot([], None, "field", "value")
