"""Helpers for multilevel graph contraction.

Edges have endpoints ``a`` and ``b``. Each level is a label mapping from ``node`` to ``target``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, struct

from forgemart.operators.events import contributions
from forgemart.operators.joins import LookupTable
from forgemart.sources.scratch import materialize


def build_contributor_edges(events: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of ``repo_name`` and contributor ``login``."""
    pairs = contributions(events).select("repo_name", col("actor_login").alias("login"))
    return materialize(pairs.distinct())


def materialize_label_mapping(mapping: DataFrame) -> LookupTable:
    """Materialize a level's changed labels as a lookup table for potentially skewed joins."""
    changed = mapping.filter(col("node") != col("target")).select("node", "target")
    return LookupTable(
        changed.toDF("mover", "target"), octet_length("mover") + octet_length("target")
    )


def relabel(df: DataFrame, mapping: LookupTable, *columns: str) -> DataFrame:
    """Replace each mapped node in ``columns`` with its target. ``df`` should be materialized."""
    result = df
    for column in columns:
        nodes = df.select(col(column).alias("mover"))
        result = result.withColumn("mover", col(column))
        result = mapping.join_to(
            result, ["mover"], struct(*df.columns), "left", counted_on=nodes
        )
        result = result.withColumn(column, coalesce("target", column)).select(
            *df.columns
        )
    return result


def apply_label_mappings(
    df: DataFrame, mappings: Sequence[LookupTable], column: str
) -> DataFrame:
    """Apply the mappings in order to replace each node in ``column`` with its final label."""
    for mapping in mappings:
        df = relabel(df if mapping.is_small else materialize(df), mapping, column)
    return df
