"""Union helpers, plus skew-resistant rankings and running sums."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine one-row DataFrames into one row with all their columns."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so large groups don't
    cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, group_cols, order_by, 1).drop("place")


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``, computed after the limit."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add the per-group ``running_sum`` and ``total`` of ``amount``.

    Rows are ordered by ascending ``bucket``, then by ``order_by``. Each bucket is summed
    independently and offset by the total of the preceding buckets, so no task sorts an entire
    group. ``group_cols`` and ``bucket`` must not be null.
    """
    bucketed = df.withColumns({"_band": bucket, "_amount": amount})
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *group_cols,
            "_band",
            (F.sum("_sum").over(group_window.orderBy("_band")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn("running_sum", F.sum("_amount").over(running_window))
        .join(offsets, [*group_cols, "_band"])
        .withColumn("running_sum", col("running_sum") + col("_offset"))
        .drop("_band", "_amount", "_offset")
    )
