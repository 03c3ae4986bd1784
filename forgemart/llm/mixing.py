"""Resample a corpus to target weights over a tree of domains, languages and sources.

Each *leaf* of the tree is allocated a token budget. Its documents are sampled in *epochs*, each
with its own seeded order, until the budget is reached. Only the last epoch is partial, so only its
cutoff has to be computed. Sampling then reduces to a filter: no text is shuffled or sorted, and
the result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_mod,
    when,
    xxhash64,
)

from forgemart.llm.budgets import Path, allocate_budget
from forgemart.llm.columns import WORD, unique_column_name, sanitized_text
from forgemart.sources.scratch import materialize, staged
from forgemart.sources.tables import inline_table

# Budgets are allocated on the driver, and one row per leaf is broadcast.
MAX_LEAVES = 200_000
# The cutoff search splits the hash range into 2 ** SLICE_BITS slices and sorts only one per leaf.
SLICE_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    ``levels`` maps each tree level, from the root down, to a column or expression; null is treated
    as a regular value. ``weights`` maps a level to the weights of its values, relative to their
    siblings. ``overrides`` sets the weights of individual nodes by path. The default weight is 1.

    The mixture targets ``total_tokens`` (by default, the corpus total) and includes each document
    at most ``max_epochs`` times. Tokens are words, unless ``token_column`` provides per-row counts.
    """

    levels: Mapping[str, Column | str]
    weights: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    overrides: Mapping[Path, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 4
    token_column: str | None = None
    seed: int = 0

    def weight(self, path: Path) -> float:
        """Return a node's weight relative to its siblings."""
        level_weights = self.weights.get(list(self.levels)[len(path) - 1], {})
        return self.overrides.get(path, level_weights.get(path[-1], 1.0))


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``leaf`` path with its available ``tokens`` and allocated ``budget``."""
    return _allocate_budgets(_select_token_counts(docs, config), config)


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each sampled row once per zero-based ``epoch``, with ``n_tokens`` and ``draw``.

    Each leaf's rows are ordered by epoch and draw (the sampling hash), and the shortest prefix that
    reaches the budget is selected, so the overshoot is less than one document. Rows with the same
    id and text share a draw and are included or excluded together. A null text or count is treated
    as 0 tokens; a leaf with no tokens produces no rows.
    """
    epoch = unique_column_name(docs, "epoch_number")
    new_columns = {
        "epoch": col(epoch),
        "n_tokens": _token_count(config),
        "draw": _sampling_hash(_doc_hash(), col(epoch), config),
    }
    return _sample_rows(docs, config, epoch).withColumns(new_columns).drop(epoch)


def resample(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the same rows as ``mix_sources``, with only the original columns, unchanged."""
    epoch = unique_column_name(docs, "epoch_number")
    return _sample_rows(docs, config, epoch).drop(epoch)


def _sample_rows(docs: DataFrame, config: MixtureConfig, epoch: str) -> DataFrame:
    with staged(_select_token_counts(docs, config)) as token_counts:
        cutoffs = materialize(
            _compute_cutoffs(
                token_counts, _allocate_budgets(token_counts, config), config
            )
        )
    cutoff_name = unique_column_name(docs, "stop")
    cutoff = col(cutoff_name)
    in_partial_epoch = (
        _sampling_hash(_doc_hash(), cutoff["whole_epochs"], config)
        <= cutoff["last_draw"]
    )
    n_epochs = cutoff["whole_epochs"] + when(in_partial_epoch, 1).otherwise(0)
    return (
        docs.join(
            broadcast(cutoffs.select(struct("*")).toDF(cutoff_name)),
            _leaf_path(config) == cutoff.leaf,
        )
        .withColumn(epoch, explode(when(n_epochs > 0, sequence(lit(0), n_epochs - 1))))
        .drop(cutoff_name)
    )


def _select_token_counts(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    leaf = _leaf_path(config).alias("leaf")
    n_tokens = _token_count(config).alias("n_tokens")
    return docs.select(leaf, _doc_hash().alias("identity"), n_tokens)


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    totals = (
        token_counts.groupBy("leaf")
        .agg(F.sum("n_tokens"))
        .limit(MAX_LEAVES + 1)
        .collect()
    )
    if len(totals) > MAX_LEAVES:
        raise ValueError(
            f"The tree has over {MAX_LEAVES} leaves; merge small sources first"
        )
    tokens_by_leaf = {tuple(leaf): count for leaf, count in totals}
    target_tokens = (
        sum(tokens_by_leaf.values())
        if config.total_tokens is None
        else config.total_tokens
    )
    capacities = {
        leaf: count * config.max_epochs for leaf, count in tokens_by_leaf.items()
    }
    budgets = allocate_budget(target_tokens, capacities, config.weight)
    rows = [
        (list(leaf), count, budgets[leaf]) for leaf, count in tokens_by_leaf.items()
    ]
    schema = "leaf array<string>, tokens bigint, budget bigint"
    return inline_table(token_counts.sparkSession, rows, schema)


def _compute_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each leaf's ``whole_epochs`` and the ``last_draw`` of its partial epoch, if any."""
    epoch_plans = budgets.filter(col("budget") > 0).select(
        "leaf",
        expr("budget div tokens").alias("whole_epochs"),
        try_mod("budget", "tokens").alias("wanted"),
    )
    sampling_hash = _sampling_hash(col("identity"), col("whole_epochs"), config)
    hashed_docs = token_counts.join(
        broadcast(epoch_plans.filter(col("wanted") > 0)), "leaf"
    ).select(
        "leaf",
        "wanted",
        "n_tokens",
        sampling_hash.alias("draw"),
        shiftright(sampling_hash, 64 - SLICE_BITS).alias("slice"),
    )
    cutoff_slices = broadcast(_find_cutoff_step(hashed_docs, "slice"))
    cutoff_hashes = _find_cutoff_step(
        hashed_docs.drop("wanted").join(cutoff_slices, ["leaf", "slice"]), "draw"
    )
    cutoff_hashes = cutoff_hashes.select("leaf", col("draw").alias("last_draw"))
    return epoch_plans.drop("wanted").join(broadcast(cutoff_hashes), "leaf", "left")


def _find_cutoff_step(df: DataFrame, step_col: str) -> DataFrame:
    """Find the ``step_col`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that step.
    """
    step_totals = df.groupBy("leaf", "wanted", step_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - col("n_tokens")
    remaining = step_totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining.filter(col("wanted").between(1, col("n_tokens"))).select(
        "leaf", step_col, "wanted"
    )


def _leaf_path(config: MixtureConfig) -> Column:
    values = (
        col(level) if isinstance(level, str) else level
        for level in config.levels.values()
    )
    return array(*(value.cast("string") for value in values))


def _token_count(config: MixtureConfig) -> Column:
    if config.token_column is None:
        return regexp_count(sanitized_text(), lit(WORD)).cast("long")
    return greatest(col(config.token_column).cast("long"), lit(0))


def _doc_hash() -> Column:
    return xxhash64("doc_id", "text")


def _sampling_hash(doc_hash: Column, epoch: Column, config: MixtureConfig) -> Column:
    return xxhash64(doc_hash, epoch.cast("long"), lit(config.seed))
