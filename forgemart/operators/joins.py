"""Join utilities with size-checked broadcasts and salting for skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgemart.session import SHUFFLE_PARTITIONS
from forgemart.sources.scratch import materialize, materialize_and_measure

BROADCAST_LIMIT_BYTES = 128 << 20
# Lower than the general limit because one query plan may broadcast several lookup tables.
LOOKUP_BROADCAST_BYTES = 64 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
BROADCAST_ROW_OVERHEAD_BYTES = 96

# Bloom filter sizing: keys per 64-bit word, maximum number of words, and bits set per key.
BLOOM_KEYS_PER_WORD = 3
BLOOM_MAX_WORDS = 1 << 21
BLOOM_BITS_PER_KEY = 4

# String keys are grouped by prefix and merged into a few ranges for predicate pushdown.
RANGE_PREFIX_CHARS = 4
MAX_PREFIXES = 20_000
MAX_RANGES = 32

ROWS_PER_SHARD = 50_000
ROWS_PER_GRID_SIDE = 500
MAX_HOT_KEYS = 100_000
KEY_ROWS = "key_rows"


class KeySet:
    """Keys used to prefilter a large table. Their statistics are computed eagerly, in one pass."""

    def __init__(self, keys_df: DataFrame):
        row_bytes = (
            octet_length(concat_ws("", *keys_df.columns)) + BROADCAST_ROW_OVERHEAD_BYTES
        )
        ranges = (struct(F.min(name), F.max(name)) for name in keys_df.columns)
        (stats,) = keys_df.agg(count("*"), F.sum(row_bytes), *ranges).collect()
        self._count, self._bytes, *self._ranges = stats
        self._keys = keys_df

    @property
    def fits_broadcast(self) -> bool:
        return (self._bytes or 0) <= BROADCAST_LIMIT_BYTES

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to the rows that may match a key, without shuffling it.

        A min/max filter on the keys lets the scan prune partitions and row groups. If the keys
        can be broadcast, a semi join keeps only the matching rows. Otherwise a Bloom filter is
        used, and the downstream join or aggregation must handle its false positives.
        """
        if self._bytes is None:
            return df.limit(0)
        for name, (min_value, max_value) in zip(self._keys.columns, self._ranges):
            df = df.filter(col(name).between(min_value, max_value))
        if not self.fits_broadcast:
            return self._through_bloom_filter(df)
        return df.join(broadcast(self._keys), self._keys.columns, "left_semi")

    def _through_bloom_filter(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter. At maximum size, 15M keys give a false positive rate of 1 in 30."""
        key_hash = xxhash64(
            *(col(key.name).cast(key.dataType) for key in self._keys.schema)
        )
        num_words = min(self._count // BLOOM_KEYS_PER_WORD + 1, BLOOM_MAX_WORDS)
        word_index = pmod(shiftright(key_hash, 6 * BLOOM_BITS_PER_KEY), num_words)
        offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63)
            for i in range(BLOOM_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        bloom_df = self._keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        may_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(broadcast(bloom_df), may_match, "left_semi")


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate covering every key in the single string column of ``keys_df``.

    With one min/max range, a single old key would force a scan of the whole table. The keys are
    therefore split at their largest gaps into at most ``MAX_RANGES`` ranges.
    """
    (name,) = keys_df.columns
    by_prefix = keys_df.dropna().groupBy(substring(name, 1, RANGE_PREFIX_CHARS))
    ranges = (
        by_prefix.agg(F.min(name), F.max(name))
        .coalesce(1)
        .limit(MAX_PREFIXES + 1)
        .collect()
    )
    if not ranges or len(ranges) > MAX_PREFIXES:
        return lit(bool(ranges))
    _, lows, highs = zip(*sorted(ranges))

    def get_gap_before(index: int) -> int:
        low, high = (
            key.encode()[:8].ljust(8, b"\0") for key in (lows[index], highs[index - 1])
        )
        return int.from_bytes(low) - int.from_bytes(high)

    split_points = sorted(range(1, len(ranges)), key=get_gap_before, reverse=True)[
        : MAX_RANGES - 1
    ]
    bounds = pairwise([0, *sorted(split_points), len(ranges)])
    return reduce(
        operator.or_, (col(name).between(lows[i], highs[j - 1]) for i, j in bounds)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of ``shards`` each needs.

    The result is limited to the ``MAX_HOT_KEYS`` largest keys to bound the broadcast size. Any
    key beyond that limit has less than ``1 / MAX_HOT_KEYS`` of the rows. Pre-aggregated input can
    supply its row counts in the ``KEY_ROWS`` column.
    """
    row_count = F.sum(KEY_ROWS) if KEY_ROWS in df.columns else count("*")
    shard_counts = df.groupBy(*keys).agg(
        ceil(row_count / ROWS_PER_SHARD).alias("shards")
    )
    hot_keys = shard_counts.filter(col("shards") > 1)
    return broadcast(hot_keys.orderBy(desc("shards"), *keys).limit(MAX_HOT_KEYS))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the join keys that are skewed in ``left``.

    The rows of a hot key are sharded by a hash of ``spread``, and the matching rows of ``right``
    are replicated to each shard. Other keys are joined as usual. Keys are counted in a separate
    pass, so either materialize ``left`` or pass its materialized source as ``counted_on``.

    Only the hot keys are broadcast. Spark would estimate each side from its compressed files,
    which can expand dozens of times on the driver. Use ``LookupTable`` if ``right`` may be small.
    """
    hot_keys = find_hot_keys(counted_on or left, keys).withColumnRenamed(
        "shards", "_shards"
    )
    num_shards = coalesce("_shards", lit(1))
    salt = _hash_shard(spread, num_shards).alias("_shard")
    all_salts = _explode_shards(num_shards).alias("_shard")
    salted = left.join(hot_keys, list(keys), "left").select(*left.columns, salt)
    replicated = right.join(hot_keys, list(keys), "left").select(
        *right.columns, all_salts
    )
    return salted.join(replicated.hint("merge"), [*keys, "_shard"], how).drop("_shard")


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    having: Column,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to each row, keeping only the keys that satisfy ``having``.

    Unlike a window function, this doesn't send all rows of a key to one task. ``df`` should be
    materialized.
    """
    agg_exprs = {KEY_ROWS: count("*"), "_having": having, **aggregates}
    summary = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    summary = materialize(summary.filter("_having").drop("_having"))
    hot_keys = summary.filter(col(KEY_ROWS) > ROWS_PER_SHARD)
    return salted_join(df, summary.drop(KEY_ROWS), keys, spread, counted_on=hot_keys)


class LookupTable:
    """A lookup table that is materialized and sized once, and broadcast only if small enough.

    ``extra_bytes`` is the per-row size of any variable-length values.
    """

    def __init__(self, df: DataFrame, extra_bytes: Column | int = 0):
        row_bytes = (
            lit(BROADCAST_ROW_OVERHEAD_BYTES + _estimate_fixed_row_bytes(df.schema))
            + extra_bytes
        )
        self.stored, metrics = materialize_and_measure(df, size=F.sum(row_bytes))
        self.is_empty = not metrics["size"]
        self.is_small = (metrics["size"] or 0) <= LOOKUP_BROADCAST_BYTES

    @property
    def rows(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Use for joins without key skew."""
        return broadcast(self.stored) if self.is_small else self.stored

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread: Column | str,
        how: str = "inner",
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join to ``df`` using a broadcast join if the table is small, else ``salted_join``."""
        if self.is_small:
            return df.join(self.rows, list(keys), how)
        return salted_join(df, self.stored, keys, spread, how, counted_on)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on keys that may be skewed on both sides, distributing the quadratic work across tasks.

    Both sides must have ``left_shards`` and ``right_shards`` columns that are constant per key.
    Each side is sharded by a hash of ``spread``, and every pair of shards is joined separately.
    The sides are aliased as ``left`` and ``right`` in ``condition`` and in the result.
    """
    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    join_keys = [*keys, "left_shard", "right_shard"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = _hash_shard(spread, col(f"{side}_shards")).alias(f"{side}_shard")
        other_salts = _explode_shards(col(f"{other_side}_shards")).alias(
            f"{other_side}_shard"
        )
        return (
            df.select("*", salt, other_salts)
            .repartition(num_partitions, *join_keys)
            .alias(side)
        )

    key_conditions = [col(f"left.{name}") == col(f"right.{name}") for name in join_keys]
    right = salt_and_replicate(right, "right", "left").hint("merge")
    return salt_and_replicate(left, "left", "right").join(
        right, [*key_conditions, condition], how
    )


def adaptive_grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: str,
    condition: Column,
) -> DataFrame:
    """Perform an inner ``grid_join``, deriving each key's shard counts from its row counts.

    Both inputs should be materialized. Only the ``MAX_HOT_KEYS`` keys with the most row pairs are
    sharded.
    """
    both = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    left_shards = ceil(count_if("is_left") / ROWS_PER_GRID_SIDE).alias("left_shards")
    right_shards = ceil(count_if(~col("is_left")) / ROWS_PER_GRID_SIDE).alias(
        "right_shards"
    )
    cells = col("left_shards") * col("right_shards")
    sizes = both.groupBy(*keys).agg(left_shards, right_shards)
    hot_keys = broadcast(
        sizes.filter(cells > 1).orderBy(cells.desc(), *keys).limit(MAX_HOT_KEYS)
    )

    def with_shard_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").fillna(
            1, ["left_shards", "right_shards"]
        )

    return grid_join(
        with_shard_counts(left), with_shard_counts(right), keys, spread, condition
    )


def _estimate_fixed_row_bytes(columns: StructType) -> int:
    """Estimate fixed row size: 8 bytes per field, plus an 8-byte null bitmap per row or struct."""
    nested = (
        field.dataType for field in columns if isinstance(field.dataType, StructType)
    )
    return 8 * (1 + len(columns)) + sum(map(_estimate_fixed_row_bytes, nested))


def _hash_shard(spread: Column | str, num_shards: Column) -> Column:
    return pmod(xxhash64(spread), num_shards)


def _explode_shards(num_shards: Column) -> Column:
    return explode(sequence(lit(0), num_shards.cast("long") - 1))
