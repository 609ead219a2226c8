"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from odograph.functions.logic import all_of
from odograph.sources.scratch import Checkpoint, save

HOT_KEY_SHARE = 0.002
SALTS = 256

TILE_ROWS = 2048
MAX_STRIPS = 4096
PREVIEW_SHARE = 1 / 32
JOIN_ROWS_PER_TASK = 1_000_000

# Keep the Bloom filter small enough to broadcast.
MAX_FILTER_BLOCKS = 800_000
_KEYS_PER_BLOCK = 8
_WORDS_PER_BLOCK = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Checkpoint,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe equality.

    The lookup is checkpointed first to measure its size, and is broadcast if small. Otherwise the
    hot keys of ``rows`` are salted and their lookup rows replicated. ``how`` is inner, left, semi
    or anti.
    """
    checkpoint = lookup if isinstance(lookup, Checkpoint) else save(lookup)
    right = checkpoint.for_join()
    if not (checkpoint.is_small() or rows.isStreaming):
        rows, right = _salt_hot_keys(rows, right, keys)
        keys = [*keys, "_salt"]

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    joined = rows.join(right.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop("_salt", *key_aliases.values())


def fits_one_tile(matches: float) -> bool:
    return matches <= TILE_ROWS**2


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return the sample that ``tiled_join`` uses to estimate row counts per key."""
    return rows.sample(fraction=PREVIEW_SHARE, seed=1)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    previews: Sequence[DataFrame] = (),
    after_shuffle: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    The cost of a key is the product of its two row counts, which adaptive query execution cannot
    detect, so the counts are estimated first. Each side of a hot key is split into hash buckets
    (strips), and each pair of strips (a tile) gets its own shuffle key. The estimate affects only
    partitioning: every match is produced exactly once. For inputs that are expensive to compute,
    pass ``previews``: the same transformations applied to a ``sample_for_skew`` of their sources.

    ``after_shuffle`` holds one function per side, adding columns that are cheaper to compute than
    to shuffle. Each task sorts at most about ``JOIN_ROWS_PER_TASK`` rows.
    """
    observation = Observation()
    key_counts = _count_rows_per_key(
        *(previews or (sample_for_skew(left), sample_for_skew(right))), key
    )
    sample_size = F.zeroifnull(F.sum(F.col("lefts") + F.col("rights"))).alias("rows")
    hot_keys = save(_find_hot_keys(key_counts.observe(observation, sample_size), key))
    num_partitions = math.ceil(
        observation.get["rows"] / PREVIEW_SHARE / JOIN_ROWS_PER_TASK
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        num_strips, num_other_strips = (
            F.coalesce(f"{s}_strips", F.lit(1)) for s in (side, other_side)
        )
        return lookup_join(rows, hot_keys, [key], "left").select(
            *rows.columns,
            F.pmod(F.hash(*rows.columns), num_strips).alias(f"{side}_strip"),
            F.explode(F.sequence(F.lit(0), num_other_strips - 1)).alias(
                f"{other_side}_strip"
            ),
        )

    sides, tile_columns = [left, right], []
    if hot_keys.count:
        sides = [
            assign_tiles(left, "left", "right"),
            assign_tiles(right, "right", "left"),
        ]
        tile_columns = ["left_strip", "right_strip"]
    sides = [
        _repartition_by_keys(df, [key, *tile_columns], num_partitions) for df in sides
    ]
    if after_shuffle:
        sides = [transform(df) for transform, df in zip(after_shuffle, sides)]
    # Force a sort-merge join. A broadcast join would not redistribute the tiles across tasks, and
    # would rely on Spark's size estimate, which does not account for the replicated rows.
    return (
        sides[0].join(sides[1].hint("merge"), [key, *tile_columns]).drop(*tile_columns)
    )


def split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, key: str, expected_items: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is possibly in ``hashes`` and those definitely not.

    ``key`` must be a 64-bit hash. The hashes, about ``expected_items`` in total, are aggregated
    into a table of Bloom filter blocks, so ``rows`` is not shuffled. The false positive rate stays
    below 0.1% until the table reaches ``MAX_FILTER_BLOCKS``.
    """
    num_blocks = min(expected_items // _KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    block_index = F.pmod(F.shiftright(key, 6 * _WORDS_PER_BLOCK), F.lit(num_blocks))
    bit_masks = {
        f"_word_{i}": F.expr(f"shiftleft(1L, int(shiftright(`{key}`, {6 * i}) & 63))")
        for i in range(_WORDS_PER_BLOCK)
    }
    by_block = hashes.select(key).groupBy(block_index.alias("_block"))
    bloom_filter = by_block.agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    might_contain = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    )
    joined = lookup_join(
        rows.withColumn("_block", block_index), bloom_filter, ["_block"], "left"
    )
    candidates = joined.filter(might_contain)
    unmatched = joined.filter(~might_contain.eqNullSafe(True))
    return candidates.select(*rows.columns), unmatched.select(*rows.columns)


def find_new_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in ``rows`` but not ``existing``, with each other column's minimum.

    Key comparison is null-safe. Using a single aggregation lets Spark partially deduplicate both
    sides before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    combined = rows.withColumn("known", F.lit(False)).unionByName(
        existing.select(*keys, F.lit(True).alias("known")), allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*keys).agg(
        F.max("known").alias("known"),
        *(F.min(name).alias(name) for name in value_columns),
    )
    return deduplicated.filter(~F.col("known")).select(*rows.columns)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    # freqItems takes one pass with no shuffle and returns at most 1 / HOT_KEY_SHARE hashes.
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    num_salts = F.when(key_hash.isin(hot_key_hashes), SALTS).otherwise(1)
    hashable_columns = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return (
        rows.withColumn("_salt", F.pmod(F.hash(*hashable_columns), num_salts)),
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``keys``, using ``num_partitions`` only if it exceeds the session default."""
    if num_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(num_partitions, *keys)
    return rows.repartition(*keys)


def _count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    combined = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    return combined.groupBy(key).agg(
        F.count_if("is_left").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
    )


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    def count_strips(row_count: Column) -> Column:
        return F.least(F.ceil(row_count / TILE_ROWS), F.lit(MAX_STRIPS)).cast("int")

    left_count, right_count = (
        (F.col(side) + 1) / PREVIEW_SHARE for side in ("lefts", "rights")
    )
    return key_counts.filter(left_count * right_count > TILE_ROWS**2).select(
        key,
        count_strips(left_count).alias("left_strips"),
        count_strips(right_count).alias("right_strips"),
    )
