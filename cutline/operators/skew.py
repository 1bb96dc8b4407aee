"""Salted joins for two large tables with skewed join keys on either or both sides.

Spark's built-in skew handling relies on the compressed size of a shuffle partition. Duplicate rows compress to almost
nothing, and a few thousand rows per side already produce millions of output rows. Hot keys are therefore detected by
the product of their row counts. The choice of hot keys affects only task balance, never the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cutline.domain import SEED
from cutline.operators.reshape import union_with_tag
from cutline.runtime import get_shuffle_partitions, spread

COPIES_COL = "copies"

# Estimated number of join output rows at which a key is considered hot.
HOT_KEY_ROW_THRESHOLD = 100_000
# Expected number of sampled rows per side for a key at the threshold with equal row counts on both sides.
HOT_KEY_SAMPLE_HITS = 10
MAX_HOT_KEYS = 1000
# Salt pairs are hash-partitioned, so many small ones are needed to balance the load across tasks.
SALT_PAIRS_PER_TASK = 16
MIN_ROWS_PER_SALT = 128


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys. The join keys must have the same types on both sides.

    A hot key's rows, including duplicates, are split into salt buckets on each side, and each pair of buckets is
    joined separately. Both inputs should be scans or materialised: their keys are read an extra time, and each row
    must get the same ID when a failed task is retried.
    """
    salt_hash = xxhash64(monotonically_increasing_id())
    return _join_on_salts(
        [left, right],
        keys,
        _detect_hot_keys([left, right], keys, hot_key_threshold),
        [salt_hash, salt_hash],
    )


def join_with_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys`` and select ``columns``, with each row's multiplicity in ``COPIES_COL``.

    Each side is pre-aggregated by the join keys and selected columns, so duplicates do not cause join fan-out.
    """
    aggregated_sides = [
        side.groupBy(
            *keys,
            *[name for name in columns if name in side.columns and name not in keys],
        ).agg(count("*").alias(f"_rows_{side_index}"))
        for side_index, side in enumerate((left, right))
    ]
    salt_hashes = [xxhash64(*side.columns) for side in aggregated_sides]
    joined = _join_on_salts(
        aggregated_sides,
        keys,
        _detect_hot_keys([left, right], keys, HOT_KEY_ROW_THRESHOLD),
        salt_hashes,
    )
    return joined.select(*columns, (col("_rows_0") * col("_rows_1")).alias(COPIES_COL))


def to_counted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert already joined rows to the output schema of ``join_with_counts``, with a count of 1 per row."""
    return df.select(*columns, lit(1).cast("bigint").alias(COPIES_COL))


def _detect_hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], hot_key_threshold: int
) -> dict[int, list[int]]:
    """Detect hot keys by sampling, and map each one's hash to the number of salt buckets for each side."""
    fraction = min(HOT_KEY_SAMPLE_HITS / math.sqrt(hot_key_threshold), 1.0)
    samples = {
        side_index: side.select(*keys).sample(fraction, SEED).dropna()
        for side_index, side in enumerate(sides)
    }
    side_sizes = array(
        *[
            greatest(count_if(col("_side") == side_index) / fraction, lit(1))
            for side_index in samples
        ]
    )
    join_size = col("sizes")[0] * col("sizes")[1]
    estimates = (
        union_with_tag("_side", samples)
        .groupBy(xxhash64(*keys))
        .agg(side_sizes.alias("sizes"))
    )
    hot_keys = (
        estimates.filter(join_size >= hot_key_threshold)
        .orderBy(join_size.desc())
        .take(MAX_HOT_KEYS)
    )
    max_salt_pairs = SALT_PAIRS_PER_TASK * get_shuffle_partitions(sides[0].sparkSession)

    def compute_salt_counts(row_counts: Sequence[float]) -> list[int]:
        rows_per_salt = max(
            MIN_ROWS_PER_SALT,
            math.sqrt(math.prod(row_counts) / max_salt_pairs),
            max(row_counts) / max_salt_pairs,
        )
        return [math.ceil(n / rows_per_salt) for n in row_counts]

    return {
        key_hash: compute_salt_counts(row_counts) for key_hash, row_counts in hot_keys
    }


def _join_on_salts(
    sides: list[DataFrame],
    keys: Sequence[str],
    salt_counts: Mapping[int, Sequence[int]],
    salt_hashes: Sequence[Column],
) -> DataFrame:
    if not salt_counts:
        return sides[0].join(sides[1], list(keys))
    key_hash = xxhash64(*keys)
    salt_cols = ["_salt_0", "_salt_1"]

    def get_salt_count(side_index: int) -> Column:
        count_by_key = map_from_arrays(
            lit(list(salt_counts)),
            lit([counts[side_index] for counts in salt_counts.values()]),
        )
        return when(key_hash.isin(list(salt_counts)), count_by_key[key_hash]).otherwise(
            1
        )

    def salt_and_replicate(side_index: int, other_index: int) -> DataFrame:
        salted = sides[side_index].withColumn(
            salt_cols[side_index],
            pmod(salt_hashes[side_index], get_salt_count(side_index)).cast("int"),
        )
        return spread(
            salted.withColumn(
                salt_cols[other_index],
                explode(sequence(lit(0), get_salt_count(other_index) - 1)),
            ),
            *keys,
            *salt_cols,
        )

    return (
        salt_and_replicate(0, 1)
        .join(salt_and_replicate(1, 0), [*keys, *salt_cols])
        .drop(*salt_cols)
    )
