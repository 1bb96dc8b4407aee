"""Salted joins for skewed data, where a single key, such as a group of duplicates, may hold a large share of the rows.

Spark's built-in skew handling relies on compressed size, and duplicates compress to almost nothing, so hot keys are
detected by row count instead. The choice of hot keys only affects task balance, never the result.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cutline.llm.batches import temp_column_name
from cutline.runtime import get_shuffle_partitions

ROWS_PER_SALT = 5_000
SALTS_PER_TASK = 4
# Any key outside the top 1,000 holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Maps the hash of each hot key to the number of salts its rows are distributed over."""

    salts: Mapping[int, int]

    @classmethod
    def among(cls, rows: DataFrame, key: str) -> "HotKeys":
        return cls.from_counts(rows.groupBy(key).count(), key, "count")

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str, n_rows: str) -> "HotKeys":
        """Detect hot keys, without a shuffle, from a table of row counts with one row per key."""
        hot_counts = counts.select(xxhash64(key), n_rows).filter(
            col(n_rows) > ROWS_PER_SALT
        )
        top_keys = hot_counts.orderBy(desc(n_rows)).take(MAX_HOT_KEYS)
        max_salts = SALTS_PER_TASK * get_shuffle_partitions(counts.sparkSession)
        return cls(
            {
                key_hash: min(math.ceil(n / ROWS_PER_SALT), max_salts)
                for key_hash, n in top_keys
            }
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join against ``lookup``.

        ``lookup`` should have few rows per key, as they are replicated for each salt. ``salt_by`` must vary among the
        rows of a key and be deterministic across task retries.
        """
        if not self.salts:
            return rows.join(lookup, key, how)
        key_hash = xxhash64(key)
        salt_col = temp_column_name()
        salts_by_hash = map_from_arrays(
            lit(list(self.salts)), lit(list(self.salts.values()))
        )
        n_salts = when(
            key_hash.isin(list(self.salts)), salts_by_hash[key_hash]
        ).otherwise(1)
        salted = rows.withColumn(salt_col, pmod(F.hash(salt_by), n_salts))
        replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [key, salt_col], how).drop(salt_col)
