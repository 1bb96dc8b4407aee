"""Data profiling: null counts and duplicate counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from cutline.functions.columns import or_zero


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``n_null`` and the table's ``n_rows``, computed in a single scan."""
    non_null_counts = map_from_arrays(lit(df.columns), array(*map(count, df.columns)))
    return (
        df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
        .select("n_rows", explode("filled").alias("column_name", "n_filled"))
        .select(
            "column_name", (col("n_rows") - col("n_filled")).alias("n_null"), "n_rows"
        )
    )


def count_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return a one-row summary of duplicates by ``keys``, or by all columns if no keys are given.

    ``n_groups`` counts the duplicate groups, ``n_members`` their rows, and ``n_extra`` the rows beyond each one's first.
    """
    group_size = col("_copies")
    # One struct is hashed and compared several times faster than dozens of separate grouping columns.
    return (
        df.groupBy(struct(*(keys or df.columns)).alias("_row"))
        .agg(count("*").alias("_copies"))
        .agg(
            or_zero(F.sum(group_size)).alias("n_rows"),
            count_if(group_size > 1).alias("n_groups"),
            or_zero(F.sum(when(group_size > 1, group_size))).alias("n_members"),
            or_zero(F.sum(group_size - 1)).alias("n_extra"),
        )
    )
