"""Mergeable quantile sketches with a relative error bound (Masson, Rim and Lee, "DDSketch", 2019), as DataFrames.

A sketch counts values in buckets of geometrically increasing width, with one row (``measure``, ``bucket``, ``n``) per
bucket. Merging sums the counts, so tasks pre-aggregate before the shuffle, a hot key costs no more than any other, and
the result is independent of partitioning. Sketches of separate batches can be stored, unioned and merged.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, create_map, explode, lit, log, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below this go into a single bucket that represents zero.
MIN_POSITIVE_VALUE = 1e-6
ZERO_BUCKET = math.floor(math.log(MIN_POSITIVE_VALUE, BUCKET_GROWTH_FACTOR))


def sketch(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Build a quantile sketch of each non-negative measure per group, ignoring null values."""
    measure_map = create_map(
        *[
            col
            for name, value in measures.items()
            for col in (lit(name), value.cast("double"))
        ]
    )
    values = df.select(*keys, explode(measure_map).alias("measure", "value")).filter(
        F.col("value").isNotNull()
    )
    bucket = when(F.col("value") < MIN_POSITIVE_VALUE, ZERO_BUCKET).otherwise(
        ceil(log(BUCKET_GROWTH_FACTOR, "value"))
    )
    return values.groupBy(*keys, "measure", bucket.alias("bucket")).agg(
        count("*").alias("n")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result is the same as sketching the original rows grouped by ``keys``."""
    return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count ``n`` and one quantile column per entry in ``probabilities``, for each group and measure.

    Each quantile is the smallest value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys, "measure")
    cdf = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    value = when(F.col("bucket") == ZERO_BUCKET, 0.0).otherwise(
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(when(F.col("reached") >= prob, value)).alias(name)
        for name, prob in probabilities.items()
    ]
    cdf_df = merge(sketches, keys).withColumn("reached", cdf)
    return cdf_df.groupBy(*keys, "measure").agg(F.sum("n").alias("n"), *quantile_cols)
