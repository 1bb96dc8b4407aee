"""Exact order statistics for groups of any size.

The input is scanned once and aggregated to a count per distinct value, which also removes skew from frequent values.
Running totals over those counts give each value's rank range, so a quantile becomes a regular aggregate. Spark's
built-in ``percentile`` would hold all of a group's values in the memory of a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from cutline.functions.columns import clip, or_zero
from cutline.functions.statistics import weighted_count
from cutline.operators.joins import join_summary, with_group_aggregates
from cutline.operators.ordering import with_running_totals, top_k
from cutline.operators.reshape import unpivot_columns
from cutline.runtime import materialise

IQR_MULTIPLIER = 1.5
# Floating-point tolerance: a value this close to a Tukey fence is not an outlier.
FENCE_TOLERANCE = 1e-9
# The columns of ``compute_box_stats`` needed to draw a box plot.
BOX_PLOT_COLUMNS = (
    "n",
    "whisker_low",
    "q1",
    "median",
    "q3",
    "whisker_high",
    "n_outliers",
)


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str = "value", weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct ``value``, with the running totals that ``quantile`` requires.

    ``rows`` is the value's row count, or the sum of ``weight`` if given. ``n`` equals ``rows`` but is 0 for nulls;
    ``n_running`` and ``n_total`` are its running and group totals. ``mass_total`` is the sum of the group's values.
    """
    row_count = F.sum(weight) if weight else count("*")
    counts = df.groupBy(*keys, col(value).cast("double").alias("value")).agg(
        row_count.alias("rows")
    )
    counts = counts.withColumns(
        {
            "n": when(isnotnull("value"), col("rows")).otherwise(0),
            "mass": col("value") * col("rows"),
        }
    )
    return with_running_totals(counts, keys, ["value"], ["n", "mass"])


def quantile(p: float) -> Column:
    """Aggregate ``rank_values`` output to the quantile linearly interpolated at zero-based position ``p * (n - 1)``."""
    position = p * (col("n_total") - 1)
    lower, upper = (
        F.min(when(col("n_running") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def count_rows_where(condition: Column) -> Column:
    """Aggregate ``rank_values`` output to the number of input rows whose value satisfies ``condition``."""
    return or_zero(F.sum(when(condition, col("rows"))))


def _build_quartile_aggregates() -> list[Column]:
    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    weight: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute n, mean, sample standard deviation, min, quartiles and max for each group.

    ``extra`` lists additional aggregates to evaluate over the output of ``rank_values``.
    """
    n = F.sum("n")
    min_value = F.min("value")
    max_value = F.max("value")
    mean = try_divide("mass_total", "n_total")
    sum_of_squares = when(min_value == max_value, 0.0).otherwise(
        F.sum(col("n") * F.pow(col("value") - mean, 2))
    )
    return (
        rank_values(df, keys, value, weight)
        .groupBy(*keys)
        .agg(
            or_zero(n).alias("n"),
            when(min_value == max_value, min_value)
            .otherwise(F.max(mean))
            .alias("mean"),
            when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("sd"),
            min_value.alias("min"),
            *_build_quartile_aggregates(),
            max_value.alias("max"),
            *extra,
        )
    )


def compute_box_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    weight: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute n, quartiles, Tukey fences, whiskers, outlier count and ``extra`` aggregates for each group.

    Groups with only null values are omitted.
    """
    ranked = rank_values(df, keys, value, weight).filter(isnotnull("value"))
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = {
        "lower_fence": col("q1") - fence_offset,
        "upper_fence": col("q3") + fence_offset,
    }
    fence_distance = greatest(
        col("lower_fence") - col("value"), col("value") - col("upper_fence")
    )
    inlier_value = when(fence_distance <= FENCE_TOLERANCE, col("value"))
    return (
        with_group_aggregates(ranked, keys, *_build_quartile_aggregates())
        .withColumns(fences)
        .groupBy(*keys, "q1", "median", "q3", *fences)
        .agg(
            F.sum("n").alias("n"),
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            count_rows_where(fence_distance > FENCE_TOLERANCE).alias("n_outliers"),
            *extra,
        )
    )


def winsorise(
    df: DataFrame, column: str, output_col: str, low: float = 0.01, high: float = 0.99
) -> tuple[DataFrame, Row]:
    """Add ``output_col``, which is ``column`` clipped to its ``low`` and ``high`` quantiles.

    Returns the DataFrame and a row with the original column's ``min``, ``low``, ``high`` and ``max`` values.
    """
    bounds = (
        rank_values(df, [], column)
        .agg(
            F.min("value").alias("min"),
            quantile(low).alias("low"),
            quantile(high).alias("high"),
            F.max("value").alias("max"),
        )
        .first()
    )
    return (
        df.withColumn(output_col, clip(column, bounds["low"], bounds["high"])),
        bounds,
    )


def with_quantile_bins(
    counts: DataFrame, keys: Sequence[str], value: str, n_bins: int
) -> DataFrame:
    """Add a ``bin`` column to a frequency table with one row per group and distinct value, and its count in ``n``.

    Bin edges are the quantiles ``k / n_bins``, with duplicate edges merged. Bins are right-inclusive, and the
    first also includes its lower edge. Bin numbers increase with the value but may not be consecutive.

    An edge is below a value if and only if its position is below the value's first rank. Counting those edges
    needs only integer arithmetic, so rounding errors cannot put a value in the wrong bin.
    """
    first_rank = col("n_running") - col("n")
    # The minimum has no edge below it, so assign it to the first bin after the edges equal to it.
    scaled_rank = when(first_rank == 0, n_bins * (col("n") - 1)).otherwise(
        n_bins * first_rank - 1
    )
    bin_number = (
        call_function("div", scaled_rank, greatest(col("n_total") - 1, lit(1))) + 1
    )
    return with_running_totals(counts, keys, [value], ["n"]).select(
        *counts.columns, bin_number.alias("bin")
    )


def compute_median_curve(
    df: DataFrame, keys: Sequence[str], n_bins: int, weight: str | None = None
) -> DataFrame:
    """Compute the median ``x``, median ``y`` and ``n_rows`` per quantile bin of ``x``, numbered by ``point``."""
    pair_counts = materialise(
        df.groupBy(*keys, "x", "y").agg(weighted_count(weight).alias("n"))
    )
    binned = with_quantile_bins(
        pair_counts.groupBy(*keys, "x").agg(F.sum("n").alias("n")), keys, "x", n_bins
    )
    axis_values = unpivot_columns(
        join_summary(pair_counts, binned.drop("n"), [*keys, "x"]),
        ["x", "y"],
        "axis",
        keep=[*keys, "bin", "n"],
    )
    medians = (
        rank_values(axis_values, [*keys, "bin", "axis"], weight="n")
        .groupBy(*keys, "bin", "axis")
        .agg(quantile(0.5).alias("median"), F.sum("n").alias("n_rows"))
    )
    points = medians.groupBy(*keys, "bin", "n_rows").agg(
        *[
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in ("x", "y")
        ]
    )
    return top_k(points, keys, ["x"], n_bins, "point").select(
        *keys, "point", "x", "y", "n_rows"
    )
