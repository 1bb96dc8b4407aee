"""Aggregations for frequency charts, histograms and density plots. Each scans its input once.

The optional ``weight`` argument names a frequency weight column: the number of observations each row represents.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cutline.functions.columns import or_zero, percent
from cutline.functions.statistics import (
    bin_index,
    bin_start,
    weighted_count,
    weighted_mean,
)
from cutline.operators.joins import join_summary, with_group_aggregates
from cutline.operators.ordering import with_running_totals
from cutline.runtime import broadcast_if_small, materialise

# Values in the same cell are merged at their mean, which changes the density estimate by less than 0.4%.
CELLS_PER_BANDWIDTH = 64
# Beyond this many bandwidths, a Gaussian kernel is below 1e-21 of its peak.
KERNEL_RADIUS = 10


def compute_frequencies(
    df: DataFrame, keys: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return ``n``, ``pct`` and ``position`` (most frequent first) for each value in a group, including null."""
    counts = (
        df.groupBy(*keys, value).agg(count("*").alias("n")).withColumn("values", lit(1))
    )
    ranked = with_running_totals(
        counts, keys, [desc("n"), asc_nulls_last(value)], ["n", "values"]
    )
    position = col("values_running").cast("int")
    return ranked.select(
        *keys,
        position.alias("position"),
        value,
        "n",
        percent("n", "n_total").alias("pct"),
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    value: str = "value",
    weight: str | None = None,
) -> DataFrame:
    """Return ``bin_start``, ``n`` and ``density`` for equal-width bins over each group's range, keeping empty bins."""
    low, high = F.min("value"), F.max("value")
    padding = when(low == high, 0.5).otherwise(0.0)
    group_stats = [
        (low - padding).alias("low"),
        (high + padding).alias("high"),
        F.sum("n").alias("total"),
    ]
    group_cols = [*keys, "low", "high", "total"]
    all_bins = (
        with_group_aggregates(
            _count_values(df, keys, value, weight), keys, *group_stats
        )
        .groupBy(*group_cols, bin_index("value", "low", "high", n_bins).alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
    )
    n = or_zero(try_element_at("counts", "bin"))
    width = (col("high") - col("low")) / n_bins
    return all_bins.select(
        *keys,
        "bin",
        bin_start("bin", "low", "high", n_bins).alias("bin_start"),
        n.alias("n"),
        try_divide(n, col("total") * width).alias("density"),
    )


def count_by_band(
    df: DataFrame,
    value: str,
    starts: range,
    conditions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Count the rows matching each condition in right-closed bands ``(start, start + step]``."""
    start = (
        starts.start
        + (ceil((col(value) - starts.start) / starts.step) - 1) * starts.step
    )
    counts = (
        df.filter(
            (col(value) > starts.start) & (col(value) <= starts[-1] + starts.step)
        )
        .groupBy(start.cast("int").alias("band_start"))
        .agg(
            *[
                weighted_count(weight, condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    bands = df.sparkSession.range(
        starts.start, starts.stop, starts.step, numPartitions=1
    )
    return (
        bands.select(col("id").cast("int").alias("band_start"))
        .join(counts, "band_start", "left")
        .fillna(0)
    )


def compute_density_grid(
    df: DataFrame,
    x: str,
    y: str,
    n_bins: int,
    conditions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Count the rows matching each condition in a 2D histogram with ``n_bins`` bins per axis, omitting empty cells."""
    axes = {"x": x, "y": y}
    points = (
        df.groupBy(x, y)
        .agg(
            *[
                weighted_count(weight, condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .dropna(subset=[x, y])
    )
    lows = [F.min(column).alias(f"{axis}_low") for axis, column in axes.items()]
    highs = [F.max(column).alias(f"{axis}_high") for axis, column in axes.items()]
    indexes = {
        f"{axis}_bin": bin_index(column, f"{axis}_low", f"{axis}_high", n_bins)
        for axis, column in axes.items()
    }
    starts = {
        f"{axis}_start": bin_start(f"{axis}_bin", f"{axis}_low", f"{axis}_high", n_bins)
        for axis in axes
    }
    return (
        with_group_aggregates(points, [], *lows, *highs)
        .withColumns(indexes)
        .withColumns(starts)
        .groupBy(*indexes, *starts)
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )


def estimate_kernel_density(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    n_points: int = 200,
    margin: int = 3,
    weight: str | None = None,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth for each group that has at least two distinct values.

    The grid has ``n_points`` evenly spaced points, from ``margin`` bandwidths below the minimum to as many above the
    maximum. Nearby values are merged first, and each merged value contributes only to points within the kernel radius.
    """
    counts = with_group_aggregates(
        _count_values(df, keys, value, weight),
        keys,
        weighted_mean("value", "n").alias("mean"),
    )
    grids = materialise(_build_density_grids(counts, keys, n_points, margin))
    bandwidth = col("bandwidth")
    origin = col("origin")
    step = col("step")
    cell = floor((col("value") - origin) / bandwidth * CELLS_PER_BANDWIDTH)
    merged = (
        join_summary(counts, broadcast_if_small(grids), keys)
        .filter(bandwidth.isNotNull())
        .groupBy(*grids.columns, cell.alias("cell"))
        .agg(weighted_mean("value", "n").alias("value"), F.sum("n").alias("n"))
    )

    x = origin + col("point") * step
    first_point = greatest(
        floor((col("value") - KERNEL_RADIUS * bandwidth - origin) / step), lit(0)
    )
    last_point = least(
        ceil((col("value") + KERNEL_RADIUS * bandwidth - origin) / step),
        lit(n_points - 1),
    )
    kernel = exp(-F.pow((x - col("value")) / bandwidth, 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        merged.withColumn(
            "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
        )
        .groupBy(*keys, "point")
        .agg(F.sum(kernel * col("n") / col("total")).alias("density"))
    )
    grid_points = grids.withColumn(
        "point", explode(sequence(lit(0), lit(n_points - 1)))
    )
    return join_summary(grid_points, densities, [*keys, "point"]).select(
        *keys, "point", x.alias("x"), "bandwidth", or_zero("density").alias("density")
    )


def _build_density_grids(
    counts: DataFrame, keys: Sequence[str], n_points: int, margin: int
) -> DataFrame:
    total = F.sum("n")
    low = F.min("value")
    high = F.max("value")
    variance = try_divide(
        F.sum(col("n") * F.pow(col("value") - col("mean"), 2)), total - 1
    )
    bandwidth = when(low < high, sqrt(variance) * F.pow(total, -0.2))
    origin = low - margin * bandwidth
    return (
        counts.groupBy(*keys)
        .agg(
            total.alias("total"),
            bandwidth.alias("bandwidth"),
            origin.alias("origin"),
            ((high + margin * bandwidth - origin) / (n_points - 1)).alias("step"),
        )
        .filter(isnotnull("bandwidth"))
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None
) -> DataFrame:
    """Count each non-null value per group.

    Nulls are dropped by filtering on the count, because a filter on the value would be pushed down and evaluate the
    value expression twice.
    """
    counts = df.groupBy(*keys, col(value).alias("value")).agg(
        weighted_count(weight, isnotnull(value)).alias("n")
    )
    return counts.filter(col("n") > 0)
