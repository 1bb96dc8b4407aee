"""Frequency-weighted aggregates, and closed-form statistics computed from aggregated columns."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from cutline.functions.columns import ColumnOrName, as_column, or_zero

# The 97.5th percentile of the standard normal distribution, at full precision and as conventionally rounded.
Z_95 = 1.959963984540054
Z_95_ROUNDED = 1.96


def weighted_count(weight_col: str | None, condition: Column | None = None) -> Column:
    """Aggregate: count all rows, or those matching ``condition``, weighted by ``weight_col`` if given."""
    predicate = lit(True) if condition is None else condition
    return (
        or_zero(F.sum(when(predicate, col(weight_col))))
        if weight_col
        else count_if(predicate)
    )


def weighted_mean(value: ColumnOrName, weight_col: str) -> Column:
    """Aggregate: return the mean of the non-null values, weighted by ``weight_col``."""
    return try_divide(
        F.sum(as_column(value) * col(weight_col)),
        weighted_count(weight_col, isnotnull(value)),
    )


def mean_confidence_interval(
    mean: ColumnOrName, stddev: ColumnOrName, n: ColumnOrName, z: float = Z_95_ROUNDED
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the normal confidence interval for a mean."""
    margin = z * as_column(stddev) / sqrt(n)
    return as_column(mean) - margin, as_column(mean) + margin


def wilson_interval(
    successes: ColumnOrName, n: ColumnOrName, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval for a proportion.

    The lower bound is exactly 0 if there are no successes, and the upper bound is exactly 1 if there are no failures.
    """
    successes, n = as_column(successes), as_column(n)
    centre = successes + z * z / 2
    margin = z * sqrt(successes / n * (n - successes) + z * z / 4)
    return (
        when(successes == 0, 0.0).otherwise((centre - margin) / (n + z * z)),
        when(successes == n, 1.0).otherwise((centre + margin) / (n + z * z)),
    )


def grouped_median(brackets: Mapping[str, tuple[float, float]]) -> Column:
    """Estimate the median from counts per bracket by interpolating linearly within the median bracket.

    ``brackets`` maps each count column to its bounds, in ascending order. Returns null unless the total is positive.
    """
    counts = [or_zero(name) for name in brackets]
    *cumulative_counts, total = accumulate(counts, initial=lit(0.0))
    half = total / 2
    candidates = [
        when(
            (count > 0) & (count_below + count >= half),
            low + (high - low) * (half - count_below) / count,
        )
        for count, count_below, (low, high) in zip(
            counts, cumulative_counts, brackets.values()
        )
    ]
    return when(total > 0, coalesce(*candidates))


def bin_index(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_bins: int
) -> Column:
    """Return the value's index among ``n_bins`` equal-width bins over ``[low, high]``. The last includes ``high``."""
    low = as_column(low)
    position = try_divide(n_bins * (as_column(value) - low), as_column(high) - low)
    return least(floor(or_zero(position)), lit(n_bins - 1)).cast("int")


def bin_start(
    index: ColumnOrName, low: ColumnOrName, high: ColumnOrName, n_bins: int
) -> Column:
    low = as_column(low)
    return low + as_column(index) * (as_column(high) - low) / n_bins
