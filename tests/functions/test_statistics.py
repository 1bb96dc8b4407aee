from pyspark.sql.functions import lit
from pytest import approx

from cutline.functions.statistics import (
    bin_index,
    grouped_median,
    mean_confidence_interval,
    wilson_interval,
)


def test_wilson_interval_matches_reference_values(table):
    bounds = (
        table([(81, 263)], "hits int, n int")
        .select(*wilson_interval("hits", "n"))
        .first()
    )
    assert tuple(bounds) == approx((0.2553, 0.3662), abs=5e-5)


def test_wilson_interval_contains_rate_and_stays_between_zero_and_one(table):
    counts = table(
        [(successes, n) for n in (1, 2, 7, 50) for successes in range(n + 1)],
        "hits int, n int",
    )
    for successes, n, low, high in counts.select(
        "*", *wilson_interval("hits", "n")
    ).collect():
        assert 0 <= low <= successes / n <= high <= 1


def test_mean_confidence_interval_is_null_without_stddev(table):
    groups = table(
        [(600.0, 50.0, 100), (600.0, None, 1)], "mean double, sd double, n int"
    )
    assert groups.select(*mean_confidence_interval("mean", "sd", "n")).collect() == [
        (590.2, 609.8),
        (None, None),
    ]


def test_grouped_median_interpolates_in_first_bin_reaching_half_of_total(table):
    counts = table(
        [(2, 4, 2), (5, 0, 5), (None, None, 4), (0, 0, 0)],
        "a double, b double, c double",
    )
    median = grouped_median({"a": (15, 20), "b": (20, 25), "c": (25, 30)})
    assert [row[0] for row in counts.select(median).collect()] == [22.5, 20, 27.5, None]


def test_bin_index_assigns_maximum_to_last_bin_and_constant_to_first(evaluate):
    assert evaluate(bin_index("x", lit(0), lit(10), 5), [0, 1.99, 2, 10], "double") == [
        0,
        0,
        1,
        4,
    ]
    assert evaluate(bin_index("x", "x", "x", 5), [3], "double") == [0]
