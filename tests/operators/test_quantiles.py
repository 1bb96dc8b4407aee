from collections import Counter
from random import Random
from statistics import median

import numpy as np
import pytest
from pytest import approx

from cutline.operators.quantiles import (
    BOX_PLOT_COLUMNS,
    compute_box_stats,
    describe,
    compute_median_curve,
    with_quantile_bins,
    winsorise,
)
from tests.brute_force import quantile_groups
from tests.support import assert_same_rows

random = Random(2)
SAMPLES = {
    "smooth": [random.gauss(600, 80) for _ in range(201)],
    "hot value": [500.0] * 90 + [float(random.randint(480, 520)) for _ in range(60)],
    "hot minimum": [1.0] * 30 + [2.0, 3.0, 3.0, 8.0],
    "constant": [0.1] * 7,
    None: [-4.0, 9.0],
}


@pytest.fixture
def samples(table):
    return table(
        [(key, value) for key in SAMPLES for value in [*SAMPLES[key], None]],
        "key string, value double",
    )


def test_describe_matches_numpy(samples, any_partitioning):
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, values in SAMPLES.items()
    ]
    assert_same_rows(describe(samples, ["key"]), expected)


def test_describe_handles_single_value_and_all_null_groups(table):
    df = table([("one", 3.0), ("none", None)], "key string, value double")
    assert_same_rows(
        describe(df, ["key"]),
        [("one", 1, 3.0, None, *[3.0] * 5), ("none", 0, *[None] * 7)],
    )


def test_frequency_weights_are_equivalent_to_repeated_rows(samples):
    counts_df = samples.groupBy("key", "value").count()
    assert_same_rows(
        describe(counts_df, ["key"], weight="count"), describe(samples, ["key"])
    )


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(table, any_partitioning):
    df = table(zip([-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5]), "value double")
    assert compute_box_stats(df, []).select(*BOX_PLOT_COLUMNS).collect() == [
        (9, 1, 2, 4, 6, 12, 2)
    ]


def test_winsorising_caps_values_and_keeps_every_row(table):
    values = SAMPLES["smooth"]
    capped_df, limits = winsorise(
        table(zip([*values, None]), "x double"), "x", "capped", 0.013, 0.9
    )
    low, high = np.quantile(values, [0.013, 0.9])
    assert tuple(limits) == approx((min(values), low, high, max(values)))
    assert_same_rows(
        capped_df, [*zip(values, np.clip(values, low, high)), (None, None)]
    )


@pytest.mark.parametrize("bins", [4, 40])
def test_quantile_bins_keep_equal_values_together(table, bins):
    counts = [
        (key, value, n)
        for key, values in SAMPLES.items()
        for value, n in Counter(values).items()
    ]
    bins_by_key = {key: {} for key in SAMPLES}
    binned_df = with_quantile_bins(
        table(counts, "key string, value double, n bigint"), ["key"], "value", bins
    )
    for row in binned_df.orderBy("value").collect():
        bins_by_key[row.key].setdefault(row.bin, []).extend([row.value] * row.n)
    for key, values in SAMPLES.items():
        assert list(bins_by_key[key].values()) == quantile_groups(values, bins)


def test_median_curve_has_one_point_per_bin(table, any_partitioning):
    pairs = [(x, float(i % 17)) for i, x in enumerate(SAMPLES["hot value"])]
    expected = [
        (point, median(group), median(y for x, y in pairs if x in group), len(group))
        for point, group in enumerate(
            quantile_groups(SAMPLES["hot value"], 10), start=1
        )
    ]
    assert_same_rows(
        compute_median_curve(table(pairs, "x double, y double"), [], 10), expected
    )
