from random import Random

import numpy as np
from pyspark.sql.functions import lit
from pytest import approx

from cutline.operators.distributions import (
    compute_density_grid,
    count_by_band,
    compute_frequencies,
    histogram,
    estimate_kernel_density,
)
from tests.brute_force import gaussian_density
from tests.support import assert_same_rows

random = Random(4)
SCORES = [random.gauss(600, 80) for _ in range(500)]


def test_frequencies_distinguish_null_from_empty_string_and_rank_null_last_in_ties(
    table, any_partitioning
):
    df = table(zip(["b", "b", None, "", "a"]), "value string")
    expected = [
        (1, "b", 2, 40.0),
        (2, "", 1, 20.0),
        (3, "a", 1, 20.0),
        (4, None, 1, 20.0),
    ]
    assert_same_rows(compute_frequencies(df, []), expected)


def test_histograms_match_numpy(table, any_partitioning):
    samples = {"gappy": [*SCORES, 2000.0], "constant": [5.0, 5.0]}
    rows = [(key, value) for key in samples for value in samples[key]] + [
        ("gappy", None),
        ("empty", None),
    ]
    expected = []
    for key, values in samples.items():
        counts, edges = np.histogram(values, 12)
        densities, _ = np.histogram(values, 12, density=True)
        expected += [
            (key, index, edges[index], int(counts[index]), densities[index])
            for index in range(12)
        ]
    assert_same_rows(
        histogram(table(rows, "key string, value double"), ["key"], 12), expected
    )


def test_count_by_band_includes_upper_bound_and_keeps_empty_bands(table):
    df = table(zip([400.0, 400.01, 425.0, 475.0, 475.01, None]), "x double")
    assert_same_rows(
        count_by_band(df, "x", range(400, 475, 25), {"n": lit(True)}),
        [(400, 2), (425, 0), (450, 1)],
    )


def test_density_grid_bounds_ignore_rows_with_null_coordinates(table):
    points_df = table(
        [(0.0, 7.0), (1.0, 7.0), (10.0, 7.0), (99.0, None)], "a double, b double"
    )
    assert_same_rows(
        compute_density_grid(points_df, "a", "b", 5, {"n": lit(True)}),
        [(0, 0, 0.0, 7.0, 2), (4, 0, 8.0, 7.0, 1)],
    )


def test_kernel_density_approximates_exact_gaussian_kde(table, any_partitioning):
    samples = {
        "smooth": SCORES,
        "outlier": [*SCORES, 1e5],
        "spike": [500.0] * 400 + SCORES[:50],
        "pair": [1.0, 2.0],
    }
    rows = (
        [(key, value) for key in samples for value in samples[key]]
        + [("constant", 3.0)] * 4
        + [("pair", None)]
    )
    curves_pdf = (
        estimate_kernel_density(
            table(rows, "key string, value double"), ["key"], "value"
        )
        .toArrow()
        .to_pandas()
    )
    assert set(curves_pdf.key) == set(samples)
    for key, curve in curves_pdf.sort_values("point").groupby("key"):
        grid, bandwidth, density = gaussian_density(samples[key])
        assert list(curve.x) == approx(grid)
        assert list(curve.bandwidth) == approx([bandwidth] * len(grid))
        assert list(curve.density) == approx(density, abs=0.004 * density.max())
