from math import inf, nan

from cutline.functions.columns import (
    clip,
    nullify_non_finite,
    nullify_out_of_range,
    nullify_tokens,
    percent,
    rescale,
    row_mean,
    row_sum,
)


def test_nullify_tokens_requires_exact_match(evaluate):
    tokens = ["NA", "", "it's", "\\N"]
    assert evaluate(nullify_tokens("x", tokens), [*tokens, "na", " NA", None]) == [
        None
    ] * 4 + ["na", " NA", None]


def test_nan_and_infinity_become_null(evaluate):
    assert evaluate(
        nullify_non_finite("x"), [nan, inf, -inf, -1e308, None], "double"
    ) == [None, None, None, -1e308, None]


def test_nullify_out_of_range_has_inclusive_bounds(evaluate):
    assert evaluate(
        nullify_out_of_range("x", 100, 1000), [99.9, 100, 1000, 1000.1], "double"
    ) == [None, 100, 1000, None]


def test_clip_preserves_nulls_and_allows_single_bound(evaluate):
    assert evaluate(clip("x", 0.0, 1.0), [-2, 0.5, 3, None], "double") == [
        0,
        0.5,
        1,
        None,
    ]
    assert evaluate(clip("x", high=1.0), [-2, 3], "double") == [-2, 1]


def test_rescale_maps_endpoints_and_extrapolates(evaluate):
    assert evaluate(
        rescale("x", (150, 850), (100, 1000)), [150, 850, -200], "double"
    ) == [100, 1000, -350]


def test_nulls_count_as_zero_in_sum_but_propagate_in_mean_and_percent(table):
    df = table([(1.0, 4.0), (None, 4.0), (2.0, 0.0)], "a double, b double")
    result = df.select(row_sum(["a", "b"]), row_mean(["a", "b"]), percent("a", "b"))
    assert result.collect() == [(5, 2.5, 25), (4, None, None), (2, 1, None)]
