from itertools import combinations
from random import Random

import numpy as np
import pandas
from pyspark.sql.functions import col, lit
from pytest import approx

from cutline.operators.aggregates import (
    compute_correlations,
    compute_group_rate,
    build_membership_flags,
    compute_stage_funnel,
)
from cutline.operators.profiling import count_duplicates, count_nulls
from tests.support import assert_same_rows


def test_correlations_use_pairwise_complete_rows(table):
    rng = Random(5)
    complete_rows = [
        (x, x + rng.gauss(sigma=50), 900 - x**0.9)
        for x in (rng.gauss(600, 80) for _ in range(200))
    ]
    rows = [
        [None if rng.random() < 0.3 else value for value in row]
        for row in complete_rows
    ]
    pdf = pandas.DataFrame(rows, columns=list("abc"))
    pairs = list(combinations("abc", 2))
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), pdf[a].corr(pdf[b])) for a, b in pairs
    ]
    assert_same_rows(
        compute_correlations(table(rows, "a double, b double, c double"), pairs),
        expected,
    )


def test_correlation_is_null_without_variance(table):
    df = table(
        [(1, 0.1, None, 1), (2, 0.1, None, None), (None, 0.7, None, 3)],
        "a int, b double, c int, d int",
    )
    result_df = compute_correlations(
        df, [("a", "b"), ("a", "c"), ("a", "d"), ("b", "d")]
    )
    assert_same_rows(
        result_df,
        [
            ("a", "b", 2, None),
            ("a", "c", 0, None),
            ("a", "d", 1, None),
            ("b", "d", 2, 1.0),
        ],
    )


def test_group_rate_keeps_null_group(table):
    df = table([("a", 1), ("a", 0), (None, 1)], "key string, y int")
    assert_same_rows(
        compute_group_rate(df, ["key"], "y"), [("a", 2, 1, 0.5), (None, 1, 1, 1.0)]
    )


def test_funnel_returns_all_stages_for_empty_input(table):
    funnel_df = compute_stage_funnel(
        table([], "x int"), {"all": lit(True), "some": col("x") > 0}
    )
    assert funnel_df.collect() == [(1, "all", 0, None), (2, "some", 0, None)]


def test_membership_flags_merge_duplicate_keys_within_and_across_tables(table):
    left_df = table([(1, False), (1, True), (2, True)], "person int, selected boolean")
    right_df = table([(2, True), (2, True), (3, True)], "person int, enrolled boolean")
    assert_same_rows(
        build_membership_flags([left_df, right_df], ["person"]),
        [(1, True, False), (2, True, True), (3, False, True)],
    )


def test_duplicate_counts_use_null_safe_equality(table):
    df = table(
        [("a", None)] * 3 + [("a", ""), ("b", "x"), ("b", "x"), (None, "a")],
        "key string, note string",
    )
    assert count_duplicates(df).collect() == [(7, 2, 5, 3)]
    assert count_duplicates(df, ["key"]).collect() == [(7, 2, 6, 4)]
    assert_same_rows(count_nulls(df), [("key", 1, 7), ("note", 3, 7)])


def test_weighted_correlation_is_numerically_stable_with_large_offset(table):
    rows = [(float(i), float(i + i * 7 % 5), 1 + i % 3) for i in range(30)]
    expected = np.corrcoef(
        np.repeat(rows, [weight for *_, weight in rows], axis=0)[:, :2].T
    )[0, 1]
    shifted_df = table(
        [(a + 1e9, b + 1e9, weight) for a, b, weight in rows],
        "a double, b double, copies long",
    )
    assert compute_correlations(shifted_df, [("a", "b")], "copies").first()[2:] == (
        60,
        approx(expected),
    )
