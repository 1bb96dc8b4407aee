from pyspark.sql import functions as F

from cutline.operators.joins import (
    lookup_with_fallback,
    with_group_aggregates,
    with_label,
    with_previous_period,
)
from tests.support import assert_same_rows, get_physical_plan


def test_group_aggregates_include_null_keys(table, any_partitioning):
    df = table([("a", 1), ("a", 2), (None, 5), (None, 6)], "key string, x int")
    totals_df = with_group_aggregates(df, ["key"], F.sum("x").alias("total"))
    assert_same_rows(
        totals_df, [("a", 1, 3), ("a", 2, 3), (None, 5, 11), (None, 6, 11)]
    )


def test_global_aggregates_avoid_join(table):
    totals_df = with_group_aggregates(
        table(zip([1, 2]), "x int"), [], F.sum("x").alias("total")
    )
    assert_same_rows(totals_df, [(1, 3), (2, 3)])
    assert "Join" not in get_physical_plan(totals_df)


def test_previous_period_join_matches_only_immediately_preceding_period(table):
    df = table([("a", 2025), ("a", 2026), (None, 2025)], "key string, year int")
    metrics_df = table(
        [("a", 2024, 1), ("a", 2026, 3), (None, 2024, 9)],
        "key string, year int, figure int",
    )
    expected = [("a", 2025, 1), ("a", 2026, None), (None, 2025, None)]
    assert_same_rows(with_previous_period(df, metrics_df, ["key"], "year"), expected)


def test_label_lookup_requires_exact_code_match(table):
    df = table(zip(["5", "05"]), "region string")
    labels_df = table([("5", "Costa")], "code string, label string")
    assert_same_rows(
        with_label(df, "region", labels_df), [("5", "Costa"), ("05", None)]
    )


def test_lookup_falls_back_to_coarser_level(table):
    rates_df = table(
        [("town", "1", 0.1), ("county", "1", 0.9)],
        "level string, code string, rate double",
    )
    df = table(
        [("1", "1"), ("2", "1"), (None, "2")], "town_code string, county_code string"
    )
    result_df = lookup_with_fallback(
        df, rates_df, {"town": "town_code", "county": "county_code"}
    )
    expected = [("1", "town", 0.1), ("2", "county", 0.9), (None, None, None)]
    assert_same_rows(result_df.select("town_code", "level", "found.rate"), expected)
