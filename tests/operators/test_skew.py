from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from cutline.operators.skew import join_with_counts, salted_join
from tests.support import assert_same_rows, get_physical_plan

HOT_ROWS = 200


@pytest.fixture(autouse=True)
def as_if_large(spark) -> Iterator[None]:
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def make_skewed_df(spark, id_col: str, hot_key: int, n_hot_rows: int) -> DataFrame:
    """Return keys 0-999 once each, one null key and `n_hot_rows` extra rows for `hot_key`, shuffled into 32 partitions."""
    key = when(col("id") < 1000, col("id")).when(col("id") > 1000, hot_key)
    return (
        spark.range(1001 + n_hot_rows)
        .select(key.alias("key"), col("id").alias(id_col))
        .repartition(32, id_col)
    )


def max_partition_size(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_salted_join_reduces_skew_from_either_side(spark):
    left_df = make_skewed_df(spark, "a", 1, 9000)
    right_df = make_skewed_df(spark, "b", 2, 9000)
    unsalted_df = left_df.join(right_df, "key")
    salted_df = salted_join(left_df, right_df, ["key"], HOT_ROWS)
    assert_same_rows(salted_df, unsalted_df)
    assert max_partition_size(salted_df) < 0.7 * max_partition_size(unsalted_df)


def test_salted_join_emits_each_pair_once_when_key_is_hot_on_both_sides(spark):
    left_df = make_skewed_df(spark, "a", 1, 300)
    right_df = make_skewed_df(spark, "b", 1, 300)
    salted_df = salted_join(left_df, right_df, ["key"], HOT_ROWS)
    assert "_salt_0" in get_physical_plan(salted_df) and "_salt_1" in get_physical_plan(
        salted_df
    )
    assert salted_df.count() == salted_df.distinct().count() == 999 + 301**2


def test_salted_join_skips_salting_without_hot_keys(spark):
    joined_df = salted_join(
        make_skewed_df(spark, "a", 1, 0),
        make_skewed_df(spark, "b", 1, 0),
        ["key"],
        HOT_ROWS,
    )
    assert "_salt" not in get_physical_plan(joined_df)


def test_salted_join_distributes_single_partition_duplicates_with_default_settings(
    spark,
):
    left_df, right_df = (
        spark.range(1500, numPartitions=1).selectExpr("7 AS key", f"0 AS {name}")
        for name in "ab"
    )
    salted_df = salted_join(left_df, right_df, ["key"])
    assert salted_df.count() == 1500**2 > 4 * max_partition_size(salted_df)


def test_join_with_counts_returns_cardinality_without_materialising_pairs(spark):
    left_df = spark.range(300_000).selectExpr(
        "7 AS key", "id % 2 AS kind", "id AS unused"
    )
    right_df = spark.range(200_001).selectExpr("if(id = 0, NULL, 7) AS key")
    assert_same_rows(
        join_with_counts(left_df, right_df, ["key"], ["kind"]),
        [(0, 3 * 10**10), (1, 3 * 10**10)],
    )
