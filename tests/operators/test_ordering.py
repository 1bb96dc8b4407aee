from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from cutline.operators.ordering import (
    forward_fill,
    first_per_key,
    with_row_number,
    with_running_totals,
    top_k,
)
from tests.support import assert_same_rows, get_physical_plan

PARAMETRIZE_PARTITIONS = pytest.mark.parametrize("partitions", [1, 5])


@PARAMETRIZE_PARTITIONS
def test_running_totals_accumulate_across_partitions(
    table, any_partitioning, partitions
):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), step, rng.choice([None, 1, 5]))
        for step in range(300)
    ]
    expected = []
    for key in ("hot", "cold", None):
        group = [row for row in reversed(rows) if row[0] == key]
        running_totals = list(accumulate(amount or 0 for *_, amount in group))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group, running_totals)
        ]
    amounts_df = table(rows, "key string, step int, amount int").repartition(partitions)
    assert_same_rows(
        with_running_totals(amounts_df, ["key"], [desc("step")], ["amount"]), expected
    )


@PARAMETRIZE_PARTITIONS
def test_row_numbers_are_consecutive_with_duplicates(
    table, any_partitioning, partitions
):
    groups = {"a": [1, 2, *[3] * 200, 4], None: [7, 7, 9]}
    df = table(
        [(key, value) for key in groups for value in reversed(groups[key])],
        "key string, value int",
    )
    numbered_df = with_row_number(
        df.repartition(partitions), ["key"], ["value"], size="size"
    )
    expected = [
        (key, value, position, len(groups[key]))
        for key in groups
        for position, value in enumerate(groups[key], 1)
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("any_partitioning", ["spread"], indirect=True)
def test_row_numbering_distributes_duplicates_across_partitions(
    spark, any_partitioning
):
    duplicates_df = spark.range(4000, numPartitions=4).select(
        (col("id") * 0).alias("value")
    )
    partition_sizes_df = (
        with_row_number(duplicates_df, [], ["value"])
        .groupBy(spark_partition_id())
        .agg(count("position").alias("n"))
    )
    assert max(row.n for row in partition_sizes_df.collect()) < 1000


def test_empty_input_returns_expected_columns(table):
    empty_df = table([], "step int, amount int")
    totals_df = with_running_totals(empty_df, [], ["step"], ["amount"])
    assert (totals_df.columns, totals_df.count()) == (
        ["step", "amount", "amount_running", "amount_total"],
        0,
    )
    assert with_row_number(empty_df, [], ["step"]).count() == 0


def test_top_k_limits_each_partition_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_first_per_key_returns_entire_row(table):
    df = table(
        [("a", 2, "late"), ("a", 1, None), (None, 3, "keyless")],
        "key string, line int, note string",
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["line"]), [("a", 1, None), (None, 3, "keyless")]
    )


@PARAMETRIZE_PARTITIONS
def test_forward_fill_propagates_across_all_null_blocks(table, partitions):
    headers = {2: "first", 17: "second"}
    lines_df = table(
        [(line, headers.get(line)) for line in range(25)], "line int, header string"
    ).repartition(partitions)
    expected = enumerate([None] * 2 + ["first"] * 15 + ["second"] * 8)
    assert_same_rows(
        forward_fill(lines_df, "line", "header", lines_per_block=4), expected
    )
