import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, nullifzero, spark_partition_id

from cutline.llm.hot_keys import ROWS_PER_SALT, HotKeys
from tests.conftest import COALESCE_PARTITIONS_KEY
from tests.support import assert_same_rows

N_HOT = 20 * ROWS_PER_SALT


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one row each for keys null, 1 and 2, and ``N_HOT`` rows for key 3."""
    return spark.range(3 + N_HOT, numPartitions=1).withColumn(
        "key", nullifzero(least("id", lit(3)))
    )


@pytest.fixture
def names(table):
    return table(
        [(1, "rare"), (3, "hot"), (4, "unused"), (None, "null")],
        "key long, name string",
    )


def test_only_hot_keys_are_salted(rows):
    assert list(HotKeys.among(rows, "key").salts.values()) == [20]
    assert HotKeys.among(rows.limit(0), "key").salts == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, names, how):
    def summarise(joined_df):
        return joined_df.groupBy(joined_df.drop("id").columns).agg(
            count("*"), F.sum("id")
        )

    salted_df = HotKeys.among(rows, "key").join(rows, names, "key", "id", how)
    unsalted_df = rows.join(names, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(summarise(salted_df), summarise(unsalted_df))


def test_hot_key_in_single_partition_is_spread_across_tasks(spark, rows, names):
    joined_df = HotKeys.among(rows, "key").join(rows, names.hint("merge"), "key", "id")
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    try:
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert max(n for _, n in partition_sizes) < N_HOT / 3
