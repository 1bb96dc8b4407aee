import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from cutline.sources.store import Store
from tests.support import assert_same_rows

SCHEMA = "year int, name string"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def test_round_trip_preserves_schema_and_rows(store, table):
    rows = [("007", "a"), (None, "b"), ("x/y", "c")]
    stored_df = store.write_table(
        "codes", table(rows, "code string, name string"), partition_by="code"
    )
    assert stored_df.dtypes == [("code", "string"), ("name", "string")]
    assert_same_rows(stored_df, rows)


def test_empty_table_overwrites_existing_table(store, table):
    store.write_table("people", table([(2025, "a")], SCHEMA), partition_by="year")
    empty_df = store.write_table("people", table([], SCHEMA), partition_by="year")
    assert (empty_df.columns, empty_df.count()) == (["year", "name"], 0)


def test_replace_partitions_preserves_other_partitions_and_previous_version(
    store, table, tmp_path
):
    before_df = store.write_table(
        "people", table([(2024, "a"), (2025, "draft")], SCHEMA), partition_by="year"
    )
    after_df = store.replace_partitions(
        "people", table([(2025, "b"), (2026, "c")], SCHEMA), "year"
    )
    assert_same_rows(after_df, [(2024, "a"), (2025, "b"), (2026, "c")])
    assert_same_rows(before_df, [(2024, "a"), (2025, "draft")])
    assert len(list(tmp_path.glob("people/*/year=2024"))) == 1


def test_failed_write_preserves_last_committed_version(store, table, spark):
    store.write_table("people", table([(2025, "a")], SCHEMA), partition_by="year")
    failing_col = when(col("id") < 90, "b").otherwise(raise_error(lit("stopped")))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        store.replace_partitions(
            "people",
            spark.range(100).select(lit(2025), failing_col).toDF("year", "name"),
            "year",
        )
    assert_same_rows(store.read_table("people"), [(2025, "a")])
    assert_same_rows(
        store.replace_partitions("people", table([(2025, "b")], SCHEMA), "year"),
        [(2025, "b")],
    )


def test_latest_version_uses_numeric_ordering(store):
    for i in range(11):
        store.write_document("page", "page.md", f"edición {i}")
    assert store.read_document("page", "page.md") == "edición 10"


def test_reading_missing_table_raises(store):
    assert not store.has("people")
    with pytest.raises(FileNotFoundError, match="Nothing is stored as people"):
        store.read_table("people")


def test_retention_deletes_only_versions_written_by_same_store_instance(
    spark, store, tmp_path
):
    Store(spark, str(tmp_path)).write_document("page", "page.md", "of an earlier run")
    for i in range(4):
        store.write_document("page", "page.md", str(i))
        store.retire_own_versions("page", keep=2)
    assert sorted(
        version_dir.name for version_dir in (tmp_path / "page").iterdir()
    ) == ["version=1", "version=4", "version=5"]


def test_year_partitions_are_written_without_sort_and_can_be_replaced(
    spark, store, table
):
    rows = [(2025, "a"), (2024, "b"), (2025, "a"), (2024, None)]
    stored_df = store.write_years(
        "people", table(rows, SCHEMA), "year", [2024, 2025, 2025, 2026]
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    recent_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(10)
    )
    plans = [
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    ]
    assert ["Sort" in plan for plan in plans if store.root in plan] == [False, False]
    assert_same_rows(stored_df, rows)
    replaced_df = store.replace_partitions(
        "people", table([(2025, "c")], SCHEMA), "year"
    )
    assert_same_rows(replaced_df, [(2024, "b"), (2024, None), (2025, "c")])
    assert (
        store.write_years("people", table([], SCHEMA), "year", [2025]).collect() == []
    )
