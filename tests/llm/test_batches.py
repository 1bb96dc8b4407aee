import pyarrow as pa
from pyspark.sql.functions import col, least, lit

from cutline.llm.batches import (
    MAX_SLICE_BYTES,
    add_arrow_columns,
    slice_batches,
    sanitise_text,
)
from cutline.llm.tables import bounded_sample, join_lookup
from tests.support import assert_same_rows, get_physical_plan


def test_slices_respect_size_limit_and_preserve_all_rows_in_order():
    texts = ["x" * 100_000] * 30 + ["y" * 2 * MAX_SLICE_BYTES, ""]
    batches = list(slice_batches([pa.array(texts), pa.array([], pa.string())]))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert all(
        len(batch) == 1 or 0 < batch.nbytes <= MAX_SLICE_BYTES for batch in batches
    )


def test_arrow_udf_is_evaluated_once_when_filtered_and_handles_invalid_utf8(table):
    # The second value is deliberately invalid UTF-8.
    df = table(
        [(b"one", "old"), (b"tw\xff", "old"), (None, "old")], "raw binary, n string"
    )

    def compute_lengths(texts: pa.Array) -> dict:
        return {"n": [len(text) for text in texts.to_pylist()]}

    result_df = add_arrow_columns(
        df, compute_lengths, [sanitise_text("raw")], "n long"
    ).filter("n > 0")
    assert result_df.columns == ["raw", "n"] and [
        row.n for row in result_df.collect()
    ] == [3, 3]
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), 40, "id").collect()
        for n in (1, 5)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]


def test_lookup_join_above_broadcast_threshold_returns_each_row_once(spark, table):
    df = spark.range(60).withColumn("group", least("id", lit(2)))
    lookup_df = table([(1, "one"), (2, "hot")], "key long, value string")
    joined_df = join_lookup(df, col("group"), lookup_df, "name", max_bytes=0)
    assert_same_rows(
        joined_df.select("id", "name"),
        [(0, None), (1, "one"), *[(i, "hot") for i in range(2, 60)]],
    )
