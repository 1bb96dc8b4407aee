"""Read a feed as a stream of Parquet files, and run a query over the unprocessed ones."""

from collections.abc import Iterator

import numpy as np
from pyarrow import RecordBatch
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cutline.sources.feeds import Feed
from cutline.sources.workspace import Workspace, without_nan


def read_feed_stream(
    workspace: Workspace,
    feed: Feed,
    landing_dir: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the files that arrive in ``landing_dir``, defaulting to ``<feed>*.parquet`` in the input directory."""
    reader = workspace.spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return without_nan(
        reader.parquet(landing_dir or f"{workspace.input_dir}/{feed.name}*.parquet"),
        feed,
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of a non-null integer key, no matter how late a duplicate arrives.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its key. Each Arrow batch
    is therefore deduplicated before the shuffle, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_available_now(
    workspace: Workspace, query_name: str, writer: DataStreamWriter
) -> None:
    """Run the query over all unprocessed files, then stop. Its checkpoint is stored in the output directory."""
    checkpoint_dir = f"{workspace.output_dir}/stream_progress/{query_name}"
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
