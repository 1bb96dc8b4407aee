"""Helpers for checkpointing, size-limited collects and broadcasts, and running Spark jobs concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.session import SHUFFLE_PARTITIONS_KEY, is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SUMMARY_ROWS = 100_000
CONCURRENT_JOBS_KEY = "spark.cutline.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_setup_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="cutline-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/cutline-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss.

    Adaptive query execution (AQE) coalesces a small result into one partition. Making that explicit with
    ``coalesce(1)`` avoids downstream shuffles.
    """
    shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    return (
        checkpointed.coalesce(1) if is_single_partition(checkpointed) else checkpointed
    )


def is_single_partition(df: DataFrame) -> bool:
    """Return whether a materialised DataFrame has at most one partition."""
    return df.rdd.getNumPartitions() <= 1


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise a lookup table and add a broadcast hint if its size as JSON is at most ``max_bytes``."""
    lookup_df = materialise(df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


def collect_summary(df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small DataFrame. Raise ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected a summary of at most {max_rows} rows with columns {df.columns}."
        )
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow so the query plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, or round-robin without keys, into twice the configured number of shuffle partitions.

    Use before expensive per-row work: AQE sizes tasks by input bytes, so it would put too many rows in one task.
    At the configured partition count, Spark would reuse an earlier, already coalesced shuffle on the same keys.
    """
    return df.repartition(2 * get_shuffle_partitions(df.sparkSession), *keys)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to each item in a thread pool. Return results in input order."""
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_JOBS_KEY, str(DEFAULT_CONCURRENT_JOBS)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def map_concurrently_by_name(
    spark: SparkSession, func: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Apply ``func`` to each name concurrently and return the results keyed by name."""
    return dict(zip(names, map_concurrently(spark, func, names), strict=True))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Concurrently run independent functions that submit Spark jobs. Return results in input order."""
    return map_concurrently(spark, lambda task: task(), tasks)
