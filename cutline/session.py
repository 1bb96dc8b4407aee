"""Spark session setup and default configuration. Cluster and caller settings take precedence over tuning defaults."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Delete intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime settings that can be applied to any active session. They affect performance only, never results.
TUNING_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8000 bytes, which whole-stage codegen easily exceeds on wide feeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The request stream keeps state for every processed ID, so use RocksDB to store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("cutline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``TUNING_DEFAULTS`` not already set. Local sessions default to one shuffle partition per core."""
    local_defaults = (
        {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for key, value in (TUNING_DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
