"""DataFrame helpers for intermediate tables that survive executor loss, bounded sampling and skew-tolerant joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from cutline.llm.batches import temp_column_name
from cutline.runtime import MAX_BROADCAST_BYTES, new_scratch_path, shared_folder
from cutline.sources.files import Files

LOOKUP_REPLICATION_FACTOR = 16


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like ``checkpoint_to_shared_dir``, but as Parquet for compression and column pruning.

    The data is written to a new scratch directory, which is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    Files(df.sparkSession, path).remove_on_exit(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes. The result is independent of partitioning.

    A pre-filter keeps about twice that many rows, so the final sort does not receive ``max_rows`` from every task.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform(*keys) < fraction)
        .orderBy(uniform(*keys), *keys)
        .limit(max_rows)
    )


def uniform(*keys: str) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add its ``value`` as ``output_col``, or null if there is no match.

    The lookup table is broadcast if its estimated size is within ``max_bytes``. Otherwise it is replicated and the
    join is salted, so that a hot key is spread across multiple tasks.
    """
    key_col = temp_column_name()
    salt_col = temp_column_name()
    replica_col = temp_column_name()
    lookup_df = checkpoint_to_shared_dir(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("key", "value"))))).first()[0]
        or 0
    )
    entries = lookup_df.select(
        col("key").alias(key_col), col("value").alias(output_col)
    )
    if size_bytes <= max_bytes:
        return df.join(broadcast(entries), key == col(key_col), "left").drop(key_col)
    replicated_df = entries.withColumn(
        replica_col, explode(sequence(lit(0), lit(LOOKUP_REPLICATION_FACTOR - 1)))
    )
    salted_df = df.withColumn(
        salt_col, pmod(F.hash(to_json(struct("*"))), lit(LOOKUP_REPLICATION_FACTOR))
    )
    return salted_df.join(
        replicated_df,
        (key == col(key_col)) & (col(salt_col) == col(replica_col)),
        "left",
    ).drop(key_col, salt_col, replica_col)
