"""Run NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.runtime import new_scratch_path
from cutline.sources.files import Files

# Intermediate arrays are tens of times the input size, so this limits Python worker memory and keeps data in CPU cache.
MAX_SLICE_BYTES = 1 << 20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_contexts_with_library = weakref.WeakSet()


def add_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``func`` with one Arrow array per input.

    Only the input columns are serialised to Python. Existing columns with the same names are replaced; others are kept.
    """
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield to_record_batch(
                func(*batch.flatten()), arrow_schema
            ).to_struct_array()

    # Mark the UDF as nondeterministic, or the optimiser re-evaluates it for every filter on its result.
    batch_udf = arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    result_col = temp_column_name()
    new_columns = {name: col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, batch_udf(input_struct))
        .withColumns(new_columns)
        .drop(result_col)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition through ``func``, which receives an iterator of size-bounded record batches."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema)
            for columns in func(slice_batches(batches))
        ),
        schema,
    )


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Split batches into non-empty slices of at most ``MAX_SLICE_BYTES``. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
            yield from slice_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array. ``rows`` must not be empty."""
    offsets = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))


def sanitise_text(column: str) -> Column:
    """Make a text column safe to pass to Python: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. This is a no-op if it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark)}.zip"
    Files(spark, zip_path).write_bytes(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_library.add(sc)
