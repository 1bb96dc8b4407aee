"""Helpers for comparing DataFrames and writing small test inputs."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame

from cutline.sources.feeds import Feed

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
}
ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def query_rows(
    query: str,
    input_dir: str | Path,
    expected_dtypes: Sequence[tuple[str, str]] | None = None,
) -> list[tuple]:
    """Run a DuckDB query over a directory's Parquet tables, checking column names and Spark types if provided."""
    with _connect_duckdb(input_dir) as connection:
        result = connection.sql(query)
        if expected_dtypes is not None:
            query_dtypes = [
                (name, SPARK_TYPES.get(str(dtype), dtype))
                for name, dtype in zip(result.columns, result.types)
            ]
            assert query_dtypes == list(
                expected_dtypes
            ), f"{query_dtypes} != {expected_dtypes}"
        return result.fetchall()


def query_pandas(query: str, input_dir: str | Path) -> pandas.DataFrame:
    """Run a DuckDB query over a directory's Parquet tables and return a pandas DataFrame with numeric nulls as NaN."""
    with _connect_duckdb(input_dir) as connection:
        return pyarrow.table(connection.sql(query)).to_pandas()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Doubles are compared with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got}, expected {wanted}"


def assert_matches_sql(actual_df: DataFrame, query: str, input_dir: str | Path) -> None:
    assert_same_rows(actual_df, query_rows(query, input_dir, actual_df.dtypes))


def write_feed(
    input_dir: Path, feed: Feed, rows: Iterable[Mapping], file_name: str | None = None
) -> None:
    """Write rows as the feed's Parquet table. Missing columns default to null."""
    schema = pyarrow.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in feed.columns.items()]
    )
    input_dir.mkdir(parents=True, exist_ok=True)
    table = pyarrow.Table.from_pylist(list(rows), schema)
    pyarrow.parquet.write_table(
        table, input_dir / (file_name or f"{feed.name}.parquet")
    )


def latest_version_dir(output_dir: Path, name: str) -> Path:
    """Return the directory of the latest committed version of the named output."""
    committed_dirs = [
        marker.parent for marker in (output_dir / name).glob("version=*/_FINISHED")
    ]
    return max(
        committed_dirs, key=lambda version_dir: int(version_dir.name.partition("=")[2])
    )


def read_stored_json(
    output_dir: Path, name: str, file_name: str = "part-00000.json"
) -> dict:
    return json.loads((latest_version_dir(output_dir, name) / file_name).read_text())


def read_stored_report(output_dir: Path, name: str) -> list[dict]:
    return read_stored_json(output_dir, f"reports/{name}", "report.json")


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(input_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value + 1e-8, 5) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
