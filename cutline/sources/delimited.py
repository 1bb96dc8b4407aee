"""Find, read and write delimited files."""

import csv
import logging
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    from_csv,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from cutline.functions.parsing import to_integer, to_integer_or_fail
from cutline.operators.reshape import union_all
from cutline.runtime import collect_summary, map_concurrently
from cutline.sources.feeds import LINE_NUMBER, YEAR, Feed
from cutline.sources.records import (
    RecordFormat,
    assemble_records,
    decode_and_number_lines,
)

log = logging.getLogger(__name__)

CORRUPT_RECORD = "broken_record"
SOURCE_FILE = "source_file"


@dataclass(frozen=True)
class FileBatch:
    """A feed's files under ``root`` with the same header and the same ``year`` in their names (``None`` if absent)."""

    root: str
    feed: Feed
    year: int | None
    n_files: int


def open_feed_files(
    spark: SparkSession, root: str, feed: Feed, file_format: str = "binaryFile"
) -> DataFrame:
    """Recursively load the CSV files under ``root`` whose file or parent directory name matches the feed."""
    files = spark.read.load(
        root,
        file_format,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        lineSep="\n",
    )
    return files.filter(col("_metadata.file_path").rlike(feed.path_pattern))


def find_file_batches(
    spark: SparkSession, root: str, feed: Feed, years: Sequence[int] | None = None
) -> list[FileBatch]:
    """Find a feed's files by name and group them by year.

    Missing or unsupported years are skipped with a warning. Raises ``FileNotFoundError`` if no files remain.
    """
    file_counts = (
        open_feed_files(spark, root, feed).groupBy(_year_from_file_name(feed)).count()
    )
    batches = [FileBatch(root, feed, *row) for row in collect_summary(file_counts)]
    if feed.yearly and years:
        batches = [batch for batch in batches if batch.year in years]
        for missing_year in sorted(set(years) - {batch.year for batch in batches}):
            log.warning(
                "No %s file of %d under %s; the year is skipped.",
                feed.name,
                missing_year,
                root,
            )
    if feed.only_year:
        skipped_years = {batch.year for batch in batches} - {None, feed.only_year}
        batches = [batch for batch in batches if batch.year not in skipped_years]
        for skipped_year in sorted(skipped_years):
            log.warning(
                "The %s file of %d is skipped; only that of %d is used.",
                feed.name,
                skipped_year,
                feed.only_year,
            )
    if not batches:
        patterns = " or ".join(f"{stem}*.csv" for stem in feed.file_stems)
        raise FileNotFoundError(
            f"Input {feed.name} is missing: {root} holds neither {feed.name}.parquet nor {patterns}."
        )
    return batches


def read_delimited(
    spark: SparkSession,
    root: str,
    feed: Feed,
    years: Sequence[int] | None = None,
    tolerant: bool = False,
) -> DataFrame:
    """Read a feed's delimited files into its declared schema, matching columns by header name rather than position.

    Bytes that are invalid in the feed's encoding are replaced with U+FFFD. A record with the wrong number of fields
    or an unclosed quote raises an error. With ``tolerant``, its raw text is stored in ``broken_record`` instead, and
    every row includes its ``source_file``.
    """
    batches = find_file_batches(spark, root, feed, years)
    return union_all(
        map_concurrently(
            spark, lambda batch: _read_file_batch(spark, batch, tolerant), batches
        )
    )


def write_delimited(
    df: DataFrame, output_dir: str, separator: str = ",", encoding: str = "UTF-8"
) -> None:
    """Write CSV files with a header, preserving surrounding spaces, quotes, separators and line breaks in values."""
    df.write.csv(
        output_dir,
        sep=separator,
        encoding=encoding,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def column_name(header: str) -> str:
    """Normalise a source header to snake_case: `` % Cobertura Año `` becomes ``pct_cobertura_ano``."""
    ascii_header = "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", header.replace("%", " pct ")))
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_header.lower()))


def _year_from_file_name(feed: Feed) -> Column:
    year = regexp_extract("_metadata.file_path", feed.path_pattern, 1)
    return (year if feed.yearly or feed.only_year else lit(None)).try_cast("int")


def _read_file_batch(
    spark: SparkSession, batch: FileBatch, tolerant: bool
) -> DataFrame:
    feed = batch.feed
    raw = open_feed_files(spark, batch.root, feed, "text").filter(
        _year_from_file_name(feed).eqNullSafe(batch.year)
    )
    lines = decode_and_number_lines(raw, feed.encoding)
    column_names = _parse_header(lines, batch)
    schema_columns = _build_schema_columns(column_names, batch)

    record_format = RecordFormat(feed.separator, len(column_names))
    records = assemble_records(lines.filter("line > 0"), record_format)
    is_valid = col("text").rlike(record_format.whole)
    csv_schema = ", ".join(
        f"field_{index} string" for index in range(len(column_names))
    )
    fields = from_csv("text", csv_schema, {"sep": feed.separator, "escape": '"'})
    if not tolerant:
        error_message = format_string(
            "MALFORMED_RECORD on line %d of %s: %s", col("line") + 1, "file", "text"
        )
        fields = when(is_valid, fields).otherwise(raise_error(error_message))
    fields_by_name = {
        name: col("fields")[f"field_{index}"]
        for index, name in enumerate(column_names)
        if name in feed.columns
    }
    audit_columns = [
        when(~is_valid, col("text")).alias(CORRUPT_RECORD),
        col("file").alias(SOURCE_FILE),
    ]
    # explode() is an optimiser barrier: each record is validated and parsed once, regardless of later selects or filters.
    parsed = records.select(
        col("line").alias("_line"),
        *audit_columns,
        explode(array(fields)).alias("fields"),
    )
    return parsed.withColumns(fields_by_name).select(
        *schema_columns, *([CORRUPT_RECORD, SOURCE_FILE] if tolerant else [])
    )


def _parse_header(lines: DataFrame, batch: FileBatch) -> tuple[str, ...]:
    feed = batch.feed
    header_lines = [
        row.text
        for row in collect_summary(lines.filter("line = 0").select("text").distinct())
    ]
    headers = {
        tuple(map(column_name, fields))
        for fields in csv.reader(header_lines, delimiter=feed.separator)
    }
    if len(headers) != 1:
        raise ValueError(
            f"The {feed.name} files under {batch.root} must share one header, not {len(headers)}."
        )
    column_names = tuple(feed.headers.get(name, name) for name in headers.pop())
    if duplicate_columns := [
        name for name in feed.columns if column_names.count(name) > 1
    ]:
        raise ValueError(
            f"Several headers of {feed.name} stand for the same column: {duplicate_columns}."
        )
    return column_names


def _build_schema_columns(
    column_names: Sequence[str], batch: FileBatch
) -> list[Column]:
    feed = batch.feed
    expressions = {name: lit(None) for name in feed.optional}
    if batch.n_files == 1:
        expressions[LINE_NUMBER] = col("_line")
    expressions |= {
        name: _cast_column(name, feed) for name in column_names if name in feed.columns
    }
    if feed.yearly:
        expressions[YEAR] = lit(batch.year)
    if missing_columns := [name for name in feed.columns if name not in expressions]:
        raise ValueError(
            f"The {feed.name} files under {batch.root} lack the columns {missing_columns}."
        )
    return [
        expressions[name].cast(data_type).alias(name)
        for name, data_type in feed.columns.items()
    ]


def _cast_column(name: str, feed: Feed) -> Column:
    data_type = feed.columns[name]
    if name in feed.strict:
        return to_integer_or_fail(name, data_type)
    return (
        to_integer(name, data_type)
        if data_type in ("int", "bigint")
        else col(name).try_cast(data_type)
    )
