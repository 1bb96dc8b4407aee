"""Split delimited files into records in parallel, applying the same rule regardless of file size.

Each line is one record, unless it ends inside a quoted field. Such a line is merged with the following lines through
the next one with an odd quote count, provided that the result is a record with as many fields as the header.
Otherwise it remains a single malformed record, so an unmatched quote never consumes the lines after it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    rtrim,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from cutline.runtime import broadcast_if_small, materialise

# A quote that is not closed within this many lines is treated as unmatched.
MAX_RECORD_LINES = 10_000
QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class RecordFormat:
    separator: str
    n_fields: int

    @property
    def whole(self) -> str:
        """Regex matching a complete record."""
        return rf"\A(?:{self._field}{re.escape(self.separator)}){{{self.n_fields - 1}}}+{self._field}\r?\z"

    @property
    def opening(self) -> str:
        """Regex matching a partial record that ends inside a quoted field."""
        return (
            rf"\A(?:{self._field}{re.escape(self.separator)})*+{QUOTED_FIELD_PREFIX}\z"
        )

    @property
    def _field(self) -> str:
        return rf'(?>{QUOTED_FIELD_PREFIX}"|(?!")[^{re.escape(self.separator)}\n]*+)'


def decode_and_number_lines(raw_df: DataFrame, encoding: str) -> DataFrame:
    """Return ``file``, zero-based ``line`` and ``text`` per row of Spark's text reader. Invalid bytes become U+FFFD."""
    text = (
        make_valid_utf8("value")
        if encoding == "UTF-8"
        else decode(col("value").cast("binary"), encoding)
    )
    with_metadata = raw_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        text,
    )
    lines = materialise(with_metadata.toDF("file", "split", "serial", "text"))
    splits = lines.groupBy("file", "split").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    n_preceding_lines = F.sum("n").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("n")
    offsets = broadcast_if_small(
        splits.select(
            "file", "split", (n_preceding_lines - col("first")).alias("shift")
        )
    )
    return lines.join(offsets, ["file", "split"]).select(
        "file", expr("serial + shift AS line"), "text"
    )


def assemble_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Merge lines into one row per record, numbered by its first line. Preserve the columns and drop blank lines."""
    odd_quote_lines = materialise(lines.filter(regexp_count("text", lit('"')) % 2 == 1))
    if not odd_quote_lines.isEmpty():
        multiline_records = materialise(
            _drop_overlapping_spans(
                materialise(
                    _find_multiline_records(lines, odd_quote_lines, record_format)
                )
            )
        )
        single_line_records = lines.join(
            broadcast_if_small(_explode_span_lines(multiline_records)),
            ["file", "line"],
            "left_anti",
        )
        lines = single_line_records.union(
            multiline_records.select("file", "first", "text")
        )
    return lines.withColumn("text", rtrim("text", lit("\r"))).filter(trim("text") != "")


def _find_multiline_records(
    lines: DataFrame, odd_quote_lines: DataFrame, record_format: RecordFormat
) -> DataFrame:
    """Find valid multiline records. Odd-quote lines are copied to the previous block to avoid a file-wide window."""
    line_block = floor(col("line") / MAX_RECORD_LINES)
    next_odd_quote_line = lead("line").over(
        Window.partitionBy("file", "block").orderBy("line")
    )
    spans = (
        odd_quote_lines.select(
            "file", "line", col("text").rlike(record_format.opening).alias("opens")
        )
        .withColumn("block", explode(array(line_block, line_block - 1)))
        .withColumns({"first": col("line"), "last": next_odd_quote_line})
        .filter(
            col("opens")
            & (col("block") == line_block)
            & (col("last") - col("first") < MAX_RECORD_LINES)
        )
    )
    text = array_join(sort_array(collect_list(struct("line", "text")))["text"], "\n")
    span_lines = lines.join(
        broadcast_if_small(_explode_span_lines(spans)), ["file", "line"]
    )
    return (
        span_lines.groupBy("file", "first", "last")
        .agg(text.alias("text"))
        .filter(col("text").rlike(record_format.whole))
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """In each chain of spans where one line ends a record and starts the next, keep the first, third and so on."""
    overlapping = spans.join(
        spans.select("file", col("last").alias("first")), ["file", "first"], "left_semi"
    )
    file_window = Window.partitionBy("file").orderBy("first")
    starts_chain = ~lag("last").over(file_window).eqNullSafe(col("first"))
    numbered = overlapping.select(
        "file",
        "first",
        starts_chain.alias("starts"),
        row_number().over(file_window).alias("n"),
    )
    chain_position = col("n") - F.max(when(col("starts"), col("n"))).over(file_window)
    return spans.join(
        numbered.withColumn("place", chain_position).filter("place % 2 = 0"),
        ["file", "first"],
        "left_anti",
    )


def _explode_span_lines(spans: DataFrame) -> DataFrame:
    return spans.select(
        "file", "first", "last", explode(sequence("first", "last")).alias("line")
    )
