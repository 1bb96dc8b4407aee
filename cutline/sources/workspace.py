"""Job I/O: raw feeds in the input directory and stored datasets in the output directory."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from cutline.functions.columns import ColumnOrName, as_column, nullify_non_finite
from cutline.runtime import collect_summary, new_scratch_path
from cutline.sources.delimited import (
    open_feed_files,
    find_file_batches,
    read_delimited,
    write_delimited,
)
from cutline.sources.feeds import COMMUNE_SHAPES, FEEDS, YEAR, Feed
from cutline.sources.files import Files
from cutline.sources.geojson import FILE_PATTERN, read_feature_collections
from cutline.sources.keyed_json import read_keyed_json, write_keyed_json
from cutline.sources.store import Store

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


@dataclass(frozen=True)
class Artefact:
    """A lookup table published as keyed JSON. A missing optional artefact is read as an empty DataFrame."""

    name: str
    keys: tuple[str, ...]
    value_type: str
    optional: bool = False


class Workspace:
    """I/O context for one job. Tracks the job's inputs, which the store records as lineage on every write.

    If ``output_dir`` is omitted, output goes to a new directory under ``spark.checkpoint.dir``. ``encoding`` overrides
    the encodings that the feeds declare for their delimited files.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        encoding: str | None = None,
    ):
        self.spark = spark
        self.input_dir = str(input_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark))
        self.store = Store(spark, self.output_dir)
        self._inputs = Files(spark, self.input_dir)
        self._encoding = encoding

    def for_another_job(self) -> "Workspace":
        return Workspace(self.spark, self.input_dir, self.output_dir, self._encoding)

    def require(self, feed: Feed, years: Sequence[int] | None = None) -> None:
        """Fail fast if a feed is missing from the input directory, without reading its data."""
        if not self._is_table(feed) and feed is not COMMUNE_SHAPES:
            find_file_batches(self.spark, self.input_dir, feed, years)

    def feed(self, feed: Feed, years: Sequence[int] | None = None) -> DataFrame:
        """Read a raw feed with its declared schema, from Parquet if available and otherwise from its source files."""
        if self._is_table(feed):
            df = self.spark.read.schema(feed.schema).parquet(self._table(feed))
        elif feed is COMMUNE_SHAPES:
            df = read_feature_collections(self.spark, self.input_dir)
        else:
            resolved_feed = replace(feed, encoding=self._encoding or feed.encoding)
            df = read_delimited(self.spark, self.input_dir, resolved_feed, years)
        self.store.read_so_far.feeds.add((feed.name, self._stamp(feed)))
        return without_nan(df.filter(col(YEAR).isin(*years)) if years else df, feed)

    def use_stored(self, name: str) -> bool:
        """Record ``name`` as an input and return whether it is reusable: it exists and no upstream dataset is newer.

        New feed files invalidate it only once a job has ingested them. Until then they just trigger a warning.
        """
        store = self.store
        store.read_so_far.stored.add((name, store.version(name)))
        if not store.has(name):
            return False
        if replaced_inputs := store.replaced_inputs(name):
            log.warning(
                "The stored %s is older than %s and is passed over.",
                name,
                ", ".join(replaced_inputs),
            )
            return False
        if changed_feeds := self._changed_feeds(name):
            log.warning(
                "The stored %s was not made from the present %s; build it again.",
                name,
                ", ".join(changed_feeds),
            )
        lineage = store.lineage(name)
        store.read_so_far.stored |= lineage.stored
        store.read_so_far.feeds |= lineage.feeds
        return True

    def is_up_to_date(self, name: str) -> bool:
        """Return whether ``name`` is stored and none of its inputs have changed since it was built."""
        return (
            self.store.has(name)
            and not self.store.replaced_inputs(name)
            and not self._changed_feeds(name)
        )

    def stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table ``name`` if it is still valid, otherwise the DataFrame built by ``compute``."""
        return self.store.read_table(name) if self.use_stored(name) else compute()

    def write_artefact(
        self, artefact: Artefact, df: DataFrame, value: ColumnOrName
    ) -> None:
        with self.store.new_version(artefact.name) as version_dir:
            write_keyed_json(
                df.select(*artefact.keys, as_column(value).alias("value")),
                artefact.keys,
                version_dir,
            )

    def read_artefact(self, artefact: Artefact) -> DataFrame:
        """Read an artefact as string key columns and a ``value`` column."""
        if artefact.optional and not self.store.has(artefact.name):
            types = {
                **dict.fromkeys(artefact.keys, "string"),
                "value": artefact.value_type,
            }
            return self.spark.range(0).select(
                *[
                    lit(None).cast(data_type).alias(name)
                    for name, data_type in types.items()
                ]
            )
        return read_keyed_json(
            self.spark,
            self.store.path(artefact.name),
            artefact.keys,
            artefact.value_type,
        )

    def export_csv(self, name: str, df: DataFrame) -> None:
        with self.store.new_version(name) as version_dir:
            write_delimited(df, version_dir)

    def report(self, name: str, summary: DataFrame) -> list[Row]:
        """Collect and log a small summary, and save it under ``reports/`` in the output directory."""
        rows = collect_summary(summary)
        lines = sorted(json.dumps(row.asDict(), ensure_ascii=False) for row in rows)
        for line in lines:
            log.info("%s: %s", name, line)
        self.store.write_document(
            f"reports/{name}", REPORT_FILE, "[" + ",\n ".join(lines) + "]\n"
        )
        return rows

    def read_report(self, name: str) -> list[dict]:
        return json.loads(self.store.read_document(f"reports/{name}", REPORT_FILE))

    def _table(self, feed: Feed) -> str:
        return f"{self.input_dir}/{feed.name}.parquet"

    def _is_table(self, feed: Feed) -> bool:
        if not self._inputs.exists(self.input_dir):
            raise FileNotFoundError(
                f"Input {feed.name} is missing: there is no folder {self.input_dir}."
            )
        return self._inputs.exists(self._table(feed))

    def _stamp(self, feed: Feed) -> str:
        """Return a fingerprint of the paths, sizes and modification times of a feed's files; empty if it has none."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        if self._inputs.exists(self._table(feed)):
            return self._inputs.file_stamp(self._table(feed)) or _hash_file_listing(
                reader.load(self._table(feed))
            )
        if not self._inputs.exists(self.input_dir):
            return ""
        if feed is COMMUNE_SHAPES:
            return _hash_file_listing(
                reader.load(self.input_dir, pathGlobFilter=FILE_PATTERN)
            )
        return _hash_file_listing(open_feed_files(self.spark, self.input_dir, feed))

    def _changed_feeds(self, name: str) -> list[str]:
        """Return the upstream feeds whose files have changed since ``name`` was built, ignoring missing feeds."""
        recorded = self.store.lineage(name).feeds
        current = {(feed, self._stamp(FEEDS[feed])) for feed, _ in recorded}
        return sorted(feed for feed, fingerprint in current - recorded if fingerprint)


def without_nan(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace NaN and infinity, which mark missing values in the feeds, so downstream code only has to handle null."""
    double_columns = {
        name: nullify_non_finite(name)
        for name, data_type in feed.columns.items()
        if data_type == "double"
    }
    return df.withColumns(double_columns) if double_columns else df


def _hash_file_listing(listing: DataFrame) -> str:
    return (
        listing.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or ""
    )
