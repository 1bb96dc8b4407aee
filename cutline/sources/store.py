"""Versioned output storage that never overwrites data.

Each write goes to a new ``<name>/version=<n>`` directory and ends with a commit marker. Readers use the latest
committed version, so a job that fails midway leaves the previous version current and can safely be rerun.
The marker records the version's lineage, which is used to detect stale datasets.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cutline.runtime import map_concurrently
from cutline.sources.files import Files

VERSION_PREFIX = "version="
COMMIT_MARKER = "_FINISHED"
LAYOUT_FILE = "_layout.json"
# Stored alongside a model; holds its features and evaluation metrics.
METADATA_FILE = "metadata.json"


@dataclass
class Lineage:
    """A job's inputs: each stored dataset with its version (0 if absent) and each feed with its fingerprint."""

    stored: set[tuple[str, int]] = field(default_factory=set)
    feeds: set[tuple[str, str]] = field(default_factory=set)


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, root)
        self.read_so_far = Lineage()
        self._own_versions = defaultdict(list)

    def has(self, name: str) -> bool:
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        versions = reversed(self._versions(name))
        return next(
            (
                version
                for version in versions
                if self.files.exists(f"{self._folder(name, version)}/{COMMIT_MARKER}")
            ),
            0,
        )

    def lineage(self, name: str) -> Lineage:
        """Return the direct and transitive inputs of the latest version."""
        recorded = json.loads(self.read_document(name, COMMIT_MARKER) or "{}")
        return Lineage(
            **{kind: set(map(tuple, entries)) for kind, entries in recorded.items()}
        )

    def replaced_inputs(self, name: str) -> list[str]:
        """Return the upstream datasets whose version has changed since ``name`` was built."""
        return sorted(
            source
            for source, version in self.lineage(name).stored
            if self.version(source) != version
        )

    def path(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        version = self.version(name)
        if not version:
            raise FileNotFoundError(
                f"Nothing is stored as {name} under {self.root}; run the job that builds it."
            )
        return self._folder(name, version)

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        version_dir = self._folder(name, max(self._versions(name), default=0) + 1)
        yield version_dir
        upstream = [
            entry for entry in sorted(self.read_so_far.stored) if entry[0] != name
        ]
        self.files.write_json(
            f"{version_dir}/{COMMIT_MARKER}.draft",
            {"stored": upstream, "feeds": sorted(self.read_so_far.feeds)},
        )
        self.files.rename(
            f"{version_dir}/{COMMIT_MARKER}.draft", f"{version_dir}/{COMMIT_MARKER}"
        )
        self._own_versions[name].append(version_dir)

    def retire_own_versions(self, name: str, keep: int) -> None:
        """Delete the versions written by this instance, except for the latest ``keep``."""
        while len(self._own_versions[name]) > keep:
            self.files.remove(self._own_versions[name].pop(0))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet, superseding any previous version, and return the stored table."""
        return self._write_table(name, df, partition_by, carried={})

    def write_years(
        self, name: str, df: DataFrame, partition_by: str, years: Collection[int]
    ) -> DataFrame:
        """Write the given years like ``write_table``. Use when each year can be read without computing the others.

        Each year is streamed to its own directory, whereas a partitioned write sorts all of a task's rows in memory.
        """

        def write_partition(version_dir: str, year: int) -> None:
            year_df = df.filter(col(partition_by) == year).drop(partition_by)
            if not year_df.isEmpty():
                year_df.write.parquet(f"{version_dir}/{partition_by}={year}")

        with self.new_version(name) as version_dir:
            map_concurrently(
                self.spark, lambda year: write_partition(version_dir, year), set(years)
            )
            self._write_layout(version_dir, df.schema, partition_by, carried={})
        return self.read_table(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Replace the partitions present in ``df``. Other partitions are carried over without being rewritten."""
        if not self.has(name):
            return self.write_table(name, df, partition_by)
        self.read_so_far.feeds |= self.lineage(name).feeds
        return self._write_table(
            name, df, partition_by, self._layout(name)["partitions"]
        )

    def read_table(self, name: str) -> DataFrame:
        layout = self._layout(name)
        schema = StructType.fromJson(layout["schema"])
        base_path = f"{self.root}/{name}"
        partition_dirs = [
            f"{base_path}/{version}/{partition}"
            for partition, version in layout["partitions"].items()
        ]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(partition_dirs or [self.path(name)])).select(
            schema.names
        )

    def write_document(self, name: str, file_name: str, text: str) -> None:
        with self.new_version(name) as version_dir:
            self.files.write_text(f"{version_dir}/{file_name}", text)

    def read_document(self, name: str, file_name: str) -> str:
        return self.files.read_text(f"{self.path(name)}/{file_name}")

    def _write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        carried: dict[str, str],
    ) -> DataFrame:
        with self.new_version(name) as version_dir:
            df.write.parquet(version_dir, partitionBy=partition_by)
            self._write_layout(version_dir, df.schema, partition_by, carried)
        return self.read_table(name)

    def _write_layout(
        self,
        version_dir: str,
        schema: StructType,
        partition_by: str | None,
        carried: dict[str, str],
    ) -> None:
        entries = self.files.names_in(version_dir) if partition_by else []
        new_partitions = {
            entry: version_dir.rpartition("/")[2]
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        }
        layout = {"schema": schema.jsonValue(), "partitions": carried | new_partitions}
        self.files.write_json(f"{version_dir}/{LAYOUT_FILE}", layout)

    def _layout(self, name: str) -> dict:
        """Read a table's schema and its partition-to-version mapping."""
        return self.files.read_json(f"{self.path(name)}/{LAYOUT_FILE}")

    def _versions(self, name: str) -> list[int]:
        entries = self.files.names_in(f"{self.root}/{name}")
        return sorted(
            int(entry.removeprefix(VERSION_PREFIX))
            for entry in entries
            if entry.startswith(VERSION_PREFIX)
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{VERSION_PREFIX}{version}"
