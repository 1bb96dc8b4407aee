"""Read and write lookup tables as nested JSON objects, such as ``{"region": {"7": {"tasa": 0.4, "n": 120}}}``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    isnull,
    length,
    lit,
    pmod,
    sort_array,
    substr,
    to_json,
    when,
    xxhash64,
)

from cutline.sources.files import Files

ENTRIES_PER_DOCUMENT = 200_000
MANIFEST = "_manifest.json"


def write_keyed_json(
    entries: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    entries_per_document: int = ENTRIES_PER_DOCUMENT,
    kept_whole: Sequence[str] | None = None,
) -> None:
    """Write the ``value`` column nested under ``keys``. Each trailing null key moves an entry up one level.

    The output is always a manifest plus the part files it lists, so no task has to hold the entire lookup. Entries
    that share the key prefix ``kept_whole`` (all keys by default) go to the same part. ``entries`` is evaluated twice
    and should be cheap to compute.
    """
    fs = Files(entries.sparkSession, output_dir)
    kept_whole = list(kept_whole or keys)
    n_entries = entries.count()
    if n_entries:
        _build_documents(
            entries, keys, kept_whole, math.ceil(n_entries / entries_per_document)
        ).write.text(output_dir)
    else:
        fs.write_text(f"{output_dir}/part-empty", "{}")
    written_files = [
        name for name in fs.names_in(output_dir) if name.startswith("part-")
    ]
    part_names = [f"part-{index:05d}.json" for index in range(len(written_files))]
    for name, part_name in zip(written_files, part_names):
        fs.rename(f"{output_dir}/{name}", f"{output_dir}/{part_name}")
    manifest = {
        "keys": list(keys),
        "kept_whole": kept_whole,
        "n_entries": n_entries,
        "parts": part_names,
    }
    fs.write_json(f"{output_dir}/{MANIFEST}", manifest)


def read_keyed_json(
    spark: SparkSession, path: str, keys: Sequence[str], value_type: str
) -> DataFrame:
    """Read a JSON file or directory as one row per entry, with string ``keys`` and a ``value`` of the given type."""
    schema = "map<string," * len(keys) + value_type + ">" * len(keys)
    documents = spark.read.text(path, wholetext=True)
    df = documents.select(
        from_json("value", schema, {"mode": "FAILFAST"}).alias("value")
    )
    for depth, key in enumerate(keys):
        df = df.select(*keys[:depth], explode("value").alias(key, "value"))
    return df


def _build_documents(
    entries: DataFrame, keys: Sequence[str], kept_whole: Sequence[str], n_documents: int
) -> DataFrame:
    df = entries.select(
        pmod(xxhash64(*kept_whole), lit(n_documents)).cast("int").alias("document"),
        *[col(key).cast("string") for key in keys],
        _to_json_value("value").alias("value"),
    ).repartitionById(n_documents, "document")
    for depth, key in reversed(list(enumerate(keys))):
        members = sort_array(collect_list(concat_ws(":", _to_json_value(key), "value")))
        nested_object = concat(lit("{"), array_join(members, ","), lit("}"))
        leaf_value = F.max(when(isnull(key), col("value")))
        df = df.groupBy("document", *keys[:depth]).agg(
            coalesce(leaf_value, nested_object).alias("value")
        )
    return df.select("value")


def _to_json_value(column_name: str) -> Column:
    """Serialise any column as JSON. ``to_json`` needs a complex type, so wrap it in an array and strip the brackets."""
    array_json = to_json(array(column_name), {"ignoreNullFields": "false"})
    return substr(array_json, lit(2), length(array_json) - 2)
