import json

import pytest
from pyspark.sql.functions import col, lit

from cutline.sources.keyed_json import MANIFEST, read_keyed_json, write_keyed_json
from tests.support import assert_same_rows

KEYS = ["level", "code"]
SCHEMA = "level string, code string, value double"


def test_round_trip_preserves_keys_and_values(spark, table, tmp_path):
    entries = [
        ("a", "05", 0.1 + 0.2),
        ("a", " 5", None),
        ("b", 'say "ñ"\n', 1e-300),
        ("b", "", -0.5),
    ]
    write_keyed_json(table(entries, SCHEMA), KEYS, str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*.json")
    document = json.loads(part_file.read_text())
    assert document == {
        "a": {"05": 0.1 + 0.2, " 5": None},
        "b": {'say "ñ"\n': 1e-300, "": -0.5},
    }
    assert set(read_keyed_json(spark, str(part_file), KEYS, "double").collect()) == set(
        entries
    )


def test_large_lookup_is_sharded_across_part_files(spark, tmp_path):
    entries_df = (
        spark.range(90)
        .select(lit("hot"), col("id").cast("string"), col("id") / 7)
        .toDF(*KEYS, "value")
    )
    write_keyed_json(entries_df, KEYS, str(tmp_path / "out"), entries_per_document=30)
    assert len(list((tmp_path / "out").glob("part-*.json"))) == 3
    assert_same_rows(
        read_keyed_json(spark, str(tmp_path / "out"), KEYS, "double"), entries_df
    )


@pytest.mark.parametrize("entries_per_document", [20, 1000])
def test_manifest_lists_part_files_and_groups_are_not_split(
    spark, tmp_path, entries_per_document
):
    entries_df = (
        spark.range(90)
        .selectExpr("string(id % 9)", "string(id)", "id / 7")
        .toDF(*KEYS, "value")
    )
    output_dir = tmp_path / "out"
    write_keyed_json(
        entries_df, KEYS, str(output_dir), entries_per_document, kept_whole=["level"]
    )
    manifest = json.loads((output_dir / MANIFEST).read_text())
    groups = [
        group
        for part in manifest["parts"]
        for group in json.loads((output_dir / part).read_text()).values()
    ]
    assert (manifest["n_entries"], [len(group) for group in groups]) == (90, [10] * 9)


def test_entry_with_null_last_key_is_written_at_parent_level(table, tmp_path):
    write_keyed_json(
        table([("flat", None, 1.0), ("deep", "x", 2.0)], SCHEMA),
        KEYS,
        str(tmp_path / "out"),
    )
    assert json.loads((tmp_path / "out" / "part-00000.json").read_text()) == {
        "flat": 1,
        "deep": {"x": 2},
    }


def test_empty_lookup_is_written_as_empty_object(spark, table, tmp_path):
    write_keyed_json(table([], SCHEMA), KEYS, str(tmp_path / "out"))
    assert (tmp_path / "out" / "part-00000.json").read_text() == "{}"
    assert read_keyed_json(spark, str(tmp_path / "out"), KEYS, "double").count() == 0
