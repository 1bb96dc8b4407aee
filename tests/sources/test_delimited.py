"""Test delimited file I/O. All file contents are synthetic, including the malformed records."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from cutline.sources.delimited import (
    CORRUPT_RECORD,
    column_name,
    read_delimited,
    write_delimited,
)
from cutline.sources.feeds import LATIN_1, Feed
from tests.support import assert_same_rows

NOTES = Feed("notes", {"code": "bigint", "note": "string"})
YEARLY_NOTES = Feed(
    "notes",
    {"anio": "int", **NOTES.columns},
    encoding=LATIN_1,
    yearly=True,
    optional=("note",),
)
EDGE_CASE_NOTES = [
    (1, " padded "),
    (2, 'semi;colon and "quotes"'),
    (3, "two\nlines"),
    (4, "Ñuño \\"),
    (None, None),
]


def write(path: Path, text: str, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))


def quote_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def test_reads_yearly_files_recursively_with_differing_schemas(spark, tmp_path, caplog):
    write(
        tmp_path / "2099" / "a" / "notes_2024.csv",
        "CODE;NOTE;EXTRA\n1;año;x\nNA;;y\n",
        LATIN_1,
    )
    write(tmp_path / "b" / "notes_2026_part1.csv", " Code \n2\n")
    write(tmp_path / "c" / "notes_2026_part2.csv", " Code \r\n3\r\n")
    write(tmp_path / "notes_2019.csv", "code\n4\n")
    df = read_delimited(spark, str(tmp_path), YEARLY_NOTES, [2024, 2025, 2026])
    assert_same_rows(
        df, [(2024, 1, "año"), (2024, None, None), (2026, 2, None), (2026, 3, None)]
    )
    assert "No notes file of 2025" in caplog.text


def test_raises_when_all_requested_years_are_missing(spark, tmp_path):
    write(tmp_path / "notes_2019.csv", "code\n4\n")
    with pytest.raises(FileNotFoundError, match="Input notes is missing"):
        read_delimited(spark, str(tmp_path), YEARLY_NOTES, [2026])


@pytest.mark.parametrize(
    ("header", "complaint"),
    [("note", "lack the columns"), ("code;Códe;note", "same column")],
)
def test_rejects_header_with_missing_or_duplicate_columns(
    spark, tmp_path, header, complaint
):
    write(tmp_path / "notes.csv", f"{header}\n")
    with pytest.raises(ValueError, match=complaint):
        read_delimited(spark, str(tmp_path), NOTES)


def test_round_trip_preserves_values(spark, table, tmp_path):
    write_delimited(
        table(EDGE_CASE_NOTES, NOTES.schema), str(tmp_path / "out"), ";", LATIN_1
    )
    exported_feed = replace(NOTES, encoding=LATIN_1, published_as=("part-",))
    assert_same_rows(
        read_delimited(spark, str(tmp_path), exported_feed), EDGE_CASE_NOTES
    )


def test_file_with_multiline_values_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    notes = list(
        enumerate(
            [
                "two\nlines",
                "a\n7;like a record\n\nb",
                "plain",
                ";\n",
                ";\n",
                'say "x"\r\ny',
            ]
            * 8
        )
    )
    write(
        tmp_path / "notes.csv",
        "code;note\n"
        + "".join(f"{code};{quote_field(note)}\n" for code, note in notes),
    )
    df = read_delimited(session, str(tmp_path), NOTES)
    assert (
        df.filter("note = 'plain'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert_same_rows(df, notes)


@pytest.mark.parametrize("damaged", ['p10;1;"H1', 'p10;1";"H1'])
def test_unbalanced_quote_corrupts_only_its_own_line(spark, tmp_path, damaged):
    lines = [damaged if i == 10 else f"p{i};1;H1" for i in range(999)] + [
        'p999;1;"H\n1"'
    ]
    write(tmp_path / "people.csv", "\n".join(["id;school;branch", *lines]))
    people_feed = Feed("people", dict.fromkeys(["id", "school", "branch"], "string"))
    records = read_delimited(spark, str(tmp_path), people_feed, tolerant=True).collect()
    assert len(records) == 1000
    assert [row[CORRUPT_RECORD] for row in records if row[CORRUPT_RECORD]] == [damaged]


def test_malformed_record_raises_unless_read_is_tolerant(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b"code;note\n1;caf\xff\n2;too;many\n3\n")
    with pytest.raises(SparkRuntimeException, match="MALFORMED_RECORD"):
        read_delimited(spark, str(tmp_path), NOTES).collect()
    repaired_row, *corrupt_rows = read_delimited(
        spark, str(tmp_path), NOTES, tolerant=True
    ).collect()
    assert (repaired_row.note, repaired_row[CORRUPT_RECORD]) == (
        "caf\N{REPLACEMENT CHARACTER}",
        None,
    )
    assert [row[CORRUPT_RECORD].strip() for row in corrupt_rows] == ["2;too;many", "3"]


def test_source_headers_are_normalised_to_column_names():
    assert column_name(" % COBERTURA TES ") == "pct_cobertura_tes"
    assert (
        column_name("\ufeffTOTAL MATRÍCULA PRIMER AÑO") == "total_matricula_primer_ano"
    )
