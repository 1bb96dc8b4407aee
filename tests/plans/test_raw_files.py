"""Test jobs that ingest raw feed files. All file contents are synthetic, including the malformed records."""

import csv
import json
from pathlib import Path

import pytest

from cutline.domain import GRADE_COLUMNS, BACKGROUND_COLUMNS
from cutline.plans.data.catalogue import catalogue_build
from cutline.plans.data.consolidation import published_feeds_consolidate
from cutline.plans.data.history import (
    HISTORY_EXPORT,
    admissions_history_master,
    applications_history_export,
)
from cutline.plans.data.institutions import CLEAN_EXPORT, institution_enrolment_clean
from cutline.plans.data.preferences import (
    PREFERENCE_MASTER,
    preference_master_build,
    preference_master_refresh,
)
from cutline.plans.data.profiles import (
    LOADED_PROFILES,
    QUARANTINE,
    profile_clean,
    profile_tolerant_load,
)
from cutline.sources import feeds
from cutline.sources.store import Store
from tests.support import (
    assert_same_rows,
    latest_version_dir,
    read_stored_report,
    write_feed,
)

FIRST_CHOICE = {
    "orden_pref": 1,
    "cod_carrera_pref": 7,
    "estado_pref": 24,
    "tipo_pref": "REGULAR",
    "ptje_pref": "655,5",
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out"


def write_raw_file(
    path: Path, feed: feeds.Feed, rows: list[dict], without: tuple[str, ...] = ()
) -> None:
    """Write a feed file in the publishers' format, with upper-case, padded headers."""
    columns = [
        name
        for name in feed.columns
        if name not in without and not (feed.yearly and name == feeds.YEAR)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=feed.encoding, newline="") as file:
        writer = csv.DictWriter(
            file, columns, delimiter=feed.separator, lineterminator="\n"
        )
        writer.writerows([{name: f" {name.upper()}" for name in columns}, *rows])


def read_exported_csv(output_dir: Path, name: str) -> list[dict]:
    files = latest_version_dir(output_dir, name).glob("*.csv")
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def test_preference_master_build_preserves_all_rows_and_is_idempotent(
    spark, inbox, output
):
    dirty_row = {"id_aux": "b", "tipo_pref": " género", "ptje_pref": "sin; dato"}
    write_raw_file(
        inbox / "x" / "ArchivoD_Adm2024.csv",
        feeds.PREFERENCES,
        [{"id_aux": "a", **FIRST_CHOICE}] * 2,
    )
    write_raw_file(
        inbox / "y" / "z" / "preferences_2026.csv", feeds.PREFERENCES, [dirty_row]
    )
    expected = [("a", 2024, 1, 7, 24, "REGULAR", 655.5)] * 2 + [
        ("b", 2026, None, None, None, " género", None)
    ]
    for _ in range(2):
        assert_same_rows(preference_master_build(spark, inbox, output), expected)
    assert read_stored_report(output, PREFERENCE_MASTER) == [
        {"anio": 2024, "n_rows": 2, "n_selected_first": 2},
        {"anio": 2026, "n_rows": 1, "n_selected_first": 0},
    ]


def test_refresh_overwrites_only_incoming_year_partition(spark, inbox, output):
    for year in (2024, 2025):
        write_raw_file(
            inbox / "first" / f"preferences_{year}.csv",
            feeds.PREFERENCES,
            [{"id_aux": "a"}],
        )
    write_raw_file(
        inbox / "second" / "preferences_2025.csv",
        feeds.PREFERENCES,
        [{"id_aux": "b", **FIRST_CHOICE}] * 2,
    )
    preference_master_build(spark, inbox / "first", output)
    for _ in range(2):
        counts_df = preference_master_refresh(spark, inbox / "second", output)
        assert_same_rows(counts_df, [(2024, 1, 1, 0, 0), (2025, 2, 1, 2, 2)])


def test_catalogue_assigns_row_numbers_and_drops_null_codes(spark, inbox, output):
    rows = [
        {"codigo_carrera": 7, "nombre_carrera": ' Diseño; "A"', "pct_notas": 12.5},
        {"codigo_carrera": "NA"},
    ]
    rows.append({"codigo_carrera": 7, "pct_notas": "NaN"})
    write_raw_file(
        inbox / "OfertaAcadémica_2026.csv", feeds.OFFER, rows, without=("fila",)
    )
    catalogue_df = catalogue_build(spark, inbox, output).select(
        "fila", "codigo_carrera", "nombre_carrera", "pct_notas"
    )
    assert_same_rows(catalogue_df, [(1, 7, ' Diseño; "A"', 12.5), (3, 7, None, None)])


def test_missing_exam_sitting_column_reads_as_null(spark, inbox, output):
    row = {"id_aux": "a", "clec_reg_actual": "1250", "clec_reg_anterior": "500"}
    write_raw_file(
        inbox / "applicant_profiles_2025.csv",
        feeds.PROFILES,
        [row],
        without=("clec_inv_actual",),
    )
    write_raw_file(
        inbox / "applicant_profiles_2026.csv",
        feeds.PROFILES,
        [row | {"clec_inv_actual": "600"}],
    )
    assert_same_rows(
        profile_clean(spark, inbox, output).select("cohorte", "clec"),
        [(2025, 500.0), (2026, 600.0)],
    )
    first_year_report, _ = read_stored_report(output, "profile_clean")
    assert first_year_report == {
        "cohorte": 2025,
        "n_rows": 1,
        "n_null_nem": 1,
        "n_null_clec": 0,
    }


def test_malformed_profiles_are_repaired_or_quarantined(spark, inbox, output):
    records = [
        b"a;1;H\xff;5;501;6,1;NA;7x0;?",
        b"b;1;H1",
        b"c;1;H1;5;501;6;10;700;700;surplus",
        b"d;1;H1;5;501; ;;0;650",
    ]
    inbox.mkdir()
    header = ";".join(["id_aux", *BACKGROUND_COLUMNS, *GRADE_COLUMNS]).encode()
    (inbox / "applicant_profiles_2026.csv").write_bytes(b"\n".join([header, *records]))
    assert profile_tolerant_load(spark, inbox, output).collect() == [
        (2026, 4, 2, 2, 1, 2)
    ]

    store = Store(spark, str(output))
    loaded_df = store.read_table(LOADED_PROFILES).select(
        "id_aux", "rama_educacional", *GRADE_COLUMNS
    )
    assert_same_rows(
        loaded_df,
        [("a", "H\ufffd", 6.1, None, None, None), ("d", "H1", None, None, 0.0, 650.0)],
    )
    quarantined_rows = store.read_table(QUARANTINE).collect()
    assert (
        sorted(row.broken_record.strip().encode() for row in quarantined_rows)
        == records[1:3]
    )
    assert all(
        row.source_file.endswith("/applicant_profiles_2026.csv")
        for row in quarantined_rows
    )


def test_history_is_unpivoted_up_to_configured_slot(spark, inbox, output):
    wide_row = {
        "id_aux": "a",
        "anio": 2018,
        "cod_carrera_pref_01": 7,
        "ptje_pref_01": "junk",
        "ptje_pref01": "850",
    }
    write_raw_file(
        inbox / "applications_history.csv",
        feeds.HISTORY,
        [wide_row | {"cod_carrera_pref_12": 8, "ptje_pref_12": 150}],
    )
    write_raw_file(
        inbox / "preferences_2026.csv",
        feeds.PREFERENCES,
        [{"id_aux": "b", **FIRST_CHOICE}],
    )
    master_df = admissions_history_master(spark, inbox, output, slots=12).select(
        "anio", "orden_pref", "ptje_pref"
    )
    assert_same_rows(
        master_df, [(2018, 1, 1000.0), (2018, 12, 100.0), (2026, 1, 655.5)]
    )


def test_history_export_fills_nulls_only_in_score_columns(spark, inbox, output):
    write_feed(
        inbox,
        feeds.HISTORY,
        [{"id_aux": "a", "anio": 2018, "ptje_pref_01": "junk", "ptje_pref01": "850,5"}],
    )
    applications_history_export(spark, inbox, output)
    (row,) = read_exported_csv(output, HISTORY_EXPORT)
    assert list(row) == list(feeds.HISTORY.columns)
    assert (row["ptje_pref_01"], row["ptje_pref01"], row["estado_pref_01"]) == (
        "0.0",
        "850.5",
        "",
    )


def test_consolidation_combines_feeds_and_reports_missing_file(spark, inbox, output):
    programme_row = {
        "ano": "MAT_2018",
        "nombre_carrera": 'arte, "nuevo"\ny otro',
        "total_matricula": "10,5",
    }
    write_raw_file(
        inbox / "dataAdmision.csv",
        feeds.HISTORY,
        [{"id_aux": "a", "anio": 2024, **FIRST_CHOICE}],
    )
    write_raw_file(
        inbox / "dataMatricula.csv",
        feeds.INSTITUTION_ENROLMENT,
        [programme_row, programme_row, {}],
    )
    write_raw_file(
        inbox / "ArchivoD_Adm2026REG.csv",
        feeds.PREFERENCES,
        [{"id_aux": "b", **FIRST_CHOICE}],
    )
    write_raw_file(
        inbox / "ArchivoC_Adm2026REG.csv", feeds.PROFILES, [{"id_aux": "b"}] * 2
    )
    write_raw_file(
        inbox / "ArchivoMatr_Adm2025.csv",
        feeds.ENROLMENTS,
        [{"id_aux": "c", "ptje_pond": "junk"}],
    )
    with pytest.raises(FileNotFoundError, match="TITULADO_"):
        published_feeds_consolidate(spark, inbox, output)
    assert not output.exists()

    write_raw_file(
        inbox / "TITULADO_2024_web_1.csv",
        feeds.GRADUATES,
        [{"ano": "TIT_2024", "total_titulaciones": 4}],
    )
    expected = [
        ("admissions", 2024, 1, 1, 655.5),
        ("admissions", 2026, 1, 1, 655.5),
        ("enrolments", 2025, 1, 0, 0.0),
        ("enrolments", 2026, 2, 2, 1311.0),
        ("institution_enrolment", 2018, 2, 2, 21.0),
        ("institution_enrolment", None, 1, 0, 0.0),
        ("graduates", 2024, 1, 1, 4.0),
    ]
    assert_same_rows(published_feeds_consolidate(spark, inbox, output), expected)


def test_institution_enrolment_preserves_special_characters_on_read_and_export(
    spark, inbox, output
):
    retained_row = {
        "nombre_carrera": ' arte, "nuevo"\ny más',
        "total_matricula": 10,
        "total_primer_ano": 12,
    }
    write_raw_file(
        inbox / "institution_enrolment.csv",
        feeds.INSTITUTION_ENROLMENT,
        [retained_row, {"total_matricula": 0}, {}],
    )
    clean_df = institution_enrolment_clean(spark, inbox, output)
    (row,) = read_exported_csv(output, CLEAN_EXPORT)
    assert list(row) == [name.upper() for name in clean_df.columns]
    assert (row["NOMBRE_CARRERA"], row["RATIO_PRIMER_ANO"]) == (
        'ARTE, "NUEVO"\nY MÁS',
        "1.0",
    )
    (report,) = read_stored_report(output, CLEAN_EXPORT)
    assert [
        report[name] for name in ("n_blank", "n_no_total", "n_zero", "n_inconsistent")
    ] == [1, 0, 1, 1]
