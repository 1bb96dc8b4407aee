"""Test stream recovery by restarting between input files, including once just before a batch is committed."""

from pathlib import Path
from cutline.sources.feeds import PREFERENCES, REQUESTS
from cutline.streaming.cutoffs import LIVE_CUTOFFS, stream_programme_cutoffs
from tests.support import assert_same_rows, latest_version_dir, write_feed


def delete_batch_commit(output_dir: Path, query_name: str, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a failure after the write but before the commit."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "stream_progress" / query_name / "commits" / file_name).unlink()


def make_selected_preference(
    year: int, programme_code: int | None, score: str, route: str = "REGULAR"
) -> dict:
    return {
        "anio": year,
        "cod_carrera_pref": programme_code,
        "estado_pref": 24,
        "tipo_pref": route,
        "ptje_pref": score,
    }


def test_cutoffs_include_late_rows_and_count_each_batch_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch = [
        make_selected_preference(2026, 1, "600,5"),
        make_selected_preference(2026, 2, "junk"),
        make_selected_preference(2026, 1, "1", route="PACE"),
    ]
    write_feed(input_dir, PREFERENCES, first_batch)
    assert_same_rows(
        stream_programme_cutoffs(spark, input_dir, output_dir),
        [(2026, 1, 600.5, 1), (2026, 2, None, 1)],
    )

    delete_batch_commit(output_dir, LIVE_CUTOFFS, 0)
    second_batch = [
        first_batch[0],
        make_selected_preference(2026, 1, "590"),
        make_selected_preference(2024, 1, "0"),
        make_selected_preference(2026, None, "500"),
    ]
    write_feed(input_dir, PREFERENCES, second_batch, "preferences_2.parquet")
    expected = [(2026, 1, 590.0, 3), (2026, 2, None, 1), (2024, 1, 0.0, 1)]
    assert_same_rows(stream_programme_cutoffs(spark, input_dir, output_dir), expected)

    version_dir = latest_version_dir(output_dir, LIVE_CUTOFFS)
    write_feed(input_dir, PREFERENCES, [first_batch[2]], "preferences_3.parquet")
    assert_same_rows(stream_programme_cutoffs(spark, input_dir, output_dir), expected)
    assert latest_version_dir(output_dir, LIVE_CUTOFFS) == version_dir
