import pytest

from cutline.cli import find_jobs, main
from cutline.plans.data import sql
from cutline.sources.store import Store
from tests.support import assert_matches_sql, read_stored_report


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[::2] == list(find_jobs())
    assert all(description.endswith(".") for description in lines[1::2])


def test_run_prints_and_saves_result(spark, invented, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "programme_cutoffs",
                "--input",
                invented,
                "--output",
                str(tmp_path),
                "--save",
            ]
        )
        == 0
    )
    assert "cod_carrera" in capsys.readouterr().out
    saved_df = Store(spark, str(tmp_path)).read_table("results/programme_cutoffs")
    assert_matches_sql(saved_df, sql.PROGRAMME_CUTOFFS, invented)


def test_parameter_is_passed_only_to_jobs_that_accept_it(spark, invented, tmp_path):
    common_args = [
        "--input",
        invented,
        "--output",
        str(tmp_path),
        "--set",
        "years=[2025]",
    ]
    assert (
        main(["run", "preference_master_build", "catalogue_build", *common_args]) == 0
    )
    assert [
        row["anio"] for row in read_stored_report(tmp_path, "preference_master")
    ] == [2025]
    with pytest.raises(SystemExit):
        main(["run", "catalogue_build", *common_args])


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "catalogue_build",
                "--input",
                str(tmp_path / "absent"),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert "programme_offer is missing" in capsys.readouterr().err
