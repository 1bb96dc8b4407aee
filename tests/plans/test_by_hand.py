"""Test jobs on small synthetic inputs against manually calculated results."""

import math
from statistics import NormalDist, fmean

import pytest

from cutline.cli import find_jobs
from cutline.plans.analysis.shapes import (
    history_histograms,
    history_outlier_report,
    outcome_score_density,
    outcome_score_histograms,
    profile_score_box_stats,
    profile_score_histograms,
    route_score_box_stats,
    school_type_nem_density,
)
from cutline.plans.data.audit import master_trace_audit
from cutline.sources import feeds
from cutline.sources.store import Store
from tests.support import assert_same_rows, write_feed

N_DUPLICATES = 60_000
PREFERENCE = {
    "id_aux": "a",
    "orden_pref": 1,
    "cod_carrera_pref": 7,
    "estado_pref": 24,
    "tipo_pref": "REGULAR",
}
PROFILE = {
    "id_aux": "a",
    "anio": 2026,
    "grupo_dependencia": "3",
    "codigo_region": "5",
    **dict.fromkeys(
        ["ptje_nem", "ptje_ranking", "clec_reg_actual", "mate1_reg_actual"], "700"
    ),
    **dict.fromkeys(["promedio_notas", "porc_sup_notas"], "6"),
}
SINGLE_APPLICANT_FEEDS = {
    "preferences": [
        PREFERENCE | {"anio": 2025, "ptje_pref": "600"},
        PREFERENCE | {"anio": 2026, "ptje_pref": "650"},
    ],
    "applicant_profiles": [PROFILE],
    "programme_offer": [
        {"fila": 1, "codigo_carrera": 7, "pct_notas": 60.0, "pct_leng": 40.0}
    ],
    "codebook_lines": [
        {"fila": 1, "celda_1": "GRUPO_DEPENDENCIA"},
        {"fila": 2, "celda_1": "3. Municipal"},
    ],
    "advice_requests": [
        {"request_id": 1, "cod_carrera": 7, "ptje_pref_override": 640.0}
    ],
}


def write_input_feeds(input_dir, **overrides) -> str:
    for name, feed in feeds.FEEDS.items():
        write_feed(input_dir, feed, (SINGLE_APPLICANT_FEEDS | overrides).get(name, []))
    return str(input_dir)


@pytest.fixture(scope="module")
def flooded(tmp_path_factory) -> str:
    """Skewed input: one applicant duplicated in both tables for two years, so the join is too large to materialise."""
    feed_rows = {
        "preferences": SINGLE_APPLICANT_FEEDS["preferences"],
        "applicant_profiles": [PROFILE, PROFILE | {"anio": 2025}],
    }
    return write_input_feeds(
        tmp_path_factory.mktemp("flooded"),
        **{name: rows * N_DUPLICATES for name, rows in feed_rows.items()},
    )


@pytest.fixture(scope="module")
def three_people(tmp_path_factory) -> str:
    """Two selected municipal-school applicants, and one waitlisted with an unknown school type and no NEM score."""
    applicants = [
        ("a", 24, "3", "600", "600"),
        ("b", 24, "3", "720", "720"),
        ("c", 25, "9", "500", "0"),
    ]
    preferences = []
    profiles = [PROFILE | {"id_aux": "last year", "anio": 2025}]
    for applicant_id, status, school_type, score, nem_score in applicants:
        preferences.append(
            PREFERENCE
            | {
                "id_aux": applicant_id,
                "anio": 2026,
                "estado_pref": status,
                "ptje_pref": score,
            }
        )
        scores = {"ptje_nem": nem_score, "clec_reg_actual": score}
        profiles.append(
            PROFILE
            | scores
            | {"id_aux": applicant_id, "grupo_dependencia": school_type}
        )
    return write_input_feeds(
        tmp_path_factory.mktemp("three_people"),
        preferences=preferences,
        applicant_profiles=profiles,
    )


@pytest.mark.parametrize(
    ("job", "count", "expected"),
    [
        ("programme_margin_outcomes", "n_above", N_DUPLICATES**2),
        ("margin_rule_report", "tp", N_DUPLICATES**2),
        ("margin_roc_curve", "tp", N_DUPLICATES**2),
        ("weighted_score_reconciliation", "n_off", N_DUPLICATES**2),
        ("admission_stage_funnel", "n", N_DUPLICATES**2),
        ("access_correlations", "n", N_DUPLICATES**2),
        ("outcome_score_histograms", "n", N_DUPLICATES**2),
        ("equivalence_curves", "n_rows", 2 * N_DUPLICATES**2),
    ],
)
def test_summaries_count_duplicate_key_pairs_without_join_explosion(
    spark, flooded, job, count, expected
):
    assert (
        max(row[count] for row in find_jobs()[job](spark, flooded).collect())
        == expected
    )


def test_historical_first_score_uses_only_first_preferences_on_common_scale(
    spark, tmp_path
):
    legacy_scale_row = {"anio": 2018, "ptje_pref01": "850"}
    first_preference = {"anio": 2024, "orden_pref": 1, "ptje_pref": "400"}
    second_preference = {"anio": 2024, "orden_pref": 2, "ptje_pref": "50"}
    input_dir = write_input_feeds(
        tmp_path,
        applications_history=[legacy_scale_row, first_preference, second_preference],
    )
    expected_stats = ("first_score", 2, 400.0, 550.0, 700.0, 850.0, 1000.0, 0, 0.0)
    assert_same_rows(history_outlier_report(spark, input_dir), [expected_stats])
    nonempty_bins_df = history_histograms(spark, input_dir).filter("n > 0")
    assert_same_rows(
        nonempty_bins_df.select("bin_start", "n"), [(400.0, 1), (990.0, 1)]
    )


def test_route_box_stats_detect_low_outlier(spark, tmp_path):
    preferences = [
        PREFERENCE | {"anio": 2026, "ptje_pref": score}
        for score in ("100", "600", "610", "620", "630")
    ]
    box_stats_df = route_score_box_stats(
        spark, write_input_feeds(tmp_path, preferences=preferences)
    )
    assert_same_rows(
        box_stats_df, [("REGULAR", 5, 600.0, 600.0, 610.0, 620.0, 630.0, 1)]
    )


def test_profile_score_distributions_exclude_zeros_and_other_years(spark, three_people):
    box_stats_df = profile_score_box_stats(spark, three_people).filter(
        "variable = 'ptje_nem'"
    )
    assert_same_rows(
        box_stats_df, [("ptje_nem", 2, 600.0, 630.0, 660.0, 690.0, 720.0, 0)]
    )
    nonempty_bins_df = profile_score_histograms(spark, three_people).filter(
        "variable = 'ptje_nem' AND n > 0"
    )
    assert_same_rows(
        nonempty_bins_df,
        [("ptje_nem", 0, 600.0, 1, 0.25), ("ptje_nem", 59, 718.0, 1, 0.25)],
    )


def test_histograms_bin_per_outcome_and_centre_single_score(spark, three_people):
    nonempty_bins_df = (
        outcome_score_histograms(spark, three_people)
        .filter("variable = 'ptje_pref' AND n > 0")
        .drop("variable")
    )
    assert_same_rows(
        nonempty_bins_df,
        [(1, 0, 600.0, 1, 0.25), (1, 59, 718.0, 1, 0.25), (0, 30, 500.0, 1, 60.0)],
    )


@pytest.mark.parametrize(
    ("job", "group"),
    [(outcome_score_density, [1]), (school_type_nem_density, ["3", "Municipal"])],
)
def test_kde_averages_gaussian_kernels_and_skips_single_score_groups(
    spark, three_people, job, group
):
    bandwidth = 60 * math.sqrt(2) * 2**-0.2
    kernels = [NormalDist(score, bandwidth) for score in (600, 720)]
    grid = [600 - 3 * bandwidth + i * (120 + 6 * bandwidth) / 199 for i in range(200)]
    expected = [
        (*group, i, x, bandwidth, fmean(kernel.pdf(x) for kernel in kernels))
        for i, x in enumerate(grid)
    ]
    assert_same_rows(job(spark, three_people), expected)


def test_audit_matches_duplicates_one_to_one_and_detects_cutoff_mismatch(
    spark, table, tmp_path
):
    input_dir = write_input_feeds(
        tmp_path / "in",
        preferences=[PREFERENCE | {"anio": 2025, "ptje_pref": "600,0"}] * 3,
    )
    schema = feeds.PREFERENCES.schema.replace("ptje_pref string", "ptje_pref double")
    rows = [("a", 2025, 1, 7, 24, "REGULAR", score) for score in (600.0, 590.0)]
    Store(spark, str(tmp_path / "out")).write_table("copy", table(rows, schema))
    expected = [
        ("preference_master_build", 2025, 7, 3, 3, 0, 0, 3, 3, 600.0, 600.0, True),
        ("admissions_history_master", 2025, 7, 3, 0, 3, 0, 3, 0, 600.0, None, False),
        ("copy", 2025, 7, 3, 2, 2, 1, 3, 2, 600.0, 590.0, False),
    ]
    assert_same_rows(
        master_trace_audit(spark, input_dir, tmp_path / "out", other_masters=["copy"]),
        expected,
    )
