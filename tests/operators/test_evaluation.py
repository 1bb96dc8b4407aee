from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from cutline.operators.evaluation import (
    accuracy,
    compute_interval_metrics,
    brier_score,
    compute_calibration_curve,
    compute_classification_report,
    r_squared,
    compute_ranking_metrics,
    compute_threshold_curve,
)
from tests.brute_force import average_precision, quantile_groups, roc_auc
from tests.support import assert_same_rows

random = Random(3)
SCORES = [round(random.random(), 2) for _ in range(300)] + [0.5] * 150
OUTCOMES = [int(random.random() < score) for score in SCORES]


@pytest.fixture
def predictions(table):
    return table(zip(SCORES, OUTCOMES), "p double, y int")


def test_ranking_metrics_are_exact_with_ties(predictions, any_partitioning):
    expected = (
        len(SCORES),
        sum(OUTCOMES),
        roc_auc(SCORES, OUTCOMES),
        average_precision(SCORES, OUTCOMES),
    )
    assert_same_rows(compute_ranking_metrics(predictions, [], "p", "y"), [expected])


def test_ranking_metrics_are_null_for_single_class(predictions):
    per_class_df = compute_ranking_metrics(
        predictions.withColumn("key", col("y")), ["key"], "p", "y"
    )
    assert (
        per_class_df.select("auc_roc", "average_precision").collect()
        == [(None, None)] * 2
    )


def test_threshold_curve_has_one_point_per_distinct_score(table):
    df = table([(0.9, 1), (0.5, 0), (0.5, 1), (0.1, 0)], "p double, y int")
    curve_df = compute_threshold_curve(df, [], "p", "y").select(
        "point", "threshold", "tpr", "fpr", "precision"
    )
    assert_same_rows(
        curve_df,
        [(1, 0.9, 0.5, 0.0, 1.0), (2, 0.5, 1.0, 0.5, 2 / 3), (3, 0.1, 1.0, 1.0, 0.5)],
    )


def test_unpredicted_label_has_zero_precision_recall_and_f1(table):
    report_df = compute_classification_report(
        table(zip([1, 1, 1, 0]), "y int"), [], lit(True), "y"
    )
    assert_same_rows(
        report_df,
        [
            (0, 0, 0, 1, 3, 1, 0.0, 0.0, 0.0, 0.75),
            (1, 3, 1, 0, 0, 3, 0.75, 1.0, 6 / 7, 0.75),
        ],
    )


def test_calibration_bins_are_numbered_without_gaps(predictions, any_partitioning):
    expected = [
        (
            bin_number,
            len(group),
            fmean(group),
            fmean(y for p, y in zip(SCORES, OUTCOMES) if p in group),
        )
        for bin_number, group in enumerate(quantile_groups(SCORES, 10), start=1)
    ]
    assert len(expected) < 10
    assert_same_rows(compute_calibration_curve(predictions, [], "p", "y"), expected)


def test_brier_score_accuracy_and_r_squared(table):
    df = table([(0.5, 1), (0.0, 0), (1.0, 1), (0.5, 0)], "p double, y int")
    assert_same_rows(
        df.agg(brier_score("p", "y"), accuracy("p", "y"), r_squared("p", "y")),
        [(0.125, 0.75, 0.5)],
    )


def test_interval_coverage_includes_bounds(table):
    intervals_df = table(
        [(10.0, 10.0, 14.0, 20.0), (50.0, 10.0, 20.0, 40.0)],
        "y double, low double, mid double, high double",
    )
    assert compute_interval_metrics(
        intervals_df, [], "y", "low", "mid", "high"
    ).collect() == [(2, 0.5, 17, 20)]
