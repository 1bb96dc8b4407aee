"""Baseline for model evaluation: how well the margin to last year's cutoff predicts admission on its own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from cutline.domain import ACCESS_COLUMN, CURRENT_YEAR, MARGIN_DECIMALS, PREVIOUS_YEAR
from cutline.functions.statistics import weighted_count, weighted_mean
from cutline.models.isotonic import isotonic_rates
from cutline.operators.evaluation import (
    compute_classification_report,
    compute_ranking_metrics,
    compute_threshold_curve,
)
from cutline.operators.skew import COPIES_COL
from cutline.plans.data.cohort import count_margins, filter_by_year
from cutline.sources.workspace import Workspace


def programme_margin_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute admission rates for applicants at or above last year's cutoff and below it, per cohort and programme."""
    cohort = count_margins(Workspace(spark, input_dir, output_dir)).filter(
        isnotnull("cod_carrera_pref")
    )
    conditions = {"above": col("margen_corte") >= 0, "below": col("margen_corte") < 0}
    return cohort.groupBy(
        "cohorte", "cod_carrera_pref", "corte_anterior", "cupos_anterior"
    ).agg(
        weighted_count(COPIES_COL).alias("n"),
        *[
            weighted_count(COPIES_COL, condition).alias(f"n_{side}")
            for side, condition in conditions.items()
        ],
        *[
            weighted_mean(when(condition, col(ACCESS_COLUMN)), COPIES_COL).alias(
                f"rate_{side}"
            )
            for side, condition in conditions.items()
        ],
    )


def margin_ranking_quality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact ROC-AUC and average precision of the margin for each cohort."""
    return compute_ranking_metrics(
        _load_margins(Workspace(spark, input_dir, output_dir)),
        ["cohorte"],
        "margen",
        ACCESS_COLUMN,
        COPIES_COL,
    )


def margin_roc_curve(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the current year's ROC and precision-recall curves at every margin threshold."""
    margins = filter_by_year(
        _load_margins(Workspace(spark, input_dir, output_dir)), CURRENT_YEAR
    )
    curve = compute_threshold_curve(margins, [], "margen", ACCESS_COLUMN, COPIES_COL)
    return curve.select("point", "threshold", "tp", "fp", "tpr", "fpr", "precision")


def margin_rule_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix and classification report for predicting admission when the margin is >= 0."""
    margins = _load_margins(Workspace(spark, input_dir, output_dir))
    return compute_classification_report(
        margins, ["cohorte"], col("margen_corte") >= 0, ACCESS_COLUMN, COPIES_COL
    )


def margin_isotonic_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the admission probability for each margin observed last year using isotonic regression."""
    margins = filter_by_year(
        _load_margins(Workspace(spark, input_dir, output_dir)), PREVIOUS_YEAR
    )
    return isotonic_rates(margins, "margen", ACCESS_COLUMN, COPIES_COL)


def _load_margins(workspace: Workspace) -> DataFrame:
    margins = count_margins(workspace).filter(isnotnull("margen_corte"))
    return margins.withColumn("margen", F.round("margen_corte", MARGIN_DECIMALS))
