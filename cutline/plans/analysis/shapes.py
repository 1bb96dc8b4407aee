"""Plot-ready distributions of the main measures: histograms, kernel densities and box plot statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cutline.domain import ACCESS_COLUMN
from cutline.functions.columns import percent
from cutline.functions.parsing import to_number
from cutline.functions.scoring import to_current_scale
from cutline.operators.distributions import histogram, estimate_kernel_density
from cutline.operators.joins import with_label
from cutline.operators.quantiles import BOX_PLOT_COLUMNS, compute_box_stats
from cutline.operators.reshape import unpivot_columns, union_with_tag
from cutline.operators.skew import COPIES_COL
from cutline.plans.analysis.applications import first_score
from cutline.plans.analysis.quality import PROFILE_MEASURES
from cutline.plans.data.first_choice import count_first_choices
from cutline.plans.data.history import LONG_YEAR, load_history_master
from cutline.plans.data.labels import load_school_types
from cutline.plans.data.preferences import is_first_choice
from cutline.plans.data.profiles import read_current_profiles
from cutline.sources.feeds import HISTORY, INSTITUTION_ENROLMENT
from cutline.sources.workspace import Workspace

HISTOGRAM_BINS = 60


def profile_score_histograms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of the current year's raw grades and regular-sitting scores, excluding zeros."""
    return histogram(
        _load_profile_measures(Workspace(spark, input_dir, output_dir)),
        ["variable"],
        HISTOGRAM_BINS,
    )


def profile_score_box_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for the current year's raw grades and regular-sitting scores, excluding zeros."""
    box_stats = compute_box_stats(
        _load_profile_measures(Workspace(spark, input_dir, output_dir)), ["variable"]
    )
    return box_stats.select("variable", *BOX_PLOT_COLUMNS)


def route_score_box_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for the weighted score by admission route, for years that record the route."""
    history_with_route = load_history_master(
        Workspace(spark, input_dir, output_dir)
    ).filter(isnotnull("tipo_pref"))
    return compute_box_stats(history_with_route, ["tipo_pref"], "ptje_pref").select(
        "tipo_pref", *BOX_PLOT_COLUMNS
    )


def outcome_score_histograms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of the weighted and ranking scores by first-choice admission outcome."""
    score_columns = "ptje_pref", "ptje_ranking"
    choice_counts = _count_choices_with_outcome(
        Workspace(spark, input_dir, output_dir), *score_columns
    )
    return histogram(
        unpivot_columns(
            choice_counts, score_columns, "variable", [ACCESS_COLUMN, COPIES_COL]
        ),
        ["variable", ACCESS_COLUMN],
        HISTOGRAM_BINS,
        weight=COPIES_COL,
    )


def outcome_score_density(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the kernel density of the weighted score by admission outcome.

    The densities overlap where the score alone cannot separate the outcomes.
    """
    choice_counts = _count_choices_with_outcome(
        Workspace(spark, input_dir, output_dir), "ptje_pref"
    )
    return estimate_kernel_density(
        choice_counts, [ACCESS_COLUMN], "ptje_pref", weight=COPIES_COL
    )


def school_type_nem_density(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the kernel density of the NEM score by school type for the current year's first-choice applicants."""
    workspace = Workspace(spark, input_dir, output_dir)
    choice_counts = count_first_choices(workspace, "grupo_dependencia", "ptje_nem")
    labelled_counts = with_label(
        choice_counts, "grupo_dependencia", load_school_types(workspace), how="inner"
    )
    return estimate_kernel_density(
        labelled_counts, ["grupo_dependencia", "label"], "ptje_nem", weight=COPIES_COL
    )


def history_histograms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of the two historical metrics: enrolment per record and first-choice score."""
    return histogram(
        _load_historical_metrics(Workspace(spark, input_dir, output_dir)),
        ["variable"],
        HISTOGRAM_BINS,
    )


def history_outlier_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics and the percentage of outliers for the two historical metrics."""
    box_stats = compute_box_stats(
        _load_historical_metrics(Workspace(spark, input_dir, output_dir)), ["variable"]
    )
    return box_stats.select(
        "variable", *BOX_PLOT_COLUMNS, percent("n_outliers", "n").alias("pct_outliers")
    )


def _load_profile_measures(workspace: Workspace) -> DataFrame:
    values = unpivot_columns(
        read_current_profiles(workspace),
        {name: to_number(name) for name in PROFILE_MEASURES},
        "variable",
    )
    return values.filter(col("value") > 0)


def _count_choices_with_outcome(workspace: Workspace, *score_columns: str) -> DataFrame:
    return count_first_choices(workspace, *score_columns, ACCESS_COLUMN).filter(
        isnotnull(ACCESS_COLUMN)
    )


def _load_historical_metrics(workspace: Workspace) -> DataFrame:
    """Load enrolment totals and first-choice scores, converting the scores to the current scale.

    ``LONG_YEAR`` is in long format, with one row per preference, so it is filtered to first choices.
    """
    first_choices = workspace.feed(HISTORY).filter(
        (col("anio") != LONG_YEAR) | is_first_choice()
    )
    metrics = {
        "total_matricula": workspace.feed(INSTITUTION_ENROLMENT).select(
            to_number("total_matricula").alias("value")
        ),
        "first_score": first_choices.filter(first_score() > 0).select(
            to_current_scale(first_score(), "anio").alias("value")
        ),
    }
    return union_with_tag("variable", metrics).filter(col("value") > 0)
