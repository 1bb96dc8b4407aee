"""Reports on how profile cleaning affects the current year's scores, and on correlations between scores."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cutline.domain import GRADE_SCORE_COLUMNS, MANDATORY_TESTS, TESTS
from cutline.functions.columns import all_not_null, percent
from cutline.functions.parsing import to_number
from cutline.operators.aggregates import compute_correlations, count_rows
from cutline.operators.distributions import histogram
from cutline.operators.quantiles import winsorise
from cutline.operators.reshape import unpivot_columns, union_with_tag
from cutline.plans.data.profiles import (
    read_current_profiles,
    load_profile_master,
    get_sitting_scores,
)
from cutline.runtime import local_table
from cutline.sources.workspace import Workspace

# Output count column for each exam sitting, in order of precedence.
SOURCE_COUNT_COLUMNS = ("n_regular", "n_winter", "n_previous")
PLOTTED_SCORES = (*GRADE_SCORE_COLUMNS, *MANDATORY_TESTS, "hcsoc", "cien")
CORRELATED_SCORES = (*GRADE_SCORE_COLUMNS, *TESTS, "promedio_notas")
HISTOGRAM_BINS = 50


def rescue_treatment_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each test, count scores by source sitting, dropped applicants, and retained applicants with a score."""
    raw_profiles = read_current_profiles(Workspace(spark, input_dir, output_dir))
    source_sittings = [
        coalesce(
            *[
                when(score.isNotNull(), index)
                for index, score in enumerate(get_sitting_scores(test))
            ]
        ).alias(test)
        for test in TESTS
    ]
    pattern_counts = count_rows(
        raw_profiles.select(source_sittings), *TESTS
    ).withColumn("kept", all_not_null(MANDATORY_TESTS))
    sitting = col("sitting")
    is_retained = col("kept")
    conditions = {
        "n_in": lit(True),
        **{name: sitting == index for index, name in enumerate(SOURCE_COUNT_COLUMNS)},
        "n_missing": sitting.isNull(),
        "n_dropped": ~is_retained,
        "n_covered": is_retained & sitting.isNotNull(),
    }
    counts = (
        unpivot_columns(pattern_counts, TESTS, "test", ["kept", "n_rows"], "sitting")
        .groupBy("test")
        .agg(
            *[
                F.sum(when(condition, col("n_rows"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return (
        local_table(spark, zip(TESTS), "test string")
        .join(counts, "test", "left")
        .fillna(0)
        .withColumn("pct_covered", percent("n_covered", col("n_in") - col("n_dropped")))
    )


def rescue_histograms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute histograms of six scores before and after cleaning, to check that their distributions are preserved."""
    workspace = Workspace(spark, input_dir, output_dir)
    raw_scores = {
        name: to_number(f"{name}_reg_actual" if name in TESTS else name)
        for name in PLOTTED_SCORES
    }
    scores_by_stage = {
        "before": unpivot_columns(
            read_current_profiles(workspace), raw_scores, "variable"
        ).filter(col("value") > 0),
        "after": unpivot_columns(
            load_profile_master(workspace), PLOTTED_SCORES, "variable"
        ),
    }
    return histogram(
        union_with_tag("stage", scores_by_stage), ["variable", "stage"], HISTOGRAM_BINS
    )


def nem_winsorise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Winsorise the NEM grade score at its 1st and 99th percentiles, capping outliers instead of dropping them."""
    workspace = Workspace(spark, input_dir, output_dir)
    scores = (
        load_profile_master(workspace)
        .select("id_aux", "ptje_nem")
        .filter(col("ptje_nem") > 0)
    )
    winsorised, bounds = winsorise(scores, "ptje_nem", "ptje_nem_capped")
    ranges = [("before", bounds.min, bounds.max), ("after", bounds.low, bounds.high)]
    workspace.report(
        "nem_winsorise",
        local_table(spark, ranges, "stage string, min double, max double"),
    )
    return winsorised.withColumns(
        {"p01": lit(bounds.low).cast("double"), "p99": lit(bounds.high).cast("double")}
    )


def score_correlation_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate every pair of grades and test scores in the profile master, excluding nulls pairwise."""
    master = load_profile_master(Workspace(spark, input_dir, output_dir))
    return compute_correlations(master, list(combinations(CORRELATED_SCORES, 2)))
