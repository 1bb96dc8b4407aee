"""Aggregates of the first-choice table for charting current-year first-preference admission outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from cutline.domain import ACCESS_COLUMN, GRADE_SCORE_COLUMNS, MANDATORY_TESTS
from cutline.functions.columns import percent
from cutline.operators.aggregates import (
    compute_correlations,
    compute_group_rate,
    compute_stage_funnel,
)
from cutline.operators.distributions import compute_density_grid, count_by_band
from cutline.operators.joins import with_label
from cutline.operators.quantiles import BOX_PLOT_COLUMNS, compute_box_stats, describe
from cutline.operators.reshape import unpivot_columns
from cutline.operators.skew import COPIES_COL
from cutline.plans.data.first_choice import count_first_choices
from cutline.plans.data.labels import load_region_labels, load_school_types
from cutline.runtime import local_table
from cutline.sources.workspace import Workspace

CORRELATED_MEASURES = (
    *GRADE_SCORE_COLUMNS,
    *MANDATORY_TESTS,
    "ptje_pref",
    "promedio_notas",
    "porc_sup_notas",
)
COMPARED_SCORES = (*GRADE_SCORE_COLUMNS, *MANDATORY_TESTS, "hcsoc", "cien", "ptje_pref")
BOX_PLOT_SCORES = ("ptje_nem", "mate1", "clec")
PYRAMID_BANDS = range(400, 1025, 25)
GRID_CELLS = 45
# High achievers exceed this threshold in both the grade score and the reading test.
HIGH_SCORE_THRESHOLD = 700
OTHER_SCHOOL_TYPE = "Otro"


def admission_stage_funnel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count first preferences at each funnel stage: listed, scored and selected."""
    stages = {
        "listed": lit(True),
        "scored": isnotnull("ptje_pref"),
        "selected": col(ACCESS_COLUMN) == 1,
    }
    choices = count_first_choices(
        Workspace(spark, input_dir, output_dir), "ptje_pref", ACCESS_COLUMN
    )
    return compute_stage_funnel(choices, stages, COPIES_COL)


def access_correlations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank seven academic measures by their correlation with access, in ascending order."""
    choices = count_first_choices(
        Workspace(spark, input_dir, output_dir), *CORRELATED_MEASURES, ACCESS_COLUMN
    )
    position = row_number().over(Window.orderBy(asc_nulls_last("r"), "variable_a"))
    return compute_correlations(
        choices, [(name, ACCESS_COLUMN) for name in CORRELATED_MEASURES], COPIES_COL
    ).select(col("variable_a").alias("variable"), "n", "r", position.alias("position"))


def access_share_by_group(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute access rates by school type, region and route, and for high achievers versus all applicants."""
    workspace = Workspace(spark, input_dir, output_dir)
    dimensions = "grupo_dependencia", "codigo_region", "tipo_pref"
    choices_with_outcome = count_first_choices(
        workspace, *dimensions, "ptje_nem", "clec", ACCESS_COLUMN
    ).filter(isnotnull(ACCESS_COLUMN))
    is_high_achiever = (
        (col("ptje_nem") > HIGH_SCORE_THRESHOLD) & (col("clec") > HIGH_SCORE_THRESHOLD)
    ).alias("achieves")
    group_rates = compute_group_rate(
        choices_with_outcome, [*dimensions, is_high_achiever], ACCESS_COLUMN, COPIES_COL
    )
    group_rates = with_label(
        group_rates, "grupo_dependencia", load_school_types(workspace), "school_type"
    )
    group_rates = with_label(
        group_rates, "codigo_region", load_region_labels(workspace), "region"
    )

    always_true = lit(True)
    group_structs = [
        when(condition, struct(lit(dimension).alias("dimension"), label.alias("label")))
        for dimension, label, condition in (
            (
                "school_type",
                coalesce("school_type", lit(OTHER_SCHOOL_TYPE)),
                always_true,
            ),
            ("region", col("region"), isnotnull("region")),
            ("route", col("tipo_pref"), always_true),
            ("segment", lit("all"), always_true),
            ("segment", lit("high_achievers"), col("achieves")),
        )
    ]
    return (
        group_rates.select(
            inline(array_compact(array(*group_structs))), "n", "n_selected"
        )
        .groupBy("dimension", "label")
        .agg(F.sum("n").alias("n"), F.sum("n_selected").alias("n_selected"))
        .withColumn("pct_selected", percent("n_selected", "n"))
        .withColumn("pct_not_selected", percent(col("n") - col("n_selected"), "n"))
    )


def outcome_profile_comparison(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mean and median scores between applicants selected and not selected for their first preference."""
    choices = count_first_choices(
        Workspace(spark, input_dir, output_dir), *COMPARED_SCORES, ACCESS_COLUMN
    )
    scores = unpivot_columns(
        choices.filter(isnotnull(ACCESS_COLUMN)),
        COMPARED_SCORES,
        "variable",
        [ACCESS_COLUMN, COPIES_COL],
    )
    score_stats = describe(scores, ["variable", ACCESS_COLUMN], weight=COPIES_COL)
    aggregates = []
    for statistic in ("mean", "median"):
        selected, not_selected = (
            F.max(when(col(ACCESS_COLUMN) == outcome, col(statistic)))
            for outcome in (1, 0)
        )
        exprs_by_suffix = {
            "selected": selected,
            "other": not_selected,
            "diff": selected - not_selected,
        }
        aggregates += [
            expr.alias(f"{statistic}_{suffix}")
            for suffix, expr in exprs_by_suffix.items()
        ]
    variables = local_table(spark, zip(COMPARED_SCORES), "variable string")
    return variables.join(
        score_stats.groupBy("variable").agg(*aggregates), "variable", "left"
    )


def score_box_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of the grade score and mandatory tests per school type, overall and by outcome."""
    workspace = Workspace(spark, input_dir, output_dir)
    keys = ["variable", "grupo_dependencia", "outcome"]
    choices = count_first_choices(
        workspace, *BOX_PLOT_SCORES, "grupo_dependencia", ACCESS_COLUMN
    )
    scores = unpivot_columns(
        choices,
        BOX_PLOT_SCORES,
        "variable",
        ["grupo_dependencia", ACCESS_COLUMN, COPIES_COL],
    )
    counts = scores.groupBy(scores.drop(COPIES_COL).columns).agg(
        F.sum(COPIES_COL).alias(COPIES_COL)
    )
    counts = with_label(
        counts, "grupo_dependencia", load_school_types(workspace), how="left_semi"
    )
    outcome_label = when(col(ACCESS_COLUMN) == 1, "selected").when(
        col(ACCESS_COLUMN) == 0, "not_selected"
    )
    counts_by_outcome = counts.withColumn(
        "outcome", explode(array_compact(array(lit("all"), outcome_label)))
    )
    return compute_box_stats(counts_by_outcome, keys, weight=COPIES_COL).select(
        *keys, *BOX_PLOT_COLUMNS
    )


def score_pyramid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count selected and unselected applicants in 25-point bands of the weighted score."""
    count_conditions = {
        "n_selected": col(ACCESS_COLUMN) == 1,
        "n_not_selected": col(ACCESS_COLUMN) == 0,
    }
    choices = count_first_choices(
        Workspace(spark, input_dir, output_dir), "ptje_pref", ACCESS_COLUMN
    )
    return count_by_band(
        choices, "ptje_pref", PYRAMID_BANDS, count_conditions, COPIES_COL
    )


def nem_score_density_grid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 2D histogram of total and selected applicants by grade score and weighted score."""
    count_conditions = {"n": lit(True), "n_selected": col(ACCESS_COLUMN) == 1}
    choices = count_first_choices(
        Workspace(spark, input_dir, output_dir), "ptje_nem", "ptje_pref", ACCESS_COLUMN
    )
    return compute_density_grid(
        choices, "ptje_nem", "ptje_pref", GRID_CELLS, count_conditions, COPIES_COL
    )
