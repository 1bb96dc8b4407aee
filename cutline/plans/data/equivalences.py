"""Equivalence curves that convert school results to admission scores, since applicants may know either one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from cutline.domain import GRADE_COLUMNS
from cutline.functions.columns import all_not_null
from cutline.functions.curves import Curve
from cutline.operators.quantiles import compute_median_curve
from cutline.operators.skew import COPIES_COL
from cutline.plans.data.cohort import count_applicants
from cutline.runtime import collect_summary, materialise
from cutline.sources.workspace import Artefact, Workspace

CURVES = Artefact(
    "equivalence_curves", ("curve",), "struct<x:array<double>,y:array<double>>"
)

# Curve name -> (input grade column, output score column).
CURVE_COLUMNS = {
    "notas_a_nem": ("promedio_notas", "ptje_nem"),
    "psup_a_rank": ("porc_sup_notas", "ptje_ranking"),
}
CURVE_BINS = 40


def compute_curve_points(cohort: DataFrame) -> DataFrame:
    """Compute up to ``CURVE_BINS`` points per curve from frequency-weighted rows with all four grades non-null."""
    point_structs = [
        struct(lit(curve).alias("curve"), col(x_col).alias("x"), col(y_col).alias("y"))
        for curve, (x_col, y_col) in CURVE_COLUMNS.items()
    ]
    # Avoid a filter here: predicate pushdown would cause the grades to be parsed twice.
    observations = cohort.select(
        COPIES_COL, inline(when(all_not_null(GRADE_COLUMNS), array(*point_structs)))
    )
    return compute_median_curve(observations, ["curve"], CURVE_BINS, COPIES_COL)


def load_curve_points(workspace: Workspace) -> DataFrame:
    return workspace.read_artefact(CURVES).select(
        "curve", inline(arrays_zip("value.x", "value.y"))
    )


def load_curves(workspace: Workspace) -> dict[str, Curve]:
    use_stored = workspace.use_stored(CURVES.name)
    points_df = (
        load_curve_points(workspace)
        if use_stored
        else compute_curve_points(count_applicants(workspace, *GRADE_COLUMNS))
    )
    points = collect_summary(points_df, len(CURVE_COLUMNS) * CURVE_BINS)
    return {
        name: Curve((point.x, point.y) for point in points if point.curve == name)
        for name in CURVE_COLUMNS
    }


def equivalence_curves(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish the curves mapping grade average to grade score and class percentage to ranking score."""
    workspace = Workspace(spark, input_dir, output_dir)
    points = materialise(
        compute_curve_points(count_applicants(workspace, *GRADE_COLUMNS))
    )
    curves = points.groupBy("curve").agg(
        sort_array(collect_list(struct("x", "y"))).alias("points")
    )
    workspace.write_artefact(
        CURVES, curves, struct(_get_axis_values("x"), _get_axis_values("y"))
    )
    return points


def _get_axis_values(axis: str) -> Column:
    return col("points")[axis].alias(axis)
