"""Admission cutoffs: the minimum weighted score admitted to each programme through the regular route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)

from cutline.domain import MASTER_YEARS, PREVIOUS_YEAR
from cutline.functions.columns import to_flag, row_sum
from cutline.plans.data.preferences import is_regular, is_selected, load_preferences
from cutline.runtime import materialise
from cutline.sources.workspace import Artefact, Workspace

CUTOFFS = Artefact("cutoffs", ("cod_carrera",), "struct<corte:double,cupos:bigint>")
CUTOFF_HISTORY = Artefact("cutoff_history", ("cod_carrera",), "map<string,double>")

# Maximum absolute change, in points, for a cutoff trend to be classified as stable.
STABLE_TREND_THRESHOLD = 3


def compute_cutoffs_and_intakes(preferences: DataFrame) -> DataFrame:
    """Compute the minimum score (``corte``) and count (``cupos``) of regular selections per year and programme."""
    return (
        preferences.filter(is_selected() & is_regular() & isnotnull("cod_carrera_pref"))
        .groupBy("anio", col("cod_carrera_pref").alias("cod_carrera"))
        .agg(F.min("ptje_pref").alias("corte"), count("*").alias("cupos"))
    )


def load_previous_year_cutoffs(workspace: Workspace) -> DataFrame:
    """Load each programme's previous-year ``corte`` and ``cupos``, the reference values for current applicants."""
    if workspace.use_stored(CUTOFFS.name):
        return workspace.read_artefact(CUTOFFS).select(
            col("cod_carrera").cast("bigint"), "value.*"
        )
    return _filter_previous_year(
        compute_cutoffs_and_intakes(load_preferences(workspace))
    )


def compute_cutoff_trends(cutoffs: DataFrame) -> DataFrame:
    """Pivot cutoffs to one row per programme, rounded to one decimal, and add the earliest-to-latest change."""
    cutoff_cols = [f"corte_{year}" for year in MASTER_YEARS]
    pivot_exprs = [
        F.max(when(col("anio") == year, F.round("corte", 1))).alias(name)
        for year, name in zip(MASTER_YEARS, cutoff_cols)
    ]
    delta_expr = F.round(coalesce(*reversed(cutoff_cols)) - coalesce(*cutoff_cols), 1)
    delta = col("delta")
    trend = when(delta > STABLE_TREND_THRESHOLD, "harder").when(
        delta < -STABLE_TREND_THRESHOLD, "easier"
    )
    return (
        cutoffs.filter(col("anio").isin(*MASTER_YEARS) & isnotnull("corte"))
        .groupBy("cod_carrera")
        .agg(*pivot_exprs)
        .withColumn(
            "n_years", row_sum(to_flag(isnotnull(name)) for name in cutoff_cols)
        )
        .withColumn("delta", when(col("n_years") > 1, delta_expr))
        .withColumn("trend", trend.when(delta.isNotNull(), "stable"))
    )


def programme_cutoffs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each programme's yearly cutoff and intake, and publish the previous-year values for the advice jobs."""
    workspace = Workspace(spark, input_dir, output_dir)
    cutoffs = materialise(compute_cutoffs_and_intakes(load_preferences(workspace)))
    workspace.write_artefact(
        CUTOFFS, _filter_previous_year(cutoffs), struct("corte", "cupos")
    )
    return cutoffs


def cutoff_history_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each programme's three-year trend as harder, easier or stable, and publish its cutoff history."""
    workspace = Workspace(spark, input_dir, output_dir)
    trends = materialise(
        compute_cutoff_trends(compute_cutoffs_and_intakes(load_preferences(workspace)))
    )
    years = lit([str(year) for year in MASTER_YEARS])
    cutoffs_by_year = map_from_arrays(
        years, array(*[f"corte_{year}" for year in MASTER_YEARS])
    )
    workspace.write_artefact(
        CUTOFF_HISTORY,
        trends,
        map_filter(cutoffs_by_year, lambda _, cutoff: cutoff.isNotNull()),
    )
    return trends


def _filter_previous_year(cutoffs: DataFrame) -> DataFrame:
    return cutoffs.filter(col("anio") == PREVIOUS_YEAR).drop("anio")
