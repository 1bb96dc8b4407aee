"""Analysis of higher education enrolment by year, location, institution type and field of study."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    when,
)

from cutline.functions.columns import or_zero, percent
from cutline.operators.aggregates import count_rows
from cutline.operators.joins import join_summary, with_group_aggregates
from cutline.operators.ordering import top_k
from cutline.operators.reshape import unpivot_columns
from cutline.plans.data.institutions import (
    clean_enrolment,
    build_cleaning_conditions,
    load_clean_enrolment,
    parse_enrolment,
)
from cutline.sources.feeds import INSTITUTION_ENROLMENT
from cutline.sources.workspace import Workspace

HEADCOUNT_COLUMNS = {
    "total": "total_matricula",
    "mujeres": "total_mujeres",
    "hombres": "total_hombres",
    "primer_ano": "total_primer_ano",
}
DIMENSIONS = (
    "nombre_region",
    "clasificacion_institucion",
    "acreditacion_institucional",
    "modalidad",
    "jornada",
)
# Maps each ranking to its grouping column and top-N limit.
RANKINGS = {"comuna": ("nombre_comuna", 10), "institucion": ("nombre_institucion", 15)}
DISTINCT_COUNT_COLUMNS = {
    "n_years": "anio",
    "n_institutions": "nombre_institucion",
    "n_careers": "nombre_carrera",
    "n_communes": "nombre_comuna",
    "n_regions": "nombre_region",
}


def institution_clean_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of the rows dropped or capped during cleaning and the distinct entities remaining."""
    parsed = parse_enrolment(
        Workspace(spark, input_dir, output_dir).feed(INSTITUTION_ENROLMENT)
    )
    cleaning_counts = count_rows(
        parsed, **build_cleaning_conditions()
    ).withColumnRenamed("n_rows", "n_in")
    entity_cols = {
        entity: col(column).cast("string")
        for entity, column in DISTINCT_COUNT_COLUMNS.items()
    }
    distinct_entities = (
        unpivot_columns(clean_enrolment(parsed), entity_cols, "entity")
        .dropna()
        .distinct()
    )
    return join_summary(
        cleaning_counts,
        distinct_entities.agg(
            *[
                count_if(col("entity") == name).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ]
        ),
        [],
    )


def enrolment_yearly_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate total, first-year and per-gender enrolment by year, overall and by institution class."""
    enrolment = load_clean_enrolment(Workspace(spark, input_dir, output_dir)).filter(
        isnotnull("anio")
    )
    keys = ["anio", "clasificacion_institucion"]
    totals = enrolment.groupingSets([keys, ["anio"]], *keys).agg(
        (grouping("clasificacion_institucion") == 1).alias("overall"),
        count("*").alias("n_rows"),
        *_sum_headcounts(*HEADCOUNT_COLUMNS),
    )
    return totals.select(
        when(col("overall"), "all").otherwise("class").alias("scope"),
        "anio",
        when(col("overall"), "")
        .otherwise(col("clasificacion_institucion"))
        .alias("clasificacion"),
        "n_rows",
        *HEADCOUNT_COLUMNS,
        percent("mujeres", "total").alias("pct_mujeres"),
        percent("hombres", "total").alias("pct_hombres"),
    )


def enrolment_by_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down row and student counts by region, institution class, accreditation, teaching mode and shift."""
    enrolment = load_clean_enrolment(Workspace(spark, input_dir, output_dir))
    group_totals = (
        unpivot_columns(enrolment, DIMENSIONS, "dimension", ["total_matricula"])
        .groupBy("dimension", "value")
        .agg(count("*").alias("n_rows"), *_sum_headcounts("total"))
    )
    dimension_aggregates = (
        F.sum("n_rows").alias("all_rows"),
        F.sum("total").alias("all_students"),
        avg("total").alias("mean"),
    )
    return with_group_aggregates(
        group_totals, ["dimension"], *dimension_aggregates
    ).select(
        *group_totals.columns,
        percent("n_rows", "all_rows").alias("pct_rows"),
        percent("total", "all_students").alias("pct_total"),
        col("mean").alias("mean_group_total"),
    )


def enrolment_top_places(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 10 communes and top 15 institutions by total enrolment across all years."""
    enrolment = load_clean_enrolment(Workspace(spark, input_dir, output_dir))
    ranking_cols = {ranking: col(column) for ranking, (column, _) in RANKINGS.items()}
    limits = {ranking: limit for ranking, (_, limit) in RANKINGS.items()}
    totals = (
        unpivot_columns(enrolment, ranking_cols, "ranking", ["total_matricula"], "name")
        .filter(isnotnull("name"))
        .groupBy("ranking", "name")
        .agg(*_sum_headcounts("total"))
    )
    max_position = coalesce(
        *[when(col("ranking") == ranking, limit) for ranking, limit in limits.items()]
    )
    ranked = top_k(totals, ["ranking"], [desc("total"), "name"], max(limits.values()))
    return ranked.filter(col("position") <= max_position).select(
        "ranking", "position", "name", "total"
    )


def enrolment_gender_gap_by_area(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the share of women in each field of study and its difference from parity in percentage points."""
    enrolment = load_clean_enrolment(Workspace(spark, input_dir, output_dir))
    return (
        enrolment.groupBy("area_conocimiento")
        .agg(*_sum_headcounts("total", "mujeres", "hombres"))
        .withColumn("pct_mujeres", percent("mujeres", "total"))
        .withColumn("gap_pp", col("pct_mujeres") - 50)
        .withColumn("women_majority", 2 * col("mujeres") >= col("total"))
    )


def _sum_headcounts(*names: str) -> list[Column]:
    return [or_zero(F.sum(HEADCOUNT_COLUMNS[name])).alias(name) for name in names]
