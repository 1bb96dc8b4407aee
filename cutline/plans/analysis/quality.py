"""Data quality checks on the raw feeds: nulls, duplicates, value ranges and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from cutline.domain import (
    GRADE_AVERAGE_SCALE,
    CURRENT_YEAR,
    GRADE_COLUMNS,
    PERCENT_SCALE,
    REGULAR_SESSION_SCORE_COLUMNS,
    SCORE_SCALE,
    WEIGHT_COLUMNS,
)
from cutline.functions.columns import percent
from cutline.functions.parsing import to_number
from cutline.operators.aggregates import count_rows
from cutline.operators.profiling import count_duplicates, count_nulls
from cutline.operators.quantiles import compute_box_stats, describe, count_rows_where
from cutline.operators.reshape import unpivot_columns, union_with_tag
from cutline.plans.data.profiles import read_current_profiles
from cutline.runtime import local_table
from cutline.sources.feeds import (
    HISTORY,
    INSTITUTION_ENROLMENT,
    OFFER,
    PREFERENCES,
    PROFILES,
)
from cutline.sources.workspace import Workspace

PROFILE_MEASURES = (*GRADE_COLUMNS, *REGULAR_SESSION_SCORE_COLUMNS)
# Valid ranges for the measures that do not use SCORE_SCALE.
SCALE_OVERRIDES = {
    "promedio_notas": GRADE_AVERAGE_SCALE,
    "porc_sup_notas": PERCENT_SCALE,
}
PREVIEW_ROWS = 5


def null_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the columns of the two historical feeds by null count. Severity is high above 50% and medium above 20%."""
    workspace = Workspace(spark, input_dir, output_dir)
    null_counts = {
        HISTORY.name: count_nulls(workspace.feed(HISTORY)),
        INSTITUTION_ENROLMENT.name: count_nulls(_load_non_blank_enrolment(workspace)),
    }
    n_null, n_rows = col("n_null"), col("n_rows")
    severity = (
        when(2 * n_null > n_rows, "high")
        .when(5 * n_null > n_rows, "medium")
        .otherwise("low")
    )
    position = row_number().over(
        Window.partitionBy("source").orderBy(n_null.desc(), "column_name")
    )
    return (
        union_with_tag("source", null_counts)
        .filter(n_null > 0)
        .withColumns(
            {
                "pct_null": percent(n_null, n_rows),
                "severity": severity,
                "position": position,
            }
        )
        .drop("n_rows")
    )


def duplicate_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate rows in three feeds, and duplicate (year, programme) keys in institutional enrolment."""
    workspace = Workspace(spark, input_dir, output_dir)
    enrolment = _load_non_blank_enrolment(workspace)
    duplicate_counts = {
        INSTITUTION_ENROLMENT.name: {
            "row": count_duplicates(enrolment),
            "key": count_duplicates(enrolment, ["ano", "codigo_carrera"]),
        },
        HISTORY.name: {"row": count_duplicates(workspace.feed(HISTORY))},
        PREFERENCES.name: {"row": count_duplicates(workspace.feed(PREFERENCES))},
    }
    return union_with_tag(
        "source",
        {
            source: union_with_tag("scope", counts)
            for source, counts in duplicate_counts.items()
        },
    )


def numeric_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact summary statistics for the numeric columns of four raw feeds. Null and zero count as missing."""
    workspace = Workspace(spark, input_dir, output_dir)
    tables = {
        PROFILES.name: read_current_profiles(workspace).select(*PROFILE_MEASURES),
        PREFERENCES.name: workspace.feed(PREFERENCES, [CURRENT_YEAR]).select(
            "orden_pref", "estado_pref", "ptje_pref"
        ),
        OFFER.name: workspace.feed(OFFER).select(
            *WEIGHT_COLUMNS, "ponderado_minimo", "vacantes_1sem"
        ),
        INSTITUTION_ENROLMENT.name: workspace.feed(INSTITUTION_ENROLMENT).select(
            "total_matricula", "total_primer_ano"
        ),
    }
    keys = ["source", "column_name"]
    value_counts = union_with_tag(
        "source", {source: _count_numeric_values(df) for source, df in tables.items()}
    )
    n_missing = count_rows_where(isnull("value") | (col("value") == 0))
    extra_aggs = [
        n_missing.alias("n_missing"),
        percent(n_missing, F.sum("rows")).alias("pct_missing"),
    ]
    source_columns = [
        (source, name) for source, df in tables.items() for name in df.columns
    ]
    return (
        local_table(spark, source_columns, "source string, column_name string")
        .join(
            describe(value_counts, keys, weight="n_rows", extra=extra_aggs),
            keys,
            "left",
        )
        .fillna(0, ["n", "n_missing"])
    )


def score_outlier_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count IQR outliers and out-of-range values in the current year's grades and scores."""
    workspace = Workspace(spark, input_dir, output_dir)
    value_counts = _count_numeric_values(
        read_current_profiles(workspace).select(*PROFILE_MEASURES)
    ).filter(col("value") > 0)
    override_checks = [
        when(col("column_name") == name, _is_within_scale(scale))
        for name, scale in SCALE_OVERRIDES.items()
    ]
    n_out_of_range = count_rows_where(
        ~coalesce(*override_checks, _is_within_scale(SCORE_SCALE))
    ).alias("n_impossible")
    return compute_box_stats(
        value_counts, ["column_name"], weight="n_rows", extra=[n_out_of_range]
    ).select(
        "column_name",
        "n",
        "lower_fence",
        "upper_fence",
        "n_outliers",
        percent("n_outliers", "n").alias("pct_outliers"),
        "n_impossible",
    )


def profile_parse_preview(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a deterministic preview of the current year's profiles, with raw and parsed values for two grades."""
    grade_columns = ("ptje_nem", "promedio_notas")
    sort_order = [asc_nulls_last(name) for name in ("id_aux", *grade_columns)]
    first_rows = (
        read_current_profiles(Workspace(spark, input_dir, output_dir))
        .orderBy(sort_order)
        .limit(PREVIEW_ROWS)
    )
    return first_rows.select(
        row_number().over(Window.orderBy(sort_order)).alias("position"),
        "id_aux",
        *[col(name).alias(f"{name}_raw") for name in grade_columns],
        *[to_number(name).alias(name) for name in grade_columns],
    )


def _load_non_blank_enrolment(workspace: Workspace) -> DataFrame:
    return workspace.feed(INSTITUTION_ENROLMENT).dropna("all")


def _count_numeric_values(df: DataFrame) -> DataFrame:
    """Return value counts as ``column_name``, ``value`` and ``n_rows``.

    Counting happens before parsing, so each distinct string in a column is parsed only once.
    """
    value_structs = {
        name: struct(
            (col(name) if data_type == "string" else lit(None).cast("string")).alias(
                "text"
            ),
            (lit(None) if data_type == "string" else col(name))
            .cast("double")
            .alias("number"),
        )
        for name, data_type in df.dtypes
    }
    counts = count_rows(
        unpivot_columns(df, value_structs, "column_name"),
        "column_name",
        "value.text",
        "value.number",
    )
    return counts.select(
        "column_name", coalesce("number", to_number("text")).alias("value"), "n_rows"
    )


def _is_within_scale(scale: tuple[int, int]) -> Column:
    return col("value").between(*scale)
