"""Student counts reported by institutions per programme, campus, shift and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, try_divide

from cutline.functions.columns import clip
from cutline.functions.parsing import to_number, to_percentage, to_year
from cutline.functions.text import standardise
from cutline.operators.aggregates import count_rows
from cutline.operators.reshape import union_with_tag
from cutline.sources.feeds import (
    GRADUATES,
    INSTITUTION_DESCRIPTION_COLUMNS,
    INSTITUTION_ENROLMENT,
    INSTITUTION_METRIC_COLUMNS,
    Feed,
)
from cutline.sources.workspace import Workspace

CLEAN_EXPORT = "institution_enrolment_clean"


def parse_enrolment(raw: DataFrame) -> DataFrame:
    """Standardise names, parse numeric columns and flag all-null rows with ``is_blank``. No rows are dropped."""
    column_exprs = {
        **{name: standardise(name) for name in INSTITUTION_DESCRIPTION_COLUMNS},
        **{name: to_number(name) for name in INSTITUTION_METRIC_COLUMNS},
        "pct_cobertura_tes": to_percentage("pct_cobertura_tes"),
        "is_blank": isnull(coalesce(*raw.columns)),
    }
    return raw.withColumns({"anio": to_year("ano")} | column_exprs).select(
        "anio", "codigo_carrera", *column_exprs
    )


def has_students() -> Column:
    return col("total_matricula") > 0


def build_cleaning_conditions() -> dict[str, Column]:
    """Build predicates for counting the parsed rows that are dropped (by reason), kept, or kept but need capping."""
    total = col("total_matricula")
    return {
        "n_blank": col("is_blank"),
        "n_no_total": ~col("is_blank") & total.isNull(),
        "n_zero": total == 0,
        "n_negative": total < 0,
        "n_kept": has_students(),
        "n_inconsistent": has_students() & (col("total_primer_ano") > total),
    }


def clean_enrolment(parsed: DataFrame) -> DataFrame:
    """Keep rows with positive enrolment, and add the first-year ratio (capped at 1) and female ratio (clipped to 0-1)."""
    ratio_exprs = {
        "ratio_primer_ano": clip(
            try_divide("total_primer_ano", "total_matricula"), high=1.0
        ),
        "ratio_mujeres": clip(try_divide("total_mujeres", "total_matricula"), 0.0, 1.0),
    }
    return parsed.filter(has_students()).drop("is_blank").withColumns(ratio_exprs)


def load_clean_enrolment(workspace: Workspace) -> DataFrame:
    return clean_enrolment(parse_enrolment(workspace.feed(INSTITUTION_ENROLMENT)))


def store_dated_master(workspace: Workspace, feed: Feed) -> DataFrame:
    return workspace.store.write_table(
        f"{feed.name}_master", workspace.feed(feed).withColumn("anio", to_year("ano"))
    )


def institution_enrolment_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the institutional enrolment feed, export it as CSV, and report counts of dropped and capped rows."""
    workspace = Workspace(spark, input_dir, output_dir)
    parsed = parse_enrolment(workspace.feed(INSTITUTION_ENROLMENT))
    cleaned = clean_enrolment(parsed)
    workspace.export_csv(CLEAN_EXPORT, cleaned.toDF(*map(str.upper, cleaned.columns)))
    workspace.report(CLEAN_EXPORT, count_rows(parsed, **build_cleaning_conditions()))
    return cleaned


def institution_masters_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw enrolment and graduate feeds with a numeric year added, and count the stored rows by year."""
    workspace = Workspace(spark, input_dir, output_dir)
    masters = {
        feed.name: store_dated_master(workspace, feed)
        for feed in (INSTITUTION_ENROLMENT, GRADUATES)
    }
    source_years = union_with_tag(
        "source", {name: master.select("anio") for name, master in masters.items()}
    )
    return count_rows(source_years, "source", "anio")
