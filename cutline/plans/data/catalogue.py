"""Programme catalogue tables and classification of career names by field of study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, upper, when

from cutline.functions.columns import or_zero
from cutline.functions.text import fold, to_title_case
from cutline.operators.aggregates import count_rows
from cutline.operators.joins import with_label
from cutline.operators.matching import classify
from cutline.operators.ordering import first_per_key
from cutline.operators.reshape import union_with_tag
from cutline.plans.data.labels import load_region_labels
from cutline.runtime import materialise
from cutline.sources.feeds import AREA_RULES, GRADUATES, OFFER
from cutline.sources.workspace import Workspace

CATALOGUE = "catalogue"
UNKNOWN_NAME = "¿?"


def load_catalogue(workspace: Workspace) -> DataFrame:
    """Load the offer rows with a non-null programme code. Codes may be duplicated."""
    return workspace.stored_or(CATALOGUE, lambda: _load_offer_with_codes(workspace))


def load_programmes(workspace: Workspace) -> DataFrame:
    """Load the catalogue deduplicated by programme code, keeping the first row for each code."""
    return first_per_key(load_catalogue(workspace), ["codigo_carrera"], ["fila"])


def with_area(df: DataFrame, name_col: str, rules: DataFrame) -> DataFrame:
    """Add the field of study (``area``) for a normalised career name, and the matching rule's ``prioridad``."""
    return classify(
        materialise(df),
        name_col,
        rules,
        keyword="palabra",
        priority="prioridad",
        label="area",
    )


def with_normalised_names(catalogue: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the normalised career and university names (``carrera_u``, ``univ_u``) and the career's ``area``."""
    filled = catalogue.fillna(UNKNOWN_NAME, ["nombre_carrera", "nombre_universidad"])
    normalised = filled.withColumns(
        {"carrera_u": fold("nombre_carrera"), "univ_u": fold("nombre_universidad")}
    )
    return with_area(normalised, "carrera_u", rules).drop("prioridad")


def catalogue_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the programme offer with its vacancies and weights, dropping rows without a numeric code."""
    workspace = Workspace(spark, input_dir, output_dir)
    return workspace.store.write_table(CATALOGUE, _load_offer_with_codes(workspace))


def catalogue_enrich(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each catalogue row with normalised names, a field of study, a region name and two display labels.

    Both labels end with the programme code, so they never collide across programmes.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    catalogue = with_normalised_names(
        load_catalogue(workspace), workspace.feed(AREA_RULES)
    )
    catalogue = catalogue.withColumn("region", col("region_casa_matriz").cast("string"))
    enriched = with_label(
        catalogue, "region", load_region_labels(workspace), "reg_nom"
    ).fillna("", ["reg_nom"])
    university_label = format_string(
        "%s · %s  (cód %d)", "univ_u", upper("reg_nom"), "codigo_carrera"
    )
    programme_label = format_string(
        "%s — %s · %s (cód %d)",
        to_title_case("nombre_carrera"),
        to_title_case("univ_u"),
        "reg_nom",
        "codigo_carrera",
    )
    return enriched.select(
        "fila",
        "codigo_carrera",
        "carrera_u",
        "univ_u",
        "area",
        "reg_nom",
        university_label.alias("univ_display"),
        programme_label.alias("comp_label"),
    )


def career_area_classify(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each normalised career name in the offer and graduate feeds with its field of study and row counts."""
    workspace = Workspace(spark, input_dir, output_dir)
    sources = {
        "n_offer": workspace.feed(OFFER).select(
            col("nombre_carrera").alias("spelling")
        ),
        "n_graduates": workspace.feed(GRADUATES).select(
            col("area_carrera_generica").alias("spelling")
        ),
    }
    spelling_counts = count_rows(
        union_with_tag("source", sources).dropna(), "source", "spelling"
    )
    count_exprs = [
        or_zero(F.sum(when(col("source") == source, col("n_rows")))).alias(source)
        for source in sources
    ]
    name_counts = spelling_counts.groupBy(fold("spelling").alias("name")).agg(
        *count_exprs
    )
    return with_area(name_counts, "name", workspace.feed(AREA_RULES)).select(
        "name", "area", "prioridad", *sources
    )


def _load_offer_with_codes(workspace: Workspace) -> DataFrame:
    return workspace.feed(OFFER).filter(isnotnull("codigo_carrera"))
