"""Geographic advice jobs: regional rankings, commune selection options and request enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
)

from cutline.operators.joins import lookup_with_fallback, with_label
from cutline.operators.ordering import with_row_number, with_running_totals
from cutline.plans.advice.requests import distinct_requests
from cutline.plans.data.labels import load_region_labels, load_territories
from cutline.plans.data.territory import LEVELS, load_centroids, load_territory_rates
from cutline.runtime import broadcast_if_small, materialise
from cutline.sources.feeds import REQUESTS
from cutline.sources.workspace import Workspace

# Commune rates based on fewer applicants than this are shown with a small-sample warning.
MIN_RELIABLE_APPLICANTS = 100
# Sentinel key for the nationwide commune list; it cannot collide with a real region code.
NATIONAL_CODE = "*"


def region_access_ranking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank regions by access rate and compute each one's difference from the national rate in percentage points."""
    workspace = Workspace(spark, input_dir, output_dir)
    regions = load_territory_rates(workspace).filter(col("level") == "region")
    region_counts = regions.withColumns(
        {"selected": F.round(col("tasa") * col("n")), "regions": lit(1)}
    )
    ranked = with_running_totals(
        region_counts, [], [desc("tasa"), "code"], ["regions", "selected", "n"]
    )
    national_rate = col("selected_total") / col("n_total")
    return with_label(ranked, "code", load_region_labels(workspace)).select(
        "code",
        coalesce("label", "code").alias("label"),
        "n",
        "tasa",
        national_rate.alias("national_tasa"),
        (100 * (col("tasa") - national_rate)).alias("diff_pp"),
        col("regions_running").cast("int").alias("position"),
    )


def region_commune_options(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each region's communes in name order, falling back to the nationwide list for regions that have none."""
    territories = materialise(load_territories(Workspace(spark, input_dir, output_dir)))
    options = territories.filter(col("level") == "comuna").select(
        explode(array_compact(array("region_code", lit(NATIONAL_CODE)))).alias("menu"),
        col("code").alias("comuna_code"),
        col("label").alias("comuna_label"),
    )
    ranked_options = with_row_number(
        options, ["menu"], [asc_nulls_last("comuna_label"), "comuna_code"]
    )
    regions = (
        territories.filter(col("level") == "region")
        .join(options.select("menu").distinct(), col("code") == col("menu"), "left")
        .select(
            col("code").alias("region_code"),
            coalesce("menu", lit(NATIONAL_CODE)).alias("menu"),
        )
    )
    return regions.join(ranked_options, "menu").select(
        "region_code",
        "comuna_code",
        "comuna_label",
        col("position").cast("int"),
        (col("menu") == NATIONAL_CODE).alias("is_fallback"),
    )


def request_territory_context(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each request with its commune's centroid and access rate, falling back to the regional rate."""
    workspace = Workspace(spark, input_dir, output_dir)
    requests = distinct_requests(workspace.feed(REQUESTS))
    requests_with_rates = lookup_with_fallback(
        requests, broadcast_if_small(load_territory_rates(workspace)), LEVELS
    )
    centroids = load_centroids(workspace).withColumnRenamed(
        "cod_comuna", "codigo_comuna"
    )
    return requests_with_rates.join(centroids, "codigo_comuna", "left").select(
        "request_id",
        "level",
        "found.tasa",
        "found.n",
        coalesce(col("comuna.n") < MIN_RELIABLE_APPLICANTS, lit(False)).alias(
            "few_cases"
        ),
        col("region.tasa").alias("tasa_region"),
        "lon",
        "lat",
    )
