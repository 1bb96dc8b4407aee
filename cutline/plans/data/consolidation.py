"""Consolidate the published source files, read under their original names, into four multi-year master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cutline.domain import CURRENT_YEAR
from cutline.functions.columns import or_zero
from cutline.functions.parsing import to_number
from cutline.operators.reshape import union_with_tag
from cutline.plans.data.enrolment import store_enrolment_master
from cutline.plans.data.history import store_history_master
from cutline.plans.data.institutions import store_dated_master
from cutline.plans.data.preferences import parse_preferences
from cutline.runtime import map_concurrently_by_name
from cutline.sources.feeds import (
    ENROLMENTS,
    GRADUATES,
    HISTORY,
    INSTITUTION_ENROLMENT,
    PREFERENCES,
    PROFILES,
)
from cutline.sources.workspace import Workspace

PUBLISHED_FEEDS = (
    HISTORY,
    INSTITUTION_ENROLMENT,
    PREFERENCES,
    PROFILES,
    ENROLMENTS,
    GRADUATES,
)


def published_feeds_consolidate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Write the admission, enrolment, institution and graduate master tables, and read back yearly control totals.

    Fails before writing anything if an input file is missing. All files are read with the same ``encoding``.
    """
    workspace = Workspace(spark, input_dir, output_dir, encoding)
    for feed in PUBLISHED_FEEDS:
        workspace.require(feed, [CURRENT_YEAR])
    preferences = parse_preferences(workspace.feed(PREFERENCES, [CURRENT_YEAR]))
    # Master name -> (writer function, source, measure summed for the control total).
    master_specs = {
        "admissions": (store_history_master, preferences, col("ptje_pref")),
        "enrolments": (store_enrolment_master, preferences, col("ptje_matricula")),
        "institution_enrolment": (
            store_dated_master,
            INSTITUTION_ENROLMENT,
            to_number("total_matricula"),
        ),
        "graduates": (store_dated_master, GRADUATES, to_number("total_titulaciones")),
    }

    def consolidate(name: str) -> DataFrame:
        store_master, source, measure = master_specs[name]
        return store_master(workspace, source).select("anio", measure.alias("value"))

    agg_exprs = (
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        or_zero(F.sum("value")).alias("total"),
    )
    return (
        union_with_tag(
            "master", map_concurrently_by_name(spark, consolidate, master_specs)
        )
        .groupBy("master", "anio")
        .agg(*agg_exprs)
    )
