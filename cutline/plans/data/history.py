"""Historical applications, delivered in wide and long formats and on two score scales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from cutline.domain import CURRENT_YEAR
from cutline.functions.columns import or_zero
from cutline.functions.parsing import to_number
from cutline.functions.scoring import to_current_scale
from cutline.operators.aggregates import count_rows
from cutline.operators.reshape import unpivot_columns, union_all, wide_to_long
from cutline.plans.data.preferences import load_preferences, parse_preferences
from cutline.runtime import local_table
from cutline.sources.feeds import HISTORY
from cutline.sources.workspace import Workspace

HISTORY_MASTER = "admissions_history_master"
HISTORY_EXPORT = "applications_history_export"
HISTORY_COLUMNS = (
    "id_aux",
    "anio",
    "orden_pref",
    "cod_carrera_pref",
    "estado_pref",
    "ptje_pref",
    "tipo_pref",
)

WIDE_YEARS = (2018, 2023)
LONG_YEAR = 2024
DEFAULT_SLOTS = 10
SLOT_TEMPLATES = {
    "cod_carrera_pref": "cod_carrera_pref_{:02d}",
    "estado_pref": "estado_pref_{:02d}",
    "score": "ptje_pref_{:02d}",
    "score_old_spelling": "ptje_pref{:02d}",
}
SCORE_COLUMN_MARKER = "ptje_"


def union_history(
    history: DataFrame, preferences: DataFrame, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Union wide- and long-format history with parsed current-year preferences, one row per scored preference."""
    wide_raw = history.filter(col("anio").between(*WIDE_YEARS))
    unpivoted = wide_to_long(
        wide_raw, ["id_aux", "anio"], SLOT_TEMPLATES, range(1, slots + 1), "orden_pref"
    )
    wide_prefs = (
        unpivoted.withColumn(
            "ptje_pref", coalesce(to_number("score"), to_number("score_old_spelling"))
        )
        .withColumn("ptje_pref", to_current_scale("ptje_pref", "anio"))
        .withColumn("tipo_pref", lit(None).cast("string"))
    )
    long_prefs = parse_preferences(history.filter(col("anio") == LONG_YEAR))
    current_prefs = preferences.filter(col("anio") == CURRENT_YEAR)
    combined = union_all(
        df.select(*HISTORY_COLUMNS) for df in (wide_prefs, long_prefs, current_prefs)
    )
    return combined.filter(isnotnull("cod_carrera_pref") & (col("ptje_pref") > 0))


def load_history_master(workspace: Workspace) -> DataFrame:
    return workspace.stored_or(
        HISTORY_MASTER,
        lambda: union_history(workspace.feed(HISTORY), load_preferences(workspace)),
    )


def store_history_master(
    workspace: Workspace, preferences: DataFrame, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    history = union_history(workspace.feed(HISTORY), preferences, slots)
    return workspace.store.write_table(HISTORY_MASTER, history, partition_by="anio")


def admissions_history_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the applications for all years as one long-format table on the current score scale.

    ``slots`` is the number of preference positions to read from the wide format; the files have up to twenty.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    master = store_history_master(workspace, load_preferences(workspace), slots)
    workspace.report(HISTORY_MASTER, count_rows(master, "anio"))
    return master


def applications_history_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide applications table as CSV with null scores filled with 0, and return per-column fill statistics.

    In this format a null score means the slot was unused, and some downstream consumers cannot handle empty values.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    history = workspace.feed(HISTORY)
    score_cols = [name for name in history.columns if SCORE_COLUMN_MARKER in name]
    parsed = history.withColumns({name: to_number(name) for name in score_cols})
    workspace.export_csv(HISTORY_EXPORT, parsed.fillna(0.0, score_cols))

    filled_value = or_zero("value")
    fill_stats = (
        unpivot_columns(history, score_cols, "column_name")
        .withColumn("value", to_number("value"))
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_filled"),
            count_if(filled_value == 0).alias("n_zero"),
            F.sum(filled_value).alias("total"),
        )
    )
    return (
        local_table(spark, zip(score_cols), "column_name string")
        .join(fill_stats, "column_name", "left")
        .fillna(0)
    )
