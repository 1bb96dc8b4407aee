"""The preference master table: every programme listed by each applicant, parsed but unfiltered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from cutline.domain import MASTER_YEARS, REGULAR, STATUS_SELECTED
from cutline.functions.parsing import to_number
from cutline.operators.aggregates import count_rows
from cutline.sources.feeds import PREFERENCES
from cutline.sources.workspace import Workspace

PREFERENCE_MASTER = "preference_master"


def is_first_choice() -> Column:
    return col("orden_pref") == 1


def is_regular() -> Column:
    return col("tipo_pref") == REGULAR


def is_selected() -> Column:
    return col("estado_pref") == STATUS_SELECTED


def parse_preferences(raw: DataFrame) -> DataFrame:
    """Parse the weighted score as a number, leaving the rest of the feed unchanged."""
    return raw.withColumn("ptje_pref", to_number("ptje_pref"))


def load_preferences(workspace: Workspace) -> DataFrame:
    return workspace.stored_or(
        PREFERENCE_MASTER, lambda: parse_preferences(workspace.feed(PREFERENCES))
    )


def preference_master_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = MASTER_YEARS,
) -> DataFrame:
    """Load the yearly preference files into one master table, partitioned by year.

    No rows are dropped or merged, so each is traceable to its source file. Filtering is done explicitly downstream.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    preferences = parse_preferences(workspace.feed(PREFERENCES, years))
    if years:
        master = workspace.store.write_years(
            PREFERENCE_MASTER, preferences, "anio", years
        )
    else:
        master = workspace.store.write_table(
            PREFERENCE_MASTER, preferences, partition_by="anio"
        )
    workspace.report(
        PREFERENCE_MASTER,
        count_rows(
            master, "anio", n_selected_first=_is_selected_regular_first_choice()
        ),
    )
    return master


def overwrite_delivered_years(workspace: Workspace, raw_batch: DataFrame) -> DataFrame:
    """Overwrite the year partitions present in ``raw_batch`` and return the master table. The write is idempotent."""
    return workspace.store.replace_partitions(
        PREFERENCE_MASTER, parse_preferences(raw_batch), "anio"
    )


def compute_yearly_counts(master: DataFrame) -> DataFrame:
    """Count rows, distinct applicants, scored rows and selected regular first choices per year."""
    counts_by_applicant = count_rows(
        master,
        "anio",
        "id_aux",
        n_scored=isnotnull("ptje_pref"),
        n_selected_first=_is_selected_regular_first_choice(),
    )
    return counts_by_applicant.groupBy("anio").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_persons"),
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_selected_first").alias("n_selected_first"),
    )


def preference_master_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add or overwrite only the year partitions found in the input, and return yearly counts for the stored master."""
    workspace = Workspace(spark, input_dir, output_dir)
    return compute_yearly_counts(
        overwrite_delivered_years(workspace, workspace.feed(PREFERENCES))
    )


def _is_selected_regular_first_choice() -> Column:
    return is_first_choice() & is_regular() & is_selected()
