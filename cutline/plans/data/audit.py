"""Reconcile the stored admission master tables against the raw preferences feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from cutline.domain import MASTER_YEARS
from cutline.functions.columns import nullify_tokens
from cutline.functions.statistics import weighted_count
from cutline.operators.reshape import union_with_tag
from cutline.plans.data.history import (
    HISTORY_COLUMNS,
    HISTORY_MASTER,
    admissions_history_master,
)
from cutline.plans.data.preferences import (
    PREFERENCE_MASTER,
    is_regular,
    is_selected,
    preference_master_build,
    parse_preferences,
)
from cutline.runtime import materialise
from cutline.sources.feeds import PREFERENCES
from cutline.sources.workspace import Workspace

# Master tables that are always audited, mapped to the jobs that build them.
AUDITED_MASTERS = {
    PREFERENCE_MASTER: preference_master_build,
    HISTORY_MASTER: admissions_history_master,
}
SIDES = ("raw", "master")


def reconcile_rows(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Compare row counts, unmatched rows, intake and cutoff between two typed tables, per year and programme.

    Identical rows are counted per side rather than joined, so duplicates cause no join fan-out and each row is
    matched at most once.
    """
    tables = {
        side: df.select(*HISTORY_COLUMNS) for side, df in zip(SIDES, (raw, master))
    }
    counts = (
        union_with_tag("side", tables)
        .filter(col("anio").isin(*MASTER_YEARS))
        .withColumns(
            {name: nullify_tokens(name, [""]) for name in ("id_aux", "tipo_pref")}
        )
        .groupBy(*HISTORY_COLUMNS)
        .agg(*[count_if(col("side") == side).alias(side) for side in SIDES])
    )
    is_admitted = is_selected() & is_regular() & isnotnull("cod_carrera_pref")

    def count_unmatched(side: str, other_side: str) -> Column:
        return F.sum(greatest(col(side) - col(other_side), lit(0)))

    reconciliation = counts.groupBy("anio", "cod_carrera_pref").agg(
        *[weighted_count(side).alias(f"n_{side}") for side in SIDES],
        count_unmatched("raw", "master").alias("n_lost"),
        count_unmatched("master", "raw").alias("n_added"),
        *[weighted_count(side, is_admitted).alias(f"cupos_{side}") for side in SIDES],
        *[
            F.min(when(is_admitted & (col(side) > 0), col("ptje_pref"))).alias(
                f"corte_{side}"
            )
            for side in SIDES
        ],
    )
    return reconciliation.withColumn(
        "figures_agree", expr("cupos_raw = cupos_master AND corte_raw <=> corte_master")
    )


def master_trace_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    other_masters: Sequence[str] = (),
) -> DataFrame:
    """Audit the stored master tables against the raw preferences and report the share of rows missing from each.

    Tables in ``AUDITED_MASTERS`` are built first if they do not exist. ``other_masters`` lists additional stored
    tables to audit, which must have the same columns.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    store = workspace.store
    raw = parse_preferences(workspace.feed(PREFERENCES))
    for name, build_job in AUDITED_MASTERS.items():
        if not store.has(name):
            build_job(spark, workspace.input_dir, workspace.output_dir)
    table_names = {
        build_job.__name__: name for name, build_job in AUDITED_MASTERS.items()
    } | {name: name for name in other_masters}
    reconciliations = {
        label: reconcile_rows(raw, store.read_table(name))
        for label, name in table_names.items()
    }
    audit = materialise(union_with_tag("master", reconciliations))
    share_lost = try_divide(F.sum("n_lost"), F.sum("n_raw")).alias("share_lost")
    workspace.report(
        "master_trace_audit", audit.groupBy("master", "anio").agg(share_lost)
    )
    return audit
