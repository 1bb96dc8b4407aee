"""Update cutoffs incrementally as selection results arrive."""

from pyspark.sql import DataFrame, SparkSession

from cutline.plans.data.cutoffs import compute_cutoffs_and_intakes
from cutline.plans.data.preferences import parse_preferences
from cutline.runtime import local_table, materialise
from cutline.sources.feeds import PREFERENCES
from cutline.sources.workspace import Workspace
from cutline.streaming.deliveries import run_available_now, read_feed_stream

LIVE_CUTOFFS = "live_cutoffs"
# Concurrent readers may still be using recently superseded versions.
RETAINED_VERSIONS = 3


def stream_programme_cutoffs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new preference files into the stored cutoffs and intakes, and return the stored table.

    The state is one row per year and programme, so no watermark is needed and late data is never dropped. Each batch
    upserts totals rather than increments, so replaying it after a restart is idempotent. Batches with no updates
    skip the write, and a run retains only the last ``RETAINED_VERSIONS`` of the versions it wrote.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    cutoffs = compute_cutoffs_and_intakes(
        parse_preferences(
            read_feed_stream(workspace, PREFERENCES, landing_dir, files_per_batch)
        )
    )

    def read_stored_cutoffs() -> DataFrame:
        return workspace.stored_or(
            LIVE_CUTOFFS, lambda: local_table(spark, [], cutoffs.schema)
        )

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialise(batch_df)
        if updates_df.isEmpty():
            return
        unchanged_df = read_stored_cutoffs().join(
            updates_df, ["anio", "cod_carrera"], "left_anti"
        )
        workspace.store.write_table(
            LIVE_CUTOFFS, updates_df.unionByName(unchanged_df).hint("rebalance")
        )
        workspace.store.retire_own_versions(LIVE_CUTOFFS, RETAINED_VERSIONS)

    run_available_now(
        workspace,
        LIVE_CUTOFFS,
        cutoffs.writeStream.outputMode("update").foreachBatch(upsert),
    )
    return read_stored_cutoffs()
