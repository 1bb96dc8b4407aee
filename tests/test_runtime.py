from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from cutline.plans.data.cutoffs import programme_cutoffs
from cutline.runtime import (
    broadcast_if_small,
    collect_summary,
    map_concurrently,
    materialise,
    shared_folder,
    spread,
)
from cutline.session import TUNING_DEFAULTS, apply_tuning_defaults
from tests.support import get_physical_plan


def test_materialise_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    uuid_df = materialise(spark.range(10).select(expr("uuid()")))
    assert shared_folder(spark) == str(checkpoint_dir)
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert uuid_df.collect() == uuid_df.select("*").collect()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "BroadcastHashJoin" in get_physical_plan(
            df.join(broadcast_if_small(lookup_df), "id")
        )
        shuffle_join_df = df.join(broadcast_if_small(lookup_df, max_bytes=50), "id")
        assert (
            "Broadcast" not in get_physical_plan(shuffle_join_df)
            and shuffle_join_df.count() == 100
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(3), max_rows=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_summary(spark.range(4), max_rows=3)


def test_spread_repartitions_despite_earlier_shuffle_on_same_key(spark):
    distinct_df = spark.range(2000).select((col("id") % 1000).alias("key")).distinct()
    partition_ids_df = (
        spread(distinct_df, "key").select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [5, 1, 3]) == [
        5,
        1,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_tuning_defaults_do_not_override_explicit_conf(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    tuned_conf = {
        key: apply_tuning_defaults(session).conf.get(key) for key in TUNING_DEFAULTS
    }
    assert tuned_conf == TUNING_DEFAULTS | {
        "spark.sql.codegen.hugeMethodLimit": "65535"
    }


def test_job_does_not_modify_session_conf(spark, invented):
    session = spark.newSession()
    original_conf = session.conf.getAll
    programme_cutoffs(session, invented).collect()
    assert session.conf.getAll == original_conf
