from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pytest import approx

from cutline.models.deep_forest import BaggingConfig
from cutline.models.forest_export import save_for_spark_ml
from cutline.models.training import TreeFeatures, with_probability
from cutline.runtime import materialise
from tests.jobs import counted_jobs

FEATURES = TreeFeatures(["x", "z", "noise", "constant"])
SCHEMA = "x double, z double, noise double, constant double, y int"
SMALL_FOREST_PARAMS = BaggingConfig(trees=4, depth=16, bins=32, leaf_rows=5)


@pytest.fixture(scope="module")
def rows(table):
    rng = Random(5)

    def make_row() -> tuple:
        x = rng.gauss(0, 1)
        z = rng.choice([None, 0.0, 1.0, 2.0])
        return x, z, rng.random(), 7.0, int(x + (z == 1) + rng.gauss(0, 0.7) > 0.3)

    return materialise(
        table([make_row() for _ in range(3000)], SCHEMA).repartition(3, "noise")
    )


def test_task_local_training_bounds_job_count_and_matches_distributed_training(
    spark, rows
):
    with counted_jobs(spark) as jobs:
        task_local_forest = SMALL_FOREST_PARAMS.fit(rows, FEATURES.array(), "y")
    assert (
        len(jobs) <= 8
        and max(tree["number"].max() for tree in task_local_forest.trees) > 2**12
    )
    distributed_forest = replace(SMALL_FOREST_PARAMS, branch_rows=400).fit(
        rows, FEATURES.array(), "y"
    )
    for tree, distributed_tree in zip(
        task_local_forest.trees, distributed_forest.trees, strict=True
    ):
        assert np.array_equal(tree, distributed_tree)
        assert (
            tree["draws"][0].sum() == approx(3000, rel=0.1)
            and tree["draws"].sum(axis=1).min() >= 5
        )


def test_spark_ml_export_preserves_probabilities_and_importances(spark, rows, tmp_path):
    forest = SMALL_FOREST_PARAMS.fit(rows, FEATURES.array(), "y")
    save_for_spark_ml(spark, forest, str(tmp_path))
    loaded_model = RandomForestClassificationModel.load(str(tmp_path))
    scored_df = with_probability(loaded_model, FEATURES.assemble(rows), "p")
    original_probs, loaded_probs = zip(
        *scored_df.select(forest.predict(spark, FEATURES.array()), "p").collect()
    )
    assert original_probs == approx(loaded_probs, abs=1e-12)
    assert forest.importances() == approx(
        loaded_model.featureImportances.toArray(), abs=1e-12
    )


def test_forest_approximates_spark_ml_random_forest(spark, rows):
    forest = BaggingConfig(trees=60, depth=8, bins=32).fit(rows, FEATURES.array(), "y")
    assembled_df = FEATURES.assemble(rows)
    params = {
        "numTrees": 60,
        "maxDepth": 8,
        "maxBins": 32,
        "minInstancesPerNode": 20,
        "seed": 1,
    }
    spark_model = RandomForestClassifier(labelCol="y", **params).fit(assembled_df)
    scored_df = with_probability(spark_model, assembled_df, "p").select(
        forest.predict(spark, FEATURES.array()), "p"
    )
    assert np.abs(np.diff(scored_df.collect())).mean() < 0.03
    assert forest.importances() == approx(
        spark_model.featureImportances.toArray(), abs=0.03
    )
    assert sum(map(len, forest.trees)) == approx(spark_model.totalNumNodes, rel=0.2)


def test_single_row_fit_predicts_its_label_with_zero_importances(spark, table):
    df = table([(1.0, None, 0.5, 7.0, 1)], SCHEMA)
    forest = replace(SMALL_FOREST_PARAMS, trees=20).fit(df, FEATURES.array(), "y")
    assert df.select(forest.predict(spark, FEATURES.array())).first()[0] == 1
    assert forest.importances() == [0] * 4
