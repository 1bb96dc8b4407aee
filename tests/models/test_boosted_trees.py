from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pytest import approx

from cutline.models import boosted_trees
from cutline.models.boosted_trees import BoostedTrees, Boosting
from cutline.models.encoding import CategoryEncoder
from cutline.models.histogram_trees import HistogramTreeBuilder, TreeEnsembleScorer
from cutline.models.training import (
    TreeFeatures,
    fit_with_early_stopping,
    build_fold_conditions,
    build_early_stopping_fold,
    with_probability,
)
from cutline.runtime import materialise
from tests.jobs import counted_jobs


@pytest.fixture(scope="module")
def rows(table):
    rng = Random(3)

    def make_row(row_id: int) -> tuple:
        x = rng.gauss(0, 1)
        z = rng.choice([None, 0.0, 1.0, 2.0])
        kind = rng.choice("abcde")
        level = x + (z or 0) * (kind in "ad") + rng.gauss(0, 1)
        return row_id, x, z, kind, level, int(level > 0.3), rng.uniform(0.5, 2)

    schema = "id int, x double, z double, kind string, level double, y int, w double"
    return materialise(table(map(make_row, range(900)), schema).coalesce(1))


@pytest.fixture(scope="module")
def features(rows):
    return TreeFeatures(["x", "z"], CategoryEncoder.fit(rows, ["kind"]))


@pytest.mark.parametrize("rows_per_task", [1000, 300])
@pytest.mark.parametrize("label", ["y", "level"])
def test_predictions_and_early_stopping_match_spark_ml(
    spark, rows, features, monkeypatch, tmp_path, label, rows_per_task
):
    monkeypatch.setattr(boosted_trees, "BOOSTING_ROWS_PER_TASK", rows_per_task)
    assembled_df = features.assemble(rows)
    estimator_cls = GBTClassifier if label == "y" else GBTRegressor
    params = {
        "labelCol": label,
        "weightCol": "w",
        "maxIter": 6,
        "maxDepth": 6,
        "minInstancesPerNode": 20,
    }
    spark_model = fit_with_early_stopping(
        lambda: estimator_cls(**params), assembled_df, "id"
    )
    boosting = Boosting(rounds=6, log_loss=label == "y", depth=6)
    model, _ = boosting.fit(
        rows,
        features.array(),
        label,
        build_early_stopping_fold(rows, "id"),
        features.categories,
        "w",
    )
    assert len(model.trees) == len(spark_model.treeWeights)
    model.save(spark, str(tmp_path))
    scored_df = (
        with_probability(spark_model, assembled_df, "prediction")
        if label == "y"
        else spark_model.transform(assembled_df)
    )
    loaded_prediction = BoostedTrees.load(spark, str(tmp_path)).predict(
        spark, features.array()
    )
    actual, expected = zip(*scored_df.select(loaded_prediction, "prediction").collect())
    assert actual == approx(expected, abs=1e-9)


def test_rounding_error_does_not_split_node_with_constant_target():
    weights = np.random.default_rng(1).uniform(20, 40, 50)
    builder = HistogramTreeBuilder([np.arange(49.0)], [], leaf_rows=1)
    builder.deepen(np.array([[np.full(50, 30.0), weights, 0.7 * weights]]))
    assert not builder.tree.splits() and builder.tree.values[0] == approx(0.7)


def test_folds_share_one_job_per_level_without_leaking_cached_rdds(
    spark, rows, features, monkeypatch
):
    monkeypatch.setattr(boosted_trees, "BOOSTING_ROWS_PER_TASK", 300)
    folds = build_fold_conditions(rows, "id", 5, "test")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with counted_jobs(spark) as jobs:
        final_model, fold_models = Boosting(rounds=3, depth=2).fit(
            rows, features.array(), "level", folds
        )
    assert [len(model.trees) for model in (final_model, *fold_models)] == [3] * 6
    assert len(jobs) <= 3 * 2 + 8
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_fit_subsets_matches_separate_fits(rows, features):
    boosting = Boosting(rounds=40, depth=2)
    folds = build_fold_conditions(rows, "id", 3, "test")
    subsets = {
        (0,): TreeFeatures(["x"]),
        (1, 2): TreeFeatures(["z"], features.encoder),
        (0, 1, 2): features,
    }
    subset_models = boosting.fit_subsets(
        rows, features.array(), list(subsets), "level", folds, features.categories
    )

    def serialise_trees(
        final_model: BoostedTrees, fold_models: list[BoostedTrees]
    ) -> list:
        return [
            [tree.to_json() for tree in model.trees]
            for model in (final_model, *fold_models)
        ]

    for subset, models in zip(subsets.values(), subset_models, strict=True):
        assert serialise_trees(*models) == serialise_trees(
            *boosting.fit(rows, subset.array(), "level", folds, subset.categories)
        )


def test_split_search_runs_once_per_level():
    builder = HistogramTreeBuilder([np.arange(3.0)], [0], leaf_rows=20)
    counts = np.full(4, 20.0)
    root_histogram = np.array([[counts, counts * [5, 0, 4, 1]]])
    builder.deepen(root_histogram)
    with patch.object(builder, "_cuts", wraps=builder._cuts) as search_spy:
        builder.deepen(root_histogram * [0, 1, 0, 1])
    assert search_spy.call_count == 1
    assert builder.wanted == [3, 5] and builder.tree.values[:7].tolist() == [
        2.5,
        0.5,
        4.5,
        0,
        1,
        4,
        5,
    ]


def test_adjacent_rows_reuse_feature_lookups_without_changing_scores(rows, features):
    model, _ = Boosting(rounds=5).fit(
        rows,
        features.array(),
        "level",
        build_early_stopping_fold(rows, "id"),
        features.categories,
    )
    scorer = TreeEnsembleScorer(model.edges, model.trees)
    lookup_counts = []
    feature_grid = np.array(
        [
            (x, z, kind)
            for z in (0, 2)
            for kind in range(5)
            for x in np.linspace(-2, 2, 30)
        ]
    )
    per_row_scores = [scorer(row[None])[0] for row in feature_grid]

    class LookupCountingArray(np.ndarray):
        def take(self, bins, axis):
            lookup_counts.append(len(bins))
            return np.asarray(self).take(bins, axis)

    scorer.possible = {
        feature: bitmasks.view(LookupCountingArray)
        for feature, bitmasks in scorer.possible.items()
    }
    assert scorer(feature_grid).tolist() == per_row_scores
    assert len(scorer.possible) == 3 and sum(lookup_counts) < 1.2 * len(feature_grid)


def test_training_rows_are_sent_to_python_in_batches(rows, features):
    with patch.object(
        RDD, "mapPartitions", autospec=True, side_effect=RDD.mapPartitions
    ) as map_partitions_spy:
        Boosting(rounds=1).fit(rows, features.array(), "level", [])
    assert map_partitions_spy.call_args_list[0].args[0].count() == 1


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 50])
def test_blocks_are_independent_of_input_batch_size(batch_rows):
    numbers = np.arange(10)
    records = [
        (numbers[start : start + batch_rows].tobytes(),)
        for start in range(0, 10, batch_rows)
    ]
    blocks = boosted_trees._decode_batches(numbers.dtype, records, 4)
    assert [block.tolist() for block in blocks] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]
