import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import avg, spark_partition_id

from cutline.models.encoding import MISSING_CATEGORY, CategoryEncoder
from cutline.models.training import (
    TREE_BINS,
    TreeFeatures,
    fit_trees,
    fit_with_early_stopping,
    build_fold_conditions,
    materialise_training_rows,
)

ROWS = [(i % 37, "copy" if i % 3 else None) for i in range(120)] + [(0, "copy")] * 120


def layout(df) -> list:
    return (
        materialise_training_rows(df, rows_per_task=120)
        .select("*", spark_partition_id().alias("task"))
        .collect()
    )


def test_training_partitions_are_deterministic_and_balanced(table):
    partitioned_rows = layout(table(ROWS, "x int, note string").coalesce(1))
    assert (
        layout(table(ROWS[::-1], "x int, note string").repartition(5))
        == partitioned_rows
    )
    assert 90 < sum(row.task == 0 for row in partitioned_rows) < 150


def test_empty_training_data_raises_value_error(table):
    with pytest.raises(ValueError, match="no rows to train on"):
        layout(table([], "x int"))


def test_skips_folds_with_empty_validation_or_training_set(spark):
    df = spark.range(3)
    assert sorted(
        df.filter(fold).collect()
        for fold in build_fold_conditions(df, "id", 50, "test")
    ) == [[(0,)], [(1,)], [(2,)]]
    assert build_fold_conditions(spark.range(1), "id", 50, "test") == []


def test_trees_treat_encoded_features_as_categorical_on_small_input(table):
    df = table(
        [("a", 0.0), ("b", 1.0), ("c", 0.0), (None, 1.0)], "kind string, label double"
    )
    features = TreeFeatures([], CategoryEncoder.fit(df, ["kind"]))
    assembled_df = features.assemble(df)
    codes = features.encoder.codes()["kind"]
    assert [row.features[0] for row in assembled_df.collect()] == [
        codes[value] for value in ("a", "b", "c", MISSING_CATEGORY)
    ]
    # No single numeric threshold on the codes separates these labels, so the split must be categorical.
    stump = fit_trees(
        DecisionTreeRegressor(maxDepth=1, maxBins=TREE_BINS), assembled_df
    )
    assert all(
        row.prediction == row.label for row in stump.transform(assembled_df).collect()
    )


def test_boosting_continues_while_improving_and_refits_on_all_rows(spark):
    df = TreeFeatures(["x"]).assemble(
        spark.range(400).selectExpr("id", "id % 20 AS x", "double(id % 20) AS label")
    )
    model = fit_with_early_stopping(
        lambda: GBTRegressor(maxIter=6, maxDepth=1, stepSize=0.001), df, "id"
    )
    assert len(model.trees) == 6
    leaf_means_df = model.trees[0].transform(df).groupBy("prediction").agg(avg("label"))
    assert all(
        prediction == pytest.approx(mean)
        for prediction, mean in leaf_means_df.collect()
    )
