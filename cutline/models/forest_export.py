"""Export a forest in the format read by Spark ML's ``RandomForestClassificationModel.load``."""

import json
import time
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, lit, struct, when

from cutline.models.deep_forest import Forest
from cutline.models.gini_trees import (
    compute_gini_impurities,
    compute_impurity_decreases,
    get_left_child_indices,
)
from cutline.runtime import local_table
from cutline.sources.files import Files

NODE_SCHEMA = (
    "treeID bigint, id bigint, negatives double, positives double, impurity double, drop double, leftChild bigint, "
    "featureIndex smallint, threshold double"
)


def save_for_spark_ml(spark: SparkSession, forest: Forest, folder: str) -> None:
    broadcast_forest = spark.sparkContext.broadcast(forest)
    n_trees = len(forest.trees)

    def generate_node_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_node_batch(broadcast_forest.value, tree_id)
                for tree_id in batch["id"].to_pylist()
            )

    left_child = col("leftChild").cast("int")
    n_samples = col("negatives") + col("positives")
    split = struct(
        col("featureIndex").cast("int").alias("featureIndex"),
        when(left_child < 0, array())
        .otherwise(array("threshold"))
        .alias("leftCategoriesOrThreshold"),
        lit(-1).alias("numCategories"),
    )
    node = struct(
        col("id").cast("int").alias("id"),
        (col("positives") > col("negatives")).cast("double").alias("prediction"),
        "impurity",
        array("negatives", "positives").alias("impurityStats"),
        n_samples.cast("bigint").alias("rawCount"),
        when(left_child < 0, -1.0).otherwise(col("drop") / n_samples).alias("gain"),
        left_child.alias("leftChild"),
        when(left_child < 0, -1).otherwise(left_child + 1).alias("rightChild"),
        split.alias("split"),
    )
    nodes_df = spark.range(n_trees).mapInArrow(generate_node_batches, NODE_SCHEMA)
    nodes_df.select(
        col("treeID").cast("int").alias("treeID"), node.alias("nodeData")
    ).write.parquet(f"{folder}/data")
    broadcast_forest.destroy()

    tree_metadata = [
        (tree_id, _metadata(spark, forest, "DecisionTreeClassificationModel"), 1.0)
        for tree_id in range(n_trees)
    ]
    local_table(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{folder}/treesMetadata")
    metadata = _metadata(
        spark, forest, "RandomForestClassificationModel", numTrees=n_trees
    )
    Files(spark, folder).write_text(f"{folder}/metadata/part-00000", metadata + "\n")


def _build_node_batch(forest: Forest, tree_id: int) -> pa.RecordBatch:
    tree = forest.trees[tree_id]
    thresholds = np.zeros(len(tree))
    for feature, edges in enumerate(forest.edges):
        uses_feature = tree["feature"] == feature
        thresholds[uses_feature] = edges[tree["cut"][uses_feature]]
    return pa.record_batch(
        {
            "treeID": np.full(len(tree), tree_id),
            "id": np.arange(len(tree)),
            "negatives": tree["draws"][:, 0].astype(float),
            "positives": tree["draws"][:, 1].astype(float),
            "impurity": compute_gini_impurities(tree),
            "drop": compute_impurity_decreases(tree),
            "leftChild": get_left_child_indices(tree),
            "featureIndex": tree["feature"].copy(),
            "threshold": thresholds,
        }
    )


def _metadata(
    spark: SparkSession, forest: Forest, class_name: str, **extra_params: int
) -> str:
    settings = forest.settings
    tree_params = {
        "maxDepth": settings.depth,
        "maxBins": settings.bins,
        "minInstancesPerNode": settings.leaf_rows,
    }
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {
                "impurity": "gini",
                "seed": settings.seed,
                **tree_params,
                **extra_params,
            },
            "defaultParamMap": {},
            "numFeatures": len(forest.edges),
            "numClasses": 2,
            **extra_params,
        }
    )
