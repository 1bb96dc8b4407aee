"""Training utilities shared by all model families: deterministic partitioning, tree features and early stopping."""

import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cutline.models.encoding import MAX_CATEGORIES, CategoryEncoder
from cutline.runtime import collect_summary, materialise

FEATURES_COL = "features"
FEATURES_FILE = "features.json"
# Trees need a bin for every code of a categorical feature.
TREE_BINS = MAX_CATEGORIES + 1
# Spark ML trees reject nulls. The sentinel is far below any real value, so one split can isolate missing values.
MISSING_VALUE_SENTINEL = -1e9

# Leaf means estimated from fewer rows are unreliable.
MIN_ROWS_PER_LEAF = 20

# Rows needed to justify a task's overhead. Fewer for forests, which run each row through all trees in one pass.
BOOSTING_ROWS_PER_TASK = 100_000
FOREST_ROWS_PER_TASK = 12_000
MAX_ROWS_PER_TASK = 1_000_000
# A forest stores a bootstrap count and a node ID per row and tree, so hundreds of trees cost kilobytes per row.
MAX_FOREST_ROWS_PER_TASK = 200_000
BUCKETS_PER_TASK = 64

EARLY_STOPPING_FOLDS = 10
# A relative change in loss below this tolerance does not count as an improvement.
ROUNDING_TOLERANCE = 1e-9
NO_ROWS_MESSAGE = "There are no rows to train on."


def compute_task_count(
    spark: SparkSession,
    n_rows: int,
    rows_per_task: int,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> int:
    """Return the number of training tasks: at most one per core, unless more are needed to respect ``max_rows``.

    The count is kept low because every training pass incurs per-task overhead.
    """
    target_tasks = min(n_rows / rows_per_task, spark.sparkContext.defaultParallelism)
    return math.ceil(max(target_tasks, n_rows / max_rows))


def materialise_training_rows(
    df: DataFrame, rows_per_task: int, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Materialise training rows with a sort order and partitioning that depend only on their content.

    Spark ML seeds its sampling per partition, so this makes training reproducible. Duplicate rows are shuffled as a
    count and salted into buckets, so that heavily duplicated rows spread across all tasks. The input is read twice.
    """
    n_rows = df.count()
    if not n_rows:
        raise ValueError(NO_ROWS_MESSAGE)
    n_tasks = compute_task_count(df.sparkSession, n_rows, rows_per_task, max_rows)
    copies, bucket = col("_copies"), col("_lot")
    n_buckets = least(copies, lit(BUCKETS_PER_TASK * n_tasks))
    counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    salted = counts.withColumn("_lot", explode(sequence(lit(1), n_buckets)))
    shuffled = salted.repartition(n_tasks, *df.columns, bucket).sortWithinPartitions(
        *df.columns, bucket
    )
    return materialise(
        shuffled.select(
            *df.columns, explode(sequence(bucket, copies, n_buckets))
        ).select(df.columns)
    )


def assign_fold(group_col: str, n_folds: int, salt: str) -> Column:
    """Hash ``group_col`` to a stable, zero-based fold index, so that one person's rows never leak across folds."""
    return pmod(xxhash64(lit(salt), group_col), lit(n_folds))


def build_fold_conditions(
    df: DataFrame, group_col: str, n_folds: int, salt: str
) -> list[Column]:
    """Return a holdout condition for each non-empty fold, or an empty list if fewer than two folds have rows."""
    fold = assign_fold(group_col, n_folds, salt)
    non_empty_folds = sorted(
        fold_id for (fold_id,) in collect_summary(df.select(fold).distinct(), n_folds)
    )
    return [fold == fold_id for fold_id in non_empty_folds if len(non_empty_folds) > 1]


def fit_trees(
    estimator: Estimator, df: DataFrame, is_validation: Column | None = None
) -> Model:
    """Fit a tree model. A booster holds out the rows matching ``is_validation`` and uses them for early stopping.

    Spark rejects a categorical feature with more values than there are rows. Replicating every row and scaling
    ``minInstancesPerNode`` by the same factor passes that check without changing the fitted model.
    """
    flagged = df.withColumn(
        "_held_out", lit(False) if is_validation is None else is_validation
    )
    n_train = flagged.filter("NOT _held_out").limit(TREE_BINS).count()
    if not n_train:
        raise ValueError(NO_ROWS_MESSAGE)
    repeats = math.ceil(TREE_BINS / n_train)
    estimator.setMinInstancesPerNode(repeats * estimator.getMinInstancesPerNode())
    if is_validation is not None:
        estimator.setParams(
            validationIndicatorCol="_held_out", validationTol=ROUNDING_TOLERANCE
        )
    return estimator.fit(
        flagged.withColumn("_repeat", explode(sequence(lit(1), lit(repeats))))
    )


def get_median_best_iteration(boosters: Sequence[Model]) -> int:
    """Return the median tree count of early-stopped boosters, or 1 if there are none to show that more trees help."""
    return statistics.median_high(
        [len(booster.treeWeights) for booster in boosters] or [1]
    )


def build_early_stopping_fold(df: DataFrame, group_col: str) -> list[Column]:
    """Return a list with one condition holding out 10% of the groups, or an empty list if there are too few groups."""
    return build_fold_conditions(df, group_col, EARLY_STOPPING_FOLDS, "stopping")[:1]


def fit_with_early_stopping(
    booster_factory: Callable[[], Estimator], df: DataFrame, group_col: str
) -> Model:
    """Choose the number of trees by early stopping on 10% of the groups, then refit on all rows."""
    trial_models = [
        fit_trees(booster_factory(), df, fold)
        for fold in build_early_stopping_fold(df, group_col)
    ]
    return fit_trees(
        booster_factory().setMaxIter(get_median_best_iteration(trial_models)), df
    )


def with_probability(classifier: Model, df: DataFrame, output_col: str) -> DataFrame:
    """Add the classifier's predicted probability of the positive class as ``output_col``."""
    scored = classifier.transform(df)
    return scored.select(
        *df.columns,
        vector_to_array(classifier.getProbabilityCol())[1].alias(output_col),
    )


def to_feature_matrix(batch: pa.ListArray) -> np.ndarray:
    """Convert an Arrow batch of feature arrays to a matrix of shape ``(n_rows, n_features)``."""
    return batch.flatten().to_numpy().reshape(len(batch), -1)


@dataclass(frozen=True)
class TreeFeatures:
    """Input features of a tree model: nullable numeric columns, followed by the encoder's categorical columns."""

    numbers: Sequence[str]
    encoder: CategoryEncoder = CategoryEncoder({})

    @property
    def names(self) -> list[str]:
        return [*self.numbers, *self.encoder.counts]

    @property
    def categories(self) -> dict[int, int]:
        """The cardinality of each categorical feature, keyed by feature index."""
        return dict(
            enumerate(map(len, self.encoder.counts.values()), start=len(self.numbers))
        )

    def array(self) -> Column:
        """Return the features as an array of doubles."""
        numeric = [coalesce(name, lit(MISSING_VALUE_SENTINEL)) for name in self.numbers]
        return F.array(
            *[
                value.cast("double")
                for value in (*numeric, *map(self.encoder.code, self.encoder.counts))
            ]
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column, leaving all other columns unchanged."""
        numeric = [
            coalesce(name, lit(MISSING_VALUE_SENTINEL)).alias(f"_{name}")
            for name in self.numbers
        ]
        categorical = [self._category(name) for name in self.encoder.counts]
        assembler = VectorAssembler(
            inputCols=[f"_{name}" for name in self.names], outputCol=FEATURES_COL
        )
        return assembler.transform(df.select("*", *numeric, *categorical)).select(
            *df.columns, FEATURES_COL
        )

    def to_json(self) -> dict:
        return {"numbers": list(self.numbers), "categories": self.encoder.counts}

    @classmethod
    def from_json(cls, data: Mapping) -> "TreeFeatures":
        return cls(data["numbers"], CategoryEncoder(data["categories"]))

    def _category(self, name: str) -> Column:
        """Encode a column as a double with nominal metadata, which Spark ML requires to treat it as categorical."""
        metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(len(self.encoder.counts[name]), 2),
            }
        }
        return (
            self.encoder.code(name).cast("double").alias(f"_{name}", metadata=metadata)
        )
