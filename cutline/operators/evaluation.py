"""Exact evaluation metrics for scores and predictions, computed for many groups at once.

Outcomes are 0 or 1. Rows are aggregated by score before ranking, so ties are handled exactly at no extra cost.
The optional ``weight`` argument names a frequency weight column: the number of observations each row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from cutline.functions.columns import or_zero
from cutline.functions.statistics import weighted_count
from cutline.operators.ordering import with_running_totals, top_k
from cutline.operators.quantiles import with_quantile_bins

# Probabilities at or above this threshold predict the positive class.
DECISION_THRESHOLD = 0.5


def compute_threshold_curve(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    outcome: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one ``point`` per group and distinct score, highest first.

    ``positives`` and ``negatives`` count the rows at the ``threshold``; ``tp`` and ``fp`` count those at or above it.
    """
    counts = df.groupBy(*keys, col(score).alias("threshold")).agg(
        weighted_count(weight, col(outcome) == 1).alias("positives"),
        weighted_count(weight, col(outcome) == 0).alias("negatives"),
        lit(1).alias("points"),
    )
    cumulative = with_running_totals(
        counts, keys, [desc("threshold")], ["positives", "negatives", "points"]
    )
    renames = {
        "points_running": "point",
        "positives_running": "tp",
        "negatives_running": "fp",
    }
    return cumulative.withColumnsRenamed(renames).withColumns(
        {
            "tpr": try_divide("tp", "positives_total"),
            "fpr": try_divide("fp", "negatives_total"),
            "precision": try_divide("tp", col("tp") + col("fp")),
        }
    )


def compute_ranking_metrics(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    outcome: str,
    weight: str | None = None,
) -> DataFrame:
    """Return ``n``, ``n_positive``, ``auc_roc`` and ``average_precision`` per group.

    Both metrics are null if either class is absent.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    # Each negative forms a concordant pair with every higher-scored positive, and tied pairs count as half. Decimals
    # keep the pair count exact where a bigint would overflow.
    twice_concordant = col("negatives").cast("decimal(18,0)") * (
        2 * col("tp") - col("positives")
    )
    auc = F.sum(twice_concordant).cast("double") / (2.0 * positives * negatives)
    average_precision = F.sum(col("precision") * col("positives")) / positives
    has_both_classes = (positives > 0) & (negatives > 0)
    return (
        compute_threshold_curve(df, keys, score, outcome, weight)
        .groupBy(*keys)
        .agg(
            or_zero(positives + negatives).alias("n"),
            or_zero(positives).alias("n_positive"),
            when(has_both_classes, auc).alias("auc_roc"),
            when(has_both_classes, average_precision).alias("average_precision"),
        )
    )


def compute_classification_report(
    df: DataFrame,
    keys: Sequence[str],
    predicted: Column,
    outcome: str,
    weight: str | None = None,
) -> DataFrame:
    """Return confusion counts, support, precision, recall, F1 and group accuracy per group and ``label`` (0 and 1).

    ``predicted`` is true where the positive class is predicted. Precision, recall and F1 are 0 on division by zero.
    """

    def confusion_count(y_pred: int, y_true: int) -> Column:
        return weighted_count(
            weight, (predicted == bool(y_pred)) & (col(outcome) == y_true)
        )

    per_label = [
        struct(
            lit(label).alias("label"),
            confusion_count(label, label).alias("tp"),
            confusion_count(label, other).alias("fp"),
            confusion_count(other, label).alias("fn"),
            confusion_count(other, other).alias("tn"),
        )
        for label, other in ((0, 1), (1, 0))
    ]
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    metrics = {
        "support": tp + fn,
        "precision": or_zero(try_divide(tp, tp + fp)),
        "recall": or_zero(try_divide(tp, tp + fn)),
        "f1": or_zero(try_divide(2 * tp, 2 * tp + fp + fn)),
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
    }
    return (
        df.groupBy(*keys)
        .agg(array(*per_label).alias("views"))
        .select(*keys, inline("views"))
        .withColumns(metrics)
    )


def compute_calibration_curve(
    df: DataFrame, keys: Sequence[str], probability: str, outcome: str, n_bins: int = 10
) -> DataFrame:
    """Return ``n``, the mean probability ``mean_p`` and the ``observed`` rate per group and quantile ``bin``."""
    counts = df.groupBy(*keys, probability).agg(
        count("*").alias("n"), F.sum(outcome).alias("positives")
    )
    binned = (
        with_quantile_bins(counts, keys, probability, n_bins)
        .groupBy(*keys, "bin")
        .agg(
            F.sum("n").alias("n"),
            (F.sum(col(probability) * col("n")) / F.sum("n")).alias("mean_p"),
            (F.sum("positives") / F.sum("n")).alias("observed"),
        )
    )
    return top_k(binned, keys, ["bin"], n_bins, "bin")


def brier_score(probability: str, outcome: str) -> Column:
    """Aggregate function: return the mean squared difference between probability and outcome."""
    return avg(F.pow(col(probability) - col(outcome), 2))


def accuracy(probability: str, outcome: str) -> Column:
    """Aggregate function: return the fraction of rows classified correctly at the decision threshold."""
    return avg(
        ((col(probability) >= DECISION_THRESHOLD) == (col(outcome) == 1)).cast("int")
    )


def r_squared(prediction: str, actual: str) -> Column:
    """Aggregate function: return the coefficient of determination, ``1 - MSE / variance``."""
    return 1 - try_divide(avg(F.pow(col(prediction) - col(actual), 2)), var_pop(actual))


def compute_interval_metrics(
    df: DataFrame,
    keys: Sequence[str],
    actual: str,
    lower: str,
    prediction: str,
    upper: str,
) -> DataFrame:
    """Return ``n``, the prediction interval's ``coverage`` and ``mean_width``, and the point ``mae`` per group."""
    return df.groupBy(*keys).agg(
        count("*").alias("n"),
        avg(col(actual).between(col(lower), col(upper)).cast("int")).alias("coverage"),
        avg(F.abs(col(actual) - col(prediction))).alias("mae"),
        avg(col(upper) - col(lower)).alias("mean_width"),
    )
