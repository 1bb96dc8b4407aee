"""Document quality classifier: an additive model over text-only signals, so every score is explainable."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from cutline.llm.additive_model import AdditiveModel, fit_additive_model
from cutline.llm.batches import Columns, add_arrow_columns, to_list_array, sanitise_text
from cutline.llm.tables import bounded_sample, checkpoint_to_shared_dir
from cutline.llm.text_signals import count_signals

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.3

# Each feature is a (numerator, denominator) pair of signals. A denominator of None uses the raw count.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "lower_case": ("n_lower", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "n_words"),
    "sentence_marks": ("n_sentence_marks", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "duplicate_line_text": ("dup_line_chars", "line_chars"),
}


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> AdditiveModel:
    """Train on at most ``max_rows`` labelled documents, sampled by key hash. Label 1 is good and 0 is bad.

    Other label values, null keys and labels with no matching document are ignored. For duplicate keys, labels are
    averaged and only one text is used. With no training data, the model scores every text 0.5.
    """
    texts_df = docs.select(col(key).alias("key"), col(text).alias("text"))
    labels_df = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("target")
    )
    targets_df = (
        labels_df.filter(col("target").isin(0, 1))
        .groupBy("key")
        .agg(avg("target").alias("target"))
    )
    matched_df = checkpoint_to_shared_dir(
        targets_df.join(texts_df.select("key").distinct(), "key", "left_semi")
    )
    sample_df = texts_df.join(
        broadcast(bounded_sample(matched_df, max_rows, "key")), "key"
    )

    def featurise_batch(texts: pa.Array) -> Columns:
        return {"features": to_list_array(extract_text_features(texts))}

    features_df = add_arrow_columns(
        sample_df, featurise_batch, [sanitise_text("text")], "features array<double>"
    )
    rows = (
        features_df.groupBy("key", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, rows["target"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that each document's full text is of good quality.

    Null text is scored as an empty string, whose features are all 0. Rows are processed independently, so identical
    texts get the same score and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": model.probability(extract_text_features(texts))}

    return add_arrow_columns(docs, score_batch, [sanitise_text(text)], "score double")


def filter_by_quality(
    docs: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_QUALITY_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    scored_df = score_quality(
        docs.select(struct("*").alias("document"), col(text).alias("text")), model
    )
    return scored_df.filter(col("score") >= min_score).select("document.*")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    signals = count_signals(texts)
    return np.column_stack(
        [
            signals[numerator] / np.maximum(signals.get(denominator, 1), 1)
            for numerator, denominator in FEATURES.values()
        ]
    )
