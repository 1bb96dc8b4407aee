"""Queries that run each corpus operator on a full table with default settings, as functions of (spark, folder).

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from cutline.llm.additive_model import AdditiveModel
from cutline.llm.jaccard_join import jaccard_classes
from cutline.llm.language_id import identify_language, train_language_model
from cutline.llm.neighbours import find_nearest_neighbours
from cutline.llm.packing import pack_documents
from cutline.llm.pii.candidates import HIGH_CONFIDENCE_PATTERNS
from cutline.llm.pii.detection import detect_pii, train_span_classifier
from cutline.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    score_quality,
    train_quality_classifier,
)
from cutline.llm.quality_rules import (
    GROUP,
    compute_adaptive_thresholds,
    apply_thresholds,
    sketch_signals,
)
from cutline.llm.sentence_pieces import encode_pieces
from cutline.llm.tables import checkpoint_to_shared_dir
from cutline.llm.text_signals import add_signals
from cutline.llm.vector_index import build_index


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def train_corpus_quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train the corpus quality classifier, holding out the labels of one fifth of the documents."""
    labels = read_table(spark, folder, "labels").filter(_assign_fold(5) != 0)
    return train_quality_classifier(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its prediction and whether its label was held out of training."""
    scored = score_quality(
        read_table(spark, folder, "documents"),
        train_corpus_quality_model(spark, folder),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences, with a checksum of its ids."""
    return select_boundary_records(
        pack_documents(read_table(spark, folder, "documents"))
    )


def select_boundary_records(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, the adaptive rules it violates and whether it passes the filter."""
    docs = read_table(spark, folder, "documents").select("doc_id", *GROUP, "text")
    signals = checkpoint_to_shared_dir(add_signals(docs).drop("text"))
    evaluated = apply_thresholds(
        signals, compute_adaptive_thresholds(sketch_signals(signals))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, training on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    predicted_lang = col("nearest_lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return jaccard_classes(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's high-confidence PII counts and digest, and all its PII spans as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return detect_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_PATTERNS
        ],
        sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100, with the measured recall."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.rows.withColumn("measured_recall", lit(neighbours.recall))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
