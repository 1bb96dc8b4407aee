"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit TF-IDF vector over hashed character n-grams. Spherical k-means fits a few centroids
per language to cover its different scripts and registers. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if that is below a threshold derived from the language's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, size, when

from cutline.llm.batches import (
    Columns,
    add_arrow_columns,
    to_list_array,
    map_slices,
    sanitise_text,
)
from cutline.llm.tables import uniform
from cutline.llm.text_arrays import to_code_points, unicode_categories
from cutline.runtime import collect_summary, local_table

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
DIMENSION_BITS = 16
DIMENSIONS = 1 << DIMENSION_BITS
# The odd 32-bit number nearest to 2^32 divided by the golden ratio, as used in multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B9)
SEPARATOR_CODE_POINT = ord(" ")

CENTROIDS_PER_LANGUAGE = 4
MAX_TEXTS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 256
KMEANS_ITERATIONS = 8
# The rejection threshold is REJECTION_MARGIN times the cosine that 99% of the language's training texts reach.
REJECTION_QUANTILE = 0.01
REJECTION_MARGIN = 0.8

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, about 1 MB per language.

    ``centroids`` has one column for each entry of ``languages`` and ``least_cosines`` (the rejection thresholds).
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_cosines: tuple[float, ...]

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity, and whether the match is rejected."""
        indices, weights = _to_tfidf_vector(text, self.idf)
        if not len(indices) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, True
        cosines = weights @ self.centroids.take(indices, axis=0)
        best = int(cosines.argmax())
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < self.least_cosines[best]),
        )


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a label and contain at least one letter.

    Document frequencies are computed over all labelled rows. Each language is clustered in its own task, on at most
    ``max_texts_per_language`` distinct texts sampled by hash. More than ``MAX_LANGUAGES`` labels raises an error.
    """
    rows = docs.select(
        col(label).cast("string").alias("lang"), sanitise_text(text).alias("text")
    )
    labelled = rows.filter(col("lang").isNotNull())
    idf = _compute_idf(labelled)

    def vectorise(texts: pa.Array) -> Columns:
        indices, weights = zip(
            *(_to_tfidf_vector(content, idf) for content in texts.to_pylist()),
            strict=True,
        )
        return {"dimensions": to_list_array(indices), "weights": to_list_array(weights)}

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        pairs = zip(group["dimensions"], group["weights"], strict=True)
        vectors = [
            (indices.values.to_numpy(), weights.values.to_numpy())
            for indices, weights in pairs
        ]
        centroids, cosines = _spherical_kmeans(vectors, centroids_per_language)
        min_cosine = REJECTION_MARGIN * float(np.quantile(cosines, REJECTION_QUANTILE))
        columns = {
            "lang": [group["lang"][0].as_py()] * len(centroids),
            "least_cosine": [min_cosine] * len(centroids),
        }
        return pa.table(
            columns | {"centroid": [centroid.tobytes() for centroid in centroids]}
        )

    sample = _sample_per_language(labelled, max_texts_per_language)
    vectors = add_arrow_columns(
        sample, vectorise, [col("text")], "dimensions array<int>, weights array<float>"
    )
    deduplicated = (
        vectors.drop("text")
        .filter(size("dimensions") > 0)
        .dropDuplicates(["lang", "draw"])
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    capped = deduplicated.withColumn("place", row_number).filter(
        col("place") <= max_texts_per_language
    )
    centroids_df = capped.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, least_cosine double, centroid binary"
    )
    fitted = sorted(centroids_df.collect())
    centroids = (
        np.frombuffer(b"".join(row.centroid for row in fitted), np.float32)
        .reshape(-1, DIMENSIONS)
        .T.copy()
    )
    return LanguageModel(
        idf,
        centroids,
        tuple(row.lang for row in fitted),
        tuple(row.least_cosine for row in fitted),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite the columns ``nearest_lang``, ``score`` (cosine similarity), ``rejected`` and ``lang_pred``.

    ``lang_pred`` is the nearest language, or ``und`` if the match is rejected. If a text is null or has no letters, or
    the model is empty, both language columns are ``und`` and the score is 0. Ties are broken by language name. Rows
    are scored independently, so duplicate rows are preserved and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        predictions = zip(
            *map(broadcast_model.value.nearest, texts.to_pylist()), strict=True
        )
        return dict(
            zip(("nearest_lang", "score", "rejected"), predictions, strict=True)
        )

    scored = add_arrow_columns(
        docs,
        predict,
        [sanitise_text(text)],
        "nearest_lang string, score double, rejected boolean",
    )
    return scored.withColumn(
        "lang_pred",
        when(col("rejected"), UNDETERMINED_LANGUAGE).otherwise(col("nearest_lang")),
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-task counts. One extra dimension holds the total document count."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            counts[DIMENSIONS] += len(batch)
            for text in batch["text"].to_pylist():
                counts[_count_ngrams(text)[0]] += 1
        yield {"dimension": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_slices(
        labelled.select("text"), count_doc_frequencies, "dimension long, n long"
    )
    totals = partial_counts.groupBy("dimension").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        totals["dimension"].to_numpy(), totals["n"].to_numpy(), DIMENSIONS + 1
    )
    return (
        1 + np.log((1 + frequencies[DIMENSIONS]) / (1 + frequencies[:DIMENSIONS]))
    ).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct texts per language, keeping the sampling hash as ``draw``."""
    n_distinct = approx_count_distinct("text")
    fractions = labelled.groupBy("lang").agg(
        ((1.2 * sample_size + 20) / n_distinct).alias("share")
    )
    local_fractions = local_table(
        labelled.sparkSession,
        collect_summary(fractions, MAX_LANGUAGES),
        fractions.schema,
    )
    return (
        labelled.join(broadcast(local_fractions), "lang")
        .withColumn("draw", uniform("text"))
        .filter("draw < share")
    )


def _spherical_kmeans(
    vectors: list[SparseVector], n_centroids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids, initialised from the first vectors, and each vector's cosine with its nearest centroid."""
    assignments = np.arange(min(n_centroids, len(vectors)))
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((n_centroids, DIMENSIONS), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors, strict=False):
            sums[cluster, indices] += weights
        sums = sums[np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        cosines = np.array(
            [centroids.take(indices, axis=1) @ weights for indices, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    return centroids, cosines.max(axis=1)


def _to_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    indices, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[indices]
    return indices, weights / np.linalg.norm(weights)


def _count_ngrams(text: str) -> SparseVector:
    """Count hashed character n-grams in the lower-cased text, collapsing each run of non-letters to one separator."""
    code_points = _build_letter_table().take(to_code_points(f" {text.lower()} "))
    is_letter = code_points != SEPARATOR_CODE_POINT
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int32), np.empty(0, np.int64)
    code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
    hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * HASH_MULTIPLIER)
    indices = np.concatenate(hashes) >> np.uint32(32 - DIMENSION_BITS)
    return np.unique(indices.view(np.int32), return_counts=True)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to themselves and everything else to the separator."""
    category = unicode_categories().astype("S1")
    return np.where(
        (category == b"L") | (category == b"M"),
        np.arange(len(category)),
        SEPARATOR_CODE_POINT,
    ).astype(np.uint32)
