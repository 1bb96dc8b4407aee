"""Jaccard similarity self-join on word shingles, and near-duplicate removal based on it.

Documents with identical shingle sets are collapsed into one set. The chosen-path search groups candidate sets, exact
verification finds the links (similar pairs) within each group, and each connected component forms a class. There are
therefore no false positives, and a link is missed with at most the search's stated probability.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cutline.llm.batches import (
    Columns,
    add_arrow_columns,
    temp_column_name,
    sanitise_text,
)
from cutline.llm.chosen_path import ChosenPathSearch, find_candidate_edges
from cutline.llm.components import connected_components
from cutline.llm.exact_links import verify_groups
from cutline.llm.hot_keys import HotKeys
from cutline.llm.shingles import compute_minhash, compute_shingle_sets
from cutline.llm.tables import checkpoint_to_shared_dir, materialise_as_parquet
from cutline.runtime import broadcast_if_small

SHINGLE_WORDS = 5
DEFAULT_SEARCH = ChosenPathSearch()


def jaccard_classes(
    docs: DataFrame,
    search: ChosenPathSearch = DEFAULT_SEARCH,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``class_id`` is the smallest ``doc_id`` in the class, and ``n_links`` is the number of other rows similar to it.

    Words are split on ASCII whitespace and are case-sensitive. A text shorter than a shingle counts as one shingle. A
    null or blank text matches nothing and forms its own class. A pair exactly on the threshold is linked. Duplicate
    rows count as copies of each other, and keys may be null or duplicated; ``class_id`` is null only if every key in
    the class is null. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_documents(docs, search, shingle_words, key, text)
    return clustered.select(
        "row.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathSearch = DEFAULT_SEARCH,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per class from ``jaccard_classes``: the one with the smallest key, columns unchanged."""
    linked = _cluster_documents(docs, search, shingle_words, key, text).filter(
        "n_links > 0"
    )
    row_counts = linked.groupBy(
        "row", (col("row") == col("leader")).alias("leads")
    ).count()
    duplicates = checkpoint_to_shared_dir(row_counts.filter("NOT leads OR count > 1"))
    row_key_col = temp_column_name()

    def filter_docs(rows: DataFrame, how: str) -> DataFrame:
        row_keys = broadcast_if_small(rows.select(col("row").alias(row_key_col)))
        return docs.withColumn(row_key_col, _build_row_key(key, text)).join(
            row_keys, row_key_col, how
        )

    deduplicated_leaders = filter_docs(
        duplicates.filter("leads"), "left_semi"
    ).dropDuplicates([row_key_col])
    return (
        filter_docs(duplicates, "left_anti")
        .union(deduplicated_leaders)
        .drop(row_key_col)
    )


def _build_row_key(key: str, text: str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same key by text hash and sorts null keys last."""
    return struct(
        isnull(key).alias("unnamed"),
        col(key).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )


def _cluster_documents(
    docs: DataFrame, search: ChosenPathSearch, shingle_words: int, key: str, text: str
) -> DataFrame:
    """Return each document's ``row`` key, the smallest row key in its class as ``leader``, and ``n_links``."""
    texts = docs.select(
        _build_row_key(key, text).alias("row"), sanitise_text(text).alias("text")
    )
    sketches = materialise_as_parquet(_compute_sketches(texts, shingle_words))
    by_fingerprint = sketches.filter("size > 0").groupBy(
        "fingerprint", "size", "sketch"
    )
    set_counts = by_fingerprint.agg(
        F.min("row").alias("row"), count("*").alias("copies")
    )
    sets = materialise_as_parquet(
        set_counts.withColumn("id", monotonically_increasing_id())
    )

    groups = connected_components(find_candidate_edges(sets, search))
    candidates = broadcast_if_small(
        groups.join(sets.select("id", "row", "size", "copies"), "id")
    )
    members = texts.join(candidates, "row").drop("row").dropDuplicates(["id"])
    verified = checkpoint_to_shared_dir(
        verify_groups(members, search.threshold, shingle_words)
    )

    classes = connected_components(
        verified.select(col("id").alias("a"), col("reaches").alias("b"))
    )
    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    linked = checkpoint_to_shared_dir(
        classes.join(link_counts, "id").join(sets.select("id", "row"), "id")
    )
    leaders = checkpoint_to_shared_dir(
        linked.groupBy("component").agg(F.min("row").alias("leader"))
    )
    with_leader = HotKeys.among(linked, "component").join(
        linked.drop("row"), leaders, "component", "id"
    )
    assignments = sets.join(with_leader, "id", "left").select(
        "fingerprint",
        coalesce("leader", "row").alias("leader"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    # Salt by position in the materialised table, since nothing else distinguishes exact duplicate rows.
    hot_keys = HotKeys.among(sketches, "fingerprint")
    row_position = monotonically_increasing_id()
    return hot_keys.join(
        sketches, assignments, "fingerprint", row_position, "left"
    ).select(
        "row",
        coalesce("leader", "row").alias("leader"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch_texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(batch_texts, shingle_words)
        return {
            "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "sketch": [compute_minhash(shingles) for shingles in sets],
        }

    return add_arrow_columns(
        texts,
        sketch_batch,
        [col("text")],
        "fingerprint binary, size long, sketch binary",
    ).drop("text")
