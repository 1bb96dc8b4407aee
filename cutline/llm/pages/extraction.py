"""Train the page model on labelled pages and extract main text in a single pass without a shuffle.

Each DOM node is classified as boilerplate, content, or frame (a wrapper on the path from the root to the article).
Pairwise parent-child potentials let context determine the label: a one-word paragraph takes the label of its
enclosing article, and a long comment that of its enclosing section.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cutline.llm.batches import Columns, add_arrow_columns, to_list_array, sanitise_text
from cutline.llm.pages.dom import Dom, parse_page
from cutline.llm.pages.features import extract_node_features, build_forest
from cutline.llm.pages.tree_model import Forest, TreeModel, fit_tree_model
from cutline.llm.tables import bounded_sample, uniform

STATES = BOILERPLATE, FRAME, CONTENT = range(3)
MAX_TRAINING_PAGES = 5_000
MAX_TRAINING_NODES = 300_000


def train_page_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
    html: str = "html",
    main_text: str = "main_text",
) -> TreeModel:
    """Train on pages labelled with their main text, one block per line. An empty main text means no article.

    Pages are sampled by hash, up to ``max_pages`` pages and ``max_nodes`` nodes in total. Rows with a null in either
    column are dropped. Raises ``ValueError`` if no pages remain.
    """

    def build_training_batch(html_batch: pa.Array, main_texts: pa.Array) -> Columns:
        pages = [parse_page(source) for source in html_batch.to_pylist()]
        forest, features = extract_node_features(pages)
        return {
            "parents": [page.parents for page in pages],
            "depths": [page.depths for page in pages],
            "states": to_list_array(
                _split_by_page(_states(forest, pages, main_texts.to_pylist()), forest)
            ),
            "features": to_list_array(
                [
                    rows.ravel().astype(np.float32)
                    for rows in _split_by_page(features, forest)
                ]
            ),
        }

    valid_df = labelled_df.dropna(subset=[html, main_text]).select(
        sanitise_text(html), sanitise_text(main_text)
    )
    sample_df = bounded_sample(valid_df.toDF("html", "main_text"), max_pages, "html")
    schema = "parents array<int>, depths array<int>, states array<int>, features array<float>"
    trees_df = add_arrow_columns(
        sample_df, build_training_batch, [col("html"), col("main_text")], schema
    )
    cumulative_nodes = F.sum(size("parents")).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = (
        trees_df.withColumn("draw", uniform("html"))
        .drop("html", "main_text")
        .withColumn("nodes", cumulative_nodes)
    )
    rows = ranked_df.filter(col("nodes") <= max_nodes).toArrow()
    if not len(rows):
        raise ValueError("There is no labelled page to learn from.")
    states, features = (
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("states", "features")
    )
    forest = build_forest(rows["parents"].to_pylist(), rows["depths"].to_pylist())
    return fit_tree_model(
        forest, features.reshape(len(states), -1).astype(float), states, len(STATES)
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, html: str = "html"
) -> DataFrame:
    """Add ``text`` (blocks with content probability above 0.5, one per line) and their mean ``confidence``.

    Existing columns with those names are overwritten. Null, empty and content-free pages get an empty text and a null
    confidence. Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        parsed_pages = [parse_page(source) for source in html_batch.to_pylist()]
        forest, features = extract_node_features(parsed_pages)
        marginals = _split_by_page(
            model.infer(forest, features).marginals[:, CONTENT], forest
        )
        texts, confidences = [], []
        for page, content_probs in zip(parsed_pages, marginals, strict=True):
            is_content = (content_probs > 0.5) & np.array(
                [bool(text) for text in page.texts]
            )
            texts.append("\n".join(compress(page.texts, is_content)))
            confidences.append(
                min(content_probs[is_content].mean(), 1.0) if is_content.any() else None
            )
        return {"text": texts, "confidence": confidences}

    return add_arrow_columns(
        pages, extract_batch, [sanitise_text(html)], "text string, confidence double"
    )


def _split_by_page(values: np.ndarray, forest: Forest) -> list[np.ndarray]:
    return np.split(values, forest.roots[1:])


def _states(
    forest: Forest, pages: Sequence[Dom], main_texts: Sequence[str]
) -> np.ndarray:
    """Label each node: boilerplate if it has no content, frame if one child element has all of it, else content."""
    match_masks = [
        _match_main_text_blocks(page, main_text)
        for page, main_text in zip(pages, main_texts, strict=True)
    ]
    is_content_block = np.concatenate(match_masks)
    content_counts = forest.sum_below(is_content_block)
    has_all_content = content_counts == np.repeat(
        [mask.sum() for mask in match_masks], [len(mask) for mask in match_masks]
    )
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    containers = np.setdiff1d(
        np.flatnonzero(has_all_content & (content_counts > 0) & ~is_content_block),
        forest.roots,
    )
    states[forest.parents[containers]] = FRAME
    return states


def _match_main_text_blocks(page: Dom, main_text: str) -> np.ndarray:
    """Return a mask of nodes matching main text lines. Sequence alignment distinguishes a title from a menu copy."""
    lines = [" ".join(line.split()) for line in main_text.split("\n") if line.strip()]
    text_nodes = np.flatnonzero([bool(text) for text in page.texts])
    is_matched = np.zeros(len(page.texts), bool)
    for match in SequenceMatcher(
        None, [page.texts[node] for node in text_nodes], lines, False
    ).get_matching_blocks():
        is_matched[text_nodes[match.a : match.a + match.size]] = True
    return is_matched
