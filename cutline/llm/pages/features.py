"""Extract DOM node features from markup, subtree text statistics and page position. The text's words are not used."""

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np

from cutline.llm.pages.dom import ROOT_TAG, TEXT_TAG, Dom
from cutline.llm.pages.tree_model import Forest

# Tags grouped by structural role. Any other block element defaults to "division".
ROLES = {
    "division": "",
    "root": ROOT_TAG,
    "text": TEXT_TAG,
    "article": "article",
    "main": "main",
    "chrome": "aside dialog footer form menu nav search",
    "header": "header",
    "paragraph": "blockquote figcaption p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl figure ol table tbody thead tr ul",
    "item": "dd dt li",
    "cell": "td th",
}
TAG_TO_ROLE = {
    tag: index for index, tags in enumerate(ROLES.values()) for tag in tags.split()
}
MINOR_HEADINGS = frozenset({"h3", "h4", "h5", "h6"})

# Keywords that page authors commonly use to name content and boilerplate elements.
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright crumbs discussion disqus foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar
    topbar widget""".split())
# A keyword after one of these modifiers, as in "has-sidebar", refers to a different element.
MODIFIER_WORDS = frozenset({"has", "no", "with", "without"})
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SENTENCE_ENDS = tuple(".!?。！？")
# Thresholds for detecting comments and teasers: a short label or a link followed by a few blocks.
MAX_LABEL_CHARS = 30
ENTRY_BLOCKS = 4


def build_forest(
    parents: Sequence[Sequence[int]], depths: Sequence[Sequence[int]]
) -> Forest:
    """Combine per-page trees into one forest with global node indices."""
    sizes = np.array([len(tree) for tree in parents], int)
    flat_parents, flat_depths = (
        np.fromiter(chain.from_iterable(lists), int) for lists in (parents, depths)
    )
    return Forest(flat_parents + np.repeat(sizes.cumsum() - sizes, sizes), flat_depths)


def extract_node_features(pages: Sequence[Dom]) -> tuple[Forest, np.ndarray]:
    """Return the pages as one forest, and a feature matrix with one row per node."""
    forest = build_forest(
        [page.parents for page in pages], [page.depths for page in pages]
    )
    nodes = np.arange(len(forest.parents))
    texts = [text for page in pages for text in page.texts]
    role_ids = np.array(
        [TAG_TO_ROLE.get(tag, 0) for page in pages for tag in page.tags]
    )
    has_role = {name: role_ids == index for index, name in enumerate(ROLES)}
    has_content_hint, has_boilerplate_hint = np.array(
        [_get_name_hints(name) for page in pages for name in page.names]
    ).T
    root = forest.max_above(np.where(has_role["root"], nodes, 0))

    def fraction_of_page(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(totals[root], 1)

    def any_in_subtree(mask: np.ndarray) -> np.ndarray:
        return forest.sum_below(mask) > 0

    node_chars = np.array([len(text) for text in texts])
    node_non_link_chars = node_chars - np.array(
        [count for page in pages for count in page.link_chars]
    )
    chars, non_link_chars, n_blocks = map(
        forest.sum_below, (node_chars, node_non_link_chars, has_role["text"])
    )
    n_sentences = forest.sum_below(
        np.array([text.endswith(SENTENCE_ENDS) for text in texts])
    )

    # Don't flag an element that wraps the whole article as boilerplate, even if it is a form or has a misleading name.
    has_title = any_in_subtree(has_role["title"])
    dominates_page = (fraction_of_page(non_link_chars) > 0.5) & has_title | (
        fraction_of_page(chars) == 1
    )
    wraps_article = dominates_page | any_in_subtree(
        has_role["main"] | has_role["article"] & has_title
    )
    is_boilerplate = (
        has_role["chrome"] | has_role["header"] | has_boilerplate_hint
    ) & ~wraps_article
    in_article = forest.max_above(
        has_role["article"] | has_role["main"] | has_content_hint
    )
    is_boilerplate &= ~(has_title & in_article)
    in_boilerplate = forest.max_above(is_boilerplate)

    # Attribute each prose block to its nearest ancestor that is not just a text wrapper.
    node_prose_chars = node_non_link_chars * ~in_boilerplate
    prose_chars = forest.sum_below(node_prose_chars)
    wraps_text = (
        has_role["text"]
        | has_role["paragraph"]
        | has_role["title"]
        | has_role["heading"]
        | has_role["list"]
        | has_role["item"]
    )
    container = forest.max_above(
        np.where(wraps_text | (n_blocks == 1) & has_role["division"], 0, nodes)
    )
    container_chars = np.bincount(container, node_prose_chars, len(nodes))
    max_container_chars = np.zeros(len(nodes))
    np.maximum.at(max_container_chars, root, container_chars)
    is_top_container = (container_chars == max_container_chars[root]) & (
        container_chars > 0
    )
    is_title = has_role["title"] & ~in_boilerplate
    is_title_container = np.bincount(container, is_title, len(nodes)) > 0

    # When names give no hint, detect comments and teasers by structure and the article heading by position.
    first_block = np.minimum.accumulate(
        np.where(has_role["text"], nodes, nodes[-1])[::-1]
    )[::-1]
    in_heading = forest.max_above(has_role["title"] | has_role["heading"])
    is_label = (
        ((node_chars <= MAX_LABEL_CHARS) | (node_non_link_chars == 0))
        & ~in_heading
        & ~forest.max_above(has_role["paragraph"])
    )
    is_entry = (
        ~wraps_text
        & (n_blocks > 1)
        & (n_blocks <= ENTRY_BLOCKS)
        & is_label[first_block]
        & any_in_subtree(has_role["paragraph"])
    )
    is_entry_list = (
        forest.sum_below(node_chars * forest.max_above(is_entry)) > 0.7 * chars
    )
    in_minor_heading = forest.max_above(
        np.array([tag in MINOR_HEADINGS for page in pages for tag in page.tags])
    )
    starts_with_minor_heading = ~wraps_text & in_minor_heading[first_block]
    next_block = first_block[np.minimum(first_block + 1, nodes[-1])]
    is_top_container_heading = (
        in_heading
        & (root[next_block] == root)
        & forest.max_above(is_top_container)[next_block]
    )

    in_explicit_content = in_article & ~in_boilerplate
    outside_explicit_content = any_in_subtree(in_explicit_content & has_role["text"])[
        root
    ] & ~any_in_subtree(in_explicit_content)
    before_title = (
        any_in_subtree(is_title)[root]
        & ~any_in_subtree(is_title)
        & (is_title.cumsum() == is_title.cumsum()[root])
    )
    has_name = np.array([bool(name) for page in pages for name in page.names])
    section = forest.max_above(
        np.where(
            has_name | has_role["root"] | has_role["cell"] | has_role["article"],
            nodes,
            0,
        )
    )
    link_density = (chars - non_link_chars) / np.maximum(chars, 1)

    columns = [
        *has_role.values(),
        has_content_hint,
        is_boilerplate,
        in_boilerplate,
        in_article,
        has_title,
        is_title_container,
        forest.max_above(is_title_container),
        is_title.cumsum() > is_title.cumsum()[root],
        is_top_container,
        any_in_subtree(is_top_container),
        forest.max_above(is_top_container),
        any_in_subtree(np.array(["©" in text for text in texts])),
        forest.max_above(is_entry),
        forest.max_above(
            is_entry_list & ~wraps_text & (section == nodes) & ~has_role["root"]
        ),
        is_entry_list[section],
        starts_with_minor_heading[section],
        is_top_container_heading,
        in_explicit_content,
        outside_explicit_content,
        before_title,
        has_name & ~has_content_hint,
        n_blocks[section] == 1,
        any_in_subtree(is_title)[section],
        any_in_subtree(is_top_container)[section],
        (in_heading & ~in_minor_heading)[first_block[section]],
        fraction_of_page(prose_chars)[section],
        n_blocks == 0,
        np.log1p(chars) / 4,
        np.log1p(n_blocks) / 2,
        np.log1p(chars / np.maximum(n_blocks, 1)) / 4,
        link_density,
        link_density * in_explicit_content,
        link_density[container],
        n_sentences / np.maximum(n_blocks, 1),
        fraction_of_page(non_link_chars),
        fraction_of_page(prose_chars),
        container_chars[container] / np.maximum(prose_chars[root], 1),
    ]
    return forest, np.column_stack(columns)


@lru_cache(maxsize=4096)
def _get_name_hints(name: str) -> tuple[bool, bool]:
    tokens = ["", *map(str.lower, NAME_WORD_PATTERN.findall(name))]
    words = {
        word for previous, word in pairwise(tokens) if previous not in MODIFIER_WORDS
    }
    is_boilerplate = not words.isdisjoint(BOILERPLATE_WORDS)
    return not is_boilerplate and not words.isdisjoint(CONTENT_WORDS), is_boilerplate
