"""HTML parsing and main text extraction tests using synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from cutline.llm.pages.dom import parse_page
from cutline.llm.pages.extraction import extract_main_text, train_page_model
from cutline.llm.pages.features import extract_node_features, build_forest
from cutline.llm.pages.tree_model import TreeModel
from tests.llm.corpus import generate_text

SCHEMA = "html string, main_text string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a\thref> </a> <script> <svg> <!-- --> <![ <! < > &# &amp x <p\thidden>"


def labelled_page(seed: int, n_paragraphs: int | None = None) -> tuple[str, str]:
    rng = Random(seed)

    def generate_line(max_words: int) -> str:
        return " ".join(
            generate_text(rng.randrange(10**9), rng.randint(1, max_words)).split()
        )

    def render_section(tag: str, css_class: str, content: str) -> str:
        return (
            f"<{tag}>{content}</{tag}>"
            if tag and seed % 2
            else f'<div class="{css_class}">{content}</div>'
        )

    title, *lines = generate_line(6), *[
        generate_line(50) for _ in range(n_paragraphs or rng.randint(1, 8))
    ]
    paragraphs = [f"<p>{text}</p>" for text in lines]
    paragraphs.insert(
        rng.randrange(len(lines)), render_section("", "advert", generate_line(20))
    )
    body = [
        render_section(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{generate_line(2)}</a>' for _ in range(4)),
        ),
        render_section("article", "post", f"<h1>{title}</h1>{''.join(paragraphs)}"),
        render_section(
            "",
            "comments",
            "".join(
                f"<div><p>{generate_line(80)}</p></div>"
                for _ in range(rng.randint(0, 6))
            ),
        ),
        render_section("footer", "footer", generate_line(12)),
    ]
    return f"<html><body>{''.join(body)}</body></html>", "\n".join([title, *lines])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#x41; <p><b>d<br><p>e", ["a bc &A", "d", "e"]),
        (
            '<head><title>t</title><script>"</p>"</script><style>p{}</style><body><!-- c -->x',
            ["x"],
        ),
        (
            '<div>a<span hidden>b<div>c</div></span>d</div><p style="display: none">e<p>f',
            ["ad", "f"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></div></span><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        ("<![unknown]>a &#" + "9" * 5000 + "; 1 < 2", ["a � 1 < 2"]),
    ],
)
def test_parses_visible_text_blocks(html, blocks):
    assert list(filter(None, parse_page(html).texts)) == blocks


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS.split(" ")), max_size=30))
def test_features_are_finite_for_arbitrary_markup(fragments):
    assert np.isfinite(extract_node_features([parse_page("".join(fragments))])[1]).all()


def test_message_passing_matches_brute_force_marginalisation():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, 1, 4]
    model = TreeModel(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    features = rng.normal(size=(6, 2))
    labellings = np.array(list(product(range(3), repeat=6)))
    unary_scores = (features @ model.node_weights)[np.arange(6), labellings].sum(axis=1)
    weights = np.exp(
        unary_scores
        + model.pair_weights[labellings[:, parents[1:]], labellings[:, 1:]].sum(axis=1)
    )
    beliefs = model.infer(
        build_forest([parents] * 2, [[0, 1, 1, 2, 2, 3]] * 2), np.vstack([features] * 2)
    )
    assert beliefs.marginals[6:] == approx(
        np.tensordot(weights, np.eye(3)[labellings], 1) / weights.sum()
    )
    assert beliefs.log_partition == approx(2 * np.log(weights.sum()))


def test_extracts_main_text_from_held_out_and_edge_case_pages(table):
    training_pages = [
        *map(labelled_page, range(120)),
        (None, "no page"),
        ("<p>no label", None),
        ("", ""),
    ]
    model = train_page_model(table(training_pages, SCHEMA), max_pages=100)
    html, text = labelled_page(1)
    deeply_nested_page = (
        html.replace("<p>", "<span>" * 5000 + "<p>", 1) + "<div>" * 3000,
        text,
    )
    empty_pages = [(None, ""), ("", ""), ("<p>", "")]
    pages = [
        *map(labelled_page, [*range(500, 560), 500]),
        labelled_page(3, 5000),
        deeply_nested_page,
        *empty_pages,
    ]
    pages_df = table([(*page, "own") for page in pages], f"{SCHEMA}, text string")
    extracted_rows = extract_main_text(pages_df, model).collect()
    assert [row.text for row in extracted_rows] == [text for _, text in pages]
    assert all((row.confidence is None) == (row.text == "") for row in extracted_rows)
    assert extract_main_text(pages_df.limit(0), model).count() == 0


def test_training_on_empty_input_raises(table):
    with pytest.raises(ValueError, match="no labelled page"):
        train_page_model(table([], SCHEMA))
