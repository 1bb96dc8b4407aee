"""Rule-based quality filter tests. Low-quality samples are derived from synthetic text."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from cutline.llm.quality_rules import filter_by_rules
from cutline.llm.quantile_sketch import RELATIVE_ERROR, estimate_quantiles, sketch
from cutline.llm.text_signals import count_signals
from tests.llm.brute_force import counted_plainly
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("aab  \n\r\x0b#é ", max_size=50), min_size=1, max_size=5))
@example(EDGE_CASE_TEXTS[1:])
def test_signals_match_reference_counts(texts):
    signals = count_signals(pa.array(["before the slice", *texts]).slice(1))
    for i, expected in enumerate(map(counted_plainly, texts)):
        assert {name: signals[name][i] for name in expected} == expected


def test_merged_sketches_estimate_global_quantiles_within_error_bound(spark):
    df = spark.range(5000).selectExpr(
        "id % 3 AS part", "if(id = 0, NULL, pow(floor(id / 10), 2) / 7) AS x"
    )
    probabilities = {"least": 0.001, "lower": 0.25, "top": 0.99}
    (estimates,) = estimate_quantiles(
        sketch(df, ["part"], {"x": col("x")}), [], probabilities
    ).collect()
    exact = np.quantile(
        (np.arange(1, 5000) // 10) ** 2 / 7,
        list(probabilities.values()),
        method="inverted_cdf",
    )
    assert estimates.n == 4999 and [
        estimates[name] for name in probabilities
    ] == approx(exact, rel=RELATIVE_ERROR)


def test_quality_thresholds_adapt_to_each_source(table):
    def generate_symbol_text(seed: int) -> str:
        return generate_text(seed, 90).replace(" ", "| ")

    valid_rows = [
        *documents(
            [generate_text(seed, 90) for seed in range(400)]
            + [EDGE_CASE_TEXTS[-1], generate_text(1, 50)]
        ),
        *documents(
            [generate_symbol_text(seed) for seed in range(110)],
            source="tables",
            first=1000,
        ),
        *documents(
            [generate_text(seed, 90, longest=14) for seed in range(110)],
            lang=None,
            source=None,
            first=2000,
        ),
        *documents(
            [generate_text(7, 90, longest=14)], lang=None, source="small", first=3000
        )
        * 2,
        (None, generate_text(8, 90), "rare", "small", None),
    ]
    line = generate_text(5, 60).replace("\n", " ")
    low_quality_texts = [
        generate_symbol_text(1),
        generate_text(2, 90).upper(),
        generate_text(3, 90, longest=14),
        generate_text(4, 49),
        f"{line}\n{line}",
    ]
    invalid_rows = documents(
        low_quality_texts + EDGE_CASE_TEXTS[:-1], first=4000
    ) + documents([generate_symbol_text(2)], "rare", "small", first=5000)
    docs_df = table(
        [(*row, "own", "own") for row in valid_rows + invalid_rows],
        f"{DOCUMENT_SCHEMA}, kept string, document string",
    )
    assert_same_rows(
        filter_by_rules(docs_df), [(*row, "own", "own") for row in valid_rows]
    )


def test_empty_input_returns_no_rows(table):
    assert filter_by_rules(table([], DOCUMENT_SCHEMA)).collect() == []
