"""Train a span classifier on a corpus and use it to detect and mask PII.

Training is a single pass that counts each combination of labeler votes and features over all candidates; the number
of combinations is bounded regardless of corpus size. The classifier is then applied as a column expression, so
detection and masking need no shuffle and run no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exp,
    explode,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from cutline.llm.arrays import exclusive_scan, let
from cutline.llm.batches import sanitise_text
from cutline.llm.pii.candidates import (
    PII_KINDS,
    AMBIGUOUS_PATTERNS,
    find_candidates,
    is_high_confidence,
)
from cutline.llm.pii.label_model import estimate_reliabilities, fit_span_weights
from cutline.llm.pii.labelers import LABELERS, Labeler
from cutline.runtime import collect_summary

MIN_PROBABILITY = 0.6

# Binary features used alongside the labeler votes, as (span field, regex) pairs.
FEATURE_PATTERNS = (
    ("value", r"^.{16}"),
    ("value", r"[0-9]"),
    ("value", r"[ ().-]"),
    ("before", r"[:=]\W*$"),
    ("before", r"(?:^|[.!?\n])\s*$"),
)

# A fixed-width encoding allows constant-time indexing without scanning the text. Decoding strips one leading BOM.
FIXED_WIDTH = "UTF-32"
CHARACTER_BYTES = 4
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """One logistic regression per candidate kind, plus the labeler reliabilities used to derive its soft labels."""

    labelers: Mapping[str, Labeler]
    reliabilities: Mapping[str, float]
    weights: Mapping[str, tuple[float, ...]]

    def probability(self, span: Column) -> Column:
        def build_inputs(votes: Column) -> Column:
            is_positive = transform(votes, lambda vote: vote > 0)
            is_negative = transform(votes, lambda vote: vote < 0)
            return concat(
                array(lit(True)), is_positive, is_negative, _extract_span_features(span)
            )

        kind_weights = coalesce(
            *[
                when(span["kind"] == kind, lit(list(row)))
                for kind, row in self.weights.items()
            ]
        )
        terms = zip_with(
            let(_apply_labelers(span, self.labelers), build_inputs),
            kind_weights,
            lambda x, w: x.cast("int") * w,
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x)))


def train_span_classifier(
    docs: DataFrame, labelers: Mapping[str, Labeler] = LABELERS, text: str = "text"
) -> SpanClassifier:
    """Train on all candidate spans in ``docs``. If there are none, every labeler keeps its prior reliability."""
    span = col("span")
    candidates_df = docs.select(
        explode(let(sanitise_text(text), find_candidates)).alias("span")
    )
    counts_df = candidates_df.groupBy(
        "span.kind",
        _apply_labelers(span, labelers).alias("votes"),
        _extract_span_features(span).alias("traits"),
    ).count()
    rows = sorted(
        collect_summary(
            counts_df, len(PII_KINDS) * 3 ** len(labelers) * 2 ** len(FEATURE_PATTERNS)
        )
    )
    votes = np.reshape([row["votes"] for row in rows], (-1, len(labelers)))
    features = np.reshape([row["traits"] for row in rows], (-1, len(FEATURE_PATTERNS)))
    counts = np.array([row["count"] for row in rows], float)
    reliabilities = estimate_reliabilities(votes, counts)

    def fit_kind(kind: str) -> tuple[float, ...]:
        is_kind = np.array([row["kind"] == kind for row in rows], bool)
        return tuple(
            fit_span_weights(
                votes[is_kind], features[is_kind], counts[is_kind], reliabilities
            ).tolist()
        )

    reliability_by_labeler = dict(zip(labelers, reliabilities.tolist(), strict=True))
    return SpanClassifier(
        labelers,
        reliability_by_labeler,
        {kind: fit_kind(kind) for kind in AMBIGUOUS_PATTERNS},
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
    text: str = "text",
) -> DataFrame:
    """Add or overwrite ``spans``, an array of (``start``, ``end``, ``kind``, ``probability``) structs.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by ``PII_KINDS`` order. Email addresses,
    IP addresses, card numbers and international phone numbers are reported with probability 1 if and only if they
    pass validation, even when they overlap. The classifier adds spans of the other kinds, unless they are contained
    in a span that sorts earlier.

    Null and empty texts have no spans. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output.
    """
    return docs.withColumn(
        "spans",
        let(
            sanitise_text(text),
            lambda clean_text: _detect_spans(clean_text, classifier, min_probability),
        ),
    )


def mask_pii(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = MIN_PROBABILITY,
    text: str = "text",
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``[EMAIL]``. Other columns are unchanged.

    Overlapping spans are merged under the first span's placeholder. Null texts and texts without spans are unchanged.
    """

    def mask_text(clean_text: Column) -> Column:
        detected_spans = _detect_spans(clean_text, classifier, min_probability)
        return let(
            detected_spans,
            lambda spans: when(size(spans) > 0, _mask_spans(clean_text, spans)),
        )

    return docs.withColumn(text, coalesce(let(sanitise_text(text), mask_text), text))


def _apply_labelers(span: Column, labelers: Mapping[str, Labeler]) -> Column:
    return array(*[labeler(span) for labeler in labelers.values()])


def _extract_span_features(span: Column) -> Column:
    return array(*[span[field].rlike(pattern) for field, pattern in FEATURE_PATTERNS])


def _detect_spans(
    text: Column, classifier: SpanClassifier, min_probability: float
) -> Column:
    def score_span(span: Column) -> Column:
        is_ambiguous = span["kind"].isin(*AMBIGUOUS_PATTERNS)
        return struct(
            span["start"].alias("start"),
            array_position(lit(list(PII_KINDS)), span["kind"]).alias("order"),
            (span["start"] + length(span["value"])).alias("end"),
            span["kind"].alias("kind"),
            when(is_ambiguous, classifier.probability(span))
            .when(is_high_confidence(span), 1.0)
            .alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["end"] > max_ends[i])
                | ~span["kind"].isin(*AMBIGUOUS_PATTERNS),
            )

        return transform(
            let(_max_preceding_ends(spans), filter_spans),
            lambda span: span.dropFields("order"),
        )

    accepted_spans = F.filter(
        transform(find_candidates(text), score_span),
        lambda span: span["probability"] >= min_probability,
    )
    return let(sort_array(accepted_spans), drop_nested_spans)


def _max_preceding_ends(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, end: greatest(acc, end))


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(bindings: Column) -> Column:
        encoded_text = bindings["wide"]
        max_ends = bindings["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                encoded_text,
                start * CHARACTER_BYTES + 1,
                (end - start) * CHARACTER_BYTES,
            )
            return decode(concat(lit(BYTE_ORDER_MARK), chunk), FIXED_WIDTH)

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(array_max(spans["end"]), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        struct(
            encode(text, FIXED_WIDTH).alias("wide"),
            _max_preceding_ends(spans).alias("reach"),
        ),
        build_masked_text,
    )
