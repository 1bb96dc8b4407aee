"""Quality rules with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in a programming forum, so no fixed threshold fits every group.
Instead, a document violates a rule if it lies far outside the quartiles of its own language and source. Unlike a
percentile cutoff, this rejects nothing from a group that has no low-quality documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from cutline.llm.batches import temp_column_name
from cutline.llm.quantile_sketch import estimate_quantiles, sketch
from cutline.llm.tables import checkpoint_to_shared_dir, join_lookup
from cutline.llm.text_signals import add_signals

GROUP = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_GROUP_DOCUMENTS = 100
# Tukey's fence for extreme ("far out") outliers, as a multiple of the interquartile range (IQR).
IQR_MULTIPLIER = 3.0


@dataclass(frozen=True)
class QualityRule:
    """An upper bound, plus a lower bound if ``two_sided``, on the ratio of two SQL expressions over the signals.

    ``least_spread`` is a floor on the IQR. For example, it stops a single symbol from being a violation in a group
    where almost no document has one.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(expr(self.part), expr(self.whole))


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.75, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.03),
    "capitals": QualityRule("n_upper", "n_upper + n_lower", 0.08),
    "non_letters": QualityRule("word_chars - n_upper - n_lower", "word_chars", 0.08),
    "duplicate_lines": QualityRule("dup_line_chars", "line_chars", 0.1),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.15),
}


def sketch_signals(
    signals: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch of each rule's ratio per language and source from the full ``add_signals`` output."""
    return sketch(signals, GROUP, {name: rule.value for name, rule in rules.items()})


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds of each ``measure`` per language and source.

    Null is treated as a regular group key. A source with fewer than ``min_documents`` in a language falls back to
    that language's merged sketch, and a language with fewer falls back to the corpus-wide sketch.
    """
    sketches = checkpoint_to_shared_dir(sketches)

    def compute_quartiles(
        keys: tuple[str, ...], name: str, min_count: int
    ) -> DataFrame:
        estimates = estimate_quantiles(sketches, keys, {"lower": 0.25, "upper": 0.75})
        return estimates.select(
            *keys,
            "measure",
            when(col("n") >= min_count, struct("lower", "upper")).alias(name)
        )

    # Wrapping the language in a struct makes the join key null-safe.
    language_key = struct("lang")
    quartiles_by_level = (
        compute_quartiles(GROUP, "of_source", min_documents)
        .withColumn("language", language_key)
        .join(
            compute_quartiles(("lang",), "of_language", min_documents)
            .withColumn("language", language_key)
            .drop("lang"),
            ["language", "measure"],
        )
        .join(broadcast(compute_quartiles((), "of_corpus", 0)), "measure")
    )
    quartiles = coalesce("of_source", "of_language", "of_corpus")
    min_iqr = coalesce(
        *[
            when(col("measure") == name, rule.least_spread)
            for name, rule in rules.items()
        ]
    )
    margin = iqr_multiplier * greatest(quartiles["upper"] - quartiles["lower"], min_iqr)
    two_sided = col("measure").isin(
        [name for name, rule in rules.items() if rule.two_sided]
    )
    low = when(two_sided, quartiles["lower"] - margin)
    high = quartiles["upper"] + margin
    return quartiles_by_level.select(
        *GROUP, "measure", low.alias("low"), high.alias("high")
    )


def apply_thresholds(
    signals: DataFrame, thresholds: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Add or replace the ``base_failed``, ``broken_rules`` and ``kept`` columns on the ``add_signals`` output.

    In any group, a document fails if it has fewer than ``MIN_WORDS`` words (including null and empty documents) or
    more than ``MAX_REPEATED_PERCENT`` of its words are in repeated n-grams. A ratio that is undefined, equals its
    threshold or has no threshold is not a violation.
    """
    entry = struct("measure", struct("low", "high"))
    grouped = thresholds.groupBy(struct(*GROUP).alias("key"))
    thresholds_col = temp_column_name()
    lookup_df = grouped.agg(map_from_entries(collect_list(entry)).alias("value"))

    def violates_rule(name: str, rule: QualityRule) -> Column:
        bounds = col(thresholds_col)[name]
        return (rule.value < bounds["low"]) | (rule.value > bounds["high"])

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    violations = array_compact(
        array(*[when(violates_rule(name, rule), name) for name, rule in rules.items()])
    )
    result_cols = {
        "base_failed": base_failed,
        "broken_rules": violations,
        "kept": ~base_failed & (size(violations) == 0),
    }
    return (
        join_lookup(signals, struct(*GROUP), lookup_df, thresholds_col)
        .withColumns(result_cols)
        .drop(thresholds_col)
    )


def filter_by_rules(
    docs: DataFrame, rules: Mapping[str, QualityRule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the documents that pass the thresholds fitted on all of ``docs``, with their columns unchanged.

    Duplicate rows each count towards the thresholds and get the same result. Empty input gives empty output. The
    texts are scanned twice, which is cheaper than persisting or shuffling them.
    """
    signals = add_signals(
        docs.select(struct("*").alias("document"), *GROUP, col(text).alias("text"))
    )
    thresholds = compute_adaptive_thresholds(sketch_signals(signals, rules), rules)
    return (
        apply_thresholds(signals, thresholds, rules).filter("kept").select("document.*")
    )
