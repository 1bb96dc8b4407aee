"""Integer encoding of categorical columns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, from_json, lit, try_element_at

from cutline.functions.statistics import weighted_count
from cutline.operators.ordering import with_row_number, top_k
from cutline.operators.reshape import unpivot_columns
from cutline.runtime import broadcast_if_small, collect_summary, local_table

MISSING_CATEGORY = "__NA__"
OTHER_CATEGORY = "__OTRAS__"
MAX_CATEGORIES = 254
_ALL_ROWS_KEY = "_every_row"


@dataclass(frozen=True)
class CategoryEncoder:
    """Encoder with bounded cardinality. Null is its own category, and rare and unseen values share one bucket.

    ``counts`` maps each column to its categories, in code order, and their row counts in the training data.
    """

    counts: Mapping[str, Mapping[str, int]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
        weight: str | None = None,
    ) -> "CategoryEncoder":
        """Fit the encoder in one pass. Only each column's most frequent values are collected to the driver."""
        value_exprs = {
            name: coalesce(name, lit(MISSING_CATEGORY)) for name in columns
        } | {_ALL_ROWS_KEY: lit("")}
        unpivoted_df = unpivot_columns(
            df, value_exprs, "name", [weight] if weight else []
        )
        frequencies_df = unpivoted_df.groupBy("name", "value").agg(
            weighted_count(weight).alias("n_rows")
        )
        top_values = collect_summary(
            top_k(
                frequencies_df, ["name"], [desc("n_rows"), "value"], max_categories + 1
            )
        )
        n_rows = sum(row.n_rows for row in top_values if row.name == _ALL_ROWS_KEY)

        def get_category_counts(name: str) -> dict[str, int]:
            candidates = [row for row in top_values if row.name == name]
            n_retained = (
                len(candidates)
                if len(candidates) <= max_categories
                else max_categories - 1
            )
            counts = {
                row.value: row.n_rows
                for row in candidates
                if row.position <= n_retained
            }
            if other_count := n_rows - sum(counts.values()):
                counts[OTHER_CATEGORY] = counts.get(OTHER_CATEGORY, 0) + other_count
            return dict(sorted(counts.items())) | {
                OTHER_CATEGORY: counts.get(OTHER_CATEGORY, 0)
            }

        return cls({name: get_category_counts(name) for name in columns})

    def code(self, name: str) -> Column:
        counts = self.counts[name]
        codes = self.codes()[name]
        # Spark scans a literal map linearly, so put the most frequent values first.
        values = sorted(counts, key=counts.get, reverse=True)
        code_map = from_json(
            lit(json.dumps({value: codes[value] for value in values})),
            "map<string,int>",
        )
        return coalesce(
            try_element_at(code_map, coalesce(name, lit(MISSING_CATEGORY))),
            lit(codes[OTHER_CATEGORY]),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.code(name) for name in self.counts})

    def codes(self) -> dict[str, dict[str, int]]:
        return {
            name: {value: code for code, value in enumerate(values)}
            for name, values in self.counts.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, value, code, count)
            for name, values in self.counts.items()
            for code, (value, count) in enumerate(values.items())
        ]
        return local_table(
            spark, rows, "column_name string, value string, code int, n bigint"
        )


def with_ordinal_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its zero-based index among the column's sorted distinct values; null becomes -1."""
    ranks_df = with_row_number(
        unpivot_columns(df, columns, "name").dropna().distinct(),
        ["name"],
        ["value"],
        "_place",
    )
    for name in columns:
        lookup_df = broadcast_if_small(
            ranks_df.filter(col("name") == name).select(
                col("value").alias(name), "_place"
            )
        )
        df = (
            df.join(lookup_df, name, "left")
            .withColumn(name, coalesce(col("_place") - 1, lit(-1)))
            .drop("_place")
        )
    return df
