"""Common join patterns. All are equi-joins, so Spark can pick broadcast or shuffle by runtime size and handle skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, struct, when

from cutline.runtime import broadcast_if_small, materialise


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a summary that has at most one row per key, using null-safe equality.

    With no join keys, the summary is a single row and is attached as a scalar subquery.
    """
    if not keys:
        summary_row = summary.select(struct("*")).scalar()
        return df.withColumn("_summary", summary_row).select(*df.columns, "_summary.*")
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        summary.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not force a whole group into one task."""
    materialised = materialise(df)
    summary = materialised.groupBy(*keys).agg(*aggregates)
    return join_summary(
        materialised, broadcast_if_small(summary) if keys else summary, keys
    )


def with_previous_period(
    df: DataFrame, metrics: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Left join the previous period's ``metrics`` on ``keys``. Unmatched rows get nulls."""
    return df.join(metrics.withColumn(period, col(period) + 1), [*keys, period], "left")


def with_label(
    df: DataFrame,
    code: str,
    labels: DataFrame,
    output_col: str = "label",
    how: str = "left",
) -> DataFrame:
    """Add the label from a ``(code, label)`` lookup table by exact match. An inner join drops unknown codes."""
    return df.join(
        labels.select(col("code").alias(code), col("label").alias(output_col)),
        code,
        how,
    )


def lookup_with_fallback(
    df: DataFrame, lookup_df: DataFrame, levels: Mapping[str, str]
) -> DataFrame:
    """Join a lookup table keyed by ``level`` and ``code`` at several levels, and pick the first level that matches.

    ``levels`` maps each level, most granular first, to its join key column in ``df``. Adds one struct of the lookup
    table's non-key columns per level, plus the first match as ``found`` and the name of its level as ``level``.
    """
    entry = struct(
        *[name for name in lookup_df.columns if name not in ("level", "code")]
    )
    for level, code in levels.items():
        entries = lookup_df.filter(col("level") == level).select(
            col("code").alias(code), entry.alias(level)
        )
        df = df.join(entries, code, "left")
    matched_level = coalesce(*[when(isnotnull(level), level) for level in levels])
    return df.withColumns({"found": coalesce(*levels), "level": matched_level})
