"""Null handling and arithmetic helpers shared by the other expressions.

Checks that are applied to dozens of feed columns at a time take a column name and are written as SQL expressions,
which need a single JVM call instead of one per operator.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
        for value in values
    )


def nullify_tokens(name: str, tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null, leaving the rest unchanged."""
    return expr(
        f"CASE WHEN {quote_identifier(name)} NOT IN ({to_sql_literals(tokens)}) THEN {quote_identifier(name)} END"
    )


def nullify_non_finite(name: str) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return expr(
        f"CASE WHEN abs({quote_identifier(name)}) < double('infinity') THEN {quote_identifier(name)} END"
    )


def nullify_out_of_range(name: str, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    return expr(
        f"CASE WHEN {quote_identifier(name)} >= {low} AND {quote_identifier(name)} <= {high} THEN {quote_identifier(name)} END"
    )


def or_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def to_flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.and_, map(isnotnull, columns))


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns from left to right, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, columns))


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns)) / len(columns)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def clip(
    number: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls. A bound of ``None`` leaves that side unbounded."""
    return when(isnotnull(number), least(greatest(number, lit(low)), lit(high)))


def rescale(
    number: ColumnOrName, source: tuple[float, float], target: tuple[float, float]
) -> Column:
    """Map the ``source`` range linearly onto the ``target`` range, without clipping."""
    return (as_column(number) - source[0]) / (source[1] - source[0]) * (
        target[1] - target[0]
    ) + target[0]
