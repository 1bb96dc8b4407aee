"""Parse numbers, years and codes from the string columns of the raw feeds.

Every cast is guarded by a regex. On its own, Spark's cast would accept ``5d`` and ``NaN``, and would incur the cost
of an exception for each value that it rejects.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    regexp_substr,
    replace,
    rlike,
    substring_index,
    when,
)

from cutline.functions.columns import (
    ColumnOrName,
    as_column,
    to_sql_literals,
    quote_identifier,
)

# Optional surrounding spaces and sign, as many digits as fit in a double, and at most one decimal comma or point.
NUMBER_PATTERN = r"\A *[+-]?0*[0-9]{1,308}(?:[.,][0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:[.,]0+)? *\z"


def to_number(name: str, missing: Sequence[str] = ()) -> Column:
    """Parse strings like ``855,2``, ``7.0`` or `` 5 `` as doubles. Invalid and ``missing`` values become null."""
    return expr(_build_number_sql(quote_identifier(name), missing))


def to_numbers(names: Sequence[str], missing: Sequence[str] = ()) -> dict[str, Column]:
    """Return the equivalent of ``to_number`` for each of many columns.

    Each expression is wrapped in a lambda to bypass codegen, which would otherwise fuse them into one method too
    large for the JVM to compile.
    """
    number_sql = _build_number_sql("_text", missing)
    return {
        name: expr(
            f"transform(array({quote_identifier(name)}), _text -> {number_sql})[0]"
        )
        for name in names
    }


def to_percentage(name: str) -> Column:
    """Parse a percentage string, so that ``85,1%`` becomes 85.1."""
    return expr(_build_number_sql(f"replace({quote_identifier(name)}, '%', '')"))


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse strings like ``12`` or ``12.0`` as integers. Fractional, malformed and overflowing values become null."""
    return when(
        rlike(text, lit(INTEGER_PATTERN)),
        _extract_integer_part(text).try_cast(data_type),
    )


def to_integer_or_fail(name: str, data_type: str = "bigint") -> Column:
    """Like ``to_integer``, but fail the job if a non-null value cannot be parsed."""
    parse_error = raise_error(
        concat(lit(f"Column {name} must hold integers, found: "), name)
    )
    return when(isnotnull(name), coalesce(to_integer(name, data_type), parse_error))


def to_code(text: ColumnOrName) -> Column:
    """Normalise a numeric code, so that ``02`` and ``2.0`` both become ``2``. Non-numeric values become null."""
    return when(
        rlike(text, lit(NUMBER_PATTERN)),
        _extract_integer_part(text).try_cast("decimal(38,0)").cast("string"),
    )


def to_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive digits as a year, as in ``MAT_2018``. Return null if there is no match."""
    return regexp_substr(as_column(text), lit("[0-9]{4}")).cast("int")


def _build_number_sql(text_sql: str, missing: Sequence[str] = ()) -> str:
    is_present = (
        f"{text_sql} NOT IN ({to_sql_literals(missing)})" if missing else "true"
    )
    return f"CASE WHEN {is_present} AND {text_sql} RLIKE r'{NUMBER_PATTERN}' THEN double(replace({text_sql}, ',', '.')) END"


def _extract_integer_part(text: ColumnOrName) -> Column:
    return substring_index(replace(text, lit(","), lit(".")), ".", 1)
