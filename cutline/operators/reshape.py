"""Union and unpivot operations that do not require a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and widening numeric types."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(tag_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column that holds each one's key in ``dfs``."""
    return union_all(df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items())


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    variable_col: str,
    keep: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Unpivot columns or named expressions into ``variable_col`` and ``value_col``, retaining the ``keep`` columns."""
    if isinstance(columns, Mapping):
        df = df.select(*keep, *columns.values()).toDF(*keep, *columns)
    return df.unpivot(list(keep), list(columns), variable_col, value_col)


def wide_to_long(
    df: DataFrame,
    keep: Sequence[str],
    templates: Mapping[str, str],
    indices: Iterable[int],
    index_col: str,
) -> DataFrame:
    """Unpivot numbered column groups into one row per index, in a single scan.

    ``templates`` maps each output column to a format string for its source columns, such as ``"status_{:02d}"``.
    """
    structs = [
        struct(
            lit(index).alias(index_col),
            *[
                col(template.format(index)).alias(name)
                for name, template in templates.items()
            ],
        )
        for index in indices
    ]
    return df.select(*keep, inline(array(*structs)))
