"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows, process the
roughly equal partitions in parallel, and exchange only per-partition subtotals. Single-partition inputs skip the
repartitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from cutline.functions.columns import ColumnOrName, or_zero
from cutline.operators.joins import join_summary
from cutline.runtime import broadcast_if_small, is_single_partition, materialise

LINES_PER_BLOCK = 65_536


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum as ``<column>_running`` and the group total as ``<column>_total``."""
    materialised = materialise(df)
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_sums = {name: or_zero(F.sum(name).over(running_window)) for name in columns}
    if is_single_partition(materialised):
        totals = {
            f"{name}_total": F.sum(name).over(_with_unbounded_frame(window))
            for name in columns
        }
        partitioned = _tag_range_partitions(materialised).withColumns(totals)
    else:
        partitioned = materialise(
            _tag_range_partitions(materialised.repartitionByRange(*keys, *order_by))
        )
        subtotals = partitioned.groupBy(*keys, "_slice").agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        partitioned = join_summary(
            partitioned,
            _compute_partition_offsets(subtotals, keys, columns),
            [*keys, "_slice"],
        )
        running_sums = {
            name: col(f"_{name}_before") + local_sum
            for name, local_sum in running_sums.items()
        }
    running_cols = [
        total.alias(f"{name}_running") for name, total in running_sums.items()
    ]
    return partitioned.select(
        *df.columns, *running_cols, *[f"{name}_total" for name in columns]
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, if ``size`` names a column, the group's row count.

    Ties are broken arbitrarily, which lets a large set of duplicates span several partitions.
    """
    materialised = materialise(df.withColumn("_copy", monotonically_increasing_id()))
    if is_single_partition(materialised):
        window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        partitioned = _tag_range_partitions(materialised)
        row_num = row_number().over(window).cast("bigint")
        total = count("*").over(_with_unbounded_frame(window))
    else:
        ordered = materialised.repartitionByRange(
            *keys, *order_by, "_copy"
        ).sortWithinPartitions(*keys, *order_by)
        partitioned = materialise(
            _tag_range_partitions(ordered).withColumn(
                "_serial", monotonically_increasing_id()
            )
        )
        subtotals = partitioned.groupBy(*keys, "_slice").agg(
            count("*").alias("_rows"), F.min("_serial").alias("_first")
        )
        partitioned = join_summary(
            partitioned,
            _compute_partition_offsets(subtotals, keys, ["_rows"]),
            [*keys, "_slice"],
        )
        row_num = col("__rows_before") + col("_serial") - col("_first") + 1
        total = col("_rows_total")
    return partitioned.select(
        *df.columns, row_num.alias(output_col), *([total.alias(size)] if size else [])
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. Spark pushes the limit down before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, position).filter(col(output_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_k(df, keys, order_by, 1, "_position").drop("_position")


def forward_fill(
    df: DataFrame, line_number: str, column: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Fill nulls in ``column`` with the last non-null value in ``line_number`` order, processing blocks in parallel."""
    materialised = materialise(df)
    local_fill = last(column, ignorenulls=True).over(
        Window.partitionBy("_slice").orderBy(line_number)
    )
    if is_single_partition(materialised):
        return (
            _tag_range_partitions(materialised)
            .withColumn(column, local_fill)
            .select(df.columns)
        )
    blocks = materialised.withColumn(
        "_slice", floor(col(line_number) / lines_per_block)
    )
    last_value = max_by(column, when(isnotnull(column), col(line_number)))
    preceding_blocks = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        blocks.groupBy("_slice")
        .agg(last_value.alias("_last"))
        .select(
            "_slice",
            last("_last", ignorenulls=True).over(preceding_blocks).alias("_inherited"),
        )
    )
    return (
        blocks.join(carryover, "_slice")
        .withColumn(column, coalesce(local_fill, "_inherited"))
        .select(df.columns)
    )


def _tag_range_partitions(df: DataFrame) -> DataFrame:
    """Add the partition ID as ``_slice``.

    Range boundaries are sampled, so range-partitioned rows must be materialised with this column before it is used.
    """
    return df.withColumn("_slice", spark_partition_id())


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _compute_partition_offsets(
    subtotals: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the sums over preceding partitions and the group totals for each group and partition.

    The window is cheap because each group has only one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {
        f"_{name}_before": or_zero(F.sum(name).over(preceding)) for name in columns
    }
    totals = {
        f"{name}_total": F.sum(name).over(_with_unbounded_frame(window))
        for name in columns
    }
    return broadcast_if_small(subtotals.withColumns(offsets | totals).drop(*columns))
