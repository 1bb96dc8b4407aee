"""Array expressions that scale to documents with very large numbers of matches or segments."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

SCAN_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(array(value), body)[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an array of non-negative numbers with ``combine``, starting from 0.

    Appending to an array copies it, so the scan is split into two levels: within blocks and across block totals.
    """
    zero = lit(0).cast("long")

    def append_next(acc: Column, item: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), item))

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(items, array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from_offsets(offsets: Column) -> Column:
            return flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, offsets[i]), 1, size(block)),
                )
            )

        return let(
            scan(
                transform(blocks, lambda block: aggregate(block, zero, combine)), zero
            ),
            scan_from_offsets,
        )

    return let(let(values, split_into_blocks), scan_blocks)
