"""Skew-resistant window functions that never sort all of a key's rows in one task.

Each key's rows are split into ordered blocks. The window function is evaluated within each block,
then merged with a carry-over value computed from one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    lag,
    lead,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    width_bucket,
    zeroifnull,
)

from tarry.functions.clock import bucket
from tarry.operators.skew import find_skewed_keys, get_rows_per_salt, with_salt_counts
from tarry.workspace import materialize

# Limits each block's distinct integer values to 4 MB.
_VALUES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class WindowMeasure:
    """A per-key window function that can be evaluated block by block.

    Attributes:
        column: Name of the input column.
        scan: Evaluates the function over an ordered window of rows or block summaries.
        summarise: Aggregates a block to one value, given the input column and the sort key.
        merge: Combines the within-block result with the carry-over from other blocks.
    """

    column: str
    scan: Callable[[str, WindowSpec], Column]
    summarise: Callable[[str, Column], Column]
    merge: Callable[[Column, Column], Column]


def _aggregate_before(
    column: str, agg_func: Callable, merge_func: Callable
) -> WindowMeasure:
    return WindowMeasure(
        column,
        lambda value, window: agg_func(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _order: agg_func(value),
        merge_func,
    )


def max_before(column: str) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows, or null if there are none."""
    return _aggregate_before(column, F.max, greatest)


def min_before(column: str) -> WindowMeasure:
    """Return a measure for the minimum over preceding rows, or null if there are none."""
    return _aggregate_before(column, F.min, least)


def sum_before(column: str) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or null if there are none."""
    return _aggregate_before(column, F.sum, lambda a, b: coalesce(a + b, a, b))


def max_strictly_before(column: str) -> WindowMeasure:
    """Like `max_before`, but excluding ties. Requires ordering by a single integer column."""
    return WindowMeasure(
        column,
        lambda value, window: F.max(value).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _order: F.max(value),
        greatest,
    )


def previous(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value (lag). The column must be non-null."""
    return WindowMeasure(
        column, lambda value, window: lag(value).over(window), max_by, coalesce
    )


def next_value(column: str) -> WindowMeasure:
    """Return a measure for the next row's value (lead). The column must be non-null."""
    return WindowMeasure(
        column, lambda value, window: lead(value).over(window), min_by, coalesce
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    summary_rows: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and sorted by `order`.

    Args:
        keys: Partition columns. Must be non-null.
        block: Block ID columns. Must be non-decreasing in `order`. The result is partitioned by
            `keys` and `block`, so a grouping that includes them needs no further shuffle.
        summary_rows: A cheaper input that yields the same block summaries, such as `df` before
            deduplication. Its blocks are partially aggregated before the shuffle.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    block_window = Window.partitionBy(*keys, *block).orderBy(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy(*block)
    carry_over_df = (
        (df if summary_rows is None else summary_rows)
        .groupBy(*keys, *block)
        .agg(
            *(
                m.summarise(m.column, sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        .select(
            *keys,
            *block,
            *(
                m.scan(name, cross_block_window).alias(f"carried_{name}")
                for name, m in measures.items()
            ),
        )
    )
    # Use a left join even though every row matches: an inner join would add null filters to only
    # one side, preventing the two sides from reusing the same upstream shuffle.
    return (
        df.withColumns(
            {name: m.scan(m.column, block_window) for name, m in measures.items()}
        )
        .join(carry_over_df, [*keys, *block], "left")
        .withColumns(
            {
                name: m.merge(col(name), col(f"carried_{name}"))
                for name, m in measures.items()
            }
        )
        .drop(*(f"carried_{name}" for name in measures))
    )


def split_skewed_blocks(
    df: DataFrame, keys: Sequence[str], block: str, time_col: str, sequence_col: str
) -> tuple[DataFrame, list[str]]:
    """Split skewed blocks of rows ordered by `time_col` and then by a unique `sequence_col`.

    When rows cannot be deduplicated, arbitrarily many can share a timestamp. Returns the DataFrame
    and the columns that identify its sub-blocks.
    """
    sequence_bounds = F.min(sequence_col).alias("first_number"), F.max(
        sequence_col
    ).alias("last_number")
    skewed_keys_df = find_skewed_keys(
        df, [*keys, block], *sequence_bounds, coarse=[block]
    )
    if skewed_keys_df is None:
        return df, [block]
    df = with_salt_counts(df, [*keys, block], skewed_keys_df)
    sub_block_cols = {
        "block_moment": when(col("key_lanes") > 1, col(time_col)),
        "block_lane": width_bucket(
            sequence_col, "first_number", "last_number", "key_lanes"
        ),
    }
    df = df.withColumns(
        {name: zeroifnull(value) for name, value in sub_block_cols.items()}
    )
    return df.drop("key_lanes", "first_number", "last_number"), [block, *sub_block_cols]


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row to a `block` of bounded size, regardless of sort key type or skew.

    Rows are sorted globally once and bucketed by position. Positions can differ between retries,
    so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    block = bucket(monotonically_increasing_id(), get_rows_per_salt(df))
    return materialize(sorted_df.withColumn("block", block))


def get_distinct_values_with_lag(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each key's distinct values of an integer column, with the lagged value as `previous`.

    Values are shuffled once, as one set per key and block. This deduplicates them map-side
    and avoids shuffling the key with every value.
    """
    blocks = df.groupBy(*keys, bucket(column, _VALUES_PER_BLOCK).alias("block"))
    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    carry_over_df = blocks.agg(F.max(column).alias("last")).select(
        *keys, "block", lag("last").over(cross_block_window).alias("carried")
    )
    lagged_values = F.slice(concat(array("carried"), column), 1, size(column))
    return (
        blocks.agg(sort_array(collect_set(column)).alias(column))
        .join(carry_over_df, [*keys, "block"])
        .withColumn("previous", lagged_values)
        .select(*keys, inline(arrays_zip(column, "previous")))
    )
