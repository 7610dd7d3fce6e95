"""Incremental dwell per arrival, for any arrival order.

With time divided into buckets as wide as the gap limit, a key's dwell is a sum over the bucket
boundaries. Each term needs only the last event time in the left bucket and the first in the right:

    last - first + (first - last, if that gap counts)

where an empty bucket contributes 0. An arrival affects only the two boundaries of its own bucket,
so its increment follows from a running maximum and minimum over pairs of adjacent buckets. This
avoids replaying or self-joining the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tarry.functions.clock import bucket
from tarry.functions.gaps import gap_to_dwell
from tarry.operators.skew import repartition_by_input_size
from tarry.settings import GAP_MS

_CELLS_PER_ZONE = 16


def _boundary_term(last_on_left: Column, first_on_right: Column, gap_ms: int) -> Column:
    return (
        zeroifnull(last_on_left)
        - zeroifnull(first_on_right)
        + gap_to_dwell(first_on_right - last_on_left, gap_ms)
    )


def with_added_dwell(
    arrivals: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    gap_ms: int = GAP_MS,
    span_cols: tuple[str, str] = ("event_ms", "event_ms"),
) -> DataFrame:
    """Add `added_ms`, the increase in a key's dwell from each arrival, ordered by `order_cols`.

    An arrival is a single event time or, with `span_cols`, the first and last of several in one
    time bucket (`cell`). Arrivals are shuffled once, by key and `zone` of 16 buckets. Rows in a
    zone's edge buckets are replicated to the adjacent zone, which shares that boundary.
    """
    start, end = (col(name) for name in span_cols)
    time_bucket = col("cell")
    last_on_left = col("last_on_left")
    first_on_right = col("first_on_right")
    zones = sequence(
        bucket(time_bucket - 1, _CELLS_PER_ZONE),
        bucket(time_bucket + 1, _CELLS_PER_ZONE),
    )
    zoned_arrivals = arrivals.withColumn("cell", bucket(start, gap_ms)).withColumn(
        "zone", explode(zones)
    )
    df = repartition_by_input_size(zoned_arrivals, *keys, "zone").withColumn(
        "added_ms", lit(0)
    )
    for parity in (0, 1):
        is_left_bucket = (time_bucket + parity) % 2 == 0
        left_end = when(is_left_bucket, end)
        right_start = when(~is_left_bucket, start)
        preceding_window = (
            Window.partitionBy(*keys, "zone", bucket(time_bucket + parity, 2))
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        term_before = _boundary_term(last_on_left, first_on_right, gap_ms)
        term_after = _boundary_term(
            greatest(last_on_left, left_end), least(first_on_right, right_start), gap_ms
        )
        df = df.withColumns(
            {
                "last_on_left": F.max(left_end).over(preceding_window),
                "first_on_right": F.min(right_start).over(preceding_window),
            }
        ).withColumn("added_ms", col("added_ms") + (term_after - term_before))
    is_primary_zone = col("zone") == bucket(time_bucket, _CELLS_PER_ZONE)
    return df.where(is_primary_zone).select(*arrivals.columns, "added_ms")
