"""Sessionize pings into visits and compute dwell.

Pings are grouped into time buckets as wide as the gap limit. No gap within a bucket can end a
visit, so each key's bucket is pre-aggregated to its first and last timestamp before the shuffle.
At the default limit, this leaves at most 288 rows to sort per key per day, whatever the volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    size,
    when,
    zeroifnull,
)

from tarry.functions.clock import bucket
from tarry.functions.gaps import gap_to_dwell
from tarry.settings import GAP_MS, KEY_COLUMNS


def aggregate_time_buckets(
    pings: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    gap_ms: int = GAP_MS,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `event_ms` to `start_ms`, `end_ms` and `distinct_times` per key and time bucket.

    `split_by` adds grouping columns. A bucket's timestamp set has at most `gap_ms` elements,
    and is only built if `distinct_times` is used downstream.
    """
    return (
        pings.groupBy(*keys, *split_by, bucket("event_ms", gap_ms).alias("cell"))
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            size(collect_set("event_ms")).alias("distinct_times"),
        )
        .drop("cell")
    )


def with_span_gaps(
    spans: DataFrame, keys: Sequence[str] = KEY_COLUMNS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute the gap between each span (`start_ms` to `end_ms`) and its key's earlier spans.

    Adds `silence_ms` (the gap, null for the first span), `opens_visit` (whether the span starts
    a visit) and `stay_ms` (its incremental dwell). Spans may overlap.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_gap = col("silence_ms")
    added_dwell = col("end_ms") - col("start_ms") + gap_to_dwell(span_gap, gap_ms)
    spans = spans.withColumn(
        "silence_ms", col("start_ms") - F.max("end_ms").over(preceding_window)
    )
    return spans.withColumns(
        {
            "opens_visit": span_gap.isNull() | (span_gap > gap_ms),
            "stay_ms": greatest(added_dwell, lit(0)),
        }
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, *aggregates: Column
) -> DataFrame:
    """Merge spans that overlap or are at most `gap_ms` apart into visits numbered from 1."""
    running_window = Window.partitionBy(*keys).orderBy("start_ms")
    return (
        with_span_gaps(spans, keys, gap_ms)
        .withColumn("visit_no", count_if("opens_visit").over(running_window))
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *aggregates,
        )
    )


def find_visits(
    pings: DataFrame, keys: Sequence[str] = KEY_COLUMNS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Sessionize each key's pings into visits; `away_ms` is the gap since the previous visit."""
    return merge_spans(
        aggregate_time_buckets(pings, keys, gap_ms),
        keys,
        gap_ms,
        F.sum("stay_ms").alias("length_ms"),
        F.sum("distinct_times").alias("distinct_times"),
        F.max(when(col("opens_visit"), col("silence_ms"))).alias("away_ms"),
    ).select(
        *keys,
        "start_ms",
        "end_ms",
        "length_ms",
        "distinct_times",
        "visit_no",
        "away_ms",
    )


def compute_dwell_per_key(
    pings: DataFrame, keys: Sequence[str] = KEY_COLUMNS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each key's dwell (sum of gaps up to `gap_ms`), visit count and event time range."""
    return (
        with_span_gaps(aggregate_time_buckets(pings, keys, gap_ms), keys, gap_ms)
        .groupBy(*keys)
        .agg(
            F.sum("stay_ms").alias("stay_ms"),
            count_if("opens_visit").alias("visits"),
            F.sum("distinct_times").alias("distinct_times"),
            F.min("start_ms").alias("min_event_ms"),
            F.max("end_ms").alias("max_event_ms"),
        )
    )


def compute_dwell_by_subset(
    pings: DataFrame,
    subsets: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
    keys: Sequence[str] = KEY_COLUMNS,
    gap_ms: int = GAP_MS,
    newest_of: str = "event_ms",
) -> DataFrame:
    """Compute each key's dwell over several subsets of its pings in a single pass.

    Args:
        subsets: Maps each output column to the predicate that selects its pings.
        sums: Maps each additional output column to an expression summed over all the key's pings.
        newest_of: The timestamp column whose maximum is returned as `max_event_ms`.

    Returns one row per key, with 0 for empty subsets and sums, and the key's `max_event_ms`.
    """
    sums = sums or {}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_aggs = [F.sum(value).alias(name) for name, value in sums.items()]
    dwell_cols = {}
    for name, condition in subsets.items():
        event_time = when(condition, col("event_ms"))
        start_col = f"{name}_start"
        end_col = f"{name}_end"
        bucket_aggs += [
            F.min(event_time).alias(start_col),
            F.max(event_time).alias(end_col),
        ]
        span_gap = col(start_col) - F.max(end_col).over(preceding_window)
        dwell_cols[name] = (
            col(end_col) - col(start_col) + gap_to_dwell(span_gap, gap_ms)
        )
    return (
        pings.groupBy(*keys, bucket("event_ms", gap_ms).alias("cell"))
        .agg(*bucket_aggs, F.max(newest_of).alias("max_event_ms"))
        .withColumns(dwell_cols)
        .groupBy(*keys)
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in [*subsets, *sums]),
            F.max("max_event_ms").alias("max_event_ms"),
        )
    )
