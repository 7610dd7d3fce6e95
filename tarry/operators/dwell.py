"""Dwell metrics independent of arrival time: gaps, roll-ups and sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_add,
    unix_millis,
    when,
)

from tarry.functions.clock import HOUR_MS, bucket, overlapping_periods
from tarry.functions.gaps import gap_to_dwell
from tarry.operators.running import (
    get_distinct_values_with_lag,
    with_balanced_blocks,
    max_before,
    with_window_measures,
)
from tarry.operators.skew import join_lookup
from tarry.operators.visits import (
    compute_dwell_per_key,
    find_visits,
    with_span_gaps,
    aggregate_time_buckets,
)
from tarry.settings import GAP_MS, KEY_COLUMNS
from tarry.workspace import materialize

GAP_LIMITS_MS = (30_000, 60_000, 120_000, 300_000, 600_000, 1_800_000)


def gaps(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return each key's distinct event times with the preceding gap and its dwell contribution."""
    return (
        get_distinct_values_with_lag(pings, KEY_COLUMNS, "event_ms")
        .withColumnRenamed("previous", "previous_ms")
        .withColumn("gap_ms", col("event_ms") - col("previous_ms"))
        .withColumn("counted_ms", gap_to_dwell(col("gap_ms"), gap_ms))
    )


def dwell_from_event_log(
    events: DataFrame, keys: Sequence[str], timestamp_col: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute dwell for any table with key columns and a timestamp column."""
    timed_events = events.dropna(subset=list(keys)).withColumn(
        "event_ms", unix_millis(timestamp_col)
    )
    totals = compute_dwell_per_key(
        timed_events.where(col("event_ms") > 0), keys, gap_ms
    )
    return totals.select(*keys, "stay_ms", "visits", "max_event_ms")


def by_page(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Aggregate by page: visitors, visitors with non-zero dwell, and total and mean dwell."""
    return (
        compute_dwell_per_key(pings, gap_ms=gap_ms)
        .groupBy("id")
        .agg(
            count("*").alias("visitors"),
            count_if(col("stay_ms") > 0).alias("staying_visitors"),
            F.sum("stay_ms").alias("stay_ms"),
        )
        .withColumn("mean_stay_ms", col("stay_ms") / col("visitors"))
    )


def by_visitor(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Aggregate dwell by visitor, including the top page by dwell; ties go to the smallest id."""
    sort_key = struct((-col("stay_ms")).alias("rank"), "id")
    return (
        compute_dwell_per_key(pings, gap_ms=gap_ms)
        .groupBy("mac")
        .agg(
            count("*").alias("page_count"),
            F.sum("stay_ms").alias("stay_ms"),
            F.min(sort_key)["id"].alias("top_id"),
            F.max("stay_ms").alias("top_stay_ms"),
        )
    )


def _split_spans_by_hour(spans: DataFrame) -> DataFrame:
    """Split spans (`end_ms` exclusive) into one row per clock hour, keyed by `hour_start_ms`.

    Rows from different hours never overlap, so downstream steps can process each hour separately.
    An empty span produces a single zero-length row.
    """
    last_ms = greatest("start_ms", col("end_ms") - 1)
    return spans.withColumn(
        "hour_start_ms", explode(overlapping_periods("start_ms", last_ms, HOUR_MS))
    ).withColumns(
        {
            "start_ms": greatest("start_ms", "hour_start_ms"),
            "end_ms": least("end_ms", try_add("hour_start_ms", lit(HOUR_MS))),
        }
    )


def by_page_hour(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Aggregate dwell by page and clock hour, splitting visits at hour boundaries."""
    return (
        _split_spans_by_hour(
            find_visits(pings, gap_ms=gap_ms).where(col("length_ms") > 0)
        )
        .groupBy(*KEY_COLUMNS, "hour_start_ms")
        .agg(F.sum(col("end_ms") - col("start_ms")).alias("stay_ms"))
        .groupBy("id", "hour_start_ms")
        .agg(F.sum("stay_ms").alias("stay_ms"), count("*").alias("visitors"))
    )


def presence_time(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute each visitor's total time across all pages, counting overlapping time once."""
    order_cols = ["start_ms", "id"]
    visits = find_visits(pings, gap_ms=gap_ms).select(
        *KEY_COLUMNS, "start_ms", "end_ms"
    )
    visits = with_balanced_blocks(visits, ["mac"], order_cols)
    non_overlapping_ms = col("end_ms") - greatest("start_ms", "covered_until_ms")
    return (
        with_window_measures(
            visits,
            ["mac"],
            ["block"],
            order_cols,
            covered_until_ms=max_before("end_ms"),
        )
        .withColumn("present_ms", greatest(non_overlapping_ms, lit(0)))
        .groupBy("mac")
        .agg(
            F.sum(col("end_ms") - col("start_ms")).alias("stay_ms"),
            F.sum("present_ms").alias("present_ms"),
        )
        .withColumn("overlap_ms", col("stay_ms") - col("present_ms"))
    )


def journeys(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessionize each visitor's pings across pages into journeys, splitting on gaps over `gap_ms`.

    Each journey has start and end times, entry and exit pages (ties go to the smallest id), a page
    count and total dwell. Sessionization uses one row per visitor and time bucket, so no single
    task has to sort all the rows of a device that visits very many pages.
    """
    page_spans = with_span_gaps(
        aggregate_time_buckets(pings, gap_ms=gap_ms), gap_ms=gap_ms
    )
    time_bucket = bucket("start_ms", gap_ms).alias("cell")
    page_spans = materialize(
        page_spans.select(*KEY_COLUMNS, time_bucket, "start_ms", "end_ms", "stay_ms")
    )
    visitor_spans = page_spans.groupBy("mac", "cell").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")
    )
    running_window = Window.partitionBy("mac").orderBy("start_ms")
    journey_start = (
        F.max(when(col("opens_visit"), col("start_ms")))
        .over(running_window)
        .alias("journey")
    )
    journey_lookup = materialize(
        with_span_gaps(visitor_spans, ["mac"], gap_ms).select(
            "mac", "cell", journey_start
        )
    )
    return (
        join_lookup(page_spans, journey_lookup, ["mac", "cell"], spread_by="id")
        .groupBy("mac", "journey")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.min(struct("start_ms", "id"))["id"].alias("entry_id"),
            F.min(struct(-col("end_ms"), "id"))["id"].alias("exit_id"),
            count_distinct("id").alias("page_count"),
            F.sum("stay_ms").alias("stay_ms"),
        )
        .withColumnRenamed("journey", "start_ms")
    )


def dwell_by_gap_limit(
    pings: DataFrame, limits_ms: Sequence[int] = GAP_LIMITS_MS
) -> DataFrame:
    """Compute each page's dwell and visit count for several gap limits.

    Time buckets sized to the smallest limit are valid for all limits, so pings are scanned once.
    """
    min_limit_ms = min(limits_ms)
    span_length = col("end_ms") - col("start_ms")
    preceding_gap = col("silence_ms")
    metrics_per_limit = [
        struct(
            lit(limit).cast("long").alias("gap_limit_ms"),
            F.sum(span_length + gap_to_dwell(preceding_gap, limit)).alias("stay_ms"),
            count_if(preceding_gap.isNull() | (preceding_gap > limit)).alias("visits"),
        )
        for limit in limits_ms
    ]
    return (
        with_span_gaps(
            aggregate_time_buckets(pings, gap_ms=min_limit_ms), gap_ms=min_limit_ms
        )
        .groupBy("id")
        .agg(array(*metrics_per_limit).alias("outcomes"))
        .select("id", inline("outcomes"))
    )
