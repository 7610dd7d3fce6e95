"""Effects of arrival order on dwell: late pings, corrections and retention.

A key's *watermark* (`mark_ms`) for a batch is its maximum event time in earlier batches. A ping
behind the watermark is *late*, and one more than the retention period behind it is *expired*.
These operators compute over a whole table what the streaming job computes per micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tarry.functions.clock import bucket, delay_ms
from tarry.functions.gaps import gap_to_dwell
from tarry.operators.estimates import exact_median
from tarry.operators.marginal import with_added_dwell
from tarry.operators.running import (
    max_before,
    max_strictly_before,
    min_before,
    split_skewed_blocks,
    with_window_measures,
)
from tarry.operators.skew import join_lookup, bloom_prefilter
from tarry.operators.stretches import BatchRanges, with_fixed_batch_range
from tarry.operators.visits import compute_dwell_by_subset
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS
from tarry.workspace import materialize

RETENTIONS_MS = (0, 300_000, 3_600_000, 14_400_000, 86_400_000)
DELIVERY_KEY = [*KEY_COLUMNS, "batch_id", "event_ms"]


def is_late() -> Column:
    """Return whether a row's event time is behind its watermark."""
    return is_expired(retention_ms=0)


def is_expired(retention_ms: int = RETENTION_MS, mark: str = "mark_ms") -> Column:
    """Return whether a row's event time is more than `retention_ms` behind its watermark."""
    return col(mark).isNotNull() & (col(mark) - col("event_ms") > retention_ms)


def _copies_where(condition: Column) -> Column:
    return when(condition, col("copies")).otherwise(0)


def count_deliveries(pings: DataFrame, *extra_cols: str) -> DataFrame:
    """Count ping `copies`, grouped by key, batch, event time and any `extra_cols`."""
    return pings.groupBy(*DELIVERY_KEY, *extra_cols).agg(count("*").alias("copies"))


def _with_watermarks(deliveries: DataFrame, source: DataFrame) -> DataFrame:
    """Add the `mark_ms` watermark. `source` holds the same deliveries, possibly with duplicates."""
    batch_ranges = BatchRanges(source)
    return with_window_measures(
        batch_ranges.assign(deliveries),
        KEY_COLUMNS,
        block=["stretch"],
        order=["batch_id"],
        summary_rows=batch_ranges.assign(source),
        mark_ms=max_strictly_before("event_ms"),
    )


def marked_deliveries(pings: DataFrame) -> DataFrame:
    """Return delivery counts with the `mark_ms` watermark, which is null in a key's first batch."""
    return _with_watermarks(count_deliveries(pings), pings)


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Keep the first delivery of each distinct ping, by batch and ping ID, and count its copies."""
    return (
        pings.groupBy(*KEY_COLUMNS, "event_ms")
        .agg(
            F.min(struct("batch_id", "ping_id", "mmac")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            *KEY_COLUMNS,
            "event_ms",
            "first.ping_id",
            "first.batch_id",
            "first.mmac",
            "copies",
        )
    )


def per_ping_lateness(pings: DataFrame) -> DataFrame:
    """Compute how far each ping lags the maximum event time previously delivered for its key."""
    order_cols = ["batch_id", "ping_id"]
    pings, block_cols = split_skewed_blocks(
        with_fixed_batch_range(pings), KEY_COLUMNS, "stretch", *order_cols
    )
    lateness = greatest(col("prior_max_ms") - col("event_ms"), lit(0))
    return with_window_measures(
        pings, KEY_COLUMNS, block_cols, order_cols, prior_max_ms=max_before("event_ms")
    ).select(
        "ping_id",
        *KEY_COLUMNS,
        "event_ms",
        "prior_max_ms",
        lateness.alias("lateness_ms"),
    )


def summarize_batch_lateness(pings: DataFrame) -> DataFrame:
    """Count in-order and late pings per key and batch, with the watermark before and after."""
    return (
        marked_deliveries(pings)
        .groupBy(*KEY_COLUMNS, "stretch", "batch_id", "mark_ms")
        .agg(
            F.sum(_copies_where(~is_late())).alias("in_order_pings"),
            F.sum(_copies_where(is_late())).alias("late_pings"),
            greatest("mark_ms", F.max("event_ms")).alias("new_mark_ms"),
        )
        .drop("stretch")
    )


def in_order_increments(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute the dwell added by each batch's in-order pings, and the part spanning its boundary."""
    batch_keys = [*KEY_COLUMNS, "stretch", "batch_id"]
    prev_event_time = lag("event_ms").over(
        Window.partitionBy(*batch_keys).orderBy("event_ms")
    )
    increment = gap_to_dwell(
        greatest(col("event_ms") - col("newest_ms"), lit(0)), gap_ms
    )
    starts_at_watermark = col("newest_ms") == col("mark_ms")
    return (
        marked_deliveries(pings)
        .withColumn("newest_ms", greatest("mark_ms", prev_event_time))
        .groupBy(*batch_keys)
        .agg(
            F.sum(increment).alias("in_order_ms"),
            F.sum(when(starts_at_watermark, increment).otherwise(0)).alias(
                "boundary_ms"
            ),
        )
        .drop("stretch")
    )


def explain_pings(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Classify each ping's position in its key's history and compute the dwell it added.

    Pings are ordered by batch, then event time. Only first deliveries can add dwell, so only
    they are sorted; duplicates are restored by a left join on the unique ping ID.
    """
    order_cols = ["batch_id", "event_ms"]
    event_time = col("event_ms")
    first_deliveries = deduplicate_pings(pings.withColumn("mmac", lit(None)))
    first_deliveries = materialize(first_deliveries.select("ping_id", *DELIVERY_KEY))
    placement = (
        when(col("newest_ms").isNull(), "first")
        .when(event_time > col("newest_ms"), "after")
        .when(event_time < col("oldest_ms"), "before")
        .otherwise("between")
    )
    batch_ranges = BatchRanges(first_deliveries)
    classified_pings = with_window_measures(
        batch_ranges.assign(
            with_added_dwell(first_deliveries, KEY_COLUMNS, order_cols, gap_ms)
        ),
        KEY_COLUMNS,
        block=["stretch"],
        order=order_cols,
        summary_rows=batch_ranges.assign(first_deliveries),
        newest_ms=max_before("event_ms"),
        oldest_ms=min_before("event_ms"),
    ).select("ping_id", placement.alias("placement"), "added_ms")
    return (
        pings.select("ping_id", *KEY_COLUMNS, "event_ms")
        .join(classified_pings, "ping_id", "left")
        .fillna({"placement": "duplicate", "added_ms": 0})
    )


def compensations(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return the late event times per key and batch, ascending, with the dwell each one adds.

    Dwell is computed only for first deliveries: their count per time range is bounded, whereas
    the count of duplicates is not.
    """
    deliveries = materialize(count_deliveries(pings))
    first_deliveries = deliveries.groupBy(*KEY_COLUMNS, "event_ms").agg(
        F.min("batch_id").alias("batch_id")
    )
    increments = with_added_dwell(
        first_deliveries, KEY_COLUMNS, ["batch_id", "event_ms"], gap_ms
    )

    def repeat_event_time(late_entry: Column) -> Column:
        return array_repeat(late_entry["event_ms"], late_entry["copies"])

    def pad_increment_with_zeros(late_entry: Column) -> Column:
        return concat(
            array(late_entry["added_ms"]),
            array_repeat(lit(0), late_entry["copies"] - 1),
        )

    entry = struct("event_ms", col("copies").cast("int").alias("copies"), "added_ms")
    return (
        _with_watermarks(deliveries, deliveries)
        .where(is_late())
        .join(increments.where(col("added_ms") > 0), DELIVERY_KEY, "left")
        .fillna({"added_ms": 0})
        .groupBy(*KEY_COLUMNS, "batch_id")
        .agg(
            sort_array(collect_list(entry)).alias("late"),
            F.sum("added_ms").alias("compensation_ms"),
        )
        .select(
            *KEY_COLUMNS,
            "batch_id",
            flatten(transform("late", repeat_event_time)).alias("late_times"),
            flatten(transform("late", pad_increment_with_zeros)).alias("each_ms"),
            "compensation_ms",
        )
    )


def expired_pings(pings: DataFrame, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Return expired pings, flagging those that duplicate a ping from an earlier batch."""
    expired = materialize(
        marked_deliveries(pings)
        .where(is_expired(retention_ms))
        .select(*DELIVERY_KEY, "mark_ms")
    )
    event_keys = [*KEY_COLUMNS, "event_ms"]
    expired_times = expired.select(
        *event_keys, lit(True).alias("has_expired")
    ).distinct()
    candidate_pings = materialize(
        join_lookup(pings, expired_times, event_keys, spread_by="ping_id")
        .where("has_expired")
        .select("ping_id", *DELIVERY_KEY)
    )
    first_batches = candidate_pings.groupBy(*event_keys).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return (
        join_lookup(
            candidate_pings,
            expired.join(first_batches, event_keys),
            DELIVERY_KEY,
            spread_by="ping_id",
        )
        .where(col("mark_ms").isNotNull())
        .select(
            "ping_id",
            *DELIVERY_KEY,
            "mark_ms",
            (col("mark_ms") - col("event_ms")).alias("lateness_ms"),
            (col("first_batch_id") < col("batch_id")).alias("seen_before"),
        )
    )


def backfill_expired(
    pings: DataFrame, expired: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute the dwell each key gains (`recovered_ms`) by backfilling the `expired` pings.

    A ping's effect depends only on event times within `gap_ms` of it, so only the time buckets
    around expired pings are shuffled. An event time was lost if its first delivery expired.
    """
    time_bucket = bucket("event_ms", gap_ms)
    nearby_buckets = expired.select(
        *KEY_COLUMNS, explode(sequence(time_bucket - 1, time_bucket + 1)).alias("cell")
    )
    first_deliveries = (
        bloom_prefilter(pings, [*KEY_COLUMNS, time_bucket], nearby_buckets)
        .groupBy(*KEY_COLUMNS, "event_ms")
        .agg(F.min("batch_id").alias("batch_id"))
        .join(
            expired.select(*DELIVERY_KEY, lit(1).alias("lost")).distinct(),
            DELIVERY_KEY,
            "left",
        )
    )
    subsets = {"before_ms": col("lost").isNull(), "after_ms": lit(True)}
    return (
        compute_dwell_by_subset(
            first_deliveries, subsets, {"recovered_times": col("lost")}, gap_ms=gap_ms
        )
        .where(col("recovered_times") > 0)
        .withColumn("recovered_ms", col("after_ms") - col("before_ms"))
        .select(*KEY_COLUMNS, "recovered_times", "recovered_ms")
    )


def dwell_under_retention(
    pings: DataFrame, retention_ms: int = RETENTION_MS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each key's dwell excluding expired pings, as in streaming, and the dwell lost."""
    has_expired = is_expired(retention_ms)
    return compute_dwell_by_subset(
        marked_deliveries(pings),
        subsets={"stay_ms": ~has_expired, "full_stay_ms": lit(True)},
        sums={"expired_pings": _copies_where(has_expired)},
        gap_ms=gap_ms,
    ).select(
        *KEY_COLUMNS,
        "stay_ms",
        "full_stay_ms",
        (col("full_stay_ms") - col("stay_ms")).alias("lost_ms"),
        "expired_pings",
    )


def compute_retention_losses(
    pings: DataFrame, retentions_ms: Sequence[int] = RETENTIONS_MS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute the total pings and dwell lost under each retention period, in a single pass."""
    subsets = {f"stay_{ms}": ~is_expired(ms) for ms in retentions_ms}
    per_key = compute_dwell_by_subset(
        marked_deliveries(pings),
        subsets={"full_stay": lit(True), **subsets},
        sums={f"expired_{ms}": _copies_where(is_expired(ms)) for ms in retentions_ms},
        gap_ms=gap_ms,
    )

    def summarize_retention(ms: int) -> Column:
        lost_dwell = col("full_stay") - col(f"stay_{ms}")
        return struct(
            lit(ms).cast("long").alias("retention_ms"),
            zeroifnull(F.sum(f"expired_{ms}")).alias("expired_pings"),
            zeroifnull(F.sum(f"stay_{ms}")).alias("stay_ms"),
            zeroifnull(F.sum(lost_dwell)).alias("lost_ms"),
            count_if(lost_dwell > 0).alias("short_keys"),
        )

    summaries = array(*map(summarize_retention, retentions_ms)).alias("outcomes")
    return per_key.agg(summaries).select(inline("outcomes"))


def gateway_health(pings: DataFrame, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Count each gateway's late, expired and future-dated pings, with its median and max delay."""
    pings_with_delay = pings.withColumn("delay_ms", delay_ms())
    deliveries = materialize(count_deliveries(pings_with_delay, "mmac", "delay_ms"))
    has_gateway = col("mmac").isNotNull()
    counts = (
        _with_watermarks(deliveries, deliveries)
        .where(has_gateway)
        .groupBy("mmac")
        .agg(
            F.sum("copies").alias("ping_count"),
            F.sum(_copies_where(is_late())).alias("late_pings"),
            F.sum(_copies_where(is_expired(retention_ms))).alias("expired_pings"),
            F.sum(_copies_where(col("delay_ms") < 0)).alias("ahead_pings"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )
    medians = exact_median(
        deliveries.where(has_gateway), ["mmac"], "delay_ms", weight="copies"
    )
    return counts.join(medians, "mmac").select(
        *counts.columns[:-1], col("median").alias("median_delay_ms"), "max_delay_ms"
    )
