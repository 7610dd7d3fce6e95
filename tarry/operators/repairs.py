"""Repair keys whose watermark was advanced so far by clock skew that all later pings expire."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tarry.functions.clock import delay_ms
from tarry.operators.lateness import count_deliveries, is_expired
from tarry.operators.running import max_strictly_before, with_window_measures
from tarry.operators.saved_state import with_retained_times
from tarry.operators.skew import bloom_prefilter
from tarry.operators.stretches import BatchRanges
from tarry.operators.visits import compute_dwell_by_subset
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS
from tarry.workspace import materialize


def is_future_dated(retention_ms: int = RETENTION_MS) -> Column:
    """Return whether a ping's event time is far enough past its receipt to expire on-time pings."""
    return delay_ms() < -retention_ms


def repair_frozen_keys(
    pings: DataFrame,
    future_pings: DataFrame,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Recompute the state of the keys in `future_pings`, excluding future-dated pings.

    Only the affected keys' pings are shuffled. Returns each key's repaired state, with its dwell
    before the repair (`frozen_ms`) and its counts of future-dated pings (`ahead_pings`) and of
    pings that no longer expire (`freed_pings`).
    """
    candidate_pings = materialize(
        bloom_prefilter(pings, KEY_COLUMNS, future_pings.select(*KEY_COLUMNS))
        .withColumn("sound_ms", when(~is_future_dated(retention_ms), col("event_ms")))
        .select("ping_id", *KEY_COLUMNS, "batch_id", "event_ms", "sound_ms")
    )
    watermarked_deliveries = with_window_measures(
        BatchRanges(candidate_pings).assign(
            count_deliveries(candidate_pings, "sound_ms")
        ),
        KEY_COLUMNS,
        block=["stretch"],
        order=["batch_id"],
        mark_ms=max_strictly_before("event_ms"),
        sound_mark_ms=max_strictly_before("sound_ms"),
    )
    was_expired = is_expired(retention_ms)
    has_valid_time = col("sound_ms").isNotNull()
    is_accepted = has_valid_time & ~is_expired(retention_ms, mark="sound_mark_ms")
    count_conditions = {
        "ahead_pings": ~has_valid_time,
        "freed_pings": was_expired & is_accepted,
        "accepted_pings": is_accepted,
        "expired_pings": has_valid_time & ~is_accepted,
    }
    totals = compute_dwell_by_subset(
        watermarked_deliveries,
        subsets={"frozen_ms": ~was_expired, "stay_ms": is_accepted},
        sums={
            name: when(condition, col("copies"))
            for name, condition in count_conditions.items()
        },
        gap_ms=gap_ms,
        newest_of="sound_ms",
    )
    repaired = totals.where(col("ahead_pings") > 0)
    return with_retained_times(
        repaired, candidate_pings.where(has_valid_time), retention_ms
    )
