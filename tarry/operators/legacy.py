"""Reproduce the legacy consumer's totals to reconcile differences during a migration.

The legacy consumer keeps a list of event times per key. It excludes a gap exactly equal to the
limit unless the ping arrived in order, and after every tenth in-order ping it purges event times
older than the retention period. A ping that arrives after its neighbours were purged is matched
against the remaining event times, so the totals depend on arrival order.

The totals are computed without replay. A *generation* is the set of event times removed by one
purge. That purge removes the gaps within the generation and the gap up to the oldest retained
event time. Every counted gap is removed exactly once, so the total is the standard dwell of each
generation together with that oldest retained event time, summed over all generations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from tarry.functions.clock import HOUR_MS, bucket
from tarry.operators.lateness import DELIVERY_KEY
from tarry.operators.running import max_before, sum_before, with_window_measures
from tarry.operators.stretches import BatchRanges
from tarry.operators.visits import compute_dwell_per_key
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS
from tarry.workspace import materialize

INSERTS_PER_PURGE = 10
_ARRIVAL_ORDER = ["batch_id", "event_ms"]


def _assign_epochs(pings: DataFrame, gap_ms: int) -> DataFrame:
    """Add `epoch`, the number of prior purges, and flag purge triggers and gaps equal to `gap_ms`."""
    pings = BatchRanges(pings).assign(pings)
    time_delta = col("event_ms") - col("newest_ms")
    is_in_order = time_delta.isNull() | (time_delta > 0)
    deliveries = with_window_measures(
        pings.select(*DELIVERY_KEY, "stretch").distinct(),
        KEY_COLUMNS,
        block=["stretch"],
        order=_ARRIVAL_ORDER,
        summary_rows=pings,
        newest_ms=max_before("event_ms"),
    ).withColumn("inserts", is_in_order.cast("long"))
    prior_inserts = zeroifnull("inserted")
    return with_window_measures(
        deliveries,
        KEY_COLUMNS,
        block=["stretch"],
        order=_ARRIVAL_ORDER,
        inserted=sum_before("inserts"),
    ).select(
        *KEY_COLUMNS,
        "event_ms",
        bucket(prior_inserts, INSERTS_PER_PURGE).alias("epoch"),
        (is_in_order & ((prior_inserts + 1) % INSERTS_PER_PURGE == 0)).alias(
            "triggers_purge"
        ),
        time_delta.eqNullSafe(gap_ms).alias("closes_full_gap"),
    )


def _assign_generations(arrivals: DataFrame, retention_ms: int) -> DataFrame:
    """Add `generation`: the first epoch since an event time's arrival whose purge removes it."""
    cutoffs = arrivals.where("triggers_purge").select(
        *KEY_COLUMNS,
        (col("event_ms") - retention_ms).alias("event_ms"),
        (col("epoch") + 1).alias("purge_no"),
    )
    timeline = (
        arrivals.select(*KEY_COLUMNS, "event_ms", "epoch")
        .unionByName(cutoffs, allowMissingColumns=True)
        .withColumns(
            {"hour": bucket("event_ms", HOUR_MS), "is_time": col("purge_no").isNull()}
        )
    )
    return (
        with_window_measures(
            timeline,
            KEY_COLUMNS,
            block=["hour"],
            order=["event_ms", "is_time"],
            purges_survived=max_before("purge_no"),
        )
        .where("is_time")
        .withColumn("generation", greatest("epoch", "purges_survived"))
        .select(*KEY_COLUMNS, "event_ms", "epoch", "generation")
    )


def _aligned_ranges(start: Column, end: Column) -> Column:
    """Cover `[start, end)` with dyadic ranges, whose length is a power of 2 dividing their start.

    Ranges may overlap: the first and last range that fit are returned for each length.
    """

    def build_candidate_ranges(level: Column) -> Column:
        length = F.pow(lit(2), level).cast("long")
        range_starts = (start + pmod(-start, length), end - end % length - length)
        return array(
            *(
                struct(range_start.alias("first"), length.alias("length"))
                for range_start in range_starts
            )
        )

    def is_within_bounds(candidate: Column) -> Column:
        return (candidate["first"] >= start) & (
            candidate["first"] + candidate["length"] <= end
        )

    levels = sequence(lit(0), F.length(F.bin(end - start)) - 1)
    return F.filter(
        flatten(transform(levels, build_candidate_ranges)), is_within_bounds
    )


def _find_oldest_retained_times(event_times: DataFrame) -> DataFrame:
    """Find the oldest event time retained after each purge.

    An event time is retained by every purge in `[epoch, generation)`, which is a large range for
    a hot key. To limit row explosion, the minimum is pre-aggregated over shared, aligned ranges.
    """
    min_event_time = F.min("event_ms").alias("event_ms")
    purges = sequence("first", col("first") + col("length") - 1)
    return (
        event_times.where(col("epoch") < col("generation"))
        .groupBy(*KEY_COLUMNS, "epoch", "generation")
        .agg(min_event_time)
        .select(
            *KEY_COLUMNS,
            "event_ms",
            inline(_aligned_ranges(col("epoch"), col("generation"))),
        )
        .groupBy(*KEY_COLUMNS, "first", "length")
        .agg(min_event_time)
        .select(*KEY_COLUMNS, "event_ms", explode(purges).alias("generation"))
        .groupBy(*KEY_COLUMNS, "generation")
        .agg(min_event_time)
    )


def legacy_totals(
    pings: DataFrame, retention_ms: int = RETENTION_MS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each key's dwell as computed by the legacy consumer (`legacy_ms`)."""
    arrivals = materialize(_assign_epochs(pings, gap_ms))
    event_times = _assign_generations(arrivals, retention_ms)
    generations = event_times.drop("epoch").unionByName(
        _find_oldest_retained_times(event_times)
    )
    dwell_below_limit = compute_dwell_per_key(
        generations, [*KEY_COLUMNS, "generation"], gap_ms - 1
    )
    dwell_at_limit = arrivals.where("closes_full_gap").withColumn(
        "stay_ms", lit(gap_ms)
    )
    return (
        dwell_below_limit.select(*KEY_COLUMNS, "stay_ms")
        .unionByName(dwell_at_limit.select(*KEY_COLUMNS, "stay_ms"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("stay_ms").alias("legacy_ms"))
    )


def compare_with_legacy(
    pings: DataFrame, retention_ms: int = RETENTION_MS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compare each key's legacy total with its order-independent total."""
    return (
        legacy_totals(pings, retention_ms, gap_ms)
        .join(
            compute_dwell_per_key(pings, gap_ms=gap_ms).select(*KEY_COLUMNS, "stay_ms"),
            KEY_COLUMNS,
        )
        .withColumn("difference_ms", col("legacy_ms") - col("stay_ms"))
    )
