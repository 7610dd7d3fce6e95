"""Saved per-key state: one row per key with its retained `times`, `stay_ms` and `max_ms`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    greatest,
    lit,
    posexplode_outer,
    size,
    sort_array,
    unix_millis,
    when,
    zeroifnull,
)

from tarry.functions.gaps import array_dwell, array_visit_count, normalize_times
from tarry.operators.skew import join_lookup
from tarry.operators.visits import compute_dwell_by_subset, compute_dwell_per_key
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS
from tarry.workspace import materialize


def _latest_saved_time() -> Column:
    return greatest(array_max("times"), lit(0))


def _array_length(array: Column | str) -> Column:
    return size(array).cast("long")


def compute_dwell_from_arrays(states: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute each row's dwell and visit count from its `times` array, without a shuffle."""
    return states.withColumn("times", normalize_times("times")).select(
        *KEY_COLUMNS,
        _array_length("times").alias("distinct_times"),
        array_dwell("times", gap_ms).alias("list_stay_ms"),
        array_visit_count("times", gap_ms).alias("visits"),
    )


def find_invariant_violations(states: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Validate each state row and return one row per violated invariant."""
    non_null_times = array_compact("times")
    checks = {
        "empty": size("times") == 0,
        "bad_entry": exists("times", lambda time: time.isNull() | (time <= 0)),
        "not_ascending": non_null_times != sort_array(array_distinct(non_null_times)),
        "max_mismatch": col("max_ms") != _latest_saved_time(),
        "stay_too_low": col("stay_ms") < array_dwell("history", gap_ms),
    }
    violations = array_compact(
        F.array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    return states.withColumn("history", normalize_times("times")).select(
        *KEY_COLUMNS, explode(violations).alias("problem")
    )


def purge_expired_times(
    states: DataFrame, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Drop timestamps more than `retention_ms` before each key's latest, preserving totals."""
    retained_times = F.filter(
        normalize_times("times"), lambda time: col("max_ms") - time <= retention_ms
    )
    return (
        states.withColumn("max_ms", _latest_saved_time())
        .withColumn("kept", retained_times)
        .select(
            *KEY_COLUMNS,
            col("kept").alias("times"),
            "stay_ms",
            "max_ms",
            (_array_length("times") - _array_length("kept")).alias("removed_entries"),
        )
    )


def with_retained_times(
    totals: DataFrame, times: DataFrame, retention_ms: int
) -> DataFrame:
    """Add a `times` array of each key's timestamps within `retention_ms` of its `max_ms`.

    Expired timestamps are filtered out before aggregation and the rest are deduplicated, so an
    array has at most one entry per millisecond of the retention window.
    """
    totals = materialize(totals.withColumnRenamed("max_event_ms", "max_ms"))
    retained_times_df = (
        join_lookup(
            times,
            totals.select(*KEY_COLUMNS, "max_ms"),
            KEY_COLUMNS,
            spread_by="ping_id",
        )
        .where(col("max_ms") - col("event_ms") <= retention_ms)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set("event_ms")).alias("times"))
    )
    return totals.join(retained_times_df, KEY_COLUMNS, "left").withColumns(
        {"times": coalesce("times", F.array()), "max_ms": zeroifnull("max_ms")}
    )


def build_state_from_history(
    pings: DataFrame, retention_ms: int = RETENTION_MS, gap_ms: int = GAP_MS
) -> DataFrame:
    """Bootstrap state from the full ping history, so a stream does not have to replay it."""
    state_df = with_retained_times(
        compute_dwell_per_key(pings, gap_ms=gap_ms), pings, retention_ms
    )
    purged_count = col("distinct_times") - _array_length("times")
    return state_df.select(
        *KEY_COLUMNS, "times", "stay_ms", "max_ms", purged_count.alias("purged_times")
    )


def merge_backlog(
    states: DataFrame,
    pings: DataFrame,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Merge pings into saved state as one batch.

    Returns the updated state of every key in either input, with its `origin` and the dwell added
    after (`in_order_ms`) and before (`compensation_ms`) its latest saved timestamp.
    """
    event_time = col("event_ms")
    high_water_mark = col("mark_ms")
    is_saved = col("saved")
    states = states.withColumn("mark_ms", _latest_saved_time())
    backlog_df = join_lookup(
        pings, states.select(*KEY_COLUMNS, "mark_ms"), KEY_COLUMNS, spread_by="ping_id"
    ).select(
        *KEY_COLUMNS,
        zeroifnull(high_water_mark).alias("mark_ms"),
        when(
            zeroifnull(high_water_mark) - event_time <= retention_ms, event_time
        ).alias("event_ms"),
        lit(False).alias("saved"),
    )
    history_df = states.select(
        *KEY_COLUMNS,
        "mark_ms",
        "stay_ms",
        posexplode_outer(normalize_times("times")).alias("index", "event_ms"),
        lit(True).alias("saved"),
    )
    origin = (
        when(col("ping_rows") == 0, "state_only")
        .when(col("saved_rows") == 0, "pings_only")
        .otherwise("both")
    )
    compensation = col("to_mark_ms") - col("history_ms")
    totals_df = compute_dwell_by_subset(
        backlog_df.unionByName(history_df, allowMissingColumns=True),
        subsets={
            "in_order_ms": event_time >= high_water_mark,
            "to_mark_ms": event_time <= high_water_mark,
            "history_ms": is_saved,
        },
        sums={
            "saved_stay_ms": when(zeroifnull("index") == 0, col("stay_ms")),
            "saved_rows": is_saved.cast("int"),
            "ping_rows": (~is_saved).cast("int"),
        },
        gap_ms=gap_ms,
    ).select(
        *KEY_COLUMNS,
        origin.alias("origin"),
        "in_order_ms",
        compensation.alias("compensation_ms"),
        (col("saved_stay_ms") + col("in_order_ms") + compensation).alias("stay_ms"),
        "max_event_ms",
    )
    # Pings excluded above are still outside the retention window, so skip repeating the join.
    times_df = pings.unionByName(history_df, allowMissingColumns=True)
    return with_retained_times(totals_df, times_df, retention_ms)


def find_idle_keys(
    states: DataFrame, pings: DataFrame, now_ms: int, idle_limit_ms: int
) -> DataFrame:
    """Return keys idle for over `idle_limit_ms`, by `received_at` or else the saved `max_ms`."""
    received_df = pings.select(
        *KEY_COLUMNS, unix_millis("received_at").alias("received_ms")
    )
    return (
        received_df.unionByName(
            states.select(*KEY_COLUMNS, "max_ms"), allowMissingColumns=True
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            coalesce(F.max("received_ms"), F.max("max_ms")).alias("last_seen_ms"),
            F.max("max_ms").isNotNull().alias("has_saved_state"),
        )
        .withColumn("idle_ms", now_ms - col("last_seen_ms"))
        .where(col("idle_ms") > idle_limit_ms)
        .select(*KEY_COLUMNS, "last_seen_ms", "idle_ms", "has_saved_state")
    )
