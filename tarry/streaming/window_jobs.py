"""Streaming jobs built on Spark's event-time state, over valid pings in `received_at` order.

The watermark is global, so one gateway with a badly skewed clock could advance it past every key's
pings. These jobs therefore accept only pings whose event time is within an allowed range of their
arrival time, and delay the watermark by that entire range. The watermark then evicts state but
never drops an accepted ping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    pmod,
    session_window,
    struct,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tarry.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    delay_ms,
    floor_to,
    overlapping_periods,
)
from tarry.settings import KEY_COLUMNS, StreamSettings
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace
from tarry.streaming.combine import min_per_arrow_batch, pack_locally
from tarry.streaming.runner import (
    append_to,
    read_state,
    start_job,
    upsert_into,
    with_state_layout,
)
from tarry.streaming.traffic_step import (
    COUNT_COLUMNS,
    SEEN_PINGS_SCHEMA,
    SPANS_PER_BLOCK,
    TrafficStep,
)

# How far a gateway's clock may run ahead of the arrival time.
MAX_CLOCK_SKEW_MS = 300_000
# Tracking the state store's row count requires a read before every write.
_DISABLE_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
# Spark rejects an aggregation after a custom stateful operator because the watermark could drop
# rows between the two. The watermark delay used here rules that out.
_DISABLE_CORRECTNESS_CHECK_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}
# A time block holds only a fraction of a job's keys, so it needs fewer salts than the job has key
# groups.
_KEY_GROUPS_PER_SALT = 512


def _filter_by_allowed_delay(pings: DataFrame, settings: StreamSettings) -> DataFrame:
    return pings.where(delay_ms().between(-MAX_CLOCK_SKEW_MS, settings.retention_ms))


def _with_watermark(
    df: DataFrame, settings: StreamSettings, extra_ms: int = 0
) -> DataFrame:
    watermark_delay_ms = (
        settings.retention_ms + MAX_CLOCK_SKEW_MS + extra_ms + SECOND_MS
    )
    timestamped = df.withColumn("event_time", timestamp_millis("event_ms"))
    return timestamped.withWatermark("event_time", f"{watermark_delay_ms} milliseconds")


def start_dedupe(
    pings: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Append deduplicated pings to the `pings` table, keeping state while duplicates can arrive."""
    candidates = min_per_arrow_batch(
        _filter_by_allowed_delay(pings, settings), [*KEY_COLUMNS, "event_ms"], "ping_id"
    )
    deduplicated = _with_watermark(candidates, settings).dropDuplicates(
        [*KEY_COLUMNS, "event_time"]
    )
    build_writes = append_to("pings")
    return start_job(
        deduplicated.drop("event_time"),
        store,
        build_writes,
        settings,
        conf=_DISABLE_STATE_ROW_COUNT_CONF,
    )


def _compute_traffic_increments(
    pings: DataFrame, settings: StreamSettings, step: TrafficStep
) -> DataFrame:
    """Compute the window count increments from previously unseen pings, per page and span.

    Each block is salted by key so that no state entry has to hold all visitors of a hot page.
    """
    span_ms = step.slides * step.slide_ms
    last_window_start = floor_to("event_ms", step.slide_ms)
    block_size_ms = SPANS_PER_BLOCK * span_ms
    blocks = explode(
        overlapping_periods(
            last_window_start - (span_ms - step.slide_ms),
            last_window_start,
            block_size_ms,
        )
    )
    packed = pack_locally(
        pings.withColumn("block_ms", blocks), [*KEY_COLUMNS, "block_ms"], ["event_ms"]
    )
    num_salts = max(
        settings.state_partitions, settings.key_groups // _KEY_GROUPS_PER_SALT
    )
    salt = pmod(xxhash64(*KEY_COLUMNS), num_salts)
    # A block's event time is the end of its last window, after which no ping can change it.
    block_end = col("block_ms") + step.reach_ms
    times = col("event_ms").alias("times")
    timestamped = packed.select(
        *KEY_COLUMNS, "block_ms", salt.alias("lane"), times, block_end.alias("event_ms")
    )
    return (
        _with_watermark(timestamped, settings, extra_ms=step.reach_ms)
        .groupBy("block_ms", "lane")
        .applyInPandasWithState(
            step,
            step.schema,
            SEEN_PINGS_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def start_page_traffic(
    pings: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    slide_ms: int = MINUTE_MS,
    slides_per_window: int = 5,
) -> StreamingQuery:
    """Upsert exact visitor and distinct ping counts per page and sliding window into `traffic`.

    `_compute_traffic_increments` counts each ping and visitor once per window, so plain sums are
    enough and no window has to store its set of visitors. All windows that start in the same
    *span*, an interval of one window length, are aggregated in a single state row.
    """
    settings = with_state_layout(settings, store)
    span_ms = slides_per_window * slide_ms
    step = TrafficStep(slide_ms, slides_per_window)
    increments = _compute_traffic_increments(
        _filter_by_allowed_delay(pings, settings), settings, step
    )
    # A custom stateful operator does not propagate the watermark, so define a new one based on the
    # end of each span's last window.
    timestamped = increments.withColumn("event_ms", col("span_ms") + 2 * span_ms)

    def aggregate_window(slide: int) -> Column:
        start = unix_millis("event_time") - 2 * span_ms + slide * slide_ms
        counts = (F.sum(f"{name}_{slide}").alias(name) for name in COUNT_COLUMNS)
        return struct(start.alias("window_start_ms"), *counts)

    traffic = (
        _with_watermark(timestamped, settings, extra_ms=2 * span_ms)
        .groupBy("id", "event_time")
        .agg(array(*map(aggregate_window, range(slides_per_window))).alias("windows"))
        .select("id", inline("windows"))
        .where("visitors > 0")
    )
    build_writes = upsert_into("traffic", ["id", "window_start_ms"])
    conf = _DISABLE_STATE_ROW_COUNT_CONF | _DISABLE_CORRECTNESS_CHECK_CONF
    return start_job(traffic, store, build_writes, settings, "update", conf)


def _sessions_to_visits(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Convert session windows to visits, removing the trailing gap after the last ping."""
    start = unix_millis("session_window.start")
    end = unix_millis("session_window.end") - gap_ms
    return sessions.select(
        *KEY_COLUMNS,
        start.alias("start_ms"),
        end.alias("end_ms"),
        (end - start).alias("length_ms"),
    )


def start_visits(
    pings: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Sessionize pings and append each visit to `visits` once no accepted ping can change it."""
    sessions = (
        _with_watermark(_filter_by_allowed_delay(pings, settings), settings)
        .groupBy(
            *KEY_COLUMNS,
            session_window("event_time", f"{settings.gap_ms} milliseconds"),
        )
        .count()
    )
    visits = _sessions_to_visits(sessions, settings.gap_ms)
    return start_job(visits, store, append_to("visits"), settings)


def close_open_visits(store: TableStore, settings: StreamSettings) -> DataFrame:
    """Write the visits still open in a stopped job's state to `closed_at_end`, and return them.

    Together, `visits` and `closed_at_end` contain every visit so far exactly once. Open visits are
    stored separately because the end of the input may have truncated them: if more data arrives,
    the job resumes and completes them.
    """
    open_visits = _sessions_to_visits(
        read_state(store).select("value.*"), settings.gap_ms
    )
    return store.save("closed_at_end", replace(open_visits))
