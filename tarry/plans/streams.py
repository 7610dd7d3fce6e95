"""Streaming jobs that run to completion over a replay of the input tables.

Each job returns its output table. When rerun with the same `output_dir`, a job resumes from its
checkpoint and processes the input rows added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tarry.functions.clock import MINUTE_MS
from tarry.operators.lateness import backfill_expired
from tarry.plans.stream_run import (
    ORDER_BY_BATCH_AND_PING,
    ORDER_BY_RECEIVED_AT,
    ORDER_BY_BATCH,
    PING_TOPIC,
    StreamRun,
)
from tarry.settings import KEY_COLUMNS, StreamSettings
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace
from tarry.sources.tables import filter_valid_pings
from tarry.streaming import message_jobs, ping_jobs, window_jobs
from tarry.streaming.progress import build_progress_report, record_progress
from tarry.streaming.runner import run_one_trigger, run_with_retries


def dwell_stream_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = PING_TOPIC,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Run the main job: aggregate a topic's messages into dwell totals corrected for late pings."""
    run = StreamRun(spark, data_dir, output_dir, settings, "ping_messages")
    run_with_retries(
        lambda: message_jobs.start_dwell(run.log(), topic, run.store, run.settings)
    )
    return run.store.read("totals").select(*KEY_COLUMNS, "stay_ms", "max_event_ms")


def resumed_dwell_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = PING_TOPIC,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Run the main job from stored offsets and return totals with accepted message counts."""
    run = StreamRun(spark, data_dir, output_dir, settings, "ping_messages")
    log = run.log()
    offsets = run.table("offset_store")
    run_with_retries(
        lambda: message_jobs.start_dwell(log, topic, run.store, run.settings, offsets)
    )
    totals = run.store.read("totals")
    return totals.select(
        *KEY_COLUMNS, "stay_ms", col("accepted_pings").alias("messages")
    )


def offset_tracking_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = PING_TOPIC,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Consume a topic from its stored offsets and return an updated copy of the offset store."""
    run = StreamRun(spark, data_dir, output_dir, settings)
    log = run.log(run.table("ping_messages").drop("msg_value"))
    message_jobs.start_offset_tracking(
        log, topic, run.store, run.settings, run.table("offset_store")
    ).awaitTermination()
    return run.store.read("offsets")


def ping_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Decode all topics into a typed table of pings, quarantining invalid messages."""
    run = StreamRun(spark, data_dir, output_dir, settings)
    message_jobs.start_ingest(
        run.log(), None, run.store, run.settings
    ).awaitTermination()
    return run.store.read("pings")


def stream_progress_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = PING_TOPIC,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Report the main job's offset ranges, input rate, duration and state size per trigger."""
    run = StreamRun(spark, data_dir, output_dir, settings, "ping_messages")
    metrics_store = TableStore(spark, f"{run.store.path}/monitor")
    record_progress(
        message_jobs.start_dwell(run.log(), topic, run.store, run.settings),
        metrics_store,
    )
    return build_progress_report(
        metrics_store.read("progress"), run.store.read("ranges")
    )


def dwell_restart_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Exercise checkpoint recovery: stop after one trigger, restart and return the totals."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    pings = run.pings(ORDER_BY_BATCH_AND_PING)
    run_one_trigger(ping_jobs.start_totals, pings, run.store, run.settings)
    ping_jobs.start_totals(pings, run.store, run.settings).awaitTermination()
    totals = run.store.read("totals")
    return totals.select(
        *KEY_COLUMNS, "accepted_pings", "expired_pings", "stay_ms", "max_event_ms"
    )


def state_restore_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Start a stream from saved state so that open visits continue, and return its totals."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings", "key_states")
    pings = run.pings(ORDER_BY_BATCH_AND_PING)
    initial_state = run.table("key_states")
    ping_jobs.start_totals(
        pings, run.store, run.settings, initial_state
    ).awaitTermination()
    totals = run.store.read("totals")
    return totals.select(
        *KEY_COLUMNS, "stay_ms", "max_event_ms", "expired_pings", "restored"
    )


def stream_state_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Export a stream's full checkpointed state to a `key_states` table usable as initial state."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    ping_jobs.start_totals(
        run.pings(ORDER_BY_BATCH_AND_PING), run.store, run.settings
    ).awaitTermination()
    return run.store.save("key_states", replace(ping_jobs.export_state(run.store)))


def expired_ping_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Backfill a stream's totals from its side output of expired pings into a `repairs` table."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    ping_jobs.start_totals(
        run.pings(ORDER_BY_BATCH_AND_PING), run.store, run.settings
    ).awaitTermination()
    pings = filter_valid_pings(run.table("pings"))
    expired = run.store.read("expired")
    repairs = (
        run.store.read("totals")
        .select(*KEY_COLUMNS, col("stay_ms").alias("streamed_ms"))
        .join(backfill_expired(pings, expired, run.settings.gap_ms), KEY_COLUMNS)
        .withColumn("stay_ms", col("streamed_ms") + col("recovered_ms"))
    )
    return run.store.save("repairs", replace(repairs))


def dwell_store_sync_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Upsert streamed totals into a copy of the dwell store and report each key's `action`."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    old_entries = run.table("dwell_store")
    if "entries" not in run.store.tables():
        run.store.commit(
            {"entries": replace(old_entries.withColumn("written", lit(False)))}
        )
    ping_jobs.start_store_sync(
        run.pings(ORDER_BY_BATCH_AND_PING), run.store, run.settings
    ).awaitTermination()
    action = (
        when(col("old_value").isNull(), "inserted")
        .when(col("written"), "replaced")
        .otherwise("kept")
    )
    return (
        run.store.read("entries")
        .join(
            old_entries.withColumnRenamed("store_value", "old_value"),
            "store_key",
            "left",
        )
        .select("store_key", "store_value", action.alias("action"))
    )


def stream_dwell_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Return a change feed of totals that separates in-order dwell from late-ping corrections."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    ping_jobs.start_change_feed(
        run.pings(ORDER_BY_BATCH_AND_PING), run.store, run.settings
    ).awaitTermination()
    return ping_jobs.read_changes(run.store)


def stream_long_stay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold_ms: int = 30 * MINUTE_MS,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Emit one alert per visitor and page when their total dwell time reaches the threshold."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    job_args = (run.pings(ORDER_BY_BATCH), run.store, run.settings)
    ping_jobs.start_long_stay_alerts(*job_args, threshold_ms).awaitTermination()
    return run.store.read("alerts")


def stream_page_dwell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain running totals of visitors, visits and dwell time per page."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    ping_jobs.start_page_totals(
        run.pings(ORDER_BY_BATCH_AND_PING), run.store, run.settings
    ).awaitTermination()
    return run.store.read("pages")


def stream_page_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Emit each visit once, when late pings can no longer change it or the input ends."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    window_jobs.start_visits(
        run.pings(ORDER_BY_RECEIVED_AT), run.store, run.settings
    ).awaitTermination()
    return run.store.read("visits").union(
        window_jobs.close_open_visits(run.store, run.settings)
    )


def stream_dedupe_pings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Deduplicate resent pings using bounded state."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    window_jobs.start_dedupe(
        run.pings(ORDER_BY_RECEIVED_AT), run.store, run.settings
    ).awaitTermination()
    return run.store.read("pings")


def stream_page_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Count distinct visitors per page over a five-minute window that slides every minute."""
    run = StreamRun(spark, data_dir, output_dir, settings, "pings")
    pings = run.pings(ORDER_BY_RECEIVED_AT)
    window_jobs.start_page_traffic(pings, run.store, run.settings).awaitTermination()
    return run.store.read("traffic")
