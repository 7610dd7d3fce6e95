"""Streaming jobs built on per-key dwell state, over valid pings in `batch_id` order.

Each job starts its query, or resumes it from the checkpoint in `store`, and returns the running
query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tarry.operators.totals_store import to_store_entries
from tarry.settings import KEY_COLUMNS, StreamSettings
from tarry.sinks.key_value import PublishFn
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import Write, append, upsert
from tarry.streaming.dwell import (
    to_saved_states,
    extract_changes,
    extract_store_entries,
    extract_expired_pings,
    extract_totals,
    track_dwell,
)
from tarry.streaming.runner import (
    append_to,
    stream_initial_states,
    read_state,
    read_recorded_settings,
    start_job,
    upsert_into,
    with_state_layout,
)

# Spark rejects an aggregation after a custom stateful operator because a watermark could drop rows
# between the two. These jobs have no watermark, so the check is safe to disable.
_SUM_AFTER_STATE = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _build_update_stream(
    pings: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    saved_states: DataFrame | None = None,
    with_changes: bool = False,
) -> DataFrame:
    return track_dwell(
        pings, with_state_layout(settings, store), saved_states, with_changes
    )


def start_totals(
    pings: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    saved_states: DataFrame | None = None,
    publish: PublishFn | None = None,
) -> StreamingQuery:
    """Upsert per-key totals into `totals`, and append expired pings to `expired`.

    The job can be bootstrapped from `saved_states`. If `publish` is given, updated totals are also
    published to a key-value store.
    """

    def build_writes(updates: DataFrame, _trigger_no: int) -> dict[str, Write]:
        if publish is not None:
            publish(extract_store_entries(updates))
        return {
            "totals": upsert(extract_totals(updates), KEY_COLUMNS),
            "expired": append(extract_expired_pings(updates)),
        }

    initial_states = stream_initial_states(saved_states, store)
    return start_job(
        _build_update_stream(pings, store, settings, initial_states),
        store,
        build_writes,
        settings,
    )


def export_state(store: TableStore) -> DataFrame:
    """Read the state of every key, including idle keys, from a totals job's checkpoint.

    Bootstrap a new job from the result to migrate state to different partitions or key groups.
    """
    return to_saved_states(read_state(store), read_recorded_settings(store)["gap_ms"])


def read_current_entries(store: TableStore) -> DataFrame:
    """Return all of a job's totals, including those of idle keys, as string keys and values."""
    return (
        to_store_entries(store.read("totals"))
        if "totals" in store.tables()
        else store.read("entries")
    )


def republish(store: TableStore, publish: PublishFn) -> None:
    """Backfill a key-value store from a job's stored totals, without reprocessing any pings.

    Stop the job first, or a total that it publishes could be overwritten by a stale value.
    """
    publish(read_current_entries(store))


def start_store_sync(
    pings: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    publish: PublishFn | None = None,
) -> StreamingQuery:
    """Upsert totals by store key into `entries`, and optionally `publish` to a key-value store.

    Key pairs that map to the same store key are summed. Entries written by this job have `written`
    set to true.
    """

    def build_writes(entries: DataFrame, _trigger_no: int) -> dict[str, Write]:
        if publish is not None:
            publish(entries)
        return {"entries": upsert(entries, ["store_key"])}

    entries = extract_store_entries(
        _build_update_stream(pings, store, settings)
    ).withColumn("written", lit(True))
    return start_job(entries, store, build_writes, settings)


def start_page_totals(
    pings: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Sum per-key increments into visitors, visits and dwell per page, and upsert into `pages`."""
    pages = (
        _build_update_stream(pings, store, settings)
        .groupBy("id")
        .agg(
            count_if("is_new").alias("visitors"),
            F.sum("added_visits").alias("visits"),
            F.sum("added_ms").alias("stay_ms"),
        )
    )
    build_writes = upsert_into("pages", ["id"])
    return start_job(pages, store, build_writes, settings, "update", _SUM_AFTER_STATE)


def start_change_feed(
    pings: DataFrame, store: TableStore, settings: StreamSettings
) -> StreamingQuery:
    """Append a row to `changes` for each batch that increases a key's dwell; see `read_changes`."""
    changes = extract_changes(
        _build_update_stream(pings, store, settings, with_changes=True)
    )
    return start_job(changes, store, append_to("changes"), settings)


def read_changes(store: TableStore) -> DataFrame:
    """Read the change feed as one row per key and batch, merging batches split across triggers."""
    return (
        store.read("changes")
        .groupBy(*KEY_COLUMNS, "batch_id")
        .agg(
            F.sum("in_order_ms").alias("in_order_ms"),
            F.sum("compensation_ms").alias("compensation_ms"),
            F.max("stay_ms").alias("stay_ms"),
        )
    )


def start_long_stay_alerts(
    pings: DataFrame, store: TableStore, settings: StreamSettings, threshold_ms: int
) -> StreamingQuery:
    """Append a row to `alerts` for the batch in which a key's dwell reaches `threshold_ms`.

    Dwell never decreases, so exactly one change crosses the threshold.
    """
    settings = with_state_layout(settings, store)
    updates = track_dwell(pings, settings, with_changes=True, reaching_ms=threshold_ms)
    alerts = extract_changes(updates).select(*KEY_COLUMNS, "batch_id", "stay_ms")
    return start_job(alerts, store, append_to("alerts"), settings)
