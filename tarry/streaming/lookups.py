"""Serve lookup requests for totals from the same store that the stream writes to.

Lookups are point-in-time: a request sees the store as of just before its own batch. A trigger may
span many batches, so the result is the stored value plus the increments from the trigger's
earlier batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tarry.functions.store_text import dwell_key, parse_stored_number
from tarry.operators.skew import join_lookup, bloom_prefilter
from tarry.settings import KEY_COLUMNS, StreamSettings
from tarry.sinks.key_value import PublishFn
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import Write, append, upsert
from tarry.streaming.combine import pack_pings
from tarry.streaming.dwell import (
    extract_changes,
    extract_store_entries,
    track_packed_dwell,
)
from tarry.streaming.key_state import SAVED_STATE_BATCH_ID
from tarry.streaming.runner import start_job, with_state_layout

_REQUEST_SCHEMA = "request_id bigint, store_key string, batch_id bigint"


def _rises(updates: DataFrame, stored_entries: DataFrame | None) -> DataFrame:
    """Return the dwell increments by store key and batch. A new key starts with an increment of 0."""
    store_key = dwell_key().alias("store_key")
    increment = (col("in_order_ms") + col("compensation_ms")).alias("rise_ms")
    new_keys = updates.where("is_new").select(store_key, "first_batch_id", lit(0))
    increments = (
        extract_changes(updates)
        .select(store_key, "batch_id", increment)
        .union(new_keys)
    )
    if stored_entries is None:
        return increments
    return increments.union(
        stored_entries.select(
            "store_key", lit(SAVED_STATE_BATCH_ID), parse_stored_number()
        )
    )


def _look_up_as_of_batch(requests: DataFrame, increments: DataFrame) -> DataFrame:
    """Join each request to the sum of its key's increments in earlier batches.

    Aggregating first means the window sorts only one row per key and batch, regardless of how
    many requests and pings the batch contains.
    """
    join_keys = ["store_key", "batch_id"]
    key_window = Window.partitionBy("store_key").orderBy("batch_id")
    preceding_batches = key_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        bloom_prefilter(increments, ["store_key"], requests.select("store_key"))
        .unionByName(requests, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.sum("rise_ms").alias("rise_ms"), count("request_id").alias("requests"))
        .withColumn("stay_ms", F.sum("rise_ms").over(preceding_batches))
        .where("requests > 0")
        .select(*join_keys, "stay_ms")
    )
    return join_lookup(requests, totals, join_keys, spread_by="request_id").select(
        "request_id", "store_key", col("stay_ms").isNotNull().alias("found"), "stay_ms"
    )


def start_live_lookups(
    pings: DataFrame,
    requests: DataFrame,
    store: TableStore,
    settings: StreamSettings,
    publish: PublishFn | None = None,
) -> StreamingQuery:
    """Upsert totals by store key into `entries`, and append the lookup results to `answers`.

    Both inputs must be views of one stream in `batch_id` order. Both tables are committed
    atomically, so a restart never answers a request twice. If `publish` is given, the entries are
    also published to an external store.
    """

    def build_writes(updates: DataFrame, _trigger_no: int) -> dict[str, Write]:
        notes = updates.where(col("note").isNotNull())
        parsed_requests = notes.select(
            from_json("note", _REQUEST_SCHEMA).alias("request")
        ).select("request.*")
        stored_entries = store.read("entries") if "entries" in store.tables() else None
        if publish is not None:
            publish(extract_store_entries(updates))
        return {
            "entries": upsert(extract_store_entries(updates), ["store_key"]),
            "answers": append(
                _look_up_as_of_batch(parsed_requests, _rises(updates, stored_entries))
            ),
        }

    settings = with_state_layout(settings, store)
    request_json = to_json(struct("request_id", "store_key", "batch_id")).alias("note")
    packed = pack_pings(pings, KEY_COLUMNS, settings).select(
        *KEY_COLUMNS, "pings", "fold"
    )
    combined = packed.unionByName(
        requests.select(request_json), allowMissingColumns=True
    )
    return start_job(
        track_packed_dwell(combined, settings, with_changes=True),
        store,
        build_writes,
        settings,
    )
