"""The stateful operator that turns a stream of pings into live per-key dwell updates.

Spark's watermark is global across keys, and its session windows emit a visit only after it
closes. Keeping totals current within seconds, with retention relative to each key's own maximum
event time, requires keyed state.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    arrays_zip,
    col,
    concat,
    explode,
    flatten,
    from_json,
    inline,
    left,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    split,
    substr,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from tarry.functions.gaps import array_dwell, array_visit_count, normalize_times
from tarry.functions.store_text import dwell_key
from tarry.settings import KEY_COLUMNS, StreamSettings
from tarry.streaming.combine import pack_pings
from tarry.streaming.folding import decode_pings
from tarry.streaming.key_group import FIRST_BOUND, RECORD_FIELDS, STATE_SCHEMA
from tarry.streaming.key_state import SAVED_STATE_BATCH_ID
from tarry.streaming.state_step import UPDATE_SCHEMA, StateStep

_PING_COUNT_COLUMNS = ["accepted_pings", "expired_pings"]
TOTALS_COLUMNS = [
    *KEY_COLUMNS,
    "stay_ms",
    "max_event_ms",
    *_PING_COUNT_COLUMNS,
    "restored",
    "visits",
]
# Schema of a job's initial state. Null counts are initialized from `times`.
SAVED_STATE_SCHEMA = (
    "id string, mac string, times array<bigint>, stay_ms bigint,"
    " visits bigint, accepted_pings bigint, expired_pings bigint"
)
_PASSTHROUGH_GROUPS_PER_CORE = 4


def _saved_states_to_pings(states: DataFrame, gap_ms: int) -> DataFrame:
    """Pack saved times as zero-count pings in the initial batch and carry over remaining totals."""
    length = size("times")
    return states.withColumn("times", normalize_times("times")).select(
        *KEY_COLUMNS,
        concat(
            array_repeat(lit(SAVED_STATE_BATCH_ID), length),
            "times",
            array_repeat(lit(0), length),
        ).alias("pings"),
        # Use an array, since pandas loses precision on 64-bit integer columns that contain nulls.
        array(
            col("stay_ms") - array_dwell("times", gap_ms),
            zeroifnull(col("visits") - array_visit_count("times", gap_ms)),
            *map(zeroifnull, _PING_COUNT_COLUMNS),
        ).alias("carried"),
    )


def track_dwell(
    pings: DataFrame,
    settings: StreamSettings,
    saved_states: DataFrame | None = None,
    with_changes: bool = False,
    reaching_ms: int | None = None,
) -> DataFrame:
    """Track dwell per key over a stream of valid pings that arrive in `batch_id` order.

    A trigger may contain any number of batches. Read the resulting updates with `extract_totals`,
    `extract_expired_pings` and `extract_changes`, or sum their `added_ms`, `added_visits` and
    `is_new` columns.

    Args:
        settings: Stream settings with the state layout already resolved.
        saved_states: A stream of saved states that all arrive in the first trigger.
        with_changes: Whether to also emit each batch's dwell increase per key.
        reaching_ms: If set, emit only the change in which a key's dwell reaches this threshold.
    """
    packed_df = pack_pings(pings, KEY_COLUMNS, settings).select(
        *KEY_COLUMNS, "pings", "fold"
    )
    return track_packed_dwell(
        packed_df, settings, saved_states, with_changes, reaching_ms
    )


def track_packed_dwell(
    packed_df: DataFrame,
    settings: StreamSettings,
    saved_states: DataFrame | None = None,
    with_changes: bool = False,
    reaching_ms: int | None = None,
) -> DataFrame:
    """Track dwell like `track_dwell`, given the per-key `pings` and `fold` from `pack_pings`.

    Rows that carry a `note` string instead are passed through to the output unchanged.
    """
    if saved_states is not None:
        saved_pings = _saved_states_to_pings(saved_states, settings.gap_ms)
        packed_df = packed_df.unionByName(saved_pings, allowMissingColumns=True)
    key_group = pmod(xxhash64(dwell_key()), settings.key_groups)
    if "note" in packed_df.columns:
        num_note_groups = (
            _PASSTHROUGH_GROUPS_PER_CORE
            * packed_df.sparkSession.sparkContext.defaultParallelism
        )
        note_group = -1 - pmod(F.hash("note"), num_note_groups)
        key_group = when(col("note").isNull(), key_group).otherwise(note_group)
    time_limits = settings.gap_ms, settings.retention_ms, settings.idle_ttl_ms
    ttl_disabled = settings.idle_ttl_ms is None
    return (
        packed_df.withColumn("key_group", key_group)
        .groupBy("key_group")
        .applyInPandasWithState(
            StateStep(*time_limits, with_changes, reaching_ms),
            UPDATE_SCHEMA,
            STATE_SCHEMA,
            "append",
            (
                GroupStateTimeout.NoTimeout
                if ttl_disabled
                else GroupStateTimeout.ProcessingTimeTimeout
            ),
        )
    )


def _explode_columns(column: str, *names: str) -> Column:
    """Explode a column of parallel arrays into rows with the given column `names`."""
    return inline(
        arrays_zip(*(col(column)[i].alias(name) for i, name in enumerate(names)))
    )


def extract_totals(updates: DataFrame) -> DataFrame:
    """Return each updated key's absolute totals, which can be written idempotently."""
    return updates.where(col("stay_ms").isNotNull()).select(*TOTALS_COLUMNS)


def extract_store_entries(updates: DataFrame) -> DataFrame:
    """Return updated totals as string key-value pairs, summed over keys that share a store key."""
    return updates.where(col("store_ms").isNotNull()).select(
        dwell_key().alias("store_key"),
        col("store_ms").cast("string").alias("store_value"),
    )


def extract_expired_pings(updates: DataFrame) -> DataFrame:
    """Return one trigger's expired pings with their high-water marks.

    Each row represents `copies` deliveries. Fully expired compressed blocks are repartitioned
    across all cores before decoding.
    """

    @pandas_udf("array<array<bigint>>")
    def decode_blocks(blocks: pd.Series) -> pd.Series:
        return blocks.map(lambda block: decode_pings(block).tolist())

    ping_cols = ("batch_id", "event_ms", "copies")
    uncompressed_df = updates.select(
        *KEY_COLUMNS, _explode_columns("expired", *ping_cols, "mark_ms")
    )
    compressed_df = updates.where(col("expired_fold").isNotNull())
    if compressed_df.isEmpty():
        return uncompressed_df
    return uncompressed_df.unionByName(
        compressed_df.repartition(updates.sparkSession.sparkContext.defaultParallelism)
        .withColumn("expired", decode_blocks("expired_fold"))
        .select(
            *KEY_COLUMNS,
            _explode_columns("expired", *ping_cols),
            col("max_event_ms").alias("mark_ms"),
        )
    )


def extract_changes(updates: DataFrame) -> DataFrame:
    """Return each batch that increased a key's dwell, with its in-order and late contributions."""
    columns = ("batch_id", "in_order_ms", "compensation_ms", "stay_ms")
    return updates.select(*KEY_COLUMNS, _explode_columns("changes", *columns))


def _deserialize_key_states(entries: DataFrame) -> DataFrame:
    """Deserialize state store entries, each a `KeyGroup`, into one row per key."""
    store_keys = from_json("store_keys", "array<string>").alias("store_key")
    store_key = col("store_key")
    record = col("record")
    id_length = record[0].cast("int")
    num_visits = ((size(record) - FIRST_BOUND) / 2).cast("int")
    return (
        entries.select("value.groupState.*")
        .select(inline(arrays_zip(store_keys, split("lines", "\n").alias("line"))))
        .select(
            store_key,
            explode(from_json("line", "array<array<bigint>>")).alias("record"),
        )
        .select(
            left(store_key, id_length).alias("id"),
            substr(store_key, id_length + 2).alias("mac"),
            *(record[index].alias(name) for index, name in enumerate(RECORD_FIELDS, 1)),
            F.slice(record, FIRST_BOUND + 1, num_visits).alias("starts"),
            F.slice(record, FIRST_BOUND + 1 + num_visits, num_visits).alias("ends"),
        )
    )


def to_saved_states(entries: DataFrame, gap_ms: int) -> DataFrame:
    """Convert state store entries to saved states that can initialize a new job.

    State stores visits rather than pings, so `times` holds each open visit's start and end plus a
    synthetic timestamp every `gap_ms` in between. Later pings produce the same results against
    these timestamps as against the original ones.
    """

    def generate_visit_times(start: Column, end: Column) -> Column:
        return array_union(sequence(start, end, lit(gap_ms)), array(end))

    return _deserialize_key_states(entries).select(
        *KEY_COLUMNS,
        flatten(zip_with("starts", "ends", generate_visit_times)).alias("times"),
        "stay_ms",
        col("max_event_ms").alias("max_ms"),
        "visits",
        *_PING_COUNT_COLUMNS,
    )
