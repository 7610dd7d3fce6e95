"""Audit every message in the same pass that computes dwell.

A query has a single sink, and a second branch to it would fetch and parse the whole topic again.
Instead, messages are summarized at decode time into audit records called *receipts*: one for each
partition's valid messages in each Arrow batch, and one per invalid message. These few rows pass
through the stateful operator in the `note` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    from_json,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tarry.functions.clock import bucket
from tarry.operators.messages import QUARANTINE_COLUMNS
from tarry.operators.offsets import batch_start_ms
from tarry.settings import KEY_COLUMNS, TOPIC_PARTITION_COLUMNS, StreamSettings
from tarry.streaming.combine import pack_pings

_RECEIPT_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, reason string, msg_value string,"
    " from_offset bigint, until_offset bigint, messages bigint, from_ms bigint, until_ms bigint"
)


def pack_with_receipts(decoded: DataFrame, settings: StreamSettings) -> DataFrame:
    """Convert decoded messages to packed pings and receipts, the input of `track_packed_dwell`.

    A ping's batch is derived from its log append time. Batches therefore depend only on the log,
    and replaying it produces the same totals.
    """
    batch_ms = settings.batch_ms
    is_invalid = col("reason").isNotNull()
    is_ping = col("as_ping")
    ping_flags = when(is_invalid, lit([False])).otherwise(lit([False, True]))
    exploded = decoded.withColumn("as_ping", explode(ping_flags)).select(
        *(when(is_ping, col(name)).alias(name) for name in KEY_COLUMNS),
        *(when(~is_ping, col(name)).alias(name) for name in TOPIC_PARTITION_COLUMNS),
        *(
            when(is_invalid, col(name)).alias(name)
            for name in ("msg_offset", "msg_value")
        ),
        "reason",
        bucket(batch_start_ms(batch_ms), batch_ms).alias("batch_id"),
        when(is_ping, col("event_ms"))
        .otherwise(col("msg_offset"))
        .alias("time_or_offset"),
    )
    receipt = struct(
        *QUARANTINE_COLUMNS,
        array_min("time_or_offset").alias("from_offset"),
        (array_max("time_or_offset") + 1).alias("until_offset"),
        size("time_or_offset").alias("messages"),
        (array_min("batch_id") * batch_ms).alias("from_ms"),
        ((array_max("batch_id") + 1) * batch_ms).alias("until_ms"),
    )
    is_ping_pack = col("topic").isNull()
    return pack_pings(
        exploded, [*KEY_COLUMNS, *QUARANTINE_COLUMNS], settings, "time_or_offset"
    ).select(
        *KEY_COLUMNS,
        when(is_ping_pack, col("pings")).alias("pings"),
        "fold",
        when(~is_ping_pack, to_json(receipt)).alias("note"),
    )


def extract_receipts(updates: DataFrame) -> DataFrame:
    """Parse the receipts from a trigger's updates. Those for invalid messages have a `reason`."""
    notes = updates.where(col("note").isNotNull())
    return notes.select(from_json("note", _RECEIPT_SCHEMA).alias("receipt")).select(
        "receipt.*"
    )


def compute_offset_ranges(receipts: DataFrame) -> DataFrame:
    """Return each partition's message count and its end-exclusive offset and time ranges."""
    return receipts.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
        F.min("from_ms").alias("from_ms"),
        F.max("until_ms").alias("until_ms"),
    )
