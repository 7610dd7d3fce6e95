"""Decode raw messages into pings and report on invalid messages.

A messages table may contain duplicate rows. Payloads are parsed before deduplication so that
only narrow rows are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    inline_outer,
    lit,
    struct,
    unix_millis,
    when,
)

from tarry.functions import json_text, time_text
from tarry.functions.clock import utc_date
from tarry.operators.visits import compute_dwell_by_subset
from tarry.settings import GAP_MS, KEY_COLUMNS, POSITION_COLUMNS

# Ping message fields: page or shop ID, visitor device, gateway, and timestamp string.
RECORD_FIELDS = ("id", "mac", "mmac", "time")
PING_COLUMNS = [*POSITION_COLUMNS, *KEY_COLUMNS, "mmac", "event_ms"]
QUARANTINE_COLUMNS = [*POSITION_COLUMNS, "reason", "msg_value"]


def _with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns through a generator so that downstream filters don't re-evaluate them."""
    return df.select("*", inline_outer(array(struct(*columns))))


def _append_day() -> Column:
    return utc_date(unix_millis("appended_at")).alias("append_day")


def decode(
    messages: DataFrame,
    parse_time: Callable[[Column], Column] = time_text.current_time_ms,
) -> DataFrame:
    """Parse `id`, `mac`, `mmac` and `event_ms`, and add a rejection `reason` (null if valid).

    Supports both batch and streaming DataFrames, and never fails on a malformed payload.
    """
    record = col("record")
    parsed = _with_columns_evaluated_once(
        messages.withColumn(
            "record", json_text.parse_string_fields(col("msg_value"), RECORD_FIELDS)
        ),
        record.isNotNull().alias("is_object"),
        *(record[name].alias(name) for name in (*KEY_COLUMNS, "mmac")),
        parse_time(record["time"]).alias("event_ms"),
    )
    reason = (
        when(~col("is_object"), "bad_json")
        .when(col("id").isNull(), "missing_id")
        .when(col("mac").isNull(), "missing_mac")
        .when(col("event_ms").isNull(), "bad_time")
        .when(col("event_ms") <= 0, "nonpositive_time")
    )
    return parsed.withColumn("reason", reason).drop("record", "is_object")


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are valid pings."""
    return decoded.where(col("reason").isNull())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their position, reason and raw payload."""
    return (
        decoded.where(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).distinct()
    )


def nullify_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Set the raw payload of valid messages to null, since only quarantined messages need it."""
    return decoded.withColumn(
        "msg_value", when(col("reason").isNotNull(), col("msg_value"))
    )


def count_by_reason(quarantine: DataFrame) -> DataFrame:
    """Count quarantined messages per reason."""
    return quarantine.groupBy("reason").agg(count("*").alias("messages"))


def build_quality_report(messages: DataFrame) -> DataFrame:
    """Count rows read, messages, invalid messages and resent pings per topic and day."""
    group_cols = ["topic", "append_day"]
    ping_key = when(col("reason").isNull(), struct(*KEY_COLUMNS, "event_ms")).alias(
        "ping"
    )
    invalid_count = when(col("ping").isNull(), col("messages")).otherwise(0)
    resent_count = col("messages") - col("invalid_messages") - col("distinct_pings")
    return (
        decode(messages)
        .groupBy(*POSITION_COLUMNS, _append_day(), ping_key)
        .agg(count("*").alias("rows_read"))
        .groupBy(*group_cols, "ping")
        .agg(F.sum("rows_read").alias("rows_read"), count("*").alias("messages"))
        .groupBy(*group_cols)
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("messages").alias("messages"),
            F.sum(invalid_count).alias("invalid_messages"),
            count("ping").alias("distinct_pings"),
        )
        .withColumn("resent_messages", resent_count)
    )


def profile_time_formats(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse each distinct timestamp string, detect its format (`time_form`) and count its messages.

    With `lenient`, strings that match neither current format fall back to free-form parsing.
    """
    raw_time = col("time_text")
    parsed_by_format = {
        "slash": time_text.parse_slash_time_ms(raw_time),
        "zoned": time_text.parse_zoned_time_ms(raw_time),
    }
    if lenient:
        parsed_by_format["free_form"] = time_text.free_form_time_ms(raw_time)
    time_field = json_text.parse_string_fields(col("msg_value"), ["time"])[
        "time"
    ].alias("time_text")
    matched_format = coalesce(
        *(when(col(fmt).isNotNull(), fmt) for fmt in parsed_by_format),
        lit("unreadable"),
    )
    return (
        _with_columns_evaluated_once(messages, time_field)
        .where(raw_time.isNotNull())
        .groupBy("time_text")
        .agg(count_distinct(*POSITION_COLUMNS).alias("messages"))
        .withColumns(parsed_by_format)
        .select(
            "time_text",
            matched_format.alias("time_form"),
            coalesce(*parsed_by_format).alias("event_ms"),
            "messages",
        )
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Count messages per day, top-level JSON field and value type.

    Messages are pre-aggregated by JSON structure (`outline`), so only a few rows need parsing.
    """
    is_expected = col("field_name").isin(*RECORD_FIELDS) & (
        col("json_type") == "string"
    )
    return (
        messages.groupBy(
            _append_day(), json_text.outline(col("msg_value")).alias("outline")
        )
        .agg(count_distinct(*POSITION_COLUMNS).alias("messages"))
        .select(
            "append_day",
            inline(json_text.infer_field_types(col("outline"))),
            "messages",
        )
        .groupBy("append_day", "field_name", "json_type")
        .agg(F.sum("messages").alias("messages"))
        .withColumn("expected", is_expected)
    )


def reparse_with_legacy_time_formats(quarantine: DataFrame) -> DataFrame:
    """Decode quarantined messages again using the two legacy timestamp formats.

    `reason` is null for recovered messages; the others keep their original reason.
    """
    reparsed = decode(
        quarantine.withColumnRenamed("reason", "was"), time_text.retired_time_ms
    )
    still_invalid = col("reason").isNotNull()
    return reparsed.withColumn("reason", when(still_invalid, col("was"))).drop("was")


def compute_recovery_impact(
    pings: DataFrame, recovered: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute dwell before and after recovery for each key that has `recovered` pings."""
    is_recovered = col("is_recovered")
    all_pings = pings.select(
        *KEY_COLUMNS, "event_ms", lit(False).alias("is_recovered")
    ).unionByName(
        recovered.select(*KEY_COLUMNS, "event_ms", lit(True).alias("is_recovered"))
    )
    return (
        compute_dwell_by_subset(
            all_pings,
            subsets={"stay_before_ms": ~is_recovered, "stay_after_ms": lit(True)},
            sums={"recovered_messages": is_recovered.cast("int")},
            gap_ms=gap_ms,
        )
        .where(col("recovered_messages") > 0)
        .select(*KEY_COLUMNS, "recovered_messages", "stay_before_ms", "stay_after_ms")
    )
