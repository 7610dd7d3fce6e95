"""Batch jobs over the raw message log: validation, data quality and backfill."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tarry.functions.store_text import dwell_key
from tarry.functions.time_text import get_time_parser
from tarry.operators import messages
from tarry.operators.visits import compute_dwell_per_key
from tarry.settings import GAP_MS, KEY_COLUMNS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace
from tarry.sources.tables import read_messages_to_parse
from tarry.workspace import materialize

logger = logging.getLogger(__name__)


def _decode_and_materialize(
    message_log: DataFrame, free_form_times: bool = False
) -> DataFrame:
    """Parse the log once, for jobs that use both its valid and invalid messages."""
    decoded = messages.decode(message_log, get_time_parser(free_form_times))
    columns = [*messages.QUARANTINE_COLUMNS, *KEY_COLUMNS, "event_ms"]
    return materialize(messages.nullify_valid_payloads(decoded).select(*columns))


def message_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their log position, raw value and rejection reason.

    Writes the `quarantine` and `reasons` tables, and logs the count per reason.
    """
    store = TableStore(spark, output_dir)
    decoded = messages.decode(read_messages_to_parse(spark, data_dir))
    quarantine = store.save("quarantine", replace(messages.quarantined(decoded)))
    reason_counts = store.save("reasons", replace(messages.count_by_reason(quarantine)))
    logger.info("quarantined messages by reason: %s", dict(reason_counts.collect()))
    return quarantine


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages by rejection reason, without writing any tables."""
    decoded = messages.decode(read_messages_to_parse(spark, data_dir))
    return messages.count_by_reason(messages.quarantined(decoded))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reads, invalid messages and resent messages per topic and day."""
    return messages.build_quality_report(read_messages_to_parse(spark, data_dir))


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's timestamp strings to epoch milliseconds, flagging unparseable ones."""
    return messages.profile_time_formats(read_messages_to_parse(spark, data_dir))


def lenient_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log's timestamp strings, including free-form dates, so a migration drops no sender.

    `time_form` is `free_form` for strings that only the JDK's lenient date parser accepts.
    """
    return messages.profile_time_formats(
        read_messages_to_parse(spark, data_dir), lenient=True
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields and value types per day to detect schema drift."""
    return messages.profile_field_types(read_messages_to_parse(spark, data_dir))


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reparse quarantined messages with two legacy timestamp formats and report dwell corrections.

    Writes recovered pings to `recovered` and messages that are still invalid to `quarantine`.
    """
    store = TableStore(spark, output_dir)
    decoded = _decode_and_materialize(read_messages_to_parse(spark, data_dir))
    reparsed = messages.reparse_with_legacy_time_formats(messages.quarantined(decoded))
    store.commit(
        {
            "recovered": replace(
                messages.filter_valid_messages(reparsed).select(*messages.PING_COLUMNS)
            ),
            "quarantine": replace(messages.quarantined(reparsed)),
        }
    )
    return messages.compute_recovery_impact(
        messages.filter_valid_messages(decoded), store.read("recovered")
    )


def _backfill(
    message_log: DataFrame,
    store: TableStore,
    gap_ms: int,
    free_form_times: bool,
    *columns: str
) -> DataFrame:
    decoded = _decode_and_materialize(message_log, free_form_times)
    totals = compute_dwell_per_key(
        messages.filter_valid_messages(decoded), gap_ms=gap_ms
    )
    totals = totals.withColumn("store_key", dwell_key()).select(*KEY_COLUMNS, *columns)
    store.commit(
        {
            "totals": replace(totals),
            "quarantine": replace(messages.quarantined(decoded)),
        }
    )
    return store.read("totals")


def dwell_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
    free_form_times: bool = False,
) -> DataFrame:
    """Backfill all totals from the full log, including pings that arrived too late for the stream.

    Overwrites the `totals` and `quarantine` tables in a single commit.
    """
    message_log = read_messages_to_parse(spark, data_dir)
    store = TableStore(spark, output_dir)
    columns = "store_key", "stay_ms", "min_event_ms", "max_event_ms"
    return _backfill(message_log, store, gap_ms, free_form_times, *columns)


def free_form_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
    free_form_times: bool = True,
) -> DataFrame:
    """Backfill all totals from the current and legacy logs, accepting free-form timestamps.

    Overwrites the `totals` and `quarantine` tables in a single commit.
    """
    message_log = read_messages_to_parse(spark, data_dir, "legacy_messages")
    columns = "stay_ms", "distinct_times", "max_event_ms"
    return _backfill(
        message_log, TableStore(spark, output_dir), gap_ms, free_form_times, *columns
    )
