"""Batch jobs that manage consumer offsets and audit message consumption."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarry.functions.clock import epoch_ms
from tarry.operators import commits, offsets
from tarry.settings import BATCH_MS, GAP_MS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace, upsert
from tarry.sources.tables import read_messages_to_parse, read_table
from tarry.workspace import materialize

REWIND_TO = datetime(2025, 3, 19, tzinfo=UTC)


def offset_key_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the offset store's text dump into typed columns, flagging invalid entries."""
    return offsets.parse_store(read_table(spark, data_dir, "offset_store"))


def starting_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's resume offset, its backlog and whether the offset is in range."""
    message_log = read_table(spark, data_dir, "ping_messages")
    return offsets.resume_points(
        message_log, read_table(spark, data_dir, "offset_store")
    )


def offset_resume_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the messages not yet consumed according to the stored offsets."""
    message_log = read_table(spark, data_dir, "ping_messages")
    return offsets.pending_messages(
        message_log, read_table(spark, data_dir, "offset_store")
    )


def offset_ranges(
    spark: SparkSession, data_dir: str, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Compute the offset range that each batch reads from each partition."""
    return offsets.batch_ranges(read_table(spark, data_dir, "ping_messages"), batch_ms)


def log_offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition of the log."""
    return offsets.holes(read_table(spark, data_dir, "ping_messages"))


def offset_rewind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = REWIND_TO,
) -> DataFrame:
    """Compute the offsets from which consumers replay all messages appended since `moment`.

    Writes them to the `offsets` table as string keys and values, ready for the offset store.
    """
    message_log = read_table(spark, data_dir, "ping_messages")
    rewind_offsets = materialize(offsets.rewind_points(message_log, epoch_ms(moment)))
    entries = offsets.as_store_entries(rewind_offsets, "rewind_offset")
    TableStore(spark, output_dir).commit({"offsets": replace(entries)})
    return offsets.with_replay_counts(rewind_offsets, message_log)


def offset_ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the commit history to the stored offsets, using last-write-wins per partition.

    Commits are upserted into the `ledger` table, which is initialized from the offset store.
    """
    store = TableStore(spark, output_dir)
    if "ledger" not in store.tables():
        column_defaults = {"writes": lit(0).cast("long"), "rewound": lit(False)}
        initial_ledger = read_table(spark, data_dir, "offset_store").withColumns(
            column_defaults
        )
        store.commit({"ledger": replace(initial_ledger)})
    latest_commits = commits.get_latest_commits(
        read_table(spark, data_dir, "offset_commits")
    )
    return store.save("ledger", upsert(latest_commits, ["store_key"]))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly consumer lag (log end offset minus committed offset) per partition."""
    message_log = read_table(spark, data_dir, "ping_messages")
    return commits.hourly_lag(
        message_log, read_table(spark, data_dir, "offset_commits")
    )


def offset_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits where a consumer replayed or skipped offsets."""
    return commits.find_offset_discontinuities(
        read_table(spark, data_dir, "offset_commits")
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each partition that were consumed once, more than once or never."""
    message_log = read_table(spark, data_dir, "ping_messages")
    return commits.audit_deliveries(
        message_log, read_table(spark, data_dir, "offset_commits")
    )


def skipped_offset_repair(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = GAP_MS,
    free_form_times: bool = False,
) -> DataFrame:
    """Compute the dwell that each key lost because consumers skipped messages."""
    message_log = read_messages_to_parse(spark, data_dir)
    offset_commits = read_table(spark, data_dir, "offset_commits")
    return commits.repair_skipped(message_log, offset_commits, gap_ms, free_form_times)
