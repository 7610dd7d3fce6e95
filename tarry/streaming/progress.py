"""Per-trigger progress metrics for a job: input volume, duration and state size."""

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tarry.settings import TOPIC_PARTITION_COLUMNS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import upsert

_OBSERVATION_NAME = "dwell_keys"
_METRIC_COLUMNS = [
    "duration_ms",
    "updated_keys",
    "new_keys",
    "total_keys",
    "state_bytes",
]
# Spark retains progress for a query's last 100 triggers. Triggers are never fast enough for half
# that many to complete within one poll interval.
_POLL_SECONDS = 0.5
_MAX_UNSAVED_TRIGGERS = 40


def with_key_counts(updates: DataFrame) -> DataFrame:
    """Report the updated and new key counts as observed metrics in each trigger's progress."""
    counts = count("stay_ms").alias("updated_keys"), count_if("is_new").alias(
        "new_keys"
    )
    return updates.observe(_OBSERVATION_NAME, *counts)


def _progress_to_row(progress: StreamingQueryProgress) -> dict[str, int]:
    (state_operator,) = progress.stateOperators
    return {
        "trigger_no": progress.batchId,
        "duration_ms": progress.batchDuration,
        **progress.observedMetrics[_OBSERVATION_NAME].asDict(),
        "state_bytes": state_operator.memoryUsedBytes
        + state_operator.customMetrics["rocksdbSstFileSize"],
    }


def _save_progress_from(
    first_trigger_no: int, query: StreamingQuery, monitor: TableStore
) -> int:
    """Save progress for completed triggers from `first_trigger_no` on; return the next to save."""
    completed = [
        p
        for p in query.recentProgress
        if "addBatch" in p.durationMs and p.batchId >= first_trigger_no
    ]
    if completed:
        metrics = monitor.spark.createDataFrame(
            pa.Table.from_pylist(list(map(_progress_to_row, completed)))
        )
        monitor.commit({"progress": upsert(metrics.coalesce(1), ["trigger_no"])})
        if completed[0].batchId > first_trigger_no:
            raise RuntimeError(
                f"the figures of triggers {first_trigger_no} to {completed[0].batchId - 1} are lost"
            )
    return first_trigger_no + len(completed)


def record_progress(
    query: StreamingQuery, monitor: TableStore, every_seconds: float = 30
) -> None:
    """Block until the main job's `query` terminates, saving its metrics to the `progress` table.

    `monitor` is a separate store because the job must be the only writer to its own. Metrics are
    flushed at an interval of `every_seconds`, or sooner if many triggers accumulate. If Spark still
    evicts a trigger's progress before it is saved, this raises an error and stops the job.
    """
    first_unsaved = None
    last_saved_at = time.monotonic()
    terminated = False
    try:
        while not terminated:
            try:
                terminated = query.awaitTermination(_POLL_SECONDS)
            finally:
                if (last_progress := query.lastProgress) is not None:
                    first_unsaved = (
                        query.recentProgress[0].batchId
                        if first_unsaved is None
                        else first_unsaved
                    )
                    is_save_due = (
                        time.monotonic() - last_saved_at >= every_seconds
                        or not query.isActive
                    )
                    if (
                        is_save_due
                        or last_progress.batchId - first_unsaved
                        >= _MAX_UNSAVED_TRIGGERS
                    ):
                        first_unsaved, last_saved_at = (
                            _save_progress_from(first_unsaved, query, monitor),
                            time.monotonic(),
                        )
    finally:
        query.stop()


def build_progress_report(progress: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Return one row per trigger and partition, with its offset range and the trigger's metrics.

    `keeps_up` is true if the trigger took no longer than the log took to receive its messages.
    `total_keys` is the cumulative count of keys added to the state.
    """
    trigger_totals = offset_ranges.groupBy("trigger_no").agg(
        F.sum("messages").alias("trigger_messages"),
        (F.max("until_ms") - F.min("from_ms")).alias("log_span_ms"),
    )

    # The trigger count grows with time, not data volume, so a single-partition window is safe.
    cumulative_window = Window.orderBy("trigger_no")
    progress = progress.withColumn(
        "total_keys", F.sum("new_keys").over(cumulative_window)
    )

    def messages_per_second(duration_col: str) -> Column:
        return try_divide(col("trigger_messages") * 1_000, duration_col)

    return offset_ranges.join(
        trigger_totals.join(progress, "trigger_no", "left"), "trigger_no"
    ).select(
        "trigger_no",
        *TOPIC_PARTITION_COLUMNS,
        "from_offset",
        "until_offset",
        "messages",
        "trigger_messages",
        messages_per_second("log_span_ms").alias("input_per_second"),
        messages_per_second("duration_ms").alias("processed_per_second"),
        *_METRIC_COLUMNS,
        (col("duration_ms") <= col("log_span_ms")).alias("keeps_up"),
    )
