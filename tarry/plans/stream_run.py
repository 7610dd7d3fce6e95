"""Shared setup for the built-in streaming jobs: input replay, output store and settings."""

import dataclasses
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftleft

from tarry.settings import KEY_COLUMNS, ROWS_PER_CORE_AND_TRIGGER, StreamSettings
from tarry.sinks.table_store import TableStore
from tarry.sources.message_log import ArchivedLog
from tarry.sources.replay import replay
from tarry.sources.tables import read_table, filter_valid_pings
from tarry.workspace import create_scratch_folder

PING_TOPIC = "page-pings"

# Replay sort orders. Using the ping id as a tie-breaker keeps each trigger within its row limit.
ORDER_BY_BATCH_AND_PING = ["batch_id", "ping_id"]
ORDER_BY_BATCH = ["batch_id"]
ORDER_BY_RECEIVED_AT = ["received_at", "ping_id"]

_TRIGGERS_PER_BACKLOG = 4
_MAX_ROWS_PER_CORE_AND_TRIGGER = 8 * ROWS_PER_CORE_AND_TRIGGER


def _key_time_sort_key() -> Column:
    """Return a numeric sort key that clusters pings by key and orders them by event time.

    This is much faster than sorting on the string columns. Hash collisions and timestamps 50 days
    apart only interleave rows, which makes pre-aggregation slightly less effective.
    """
    return shiftleft(F.hash(*KEY_COLUMNS).cast("long"), 32) + pmod(
        "event_ms", lit(1 << 32)
    )


class StreamRun:
    """The input, output `store` and `settings` for one run of a streaming job.

    If `output_dir` is given, the replay `copy` of the input is stored there so the job can resume.
    Otherwise it is deleted when the application ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: StreamSettings | None,
        *sizing_tables: str,
    ) -> None:
        """Set up the run, defaulting `expected_rows` to the total row count of `sizing_tables`."""
        self._spark, self._data_dir = spark, data_dir
        self.store = TableStore(spark, output_dir)
        self.copy = (
            self.store.path if output_dir else create_scratch_folder(spark, "input")
        ) / "replay"
        self.settings = settings or StreamSettings()
        if sizing_tables and self.settings.expected_rows is None:
            row_count = sum(self.table(name).count() for name in sizing_tables)
            self.settings = dataclasses.replace(self.settings, expected_rows=row_count)

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def _pace_for_totals(self) -> int | None:
        """Return the rows per trigger for a job that keeps a running total for every key.

        Each trigger touches nearly all state entries, so a fixed limit would make the work
        quadratic in the input size. The limit scales with the input, up to what a task can hold.
        """
        if self.settings.rows_per_trigger or not self.settings.expected_rows:
            return self.settings.rows_per_trigger
        cores = self._spark.sparkContext.defaultParallelism
        rows_per_core = math.ceil(
            self.settings.expected_rows / (_TRIGGERS_PER_BACKLOG * cores)
        )
        return cores * min(
            max(rows_per_core, ROWS_PER_CORE_AND_TRIGGER),
            _MAX_ROWS_PER_CORE_AND_TRIGGER,
        )

    def replay(self, pings: DataFrame, order_by: list[str]) -> DataFrame:
        """Stream `pings`, clustered by key so that a hot key's duplicates can be pre-aggregated.

        Jobs that keep running totals replay in batch order, so that order uses `_pace_for_totals`.
        """
        is_batch_order = order_by[0] == "batch_id"
        row_limit = (
            self._pace_for_totals()
            if is_batch_order
            else self.settings.rows_per_trigger
        )
        return replay(
            pings, order_by, self.copy, row_limit, cluster_by=[_key_time_sort_key()]
        )

    def log(self, messages: DataFrame | None = None) -> ArchivedLog:
        """Return a replayable log of `messages`, defaulting to the `ping_messages` table."""
        messages = self.table("ping_messages") if messages is None else messages
        return ArchivedLog(messages.drop("msg_key"), self.copy, self._pace_for_totals())

    def pings(self, order_by: list[str], pings: DataFrame | None = None) -> DataFrame:
        """Stream the valid rows of `pings`, defaulting to the `pings` table."""
        pings = filter_valid_pings(self.table("pings") if pings is None else pings)
        return self.replay(
            pings.select("ping_id", *KEY_COLUMNS, "event_ms", order_by[0]), order_by
        )
