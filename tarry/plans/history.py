"""Batch jobs for point-in-time views of dwell totals and visits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarry.functions.clock import received_before
from tarry.operators import history
from tarry.operators.history import VISIT_KEY
from tarry.operators.visits import find_visits
from tarry.settings import GAP_MS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace_partitions, upsert
from tarry.sources.tables import read_pings, read_table
from tarry.workspace import materialize

VISIT_TABLE_CUT = datetime(2025, 3, 9, 19, tzinfo=UTC)


def dwell_running(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute running totals per key, so the state after any batch can be queried."""
    return history.running_totals(read_pings(spark, data_dir), gap_ms)


def dwell_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Snapshot each key's end-of-day total, forward-filling idle keys.

    Writes the `snapshots` table partitioned by day; a rerun overwrites the partitions it covers.
    """
    snapshots = history.daily_snapshots(read_pings(spark, data_dir), gap_ms)
    partition_overwrite = replace_partitions(snapshots, "snapshot_day")
    return TableStore(spark, output_dir).save("snapshots", partition_overwrite)


def dwell_lookup_as_of(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return the total as of each past request, both as known then and corrected for late pings."""
    lookups = read_table(spark, data_dir, "dwell_lookups")
    return history.totals_as_of(lookups, read_pings(spark, data_dir), gap_ms)


def daily_dwell_restatement(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find daily page totals that late pings changed after the day was reported."""
    return history.find_restated_days(read_pings(spark, data_dir), gap_ms)


def merge_into_visit_table(
    store: TableStore, pings: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Merge `pings` into the `visits` table, writing only inserts, updates and deletes.

    Returns every visit after the merge, with its merge action.
    """
    existing_visits = store.read("visits")
    merged = materialize(history.merge_into_visits(existing_visits, pings, gap_ms))
    changed = merged.where(col("action") != "unchanged").select(
        *existing_visits.columns
    )
    superseded = existing_visits.join(merged, VISIT_KEY, "left_anti")
    store.commit({"visits": upsert(changed, VISIT_KEY, removed=superseded)})
    return merged


def visit_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = VISIT_TABLE_CUT,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Incrementally merge pings received at or after `cut` into the `visits` table.

    If the table does not exist, it is first built from the pings received before `cut`.
    """
    store = TableStore(spark, output_dir)
    pings = read_pings(spark, data_dir)
    if "visits" not in store.tables():
        visits = find_visits(pings.where(received_before(cut)), gap_ms=gap_ms)
        store.commit({"visits": upsert(visits.select(*VISIT_KEY, "end_ms"), VISIT_KEY)})
    return merge_into_visit_table(store, pings.where(~received_before(cut)), gap_ms)
