"""Batch jobs that maintain saved per-key state and query or audit the totals store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nullifzero

from tarry.functions.clock import DAY_MS, epoch_ms
from tarry.operators import repairs, saved_state, totals_store
from tarry.operators.visits import compute_dwell_per_key
from tarry.settings import GAP_MS, KEY_COLUMNS, RETENTION_MS
from tarry.sinks.key_value import ClientFactory, publish
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace
from tarry.sources.tables import read_pings, read_table
from tarry.workspace import materialize

EVICTION_CHECK_AT = datetime(2025, 3, 17, tzinfo=UTC)
PLACEHOLDER_ON_HOME = "home-02:00:00:00:00:00"


def dwell_from_time_lists(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute dwell and visits from each key's saved array of event times."""
    return saved_state.compute_dwell_from_arrays(
        read_table(spark, data_dir, "key_states"), gap_ms
    )


def state_validation(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find invariant violations in saved state before a stream is restored from it."""
    return saved_state.find_invariant_violations(
        read_table(spark, data_dir, "key_states"), gap_ms
    )


def state_history_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Write a new `key_states` table with expired event times purged and totals unchanged."""
    purged = saved_state.purge_expired_times(
        read_table(spark, data_dir, "key_states"), retention_ms
    )
    return TableStore(spark, output_dir).save("key_states", replace(purged))


def key_state_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Build per-key state from ping history and write it to `key_states` to bootstrap a stream."""
    states = saved_state.build_state_from_history(
        read_pings(spark, data_dir), retention_ms, gap_ms
    )
    return TableStore(spark, output_dir).save("key_states", replace(states))


def state_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Merge a ping backlog into saved state to catch up after downtime, and report what it adds.

    Writes the merged state, including retained event times, to a new `key_states` table.
    """
    states = read_table(spark, data_dir, "key_states")
    pings = read_pings(spark, data_dir)
    merged = saved_state.merge_backlog(states, pings, retention_ms, gap_ms)
    updated_states = TableStore(spark, output_dir).save("key_states", replace(merged))
    return updated_states.drop("times", "max_ms")


def frozen_key_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Compute the dwell recovered per key by excluding pings dated far in the future.

    Writes those pings to the `ahead` table and the repaired state, which can bootstrap a stream,
    to `key_states`.
    """
    store = TableStore(spark, output_dir)
    pings = read_pings(spark, data_dir)
    future_pings = store.save(
        "ahead", replace(pings.where(repairs.is_future_dated(retention_ms)))
    )
    states = store.save(
        "key_states",
        replace(repairs.repair_frozen_keys(pings, future_pings, retention_ms, gap_ms)),
    )
    metric_columns = "ahead_pings", "freed_pings", "frozen_ms", "stay_ms"
    return states.select(
        *KEY_COLUMNS, *metric_columns, nullifzero("max_ms").alias("max_event_ms")
    )


def idle_key_eviction(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EVICTION_CHECK_AT,
    idle_limit_ms: int = 7 * DAY_MS,
) -> DataFrame:
    """Find keys that have been idle long enough for their state to be evicted."""
    states = read_table(spark, data_dir, "key_states")
    pings = read_pings(spark, data_dir)
    return saved_state.find_idle_keys(states, pings, epoch_ms(now), idle_limit_ms)


def dwell_store_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_ms: int = GAP_MS,
    connect: ClientFactory | None = None,
) -> DataFrame:
    """Rebuild the totals store's string keys and values from the pings after data loss.

    Overwrites the `entries` table and, if `connect` is given, publishes it to a key-value store.
    """
    totals = compute_dwell_per_key(read_pings(spark, data_dir), gap_ms=gap_ms)
    store = TableStore(spark, output_dir)
    entries = store.save("entries", replace(totals_store.to_store_entries(totals)))
    if connect is not None:
        publish(entries, connect)
    return entries


def dwell_point_lookup(
    spark: SparkSession, data_dir: str, store_key: str = PLACEHOLDER_ON_HOME
) -> DataFrame:
    """Look up the stored total for a single key."""
    return totals_store.look_up_key(
        read_table(spark, data_dir, "dwell_store"), store_key
    )


def dwell_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored total for each request in the `dwell_lookups` table."""
    lookups = read_table(spark, data_dir, "dwell_lookups")
    return totals_store.bulk_lookup(lookups, read_table(spark, data_dir, "dwell_store"))


def store_key_collisions(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find (page, visitor) pairs with colliding store keys and the effect on their totals."""
    return totals_store.find_key_collisions(read_pings(spark, data_dir), gap_ms)


def store_state_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published totals with saved state to find the keys to rewrite after a crash."""
    states = read_table(spark, data_dir, "key_states")
    return totals_store.reconcile_totals(
        states, read_table(spark, data_dir, "dwell_store")
    )


def store_key_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the totals store's string keys to (page, visitor) pairs.

    Writes resolved rows with a valid total to `totals` and all other rows to `review`.
    """
    states, pings = (
        read_table(spark, data_dir, name) for name in ("key_states", "pings")
    )
    known_pairs = states.select(*KEY_COLUMNS).unionByName(pings.select(*KEY_COLUMNS))
    entries = read_table(spark, data_dir, "dwell_store")
    resolved = materialize(totals_store.resolve_keys(entries, known_pairs))
    is_valid = (col("status") == "resolved") & col("stay_ms").isNotNull()
    TableStore(spark, output_dir).commit(
        {
            "totals": replace(resolved.where(is_valid).select(*KEY_COLUMNS, "stay_ms")),
            "review": replace(resolved.where(~is_valid)),
        }
    )
    return resolved
