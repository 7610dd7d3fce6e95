"""Lookups, audits and migration for the key-value store mapping `<id>-<mac>` to dwell strings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    substr,
    when,
    zeroifnull,
)

from tarry.functions.store_text import dwell_key, parse_stored_number
from tarry.operators.skew import join_lookup
from tarry.operators.visits import with_span_gaps, aggregate_time_buckets
from tarry.settings import GAP_MS, KEY_COLUMNS


def to_store_entries(totals: DataFrame) -> DataFrame:
    """Convert per-key totals to string key-value pairs, summing those whose store keys collide."""
    return totals.groupBy(dwell_key().alias("store_key")).agg(
        F.sum("stay_ms").cast("string").alias("store_value")
    )


def look_up_key(store: DataFrame, store_key: str) -> DataFrame:
    """Look up one key using predicate pushdown. Returns one row even if the key is missing."""
    return (
        store.where(col("store_key") == store_key)
        .agg(F.max("store_value").alias("store_value"))
        .select(
            lit(store_key).alias("store_key"),
            col("store_value").isNotNull().alias("found"),
            "store_value",
            parse_stored_number().alias("stay_ms"),
        )
    )


def bulk_lookup(lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Look up the total for each request. Missing or unparseable totals are null, never 0."""
    return join_lookup(lookups, store, ["store_key"], spread_by="request_id").select(
        "request_id",
        "store_key",
        col("store_value").isNotNull().alias("found"),
        parse_stored_number().alias("stay_ms"),
    )


def find_key_collisions(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return keys that share a store key, with their own dwell and that of their combined pings.

    A store key is ambiguous only if `id` or `mac` contains a hyphen, so all other pings are
    filtered out at the scan.
    """
    store_key_window = Window.partitionBy("store_key")
    ambiguous_df = pings.where(col("id").contains("-") | col("mac").contains("-"))
    buckets_df = aggregate_time_buckets(ambiguous_df, gap_ms=gap_ms).withColumn(
        "store_key", dwell_key()
    )
    pooled_df = with_span_gaps(buckets_df, ["store_key"], gap_ms).withColumnRenamed(
        "stay_ms", "pooled_ms"
    )
    return (
        with_span_gaps(pooled_df, ["store_key", *KEY_COLUMNS], gap_ms)
        .groupBy(*KEY_COLUMNS, "store_key")
        .agg(F.sum("stay_ms").alias("stay_ms"), F.sum("pooled_ms").alias("pooled_ms"))
        .select(
            *KEY_COLUMNS,
            "store_key",
            count("*").over(store_key_window).alias("sharing_keys"),
            "stay_ms",
            F.sum("pooled_ms").over(store_key_window).alias("pooled_stay_ms"),
        )
        .where(col("sharing_keys") > 1)
    )


def reconcile_totals(states: DataFrame, store: DataFrame) -> DataFrame:
    """Compare each published total with the corresponding saved state."""
    state_ms = col("state_ms")
    stored_ms = col("stored_ms")
    status = (
        when(col("store_value").isNull(), "not_stored")
        .when(state_ms.isNull(), "no_state")
        .when(stored_ms.isNull(), "unreadable")
        .when(stored_ms < state_ms, "behind")
        .when(stored_ms > state_ms, "ahead")
        .otherwise("equal")
    )
    return (
        states.groupBy(dwell_key().alias("store_key"))
        .agg(F.sum("stay_ms").alias("state_ms"))
        .join(store, "store_key", "full")
        .withColumn("stored_ms", parse_stored_number())
        .select("store_key", "state_ms", "stored_ms", status.alias("status"))
    )


def resolve_keys(store: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Resolve each store key to a page and visitor, only if exactly one known pair matches."""
    candidate_count = zeroifnull("candidates")
    matches_df = (
        known_pairs.select(*KEY_COLUMNS)
        .dropna()
        .distinct()
        .groupBy(dwell_key().alias("store_key"))
        .agg(count("*").alias("candidates"), F.min(length("id")).alias("id_length"))
    )
    status = (
        when(candidate_count == 0, "unknown")
        .when(candidate_count == 1, "resolved")
        .otherwise("ambiguous")
    )
    return store.join(matches_df, "store_key", "left").select(
        "store_key",
        status.alias("status"),
        candidate_count.alias("candidates"),
        when(candidate_count == 1, left("store_key", "id_length")).alias("id"),
        when(candidate_count == 1, substr("store_key", col("id_length") + 2)).alias(
            "mac"
        ),
        parse_stored_number().alias("stay_ms"),
    )
