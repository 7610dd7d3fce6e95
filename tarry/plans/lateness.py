"""Batch jobs that measure how late and duplicate pings affect dwell totals."""

from pyspark.sql import DataFrame, SparkSession

from tarry.operators import estimates, lateness, legacy
from tarry.settings import GAP_MS, RETENTION_MS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace
from tarry.sources.tables import read_pings


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings, keeping the first delivery of each with its delivery count."""
    return lateness.deduplicate_pings(read_pings(spark, data_dir))


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ping's lateness relative to the maximum event time already seen for its key."""
    return lateness.per_ping_lateness(read_pings(spark, data_dir))


def batch_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-order and late pings per key and batch, using the key's prior high watermark."""
    return lateness.summarize_batch_lateness(read_pings(spark, data_dir))


def batch_increment(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute the dwell added by in-order pings per key and batch."""
    return lateness.in_order_increments(read_pings(spark, data_dir), gap_ms)


def late_marginal(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each ping's position in its key's history and the marginal dwell it added."""
    return lateness.explain_pings(read_pings(spark, data_dir), gap_ms)


def batch_compensation(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute individual and total dwell corrections from late pings per key and batch."""
    return lateness.compensations(read_pings(spark, data_dir), gap_ms)


def late_dropped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_ms: int = RETENTION_MS,
) -> DataFrame:
    """Find late pings that fall outside their key's retention window.

    Overwrites the `expired` table, from which they can be backfilled.
    """
    expired = lateness.expired_pings(read_pings(spark, data_dir), retention_ms)
    return TableStore(spark, output_dir).save("expired", replace(expired))


def dwell_with_retention(
    spark: SparkSession,
    data_dir: str,
    retention_ms: int = RETENTION_MS,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Compute the stream's totals under a retention limit, and the dwell lost as a result."""
    return lateness.dwell_under_retention(
        read_pings(spark, data_dir), retention_ms, gap_ms
    )


def retention_sensitivity(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compare dropped pings and lost dwell across retention periods from zero to one day."""
    return lateness.compute_retention_losses(read_pings(spark, data_dir), gap_ms=gap_ms)


def dwell_legacy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy consumer's order-dependent totals with the order-independent ones."""
    return legacy.compare_with_legacy(read_pings(spark, data_dir))


def gateway_delivery_health(
    spark: SparkSession, data_dir: str, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Report late, expired and future-dated (clock-skewed) pings per gateway."""
    return lateness.gateway_health(read_pings(spark, data_dir), retention_ms)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery delay quantiles, including the far tail, for tuning retention."""
    return estimates.delay_quantiles(read_pings(spark, data_dir))
