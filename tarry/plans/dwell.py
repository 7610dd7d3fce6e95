"""Batch jobs that compute dwell over the full ping history, regardless of arrival time."""

from pyspark.sql import DataFrame, SparkSession

from tarry.operators import dwell
from tarry.operators.visits import compute_dwell_per_key, find_visits
from tarry.settings import GAP_MS, KEY_COLUMNS
from tarry.sources.tables import read_pings, read_table


def dwell_total(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute total dwell, distinct timestamp count and latest event time per page and visitor."""
    totals_df = compute_dwell_per_key(read_pings(spark, data_dir), gap_ms=gap_ms)
    return totals_df.select(*KEY_COLUMNS, "stay_ms", "distinct_times", "max_event_ms")


def adjacent_gaps(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each ping's gap since the previous ping, and how much of it counts as dwell."""
    return dwell.gaps(read_pings(spark, data_dir), gap_ms)


def page_visits(spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessionize pings into visits per page and visitor, splitting on gaps over `gap_ms`."""
    return find_visits(read_pings(spark, data_dir), gap_ms=gap_ms)


def dwell_by_page(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each page's visitor count, total dwell and mean dwell per visitor."""
    return dwell.by_page(read_pings(spark, data_dir), gap_ms)


def dwell_by_visitor(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each visitor's total dwell across pages and their top page by dwell."""
    return dwell.by_visitor(read_pings(spark, data_dir), gap_ms)


def dwell_by_page_hour(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute dwell and visitors per page and hour, splitting visits at hour boundaries."""
    return dwell.by_page_hour(read_pings(spark, data_dir), gap_ms)


def visitor_presence_time(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each visitor's elapsed time on any page, counting overlapping visits once."""
    return dwell.presence_time(read_pings(spark, data_dir), gap_ms)


def visitor_journeys(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each visitor's journeys across pages, with entry page, exit page and dwell."""
    return dwell.journeys(read_pings(spark, data_dir), gap_ms)


def gap_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's dwell and visit count for gap limits from 30 seconds to 30 minutes."""
    return dwell.dwell_by_gap_limit(read_pings(spark, data_dir))


def event_log_dwell(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute dwell per user from a generic event log."""
    return dwell.dwell_from_event_log(
        read_table(spark, data_dir, "events"), ["user_id"], "ts", gap_ms
    )
