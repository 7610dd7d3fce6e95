"""Batch reports on pages and their visitors."""

from pyspark.sql import DataFrame, SparkSession

from tarry.operators import audience, estimates, page_links
from tarry.settings import GAP_MS
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace_partitions
from tarry.sources.tables import read_pings


def page_daily_engagement(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each page's daily visits, new and returning visitors, bounces and dwell."""
    return audience.daily_engagement(read_pings(spark, data_dir), gap_ms)


def top_visitors_per_page(
    spark: SparkSession, data_dir: str, places: int = 10, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return each page's top visitors by dwell, with their share of the page total."""
    return audience.rank_top_visitors(read_pings(spark, data_dir), places, gap_ms)


def page_peak_occupancy(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute peak concurrent visitors per page and day, and when the peak was first reached."""
    return audience.peak_occupancy(read_pings(spark, data_dir), gap_ms)


def visitor_cohort_return(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute retention and dwell by day for each daily cohort of new visitors."""
    return audience.cohort_retention(read_pings(spark, data_dir), gap_ms)


def resident_devices(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find staff, fixed and placeholder devices: 3+ hours of daily dwell on a page on 3+ days."""
    return audience.find_resident_devices(read_pings(spark, data_dir), gap_ms=gap_ms)


def page_transitions(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Count page-to-page transitions and sum the dwell on the destination page."""
    return page_links.transitions(read_pings(spark, data_dir), gap_ms)


def page_flow_rank(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Rank pages by PageRank over the graph of visitor transitions."""
    return page_links.compute_pagerank(read_pings(spark, data_dir), gap_ms=gap_ms)


def page_audience_overlap(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Find page pairs where the same visitors have dwell, with their Jaccard similarity."""
    return page_links.compute_audience_overlap(read_pings(spark, data_dir), gap_ms)


def site_components(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Group pages connected by shared gateways into physical sites, with each site's dwell."""
    return page_links.group_pages_into_sites(read_pings(spark, data_dir), gap_ms)


def approx_page_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitors per page, daily and overall.

    Writes one sketch per page and day to the `sketches` table, overwriting the day partitions
    present in the input, then computes the estimates from that table alone.
    """
    sketches_df = estimates.daily_visitor_sketches(read_pings(spark, data_dir))
    partition_overwrite = replace_partitions(sketches_df, "received_day")
    return estimates.estimate_visitors_from_sketches(
        TableStore(spark, output_dir).save("sketches", partition_overwrite)
    )


def approx_visit_length_quantiles(
    spark: SparkSession, data_dir: str, gap_ms: int = GAP_MS
) -> DataFrame:
    """Estimate the median and upper quantiles of visit length for each page."""
    return estimates.visit_length_quantiles(read_pings(spark, data_dir), gap_ms)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find hot keys: page and visitor pairs that account for at least `1 / one_in` of all pings."""
    return estimates.find_hot_keys(read_pings(spark, data_dir), one_in)
