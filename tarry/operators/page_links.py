"""Relationships between pages: visitor transitions, audience overlap and shared gateways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tarry.functions.clock import bucket
from tarry.operators.graph import connected_components, page_rank
from tarry.operators.running import with_balanced_blocks, previous, with_window_measures
from tarry.operators.skew import fits_broadcast, join_lookup
from tarry.operators.visits import compute_dwell_per_key, find_visits
from tarry.settings import GAP_MS, KEY_COLUMNS
from tarry.workspace import materialize

_PAGES_PER_TILE = 256


def _find_page_transitions(pings: DataFrame, gap_ms: int) -> DataFrame:
    """Find each visitor's consecutive visits to different pages that are at most `gap_ms` apart."""
    visits = find_visits(pings, gap_ms=gap_ms).select(
        *KEY_COLUMNS, "start_ms", struct("id", "end_ms").alias("visit")
    )
    order_cols = ["start_ms", "id"]
    visits = with_balanced_blocks(visits, ["mac"], order_cols)
    visit_gap = col("start_ms") - col("before.end_ms")
    return (
        with_window_measures(
            visits, ["mac"], ["block"], order_cols, before=previous("visit")
        )
        .where((col("before.id") != col("id")) & (visit_gap <= gap_ms))
        .select(
            col("before.id").alias("from_id"),
            col("id").alias("to_id"),
            "mac",
            (col("visit.end_ms") - col("start_ms")).alias("length_ms"),
        )
    )


def transitions(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Aggregate transitions, distinct visitors and destination dwell per ordered pair of pages."""
    return (
        _find_page_transitions(pings, gap_ms)
        .groupBy("from_id", "to_id")
        .agg(
            count("*").alias("moves"),
            count_distinct("mac").alias("visitors"),
            F.sum("length_ms").alias("next_stay_ms"),
        )
    )


def compute_pagerank(
    pings: DataFrame, damping: float = 0.85, gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each page's PageRank over the graph of visitor transitions."""
    edges = (
        _find_page_transitions(pings, gap_ms)
        .groupBy("from_id", "to_id")
        .agg(count("*").alias("weight"))
    )
    return page_rank(pings.select("id"), edges, damping)


def _count_candidate_pairs(page_visitors: DataFrame) -> DataFrame:
    """Count shared visitors per page pair, splitting each visitor's self-join into bounded tiles."""
    num_tiles = bucket("reach", _PAGES_PER_TILE) + 1
    tile_id = pmod(F.hash("id"), num_tiles)
    all_tile_ids = explode(sequence(lit(0), num_tiles - 1))
    page = struct("id", "audience", "widest")
    left = page_visitors.select(
        "mac", page.alias("a"), tile_id.alias("i"), all_tile_ids.alias("j")
    )
    right = page_visitors.select(
        "mac", page.alias("b"), all_tile_ids.alias("i"), tile_id.alias("j")
    )
    return (
        left.join(right.hint("merge"), ["mac", "i", "j"])
        .where(col("a.id") < col("b.id"))
        .groupBy(
            col("a.id").alias("id_a"),
            col("b.id").alias("id_b"),
            (col("a.audience") + col("b.audience")).alias("both_audiences"),
            least("a.widest", "b.widest")["mac"].alias("mac"),
            (col("a.widest") < col("b.widest")).alias("set_aside_by_a"),
        )
        .agg(count("*").alias("shared_visitors"))
    )


def compute_audience_overlap(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Find page pairs that share at least two visitors with positive dwell on both pages.

    This is an exact set-similarity join with a prefix filter. Each page excludes its visitor with
    the highest page count (`reach`). Pages that share two visitors still match on the lower-ranked
    one, while a placeholder address present on every page generates no candidate pairs. Of a
    pair's two excluded visitors, only the lower-ranked can be in both audiences, so a single
    lookup completes the count.
    """
    is_audience_member = (col("stay_ms") > 0) & (col("mac") != "")
    audiences = materialize(
        compute_dwell_per_key(pings, gap_ms=gap_ms)
        .where(is_audience_member)
        .select(*KEY_COLUMNS)
    )
    can_broadcast = fits_broadcast(audiences)
    visitors = audiences.groupBy("mac").agg(count("*").alias("reach"))
    page_visitors = join_lookup(
        audiences, visitors, ["mac"], spread_by="id", small=can_broadcast
    )
    pages = page_visitors.groupBy("id").agg(
        count("*").alias("audience"), F.max(struct("reach", "mac")).alias("widest")
    )
    page_visitors = join_lookup(
        page_visitors, pages, ["id"], spread_by="mac", small=can_broadcast
    )

    other_page = when(col("set_aside_by_a"), col("id_b")).otherwise(col("id_a"))
    shared_count = col("shared_visitors")
    return (
        _count_candidate_pairs(page_visitors.where(col("mac") != col("widest.mac")))
        .withColumn("id", other_page)
        .join(audiences.withColumn("also_shared", lit(1)), KEY_COLUMNS, "left")
        .withColumn("shared_visitors", shared_count + zeroifnull("also_shared"))
        .where(shared_count >= 2)
        .withColumn("jaccard", shared_count / (col("both_audiences") - shared_count))
        .select("id_a", "id_b", "shared_visitors", "jaccard")
    )


def group_pages_into_sites(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Group pages into sites (connected components over shared gateways) and sum dwell per site.

    Each gateway's pages are linked to its minimum page ID, which avoids generating all pairs.
    """
    pings = pings.where(col("id") != "")
    gateway_pages = materialize(
        pings.where(col("mmac") != "").select("mmac", "id").distinct()
    )
    min_page_ids = gateway_pages.groupBy("mmac").agg(F.min("id").alias("least_id"))
    edges = join_lookup(gateway_pages, min_page_ids, ["mmac"], spread_by="id").select(
        "id", "least_id"
    )
    pages = materialize(
        compute_dwell_per_key(pings, gap_ms=gap_ms)
        .groupBy("id")
        .agg(F.sum("stay_ms").alias("stay_ms"))
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .select("id", coalesce("root", "id").alias("site_id"), "stay_ms")
    )
    site_totals = pages.groupBy("site_id").agg(
        count("*").alias("site_pages"), F.sum("stay_ms").alias("site_stay_ms")
    )
    return join_lookup(pages, site_totals, ["site_id"], spread_by="id").select(
        "id", "site_id", "site_pages", "site_stay_ms"
    )
