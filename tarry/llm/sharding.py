"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents start in equally sized shards. In each pass, a move is proposed for each document
to the shard with most of its neighbours, and quotas admit as many of the highest-gain moves as
shard capacity allows (based on Ugander and Backstrom, 2013). Small unlinked documents are assigned
last to balance the load. Only totals per shard and per move class are collected to the driver.
"""

import logging
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tarry.llm.frames import deduplicate_by_id, null_to_empty
from tarry.operators.running import sum_before, with_window_measures
from tarry.operators.skew import fits_broadcast, join_lookup
from tarry.workspace import materialize

logger = logging.getLogger(__name__)

_MIN_BLOCKS = 2048
_ROWS_PER_BLOCK = 1_000_000
# Moves are admitted in classes, ordered by log2 of the gain, then hash bucket, then source shard.
_CLASSES_PER_GAIN = 512


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], column: str, n_blocks: int
) -> DataFrame:
    """Add `before`: the exclusive prefix sum of `column` per key, in deterministic hash order."""
    bucketed = df.withColumn("block", pmod(xxhash64("doc_id", *keys), lit(n_blocks)))
    summed = with_window_measures(
        bucketed, keys, ["block"], ["doc_id"], before=sum_before(column)
    )
    return summed.withColumn("before", zeroifnull("before")).drop("block")


def _distribute_to_shards(
    df: DataFrame, allocations: Sequence[float], n_blocks: int
) -> DataFrame:
    """Assign rows so that each shard's total `size` matches its allocation to within one row."""
    midpoint = col("before") + col("size") / 2
    offsets = lit([float(offset) for offset in accumulate(allocations[:-1], initial=0)])
    shard = F.size(F.filter(offsets, lambda offset: offset <= midpoint)) - 1
    summed = _with_prefix_sum(df, [], "size", n_blocks)
    return summed.select("doc_id", "size", shard.alias("shard"))


def _compute_balanced_allocations(loads: Sequence[int], total_size: int) -> list[float]:
    """Allocate `total_size` so that the least-loaded shards reach the same load (water-filling)."""
    cumulative_loads = accumulate(sorted(loads))
    target = min(
        (total_size + load) / count
        for count, load in enumerate(cumulative_loads, start=1)
    )
    return [max(target - load, 0) for load in loads]


def _compute_shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Find the documents with more neighbours in a `target` shard than in their current shard."""
    neighbours = assignments.select(
        col("doc_id").alias("neighbour"), col("shard").alias("target")
    )
    local_count = when(col("target") == col("shard"), col("count")).otherwise(0)
    return (
        join_lookup(
            edges, neighbours, ["neighbour"], spread_by="doc_id", small=can_broadcast
        )
        .where(col("target").isNotNull())
        .groupBy("doc_id", "target")
        .count()
        .join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max(struct("count", "target"))["target"].alias("target"),
            (F.max("count") - F.max(local_count)).alias("gain"),
            F.sum("count").alias("degree"),
        )
        .where("gain > 0")
    )


def _filter_compatible_moves(
    proposals: DataFrame, edges: DataFrame, n_buckets: int
) -> DataFrame:
    """Resolve conflicts between proposed moves and add a `priority` to those that remain.

    Two neighbours conflict when one would leave the shard that the other is moving to. The one
    with the higher degree is deferred, so every pass reduces the edge cut and no two documents
    swap shards indefinitely.
    """
    move = struct(struct("degree", "doc_id").alias("weight"), "shard", "target")
    moves = proposals.select("doc_id", move.alias("own"))
    neighbour_moves = moves.toDF("neighbour", "other")
    can_broadcast = fits_broadcast(moves)
    move_edges = join_lookup(
        edges, moves, ["doc_id"], "neighbour", can_broadcast
    ).where("own IS NOT NULL")
    deferred = (
        join_lookup(move_edges, neighbour_moves, ["neighbour"], "doc_id", can_broadcast)
        .where("own.target = other.shard OR other.target = own.shard")
        .where("own.weight > other.weight")
        .select("doc_id")
        .distinct()
    )
    priority = floor(log2("gain")) * n_buckets + pmod(F.hash("doc_id"), lit(n_buckets))
    return proposals.join(deferred, "doc_id", "left_anti").withColumn(
        "priority", priority
    )


def _compute_admission_thresholds(
    moves: DataFrame, loads: Sequence[int], capacity: float
) -> dict[int, int]:
    """Return the minimum admitted `priority * shards + shard` for each shard that admits moves.

    All moves are admitted initially, so that two full shards can exchange documents. Overloaded
    shards then roll back their lowest-priority class of incoming moves until none is overloaded.
    """
    limits, loads = [max(capacity, load) for load in loads], list(loads)
    incoming: list[list[tuple[int, int, int]]] = [[] for _ in loads]
    move_classes = moves.groupBy("priority", "shard", "target").sum("size").collect()
    for priority, source, target, size in sorted(move_classes, reverse=True):
        incoming[target].append((priority * len(loads) + source, source, size))
        loads[source] -= size
        loads[target] += size
    to_check = list(range(len(loads)))
    while to_check:
        target = to_check.pop()
        while loads[target] > limits[target]:
            _, source, size = incoming[target].pop()
            loads[target] -= size
            loads[source] += size
            to_check.append(source)
    return {
        target: admitted[-1][0] for target, admitted in enumerate(incoming) if admitted
    }


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_passes: int,
) -> DataFrame:
    can_broadcast = fits_broadcast(assignments)
    for _ in range(max_passes):
        proposals = materialize(_propose_moves(assignments, edges, can_broadcast))
        if proposals.isEmpty():
            return assignments
        moves = materialize(
            _filter_compatible_moves(
                proposals, edges, max(_CLASSES_PER_GAIN // shards, 1)
            )
        )
        thresholds = _compute_admission_thresholds(
            moves, _compute_shard_loads(assignments, shards), capacity
        )
        if not thresholds:
            return assignments
        threshold = lit([thresholds.get(shard) for shard in range(shards)])[
            col("target")
        ]
        admitted = moves.where(col("priority") * shards + col("shard") >= threshold)
        assignments = materialize(
            assignments.join(
                admitted.select("doc_id", "target"), "doc_id", "left"
            ).select("doc_id", "size", coalesce("target", "shard").alias("shard"))
        )
    logger.warning(
        "label propagation was still lowering the cut after %d passes", max_passes
    )
    return assignments


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.02,
    max_passes: int = 10,
) -> DataFrame:
    """Partition `nodes` (unique `doc_id`, positive `size`) into shards with a small edge cut.

    Args:
        links: Edge list with two id columns. Direction, duplicates, self-loops, nulls and unknown
            ids are ignored.
        slack: The fraction by which moves may push a shard above the mean size. Balance takes
            precedence, so a group too large for one shard is split. On a tie, a node keeps its
            current shard.
        max_passes: Iteration limit. Stopping early gives a valid assignment with a larger edge cut.

    Returns:
        One row per node with `doc_id`, `size`, `shard` and `slot`, its contiguous zero-based index
        within the shard. The result depends only on the ids, sizes and links. Empty input returns
        no rows.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    pairs = links.toDF("doc_id", "neighbour").where("doc_id != neighbour")
    edges = materialize(pairs.union(pairs.select("neighbour", "doc_id")).distinct())
    n_nodes, total_size = nodes.agg(F.count("*"), zeroifnull(F.sum("size"))).first()
    mean_load = total_size / shards
    n_blocks = max(_MIN_BLOCKS, n_nodes // _ROWS_PER_BLOCK)
    linked = edges.select("doc_id", lit(True).alias("linked")).distinct()
    is_filler = col("linked").isNull() & (col("size") <= slack * mean_load)
    nodes = materialize(
        nodes.join(linked, "doc_id", "left").select(
            "doc_id", "size", is_filler.alias("is_filler")
        )
    )
    filler = nodes.where("is_filler")
    filler_size = filler.agg(zeroifnull(F.sum("size"))).first()[0]

    allocations = _compute_balanced_allocations([0] * shards, total_size - filler_size)
    assignments = materialize(
        _distribute_to_shards(nodes.where("NOT is_filler"), allocations, n_blocks)
    )
    assignments = _propagate_labels(
        assignments, edges, shards, mean_load * (1 + slack), max_passes
    )
    filler_assignments = materialize(
        _distribute_to_shards(
            filler,
            _compute_balanced_allocations(
                _compute_shard_loads(assignments, shards), filler_size
            ),
            n_blocks,
        )
    )
    all_assignments = assignments.union(filler_assignments).withColumn("one", lit(1))
    return _with_prefix_sum(all_assignments, ["shard"], "one", n_blocks).select(
        "doc_id", "size", "shard", col("before").alias("slot")
    )


def build_group_links(members: DataFrame, group_key: str) -> DataFrame:
    """Link each `doc_id` to the smallest id in its group, as a star graph rather than all pairs."""
    hubs = materialize(
        members.groupBy(group_key)
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    joined = join_lookup(
        members.select("doc_id", group_key), hubs, [group_key], spread_by="doc_id"
    )
    return joined.where("doc_id != hub").select("doc_id", "hub")


def shard_documents(
    docs: DataFrame, shards: int, links: DataFrame | None = None, **options: float
) -> DataFrame:
    """Shard `docs` (`doc_id`, `text`) by byte size, adding exact duplicates to any given `links`.

    A document's `size` is its UTF-8 byte length plus one for a separator; null text is treated as
    empty. Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other
    columns are ignored. Returns the output of `assign_shards` called with `options`, plus a
    `text_crc32` checksum for validating shards.
    """
    text = null_to_empty("text")
    nodes = materialize(
        deduplicate_by_id(docs.select("doc_id", "text")).select(
            "doc_id",
            (octet_length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    duplicate_links = build_group_links(nodes, "digest")
    all_links = duplicate_links if links is None else duplicate_links.union(links)
    assignments = assign_shards(
        nodes.select("doc_id", "size"), all_links, shards, **options
    )
    return assignments.join(nodes.select("doc_id", "text_crc32"), "doc_id")
