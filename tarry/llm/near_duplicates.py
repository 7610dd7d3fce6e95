"""Near-duplicate detection using circulant MinHash LSH and exact Jaccard verification.

Documents that match on a band share a *bucket*. Candidate pairs are never materialized. Instead,
documents are assigned to *tiles* of bounded size, and each task compares the full shingle sets
within a tile and emits only the edges needed to connect its components.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. A small bucket is a single tile. A large bucket is hash-partitioned into many tiles, with its
   *leader* (smallest id) replicated to each. This connects a large cluster in linear time.
3. The members of a large bucket are then split into groups (the `party` column) that need no
   internal comparison: the connected components, and the outliers, which have too many unique
   shingles to match each other (e.g. pages that share only a template). The bucket is partitioned
   into blocks, and each pair of blocks is compared in a tile unless both belong to the largest
   group. Bucket size is therefore never capped.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarry.llm.circulant_minhash import (
    CirculantMinHash,
    choose_bands,
    intersection_sizes,
    iter_shingle_sets,
)
from tarry.llm.frames import filter_by_id, map_text_chunks, deduplicate_by_id
from tarry.operators.graph import connected_components
from tarry.operators.skew import salted_join, join_lookup, bloom_prefilter
from tarry.workspace import materialize

# Added to each document's shingle count, so a weight limit bounds both text size and row count.
_ROW_WEIGHT = 2048
_LANE_ROWS = 32
_LANE_WEIGHT = 96 * _ROW_WEIGHT
_BLOCK_WEIGHT = 192 * _ROW_WEIGHT


def _compute_signatures(
    docs: DataFrame, width: int, bands: int, rows: int
) -> DataFrame:
    """Compute each document's shingle count, shingle set `digest` and LSH `buckets`."""
    minhash = CirculantMinHash(bands, rows)

    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = list(iter_shingle_sets(chunk["text"], width))
        columns = {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "buckets": list(minhash.buckets(shingle_sets)),
        }
        yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_text_chunks(docs, "text", hash_chunk, schema)


def _compute_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        packed_sets = [
            shingles.tobytes() for shingles in iter_shingle_sets(chunk["text"], width)
        ]
        yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": packed_sets})

    return map_text_chunks(docs, "text", shingle_chunk, "doc_id long, shingles binary")


def _with_first_copy(signatures: DataFrame) -> DataFrame:
    """Add `first_copy`: the smallest id with the same shingle set. Empty sets keep their own id."""
    duplicates = materialize(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_copy"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = join_lookup(signatures, duplicates, ["digest"], spread_by="doc_id")
    return joined.withColumn("first_copy", coalesce("first_copy", "doc_id"))


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of shared buckets, with each bucket's `leader` and tile count (`lanes`).

    The tile count is a power of two, so a cluster's buckets mostly produce identical tiles.
    """
    entries = signatures.select(
        "doc_id",
        (col("n_shingles") + _ROW_WEIGHT).alias("weight"),
        explode("buckets").alias("bucket"),
    )
    load_factor = greatest(count("*") / _LANE_ROWS, F.sum("weight") / _LANE_WEIGHT)
    n_tiles = F.pow(2, ceil(log2(ceil(load_factor)))).cast("long")
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.min("doc_id").alias("leader"),
            n_tiles.alias("lanes"),
        )
        .where("members > 1")
        .drop("members")
    )
    entries = bloom_prefilter(entries, ["bucket"], shared_buckets.select("bucket"))
    # Both inputs and the output are materialized, so Spark can split skewed buckets in the join.
    return materialize(entries.join(shared_buckets, "bucket"))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    tile = xxhash64("leader", "lanes", pmod(xxhash64("doc_id"), "lanes"))
    return (
        members.select(
            tile.alias("tile"), explode(array("doc_id", "leader")).alias("doc_id")
        )
        .distinct()
        .withColumn("component_id", col("doc_id"))
    )


def _filter_to_members(members: DataFrame, rows: DataFrame) -> DataFrame:
    return filter_by_id(
        rows, materialize(members.select("doc_id").distinct()), keep=True
    )


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with multiple groups, adding the largest group (`main`) and block counts."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / _BLOCK_WEIGHT)

    multi_group_buckets = materialize(
        members.groupBy("bucket", "party")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "party"))["party"].alias("main"),
            count_blocks(F.max("weight")).alias("main_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        .where("other_blocks > 0")
    )
    members = members.select("bucket", "doc_id", "weight", "component_id", "party")
    return materialize(members.join(multi_group_buckets, "bucket"))


def _group_outliers(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Set `party` to null for members with too many unique shingles to match each other.

    A shingle unique to one member counts towards all of its unions and none of its intersections.
    For any two outliers, the one with fewer unique shingles therefore bounds their Jaccard
    similarity below the threshold.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(packed_sets: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(packed, np.int64) for packed in packed_sets.to_pylist()]
        )

    unique_counts = (
        shingle_sets.select(
            "doc_id", explode(unpack_shingles("shingles")).alias("shingle")
        )
        .groupBy("shingle")
        .agg(count("*").alias("owners"), F.min("doc_id").alias("doc_id"))
        .where("owners = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    size = col("weight") - _ROW_WEIGHT
    n_unique = zeroifnull("private")
    group = when(100 * (size - n_unique) >= percent * (size + n_unique), col("party"))
    return materialize(
        members.join(unique_counts, "doc_id", "left").withColumn("party", group)
    )


def _seats_across_components(divided: DataFrame) -> DataFrame:
    """Assign each pair of bucket members to a shared tile, unless both are in the `main` group."""
    in_main = col("party").eqNullSafe(col("main"))
    other_blocks = col("other_blocks")
    id_hash = xxhash64("doc_id")
    block = when(in_main, other_blocks + pmod(id_hash, "main_blocks")).otherwise(
        pmod(id_hash, other_blocks)
    )
    n_partners = when(in_main, other_blocks).otherwise(
        other_blocks + col("main_blocks")
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        divided.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .where("block != partner")
        .select(tile.alias("tile"), "doc_id", "component_id")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _verify_candidate_links(
    tiles: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Link components by exact Jaccard similarity, emitting at most one edge per tile member."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component_id")
        components = tile["component_id"].to_numpy()
        shingles = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        intersections = intersection_sizes(shingles)
        sizes = intersections.diagonal()
        is_similar = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        roots = components[_label_components(is_similar)]
        is_new = components != roots
        return pa.table({"node": components[is_new], "root": roots[is_new]})

    # Leaders are hot keys: salt the join so no single task copies a leader's set to all its tiles.
    joined = salted_join(
        materialize(tiles), shingle_sets, ["doc_id"], spread_by="tile"
    ).drop("doc_id")
    return joined.groupBy("tile").applyInArrow(verify_tile, "node long, root long")


def _with_component(rows: DataFrame, join_key: str, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", join_key)
    joined = join_lookup(rows, roots, [join_key], spread_by="doc_id")
    return joined.withColumn("component_id", coalesce("root", join_key)).drop("root")


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    links = _verify_candidate_links(_build_leader_tiles(members), shingle_sets, percent)
    components = connected_components(links)
    # A large cluster collides in most bands, so merge the buckets that share a leader.
    large_buckets = members.where("lanes > 1").select(
        col("leader").alias("bucket"), "doc_id", "weight"
    )
    large_buckets = _with_component(
        materialize(large_buckets.distinct()), "doc_id", components
    )
    unresolved = _filter_multi_group_buckets(
        large_buckets.withColumn("party", col("component_id"))
    )
    if not unresolved.where("other_blocks > 1").isEmpty():
        regrouped = _group_outliers(
            unresolved, _filter_to_members(unresolved, shingle_sets), percent
        )
        unresolved = _filter_multi_group_buckets(regrouped)
    if unresolved.isEmpty():
        return components
    tiles = _seats_across_components(unresolved)
    new_links = materialize(
        _verify_candidate_links(
            tiles, _filter_to_members(unresolved, shingle_sets), percent
        )
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links))
    )


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, miss_probability: float
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    docs = docs.select(col("doc_id").cast("long"), "text")
    bands, rows = choose_bands(percent / 100, miss_probability)
    signatures = _with_first_copy(
        materialize(_compute_signatures(docs, width, bands, rows))
    )
    members = _get_bucket_members(
        signatures.where("doc_id = first_copy AND n_shingles > 0")
    )
    shingle_sets = materialize(
        _compute_shingle_sets(_filter_to_members(members, docs), width)
    )
    components = _find_components(members, shingle_sets, percent)
    return _with_component(signatures, "first_copy", components).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id").alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-7,
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`) linked by a Jaccard similarity of at least `percent`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by the
    distinct 64-bit shingle hashes of its full text; a text shorter than `shingle_words` is a single
    shingle. Null or blank text has an empty set and matches nothing. The threshold is inclusive,
    and LSH misses a pair exactly at it with probability at most `miss_probability`. Rows with a
    null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns are ignored.

    Returns:
        One row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        connected component) and `kept` (whether the two ids are equal). Empty input returns no
        rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _cluster_documents(docs, shingle_words, percent, miss_probability)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-7,
) -> DataFrame:
    """Return one row, with all input columns, per document that `find_near_duplicates` keeps."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_documents(docs, shingle_words, percent, miss_probability)
    return filter_by_id(
        docs, materialize(clusters.where("NOT kept").select("doc_id")), keep=False
    )
