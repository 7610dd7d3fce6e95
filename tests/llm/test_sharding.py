"""Test that shards are balanced with a small edge cut, using synthetic texts and graphs."""

import random
import zlib
from collections import defaultdict

from tarry.llm import jobs
from tarry.llm.sharding import assign_shards, shard_documents
from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.session import overridden
from tests.compare import collect_sorted_rows
from tests.llm.rows import documents, table
from tests.llm.sql import run_sql


def compute_shard_skew(rows, num_shards):
    """Return max/mean shard size, asserting that each shard's slots are contiguous from 0."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    shard_sizes = [sum(row.size for row in shard_rows) for shard_rows in rows_by_shard]
    return max(shard_sizes) * num_shards / sum(shard_sizes)


def test_label_propagation_reduces_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (node, node - node % 8 + rng.randrange(8))
        for node in range(800)
        for _ in range(3)
    ]
    edges_df = table(spark, "a long, b long", [*edges, (None, 1), (5, 9_999)])
    nodes_df = table(
        spark, "doc_id long, size long", [(n, rng.randint(1, 9)) for n in range(800)]
    )

    def count_cut_edges(passes):
        rows = assign_shards(
            nodes_df, edges_df, shards=4, slack=0.05, max_passes=passes
        ).collect()
        assert len(rows) == 800 and compute_shard_skew(rows, 4) <= 1.05
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    assert count_cut_edges(passes=4) < count_cut_edges(passes=0) / 3


def test_splits_group_exceeding_shard_capacity(spark):
    docs_df = documents(
        spark, [(n, "same" if n % 3 == 0 else f"{n:04}") for n in range(1_200)]
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0", ROWS_PER_SALT_SETTING: "50"}):
        rows = shard_documents(docs_df, shards=8, max_passes=1).collect()
    assert len(rows) == 1_200 and compute_shard_skew(rows, 8) <= 1.02


def test_handles_edge_case_rows(spark):
    texts = [None, "", "é😀", "é😀", "x" * 3_000_000]
    docs_df = documents(spark, [*enumerate(texts), (2, texts[2]), (None, "no id")])
    rows = sorted(shard_documents(docs_df, shards=8).collect())
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == expected
    assert compute_shard_skew(rows, 8) <= 8 and rows[2].shard == rows[3].shard


def test_sample_corpus_is_balanced_with_duplicates_colocated(spark, medium_dir):
    texts = dict(
        collect_sorted_rows(run_sql("SELECT doc_id, text FROM documents", medium_dir))
    )
    rows = jobs.shard_manifest(spark, medium_dir).collect()
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts.pop(row.doc_id)].add(row.shard)
    assert not texts and compute_shard_skew(rows, 8) <= 1.02
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_empty_input_returns_no_shard_assignments(spark):
    assert shard_documents(documents(spark, []), shards=8).collect() == []
