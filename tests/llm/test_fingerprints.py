"""Tests for Order MinHash: parity with a reference and edit sensitivity. All text is synthetic."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tarry.llm.__main__ import main
from tarry.llm.fingerprints import (
    fingerprint_documents,
    signature_similarity,
    signature,
)
from tests.compare import collect_sorted_rows
from tests.llm.rows import (
    documents,
    generate_random_words,
    prose,
    table,
    uses_python_udf,
)
from tests.llm.sql import run_sql

SPARK_SEED = 42


def spark_hash(*parts: bytes) -> int:
    """Return the upper 32 bits of Spark's `xxhash64`."""
    seed = SPARK_SEED
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed >> 32


def compute_reference_tuples(text: str, num_tuples: int = 64) -> list[tuple]:
    words = text.encode().split()
    counts = Counter()
    hashes = []
    for start in range(max(len(words) - 1, 1)):
        shingle_hash = base_hash = spark_hash(*words[start : start + 2])
        if prior_count := counts[base_hash]:
            shingle_hash = spark_hash(
                struct.pack("<Q", base_hash << 32), struct.pack("<i", prior_count - 1)
            )
        counts[base_hash] += 1
        hashes.append(shingle_hash)

    def get_min_hashes_in_text_order(offset: int) -> tuple:
        min_indices = sorted(
            range(len(hashes)), key=lambda i: (hashes[i] - offset - 1) % 2**32
        )[:2]
        return tuple(hashes[i] for i in sorted(min_indices))

    return [
        get_min_hashes_in_text_order(2**32 * i // num_tuples) for i in range(num_tuples)
    ]


def compute_similarities(spark, pairs, **kwargs):
    pairs_df = table(spark, "a string, b string", pairs)
    similarity = signature_similarity(
        signature("a", **kwargs), signature("b", **kwargs)
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


def test_similarity_matches_reference(spark):
    rng, pairs = random.Random(0), []
    for length in (1, 2, 3, 5, 20, 100, 400) * 4:
        words = rng.choices("abcde", k=length)
        pairs.append(
            (" ".join(words), " ".join(w for w in words if rng.random() < 0.9))
        )
    expected = [
        sum(
            x == y
            for x, y in zip(
                compute_reference_tuples(a), compute_reference_tuples(b), strict=True
            )
        )
        / 64
        for a, b in pairs
    ]
    assert compute_similarities(spark, pairs) == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_random_words(0, 3_000)

    def edit_every(interval):
        return ["edit" if i % interval == 0 else word for i, word in enumerate(words)]

    variants = [
        words,
        edit_every(100),
        edit_every(20),
        edit_every(4),
        words[1_500:] + words[:1_500],
        words * 2,
    ]
    pairs = [
        (" ".join(words), " ".join(other))
        for other in [*variants, generate_random_words(1, 3_000)]
    ]
    identical, few_edits, some_edits, many_edits, swapped, doubled, unrelated = (
        compute_similarities(spark, pairs, tuples=256)
    )
    assert 1 == identical > few_edits > some_edits > many_edits > unrelated == 0
    assert (swapped, doubled) == pytest.approx((0.5, 0.25), abs=0.1)


def test_handles_edge_case_rows(spark):
    long_text = prose(0, 100_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "漢字 two",
        "漢 字\ttwo",
        long_text,
        f"{long_text} {'la ' * 100_000}",
    ]
    actual_df = fingerprint_documents(
        documents(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    )
    fingerprints = [
        row.fingerprint
        for row in actual_df.where(F.length("fingerprint") == 512).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        3,
        3,
    ]
    assert not uses_python_udf(actual_df)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_cli_fingerprints_every_document(spark, small_dir, tmp_path):
    main(["document_fingerprints", small_dir, str(tmp_path / "result")], spark)
    output_df = spark.read.parquet(str(tmp_path / "result")).select("doc_id")
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        run_sql("SELECT doc_id FROM documents", small_dir)
    )
