"""Test near-duplicate grouping against a brute-force pairwise comparison of synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tarry.llm import jobs, jobs_sql, near_duplicates
from tarry.llm.circulant_minhash import (
    CirculantMinHash,
    choose_bands,
    intersection_sizes,
)
from tarry.llm.near_duplicates import find_near_duplicates
from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.session import overridden
from tests.compare import collect_sorted_rows
from tests.llm.rows import documents, generate_random_words, prose
from tests.llm.sql import run_sql


def find_duplicates_brute_force(
    texts: dict[int, str | None], width: int
) -> list[tuple]:
    shingles, component = {}, {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc: low if root == high else root for doc, root in component.items()
            }
    return sorted(
        (doc, len(shingles[doc]), root, doc == root) for doc, root in component.items()
    )


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=3, rows=4)
    shingles = np.random.default_rng(0).integers(0, 2**63, 700).astype(np.uint64)
    positions = minhash.scattering[shingles % len(minhash.scattering)]
    expected = [
        np.roll(minhash.circulant, -shift)[positions].min() for shift in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_band_collision_rate_at_threshold_matches_theory():
    bands, rows_per_band = choose_bands(0.8, 1e-7)
    assert (1 - 0.8**rows_per_band) ** bands <= 1e-7
    minhash = CirculantMinHash(bands, rows_per_band)
    unions = np.random.default_rng(0).integers(0, 2**63, (2_000, 50)).astype(np.uint64)
    collisions = minhash.buckets(unions[:, :45]) == minhash.buckets(unions[:, 5:])
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**rows_per_band, abs=0.01)


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 20_000, size)) for size in (1, 9, 9_000, 30_000)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert intersection_sizes(sets).tolist() == expected


def test_handles_edge_case_rows_ties_and_transitive_matches(spark):
    chain_words = generate_random_words(1, 120)
    long_words = generate_random_words(2, 150_000)
    chain = [" ".join(chain_words[start : start + 49]) for start in range(0, 40, 5)]
    below_threshold = [
        " ".join(generate_random_words(3, 60)[start : start + 48]) for start in (0, 5)
    ]
    short_texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\r",
        "one two",
        "two one",
        "é",
        "É",
        "a\xa0b",
    ]
    long_texts = [
        " ".join(long_words),
        replace_random_words(long_words, 0, 50),
        " ".join(long_words[:75_000]),
    ]
    texts = dict(
        enumerate([*chain, *below_threshold, *short_texts, *long_texts], start=-3)
    )
    rows = [*texts.items(), (0, texts[0]), (None, texts[1])]
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, rows)))
    assert actual == find_duplicates_brute_force(texts, width=5)
    assert [root for _, _, root, _ in actual[:10]] == [-3] * 8 + [5, 6]


def test_skewed_buckets_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LANE_WEIGHT", 1)
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 20_000)
    words = generate_random_words(0, 60)
    variants = [replace_random_words(words, seed, 2 + seed % 4) for seed in range(100)]
    near_duplicate_texts = [f"{text} more" for text in variants[::3]]
    texts = dict(
        enumerate([*reversed(variants), *near_duplicate_texts, *[prose(1, 20)] * 150])
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "0", ROWS_PER_SALT_SETTING: "20"}):
        actual = collect_sorted_rows(
            find_near_duplicates(documents(spark, texts.items()), shingle_words=2)
        )
    assert actual == find_duplicates_brute_force(texts, width=2)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    replication_factors = []
    original_assign = near_duplicates._seats_across_components

    def assign_and_record_replication(members_df):
        replication_factors.append(
            original_assign(members_df).count() / members_df.count()
        )
        return original_assign(members_df)

    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 20_000)
    monkeypatch.setattr(
        near_duplicates, "_seats_across_components", assign_and_record_replication
    )
    texts = {seed: f"{prose(0, 100)} {prose(seed, 16)}" for seed in range(1, 300)}
    texts[300] = f"{texts[299]} more"
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, texts.items())))
    assert actual == find_duplicates_brute_force(texts, width=5)
    assert 1 <= replication_factors[0] < 1.5


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    result_df = jobs.near_duplicates(spark, medium_dir)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        run_sql(jobs_sql.NEAR_DUPLICATES, medium_dir)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
