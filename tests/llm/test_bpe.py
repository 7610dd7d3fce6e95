"""Tests comparing the streaming BPE transducers with `tokenizers`. All text is synthetic."""

import hashlib
import os
import random
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarry.llm import bpe, bpe_transducer, jobs
from tarry.llm.bpe_transducer import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from tests.compare import collect_sorted_rows
from tests.llm.rows import documents, prose, table
from tests.llm.sql import run_sql

FRAGMENTS = [
    *"ab'slrev 1!\n\t\x1c\x85\xa0é中😀՘",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
    "!" * 5,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "we're  here,\r\n they'll   go <|endoftext|><|endoftext|> ",
    "a" * 70_001,
    "".join(random.Random(0).choices("etaoinsh", k=70_000)),
    " " * 700 + "=" * 999 + "7" * 800 + "é中" * 300,
    prose(0, 30_000),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(bpe.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def unpack_token_ids(chunks):
    return np.frombuffer(b"".join(chunks), np.int32).tolist()


def get_reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30), st.integers(1, 9))
def test_token_ids_are_independent_of_chunk_size(
    library, encoder, fragments, chunk_size
):
    text = "".join(fragments) * 3
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    assert unpack_token_ids(encoder.encode(chunks)) == get_reference_token_ids(
        library, text
    )


def test_character_classes_match_reference(library, encoder):
    code_points = (
        code_point
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert unpack_token_ids(encoder.encode([text])) == get_reference_token_ids(
        library, text
    )


@pytest.mark.parametrize("pieces_at_once", [7, 5_000])
def test_batch_encoding_matches_reference_for_each_text(
    library, encoder, monkeypatch, pieces_at_once
):
    monkeypatch.setattr(bpe_transducer, "_MAX_REMEMBERED", 20)
    texts = [*FRAGMENTS, "", "x" * 300, *(prose(seed % 9, seed) for seed in range(60))]
    actual = [[] for _ in texts]
    for index, ids in encoder.encode_many(([text] for text in texts), pieces_at_once):
        actual[index] += unpack_token_ids([ids])
    assert actual == [get_reference_token_ids(library, text) for text in texts]


def test_unbounded_word_yields_tokens_incrementally(library, encoder):
    prefix_ids = unpack_token_ids(islice(encoder.encode(repeat("there" * 20)), 60))
    assert len(prefix_ids) > 100
    assert (
        prefix_ids
        == get_reference_token_ids(library, "there" * 5_000)[: len(prefix_ids)]
    )


def test_lookahead_equals_merge_chain_length():
    letters = [bytes([letter]) for letter in b"abcdefg"]
    assert compute_lookahead_bytes(list(pairwise(letters))[::-1]) == 6
    assert compute_lookahead_bytes(list(pairwise(letters))) == 1
    with pytest.raises(ValueError, match="before it is used"):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens[:6]), rng.choice(tokens[:6])
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    byte_tokens = (bytes([byte]) for byte in range(256))
    vocabulary = Vocabulary(
        {t: n for n, t in enumerate(chain(byte_tokens, tokens[3:]))}, merges, {}
    )
    data = bytes(rng.choices(b"abc", k=1_500))
    assert unpack_token_ids(
        vocabulary.settle(data, is_complete=True)
    ) == vocabulary.merge(data)
    windows = [data[start : start + start % 23] for start in range(200)]
    batched_ids = [unpack_token_ids([ids]) for ids in vocabulary.merge_each(windows)]
    assert batched_ids == [vocabulary.merge(window) for window in windows]


def test_chunked_decoding_of_invalid_utf8_matches_reference(library, vocabulary):
    ids = np.random.default_rng(0).integers(0, 260, 5_000)
    expected = library.decode(ids.tolist(), skip_special_tokens=False)
    assert "".join(Decoder(vocabulary).decode(ids.reshape(-1, 2))) == expected


def test_edge_case_rows_round_trip(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (2, EDGE_CASE_TEXTS[2]), (None, "no id")]
    encoded_df = bpe.encode(
        documents(spark, rows), bpe.default_tokenizer_path()
    ).cache()
    decoded_df = bpe.decode(encoded_df, bpe.default_tokenizer_path())
    assert encoded_df.collect() == [
        (doc_id, get_reference_token_ids(library, text)) for doc_id, text in rows
    ]
    assert decoded_df.collect() == [(doc_id, text or "") for doc_id, text in rows]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [-1, None, 64, 10**6]), (3, [10**6])]
    encoded_df = table(spark, "doc_id long, token_ids array<int>", rows)
    assert collect_sorted_rows(
        bpe.decode(encoded_df, bpe.default_tokenizer_path())
    ) == [(1, ""), (2, "a"), (3, "")]


def test_sample_corpus_digests_match_reference(spark, library, small_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids := get_reference_token_ids(library, text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text),
        )
        for doc_id, text in collect_sorted_rows(
            run_sql("SELECT doc_id, text FROM documents", small_dir)
        )
    ]
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, small_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(documents(spark, []), bpe.default_tokenizer_path()).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
