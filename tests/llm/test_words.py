"""Test NumPy word tokenization against a pure-Python reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarry.llm.words import MAX_TEXTS_PER_CHUNK, Words, iter_chunk_slices

TEXTS = st.lists(
    st.none() | st.text("aAbé É\t\n\0😀,“", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    words = Words.between_spaces(pa.array(texts, pa.string()))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_spans_are_code_point_offsets_into_original_text(texts):
    starts, ends = Words.of_letters(pa.array(texts, pa.string())).character_spans()
    expected = [
        match.span() for text in texts for match in re.finditer("[aAbéÉ]+", text or "")
    ]
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == expected


def test_chunks_cover_each_row_once_and_respect_size_limit():
    texts = pa.array([None] * 20_000 + ["x" * 2_000_000, "y"])
    chunks = [
        range(len(texts))[chunk_slice] for chunk_slice in iter_chunk_slices(texts)
    ]
    assert [row for chunk in chunks for row in chunk] == list(range(len(texts)))
    assert max(map(len, chunks)) <= MAX_TEXTS_PER_CHUNK
