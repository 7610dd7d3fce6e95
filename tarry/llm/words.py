"""Vectorized word tokenization and hashing with NumPy, avoiding a Python object per word."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
MAX_TEXTS_PER_CHUNK = 1 << 13

_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
_NON_LETTER_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalpha())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ranks_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based indices within consecutive groups: lengths 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks of whole texts, small enough for their arrays to fit in cache."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + _CHUNK_BYTES // MAX_TEXTS_PER_CHUNK
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


class Words:
    """A batch of texts tokenized into words. Null texts have no words.

    Attributes:
        data: The normalised UTF-8 bytes of all texts, each padded with spaces.
        text_starts: The offset of each text in `data`, plus a final end offset.
        starts, ends: The start and exclusive end offsets of each word in `data`.
        bounds: Word index boundaries; text `i` contains words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        self.data = np.frombuffer(joined, np.uint8)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        in_word = self.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self._eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        return cls(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of Unicode letters, preserving character offsets."""
        lower = pc.utf8_lower(texts)
        return cls(
            pc.replace_substring_regex(lower, r"[^\x00-\x7F\pL\pM]", " "),
            _NON_LETTER_TRANSLATION,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def prefixes(self, length: int) -> np.ndarray:
        """Return each word's first `length` bytes (at most eight), packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8) + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        offsets = 8 * (ranks_within_groups(n_extra_blocks) + 1)
        blocks = self._read(
            self.starts[word_idx] + offsets, np.minimum(lengths[word_idx] - offsets, 8)
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(blocks - offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def phrase_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word n-gram starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        words_left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(hashes))
        ngrams = hashes
        for offset in range(1, width):
            ngrams = ngrams * _HASH_MULTIPLIER + np.where(
                words_left > offset, np.roll(hashes, -offset), 0
            )
        return mix64(ngrams)

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its text, in code points."""
        char_offsets = np.cumsum(self.data & 0xC0 != 0x80, dtype=np.int32)
        text_offsets = np.repeat(char_offsets[self.text_starts[:-1]], self.counts)
        return (
            char_offsets[self.starts] - text_offsets,
            char_offsets[self.ends] - text_offsets,
        )

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[offsets] & _LOW_BYTE_MASKS[lengths]
