"""Shingling, circulant MinHash signatures and exact pairwise set intersection sizes."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tarry.llm.words import Words, mix64

_UNIVERSE_SIZE = 1 << 21
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 4096
_MAX_ROWS_PER_BAND = 16


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    A text shorter than `width` words is a single shingle. A text with no words has no shingles.
    """
    words = Words.between_spaces(texts)
    ngram_hashes = words.phrase_hashes(width)
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            ngram_hashes[start : max(end - width + 1, min(start + 1, end))]
        )
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]


def choose_bands(similarity: float, miss_probability: float) -> tuple[int, int]:
    """Return LSH `(bands, rows)` that miss a pair at `similarity` with at most `miss_probability`.

    Uses as many rows per band as possible while keeping the per-band collision probability at or
    above 0.25.
    """
    row_counts = range(1, _MAX_ROWS_PER_BAND + 1)
    rows = max((rows for rows in row_counts if similarity**rows >= 0.25), default=1)
    band_miss_probability = max(1 - similarity**rows, miss_probability)
    return math.ceil(math.log(miss_probability) / math.log(band_miss_probability)), rows


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which uses two permutations instead of `bands * rows`.

    The first permutation randomizes the positions of a set's elements. Signature value k is the
    set's minimum under the second permutation, circularly shifted by k positions. All shifts of
    an element are contiguous in memory, so they can be read as a single row.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        self.bands = bands
        self.rows = rows
        self.seed = seed
        rng = np.random.default_rng(seed)
        universe = np.arange(_UNIVERSE_SIZE, dtype=np.int32)
        self.scattering = rng.permutation(universe)
        self.circulant = rng.permutation(universe)
        wrapped = np.concatenate([self.circulant, self.circulant[: bands * rows - 1]])
        self._shifts = sliding_window_view(wrapped, bands * rows)

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments; tasks rebuild the permutations from the seed."""
        return type(self), (self.bands, self.rows, self.seed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, of length `bands * rows`, for a set of shingle hashes."""
        positions = self.scattering[shingles % _UNIVERSE_SIZE]
        min_hashes = np.full(self.bands * self.rows, _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            shifted = self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, shifted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band, hashed from the band's index and values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)


def intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of sets using an incidence matrix product."""
    sizes = [len(shingles) for shingles in shingle_sets]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(shingle_sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], batch_columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
