"""Compress a hot key's pings before they are shuffled to the task that holds its state.

Within one batch and one time bucket of width `gap_ms`, only the first and last pings affect dwell.
Interior pings matter only if the key's retention cutoff falls inside that bucket, and the cutoff
is known only to the stateful operator. They are therefore counted and sent as a compressed block
(the `fold` column), which is decoded only in that rare case.
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

_SUMMARY_FORMAT = "<3q"


class Summary(NamedTuple):
    """The header of a compressed block: first bucket start, maximum event time and ping count."""

    from_ms: int
    newest_ms: int
    copies: int


def fold(
    pings: np.ndarray, gap_ms: int, retention_ms: int
) -> tuple[np.ndarray, bytes | None]:
    """Split one key's (batch, time, copies) columns into boundary pings and a compressed block.

    Pings much older than the median also stay uncompressed, since they would force the block to
    be decoded.
    """
    pings = pings[:, np.lexsort((pings[1], pings[0]))]
    batches, times, copies = pings
    buckets = times - times % gap_ms
    is_interior = np.zeros(len(times), dtype=bool)
    is_interior[1:-1] = (batches[:-2] == batches[2:]) & (buckets[:-2] == buckets[2:])
    is_interior &= buckets >= np.median(times) - retention_ms / 2
    if not is_interior.any():
        return pings, None
    header = Summary(
        buckets[is_interior].min(), times[is_interior].max(), copies[is_interior].sum()
    )
    deltas = np.diff(pings[:, is_interior], prepend=0).astype("<i8")
    return pings[:, ~is_interior], struct.pack(
        _SUMMARY_FORMAT, *header
    ) + zlib.compress(deltas.tobytes(), 1)


def read_summary(block: bytes) -> Summary:
    return Summary(*struct.unpack_from(_SUMMARY_FORMAT, block))


def decode_pings(block: bytes) -> np.ndarray:
    """Decode a compressed block into its (batch, time, copies) columns."""
    deltas = np.frombuffer(
        zlib.decompress(block[struct.calcsize(_SUMMARY_FORMAT) :]), dtype="<i8"
    )
    return deltas.reshape(3, -1).cumsum(axis=1)
