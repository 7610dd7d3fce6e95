"""Deduplicate a trigger's pings and compute their increments to the sliding window counts.

Each state store entry holds the distinct pings of a subset of devices, for the windows that start
in one *block* of time. This costs one integer per ping, whereas row-based deduplication needs a
state row for each ping and for each window in which its device is seen.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

SEEN_PINGS_SCHEMA = "id string, mac string, pings binary"
COUNT_COLUMNS = ("visitors", "distinct_pings")
SPANS_PER_BLOCK = 48


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


@dataclass(frozen=True)
class TrafficStep:
    """Apply rows of `id`, `mac` and `times` to a block's state, and yield the count increments.

    A state entry stores its keys' `id` and `mac` values as JSON lists. `pings` encodes each seen
    ping as a position on a single axis, where every key has its own block-length range followed by
    one span of padding. Each output row covers one page and span, with the increments to both
    `COUNT_COLUMNS` for each of the span's windows.
    """

    slide_ms: int
    slides: int

    @property
    def reach_ms(self) -> int:
        """Time from the start of a block by which all of its windows have ended."""
        return (SPANS_PER_BLOCK + 1) * self.slides * self.slide_ms

    @property
    def schema(self) -> str:
        increment_fields = (
            f"{name}_{slide} bigint"
            for name in COUNT_COLUMNS
            for slide in range(self.slides)
        )
        return ", ".join(("id string", "span_ms bigint", *increment_fields))

    def __call__(
        self,
        group: tuple[int, int],
        chunks: Iterator[pd.DataFrame],
        group_state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        if group_state.hasTimedOut:
            group_state.remove()
            return
        block_start_ms = int(group[0])
        *json_key_columns, packed_pings = group_state.getOption or ("[]", "[]", b"")
        key_to_index = {
            key: i
            for i, key in enumerate(
                zip(*map(json.loads, json_key_columns), strict=True)
            )
        }
        seen_positions = np.frombuffer(packed_pings, "<i8")
        positions = (
            np.concatenate([self._places(chunk, key_to_index) for chunk in chunks])
            - block_start_ms
        )
        new_positions = np.setdiff1d(
            _distinct(positions), seen_positions, assume_unique=True
        )
        ids, macs = zip(*key_to_index, strict=True)
        group_state.update(
            (
                json.dumps(ids),
                json.dumps(macs),
                packed_pings + new_positions.astype("<i8").tobytes(),
            )
        )
        group_state.setTimeoutTimestamp(
            max(block_start_ms + self.reach_ms, group_state.getCurrentWatermarkMs() + 1)
        )
        if len(new_positions):
            yield self._rises(block_start_ms, ids, seen_positions, new_positions)

    def _places(
        self, chunk: pd.DataFrame, key_to_index: dict[tuple[str, str], int]
    ) -> np.ndarray:
        """Offset each event time into its key's range, adding any new keys to `key_to_index`."""
        row_keys = zip(chunk["id"].values, chunk["mac"].values, strict=True)
        key_indices = np.array(
            [key_to_index.setdefault(key, len(key_to_index)) for key in row_keys],
            np.int64,
        )
        times = chunk["times"].values
        return np.concatenate(times) + self.reach_ms * key_indices.repeat(
            [len(pack) for pack in times]
        )

    def _windows(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's windows covering each non-empty slide, with that slide's ping count."""
        slides, ping_counts = np.unique(positions // self.slide_ms, return_counts=True)
        windows = np.subtract.outer(slides, np.arange(self.slides)).ravel()
        in_block = windows // self.slides % (SPANS_PER_BLOCK + 1) < SPANS_PER_BLOCK
        return windows[in_block], ping_counts.repeat(self.slides)[in_block]

    def _rises(
        self,
        block_start_ms: int,
        ids: tuple[str, ...],
        seen_positions: np.ndarray,
        new_positions: np.ndarray,
    ) -> pd.DataFrame:
        windows, ping_counts = self._windows(new_positions)
        windows, window_indices = np.unique(windows, return_inverse=True)
        is_new_visitor = ~np.isin(
            windows, _distinct(self._windows(seen_positions)[0]), assume_unique=True
        )
        key_indices, span_indices = np.divmod(
            windows // self.slides, SPANS_PER_BLOCK + 1
        )
        pages, page_indices = np.unique(
            np.array(ids, dtype=object), return_inverse=True
        )
        page_spans, row_indices = np.unique(
            page_indices[key_indices] * SPANS_PER_BLOCK + span_indices,
            return_inverse=True,
        )
        columns = {
            "id": pages[page_spans // SPANS_PER_BLOCK],
            "span_ms": block_start_ms
            + page_spans % SPANS_PER_BLOCK * self.slides * self.slide_ms,
        }
        flat_indices = windows % self.slides * len(page_spans) + row_indices
        for name, increments in zip(
            COUNT_COLUMNS,
            (is_new_visitor, np.bincount(window_indices, ping_counts)),
            strict=True,
        ):
            sums = np.bincount(
                flat_indices, increments, self.slides * len(page_spans)
            ).astype(np.int64)
            columns |= {
                f"{name}_{slide}": values
                for slide, values in enumerate(sums.reshape(self.slides, -1))
            }
        return pd.DataFrame(columns)
