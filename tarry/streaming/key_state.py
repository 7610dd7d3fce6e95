"""Per-key streaming state, and vectorized updates that apply a trigger's pings to many keys.

Instead of individual pings, the state stores the bounds of visits that a late ping could still
affect. These are more than a gap apart and within the retention window, so a key has at most
about 50.

NumPy checks pings against their high-water marks and groups them into runs for all keys at once.
Only the runs are merged in a loop, so Python overhead stays low even with millions of pings per key.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Sentinel batch ID for saved state, which sorts before every real batch.
SAVED_STATE_BATCH_ID = -(2**63)
# Each ping needs about 30 temporary values, so pings are processed in slices to limit memory use.
_PINGS_PER_SLICE = 32_768


@dataclass
class KeyState:
    """The streaming state of one key. A timestamp of 0 means unset.

    `batch_id` is the key's latest batch, and `mark_ms` is its high-water mark: the maximum event
    time before that batch. Both are stored so that a batch is evaluated consistently when split
    across two triggers. `heard_ms` is the wall-clock time of the key's last ping, recorded only
    when idle key eviction is enabled.
    """

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    stay_ms: int = 0
    visits: int = 0
    max_event_ms: int = 0
    batch_id: int = SAVED_STATE_BATCH_ID
    mark_ms: int = 0
    accepted_pings: int = 0
    expired_pings: int = 0
    restored: bool = False
    heard_ms: int = 0

    def cover(self, start: int, end: int, gap_ms: int) -> int:
        """Merge an interval with all visits within `gap_ms` of it and return the added dwell."""
        first = bisect_left(self.ends, start - gap_ms)
        merge_range = slice(first, bisect_right(self.starts, end + gap_ms, first))
        starts = self.starts[merge_range]
        ends = self.ends[merge_range]
        if starts:
            start = min(start, starts[0])
            end = max(end, ends[-1])
        self.starts[merge_range], self.ends[merge_range] = [start], [end]
        added_ms = (end - start) - (sum(ends) - sum(starts))
        self.visits += 1 - len(starts)
        self.stay_ms += added_ms
        return added_ms

    def forget_before(self, cutoff_ms: int) -> None:
        """Evict visits that ended before `cutoff_ms`. Their dwell remains in the total."""
        count = bisect_left(self.ends, cutoff_ms)
        del self.starts[:count], self.ends[:count]


class _Arrivals(NamedTuple):
    """Columnar pings, sorted by key, batch and time.

    `newest` is the key's maximum event time before the ping, and `mark` is its high-water mark.
    """

    key: np.ndarray
    batch: np.ndarray
    time: np.ndarray
    copies: np.ndarray
    mark: np.ndarray
    newest: np.ndarray

    def where(self, indexer: np.ndarray) -> "_Arrivals":
        return _Arrivals(*(column[indexer] for column in self))


def apply_pings(
    states: Sequence[KeyState],
    pings: np.ndarray,
    gap_ms: int,
    retention_ms: int,
    reaching_ms: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Update `states` in place with pings given in any order.

    A ping from a batch older than its key's latest batch is treated as part of the latest batch.
    Tables are represented as arrays of columns, and each key is an index into `states`.

    Args:
        pings: The (key, batch, time, copies) columns.
        reaching_ms: If set, return only the change in which a key's total reaches this threshold.

    Returns:
        The batches that increased a total, as (key, batch, in-order delta, late delta, new total),
        and the expired pings, as (key, batch, time, copies, mark). Both are sorted by key.
    """
    results = []
    for ping_slice in _iter_batch_slices(states, pings):
        changes, expired = _apply_slice(states, ping_slice, gap_ms, retention_ms)
        if reaching_ms is not None:
            *_, in_order_ms, late_ms, stay_ms = changes
            was_below_threshold = stay_ms - in_order_ms - late_ms < reaching_ms
            changes = changes[:, was_below_threshold & (stay_ms >= reaching_ms)]
        results.append((changes, expired))
    changes, expired = (np.hstack(tables) for tables in zip(*results, strict=True))
    return _sort_by_key(changes), _sort_by_key(expired)


def _sort_by_key(table: np.ndarray) -> np.ndarray:
    return table[:, table[0].argsort(kind="stable")]


def _iter_batch_slices(
    states: Sequence[KeyState], pings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield slices of pings in ascending batch order without splitting any batch."""
    if pings.shape[1] <= _PINGS_PER_SLICE:
        yield pings
        return
    batch = np.maximum(
        pings[1], np.array([state.batch_id for state in states])[pings[0]]
    )
    order = batch.argsort()
    batch.sort()
    for indices in np.split(
        order, np.unique(batch.searchsorted(batch[::_PINGS_PER_SLICE]))[1:]
    ):
        yield pings[:, indices]


def _apply_slice(
    states: Sequence[KeyState], pings: np.ndarray, gap_ms: int, retention_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    prev_stay_ms = np.array([state.stay_ms for state in states])
    arrivals = _build_arrivals(states, pings)
    is_expired = arrivals.mark - arrivals.time > retention_ms
    accepted = arrivals.where(~is_expired)
    expired = arrivals.where(is_expired)
    in_order_ms, late_ms = _merge_runs(states, accepted, gap_ms)
    _advance_states(states, arrivals, is_expired, reach_ms=retention_ms + gap_ms)
    return (
        _changes_by_batch(accepted, in_order_ms, late_ms, prev_stay_ms),
        np.array(
            (expired.key, expired.batch, expired.time, expired.copies, expired.mark)
        ),
    )


def _lag(column: np.ndarray) -> np.ndarray:
    return np.concatenate((column[:1], column[:-1]))


def _is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row of each group of consecutive rows with equal values in `columns`."""
    is_start = np.logical_or.reduce([column != _lag(column) for column in columns])
    is_start[:1] = True
    return is_start


def _group_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last rows of each group."""
    first_idx = np.flatnonzero(is_start)
    return first_idx, np.append(first_idx, len(is_start))[1:] - 1


def _first_of_group(column: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return column[is_start][is_start.cumsum() - 1]


def _running_max(column: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Compute a per-key running maximum by offsetting each key's ranks above all lower keys."""
    values, ranks = np.unique(column, return_inverse=True)
    offset = key * len(values)
    return values[np.maximum.accumulate(ranks + offset) - offset]


def _build_arrivals(states: Sequence[KeyState], pings: np.ndarray) -> _Arrivals:
    saved = np.array(
        [(state.batch_id, state.mark_ms, state.max_event_ms) for state in states]
    )
    saved_batch, saved_mark, saved_max_ms = saved.T
    key, batch, time, copies = pings
    batch = np.maximum(batch, saved_batch[key])
    order = np.lexsort((time, batch, key))
    key = key[order]
    batch = batch[order]
    time = time[order]
    copies = copies[order]
    prev_max_ms = _running_max(
        np.where(_is_group_start(key), saved_max_ms[key], _lag(time)), key
    )
    mark = _first_of_group(prev_max_ms, _is_group_start(key, batch))
    mark = np.where(batch == saved_batch[key], saved_mark[key], mark)
    return _Arrivals(key, batch, time, copies, mark, prev_max_ms)


def _merge_runs(
    states: Sequence[KeyState], pings: _Arrivals, gap_ms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge pings into their keys' visits and return the in-order and late dwell added per ping.

    A run has no gap above `gap_ms`, is either entirely late or entirely in order, and crosses a
    batch boundary only from the key's maximum event time. Any dwell that it backfills before that
    time can therefore be attributed to its first ping.
    """
    delta_ms = pings.time - _lag(pings.time)
    lead_ms = pings.time - pings.newest
    in_order_ms = np.where(
        (pings.newest > 0) & (lead_ms > 0) & (lead_ms <= gap_ms), lead_ms, 0
    )
    continues_from_max = (delta_ms == lead_ms) & (lead_ms >= 0)
    is_late = pings.time < pings.mark
    is_run_break = (delta_ms > gap_ms) | (
        _is_group_start(pings.batch) & ~continues_from_max
    )
    first_idx, last_idx = _group_bounds(
        _is_group_start(pings.key, is_late) | is_run_break
    )
    runs = np.array(
        (pings.key[first_idx], pings.time[first_idx], pings.time[last_idx])
    ).T.tolist()
    added_ms = np.array(
        [states[key].cover(start, end, gap_ms) for key, start, end in runs], np.int64
    )
    backfilled_ms = np.zeros_like(in_order_ms)
    backfilled_ms[first_idx] = added_ms - np.add.reduceat(in_order_ms, first_idx)
    return in_order_ms + backfilled_ms * ~is_late, backfilled_ms * is_late


def _advance_states(
    states: Sequence[KeyState], pings: _Arrivals, is_expired: np.ndarray, reach_ms: int
) -> None:
    """Update each key's latest batch and counts, and evict visits that can no longer change."""
    first_idx, last_idx = _group_bounds(_is_group_start(pings.key))
    last = pings.where(last_idx)
    counts = [
        np.add.reduceat(pings.copies * mask, first_idx)
        for mask in (~is_expired, is_expired)
    ]
    per_key = np.array(
        (last.key, last.batch, last.mark, last.time.clip(last.newest), *counts)
    )
    for (
        key,
        batch_id,
        mark_ms,
        max_event_ms,
        accepted_count,
        expired_count,
    ) in per_key.T.tolist():
        state = states[key]
        state.batch_id, state.mark_ms, state.max_event_ms = (
            batch_id,
            mark_ms,
            max_event_ms,
        )
        state.accepted_pings += accepted_count
        state.expired_pings += expired_count
        state.forget_before(mark_ms - reach_ms)


def _changes_by_batch(
    pings: _Arrivals,
    in_order_ms: np.ndarray,
    late_ms: np.ndarray,
    prev_stay_ms: np.ndarray,
) -> np.ndarray:
    first_idx = np.flatnonzero(_is_group_start(pings.key, pings.batch))
    key = pings.key[first_idx]
    batch = pings.batch[first_idx]
    in_order_ms = np.add.reduceat(in_order_ms, first_idx)
    late_ms = np.add.reduceat(late_ms, first_idx)
    added_ms = in_order_ms + late_ms
    cumulative_ms = added_ms.cumsum()
    stay_ms = (
        prev_stay_ms[key]
        + cumulative_ms
        - _first_of_group(cumulative_ms - added_ms, _is_group_start(key))
    )
    return np.array((key, batch, in_order_ms, late_ms, stay_ms))[:, added_ms > 0]
