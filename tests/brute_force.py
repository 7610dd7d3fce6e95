"""Brute-force reference implementations that compute expected results for small inputs."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from tarry.settings import GAP_MS, RETENTION_MS


def dwell(timestamps: Iterable[int], gap_ms: int = GAP_MS) -> int:
    return sum(b - a for a, b in pairwise(sorted(set(timestamps))) if b - a <= gap_ms)


def visits(timestamps: Iterable[int], gap_ms: int = GAP_MS) -> int:
    return 1 + sum(b - a > gap_ms for a, b in pairwise(sorted(set(timestamps))))


def drop_expired_times(
    batches: Sequence[Sequence[int]], retention_ms: int = RETENTION_MS
) -> list[list[int]]:
    """Drop timestamps more than `retention_ms` behind the high-water mark of earlier batches."""
    retained, high_water_mark = [], 0
    for batch in batches:
        retained.append([ts for ts in batch if high_water_mark - ts <= retention_ms])
        high_water_mark = max([high_water_mark, *batch])
    return retained


def changes(
    batches: Sequence[Sequence[int]],
    gap_ms: int = GAP_MS,
    retention_ms: int = RETENTION_MS,
) -> list[tuple[int, int, int, int]]:
    """Return (batch ID, in-order delta, late delta, total) for each batch that increases dwell."""
    updates, seen = [], []
    for batch_id, batch in enumerate(drop_expired_times(batches, retention_ms)):
        high_water_mark = max(seen, default=0)
        in_order_delta = dwell(
            [ts for ts in seen + batch if ts >= high_water_mark], gap_ms
        )
        before = dwell(seen, gap_ms)
        after = dwell(seen + batch, gap_ms)
        if after > before:
            updates.append(
                (batch_id, in_order_delta, after - before - in_order_delta, after)
            )
        seen += batch
    return updates


def legacy_dwell(
    batches: Sequence[Sequence[int]],
    gap_ms: int = GAP_MS,
    retention_ms: int = RETENTION_MS,
) -> int:
    """Sum per-event dwell deltas, evicting expired history after every tenth new max timestamp."""
    history, total, new_max_count = set(), 0, 0
    for ts in (ts for batch in batches for ts in sorted(batch)):
        is_new_max = ts > max(history, default=0)
        max_gap_ms = gap_ms if is_new_max else gap_ms - 1
        neighbors = [other for other in history if abs(other - ts) <= gap_ms]
        total += dwell([*neighbors, ts], max_gap_ms) - dwell(neighbors, max_gap_ms)
        history.add(ts)
        new_max_count += is_new_max
        if is_new_max and new_max_count % 10 == 0:
            history = {other for other in history if ts - other <= retention_ms}
    return total


def group_batches_by_key(deliveries: Iterable[tuple]) -> dict[tuple, list[list[int]]]:
    """Group `(id, mac, batch_id, event_ms)` rows into ordered batches per `(id, mac)` key."""
    grouped = defaultdict(lambda: defaultdict(list))
    for page, device, batch_id, event_ms in sorted(deliveries):
        grouped[page, device][batch_id].append(event_ms)
    return {key: list(batches.values()) for key, batches in grouped.items()}
