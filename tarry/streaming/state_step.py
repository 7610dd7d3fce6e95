"""The state update function that Spark calls with one state store entry and its new rows.

Each entry is a `KeyGroup` holding the keys that hash to one group. Keys that share a store key are
always in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from tarry.streaming.folding import read_summary, decode_pings
from tarry.streaming.key_group import Key, KeyGroup
from tarry.streaming.key_state import KeyState, apply_pings

UPDATE_SCHEMA = (
    "id string, mac string, stay_ms bigint, max_event_ms bigint, accepted_pings bigint,"
    " expired_pings bigint, restored boolean, visits bigint, is_new boolean, first_batch_id bigint,"
    " added_ms bigint, added_visits bigint, store_ms bigint, changes array<array<bigint>>,"
    " expired array<array<bigint>>, expired_fold binary, note string"
)
# One badly skewed clock can expire all of a hot key's pings, so they are split across rows.
_EXPIRED_PER_ROW = 10_000


class Update(NamedTuple):
    """A row of `UPDATE_SCHEMA`: a key's new totals, a chunk of its `expired` pings, or a `note`.

    `store_ms` is the total dwell of all keys with the same store key, set on only one of them.
    `changes` and `expired` are small tables in columnar form, one list per column. All pings in an
    `expired_fold` have the row's `max_event_ms` as their high-water mark. `first_batch_id` is the
    key's first batch in this trigger.
    """

    id: str | None = None
    mac: str | None = None
    stay_ms: int | None = None
    max_event_ms: int | None = None
    accepted_pings: int | None = None
    expired_pings: int | None = None
    restored: bool | None = None
    visits: int | None = None
    is_new: bool = False
    first_batch_id: int | None = None
    added_ms: int = 0
    added_visits: int = 0
    store_ms: int | None = None
    changes: list[list[int]] | None = None
    expired: list[list[int]] | None = None
    expired_fold: bytes | None = None
    note: str | None = None


_UPDATE_COLUMNS = pd.Index(Update._fields)


@dataclass
class _PackedInput:
    """Buffer of one trigger's packed pings for a state entry, with the key of each pack."""

    owners: list[Key] = field(default_factory=list)
    packs: list[np.ndarray] = field(default_factory=list)
    folds: list[tuple[Key, bytes]] = field(default_factory=list)
    carried: dict[Key, list[int]] = field(default_factory=dict)

    def add(self, chunk: pd.DataFrame) -> None:
        row_keys = list(zip(chunk["id"].values, chunk["mac"].values, strict=True))
        self.owners += row_keys
        self.packs += [pack.reshape(3, -1) for pack in chunk["pings"].values]
        self.folds += [
            row for row in zip(row_keys, chunk["fold"].values, strict=True) if row[1]
        ]
        if "carried" in chunk:
            saved_totals = zip(row_keys, chunk["carried"].values, strict=True)
            self.carried.update(
                (key, totals.tolist())
                for key, totals in saved_totals
                if totals is not None
            )

    def newest_times(self, keys: set[Key]) -> dict[Key, int]:
        """Return the maximum input event time for each of `keys`. It is never inside a fold."""
        max_times = dict.fromkeys(keys, 0)
        for key, (_batch_ids, event_times, _counts) in zip(
            self.owners, self.packs, strict=True
        ):
            if key in max_times:
                max_times[key] = int(event_times.max(initial=max_times[key]))
        return max_times

    def keys_and_pings(self) -> tuple[list[Key], np.ndarray]:
        """Drain the packs; return the distinct keys and one array of pings tagged by key index."""
        key_to_index = {
            key: index for index, key in enumerate(dict.fromkeys(self.owners))
        }
        pack_sizes = [pack.shape[1] for pack in self.packs]
        pings = np.empty((4, sum(pack_sizes)), np.int64)
        pings[0] = np.repeat([key_to_index[key] for key in self.owners], pack_sizes)
        np.concatenate(self.packs, axis=1, out=pings[1:])
        self.packs.clear()
        return list(key_to_index), pings


def _split_by_key(table: np.ndarray, key_count: int) -> list[np.ndarray]:
    boundaries = table[0].searchsorted(np.arange(key_count + 1)).tolist()
    return [table[1:, start:end] for start, end in pairwise(boundaries)]


def _to_pandas(updates: list[Update]) -> pd.DataFrame:
    """Build a DataFrame from one object array, far cheaper per entry than column by column."""
    values = np.fromiter(chain.from_iterable(updates), dtype=object).reshape(
        len(updates), -1
    )
    return pd.DataFrame(values, columns=_UPDATE_COLUMNS, dtype=object)


@dataclass(frozen=True)
class StateStep:
    """Apply rows of `id`, `mac`, packed `pings` and their `fold` to the state, and yield updates.

    A pack holds its pings' batch IDs, then their event times, then their occurrence counts. A row
    that restores saved state also has `carried`: the dwell and the visit, accepted and expired
    counts not covered by its pack. Rows in a negative group have only a pass-through `note`.

    If `reaching_ms` is set, only the change in which a key's dwell reaches that threshold is emitted.
    """

    gap_ms: int
    retention_ms: int
    idle_ttl_ms: int | None
    with_changes: bool
    reaching_ms: int | None = None

    def __call__(
        self, group: tuple[int], chunks: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if group[0] < 0:
            for chunk in chunks:
                yield _to_pandas([Update(note=note) for note in chunk["note"].values])
        elif group_state.hasTimedOut:
            self._keep(group_state, KeyGroup(*group_state.get), heard=[])
        else:
            key_group = KeyGroup(*(group_state.getOption or ()))
            packed_input = _PackedInput()
            for chunk in chunks:
                packed_input.add(chunk)
            updates = list(self._update(key_group, packed_input))
            self._keep(group_state, key_group, heard=packed_input.owners)
            yield _to_pandas(updates)

    def _keep(
        self, group_state: GroupState, key_group: KeyGroup, heard: list[Key]
    ) -> None:
        """Save the group's state. With an idle TTL, refresh `heard` keys and evict idle ones."""
        if self.idle_ttl_ms is None:
            group_state.update(key_group.as_entry())
            return
        now_ms = group_state.getCurrentProcessingTimeMs()
        for key in heard:
            key_group.sharing("-".join(key))[key].heard_ms = now_ms
        cutoff_ms = now_ms - self.idle_ttl_ms
        if (oldest_seen_ms := key_group.forget_idle(cutoff_ms)) is not None:
            group_state.update(key_group.as_entry())
            group_state.setTimeoutDuration(oldest_seen_ms - cutoff_ms)
        else:
            group_state.remove()

    def _update(
        self, key_group: KeyGroup, packed_input: _PackedInput
    ) -> Iterator[Update]:
        peers_by_key = {
            key: key_group.sharing("-".join(key))
            for key in dict.fromkeys(packed_input.owners)
        }
        existing_states = (
            (key, peers[key]) for key, peers in peers_by_key.items() if key in peers
        )
        prev_totals = {
            key: (state.stay_ms, state.visits) for key, state in existing_states
        }
        states = {
            key: peers.setdefault(key, KeyState())
            for key, peers in peers_by_key.items()
        }
        if packed_input.folds:
            yield from self._settle_folds(states, packed_input)
        keys, pings = packed_input.keys_and_pings()
        affected_states = [states[key] for key in keys]
        for key, (stay_ms, visits, accepted, expired) in packed_input.carried.items():
            state = states[key]
            state.stay_ms, state.visits, state.restored = stay_ms, visits, True
            state.accepted_pings += accepted
            state.expired_pings += expired
        first_batch_ids = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first_batch_ids, pings[0], pings[1])
        tables = apply_pings(
            affected_states, pings, self.gap_ms, self.retention_ms, self.reaching_ms
        )

        store_totals = {
            "-".join(key): sum(state.stay_ms for state in peers.values())
            for key, peers in peers_by_key.items()
        }
        key_results = first_batch_ids.tolist(), *(
            _split_by_key(table, len(keys)) for table in tables
        )
        for key, state, first_batch_id, changes, expired in zip(
            keys, affected_states, *key_results, strict=True
        ):
            prev_stay_ms, prev_visits = prev_totals.get(key, (0, 0))
            yield Update(
                *key,
                stay_ms=state.stay_ms,
                max_event_ms=state.max_event_ms or None,
                accepted_pings=state.accepted_pings,
                expired_pings=state.expired_pings,
                restored=state.restored,
                visits=state.visits,
                is_new=key not in prev_totals,
                first_batch_id=first_batch_id,
                added_ms=state.stay_ms - prev_stay_ms,
                added_visits=state.visits - prev_visits,
                store_ms=store_totals.pop("-".join(key), None),
                changes=changes.tolist() if self.with_changes else None,
            )
            for start in range(0, expired.shape[1], _EXPIRED_PER_ROW):
                yield Update(
                    *key, expired=expired[:, start : start + _EXPIRED_PER_ROW].tolist()
                )

    def _settle_folds(
        self, states: dict[Key, KeyState], packed_input: _PackedInput
    ) -> Iterator[Update]:
        """Count folds known to be fully accepted or expired; decode the rest into `packed_input`."""
        max_times = packed_input.newest_times({key for key, _ in packed_input.folds})
        for key, encoded_pings in packed_input.folds:
            state = states[key]
            summary = read_summary(encoded_pings)
            high_water_mark = max(state.max_event_ms, max_times[key])
            cutoff_ms = high_water_mark - self.retention_ms
            if summary.from_ms >= cutoff_ms:
                state.accepted_pings += summary.copies
            elif summary.newest_ms < cutoff_ms and state.mark_ms == high_water_mark:
                state.expired_pings += summary.copies
                yield Update(
                    *key, max_event_ms=high_water_mark, expired_fold=encoded_pings
                )
            else:
                packed_input.owners.append(key)
                packed_input.packs.append(decode_pings(encoded_pings))
