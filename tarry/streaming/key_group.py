"""Serialize the states of all keys that hash to one group into a single state store entry.

A trigger touches only a few of the keys that a job has seen. An entry is therefore stored as two
strings, and only the lines for those keys are parsed and rewritten; the rest are left unchanged.

`store_keys` is a JSON list, and `lines` has one line per store key: a JSON list with one record for
each key that maps to that store key. A record contains the length of the key's id, its
`RECORD_FIELDS`, its visit start times and then its visit end times.
"""

import json

from tarry.streaming.key_state import KeyState

STATE_SCHEMA = "store_keys string, lines string"
RECORD_FIELDS = (
    "stay_ms",
    "visits",
    "max_event_ms",
    "batch_id",
    "mark_ms",
    "accepted_pings",
    "expired_pings",
    "restored",
    "heard_ms",
)
FIRST_BOUND = 1 + len(RECORD_FIELDS)

Key = tuple[str, str]

_to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode


def _to_record(key: Key, state: KeyState) -> list[int]:
    fields = [int(getattr(state, name)) for name in RECORD_FIELDS]
    return [len(key[0]), *fields, *state.starts, *state.ends]


def _from_record(store_key: str, record: list[int]) -> tuple[Key, KeyState]:
    id_length = record[0]
    ends_offset = (FIRST_BOUND + len(record)) // 2
    fields = dict(zip(RECORD_FIELDS, record[1:FIRST_BOUND], strict=True))
    state = KeyState(record[FIRST_BOUND:ends_offset], record[ends_offset:], **fields)
    state.restored = bool(state.restored)
    return (store_key[:id_length], store_key[id_length + 1 :]), state


class KeyGroup:
    """The key states in a `STATE_SCHEMA` entry, each deserialized lazily on first access."""

    def __init__(self, store_keys: str = "[]", lines: str = "") -> None:
        self._lines = dict(zip(json.loads(store_keys), lines.splitlines(), strict=True))
        self._parsed: dict[str, dict[Key, KeyState]] = {}

    def sharing(self, store_key: str) -> dict[Key, KeyState]:
        """Return the states of all keys that map to `store_key`, for in-place updates."""
        if store_key not in self._parsed:
            records = (
                json.loads(self._lines[store_key]) if store_key in self._lines else ()
            )
            self._parsed[store_key] = dict(
                _from_record(store_key, record) for record in records
            )
        return self._parsed[store_key]

    def forget_idle(self, cutoff_ms: int) -> int | None:
        """Evict keys not seen after `cutoff_ms` and return the minimum remaining `heard_ms`."""
        for store_key in self._lines | self._parsed:
            states = self.sharing(store_key)
            for key in [
                key for key, state in states.items() if state.heard_ms <= cutoff_ms
            ]:
                del states[key]
        last_seen = (
            state.heard_ms
            for states in self._parsed.values()
            for state in states.values()
        )
        return min(last_seen, default=None)

    def as_entry(self) -> tuple[str, str]:
        for store_key, states in self._parsed.items():
            if states:
                self._lines[store_key] = _to_json(
                    [_to_record(*item) for item in states.items()]
                )
            else:
                self._lines.pop(store_key, None)
        return _to_json(list(self._lines)), "\n".join(self._lines.values())
