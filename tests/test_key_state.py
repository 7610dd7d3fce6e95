"""Test per-key state against the brute-force reference for arbitrary batches and trigger boundaries."""

import tracemalloc
from itertools import chain, pairwise
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarry.streaming.key_state import KeyState, apply_pings
from tests import brute_force

GAP, RETENTION = 5, 20
BATCH = st.lists(st.integers(1, 25) | st.integers(1, 90), min_size=1, max_size=6)
BATCHES_PER_KEY = st.lists(
    st.lists(BATCH, min_size=1, max_size=12), min_size=1, max_size=3
)
HYPOTHESIS_SETTINGS = settings(max_examples=500, deadline=None, database=None)


def take_in(states, pings):
    """Apply `(batch_id, key, event_ms)` tuples to `states`; return change rows and expired ping rows."""
    rows = np.array(
        [(key, batch_id, event_ms, 1) for batch_id, key, event_ms in pings], np.int64
    ).reshape(-1, 4)
    return [
        result.T.tolist()
        for result in apply_pings(states, rows[::-1].T, GAP, RETENTION)
    ]


def by_batch(keys):
    pings = [
        (batch_id, key, event_ms)
        for key, batches in enumerate(keys)
        for batch_id, batch in enumerate(batches)
        for event_ms in batch
    ]
    return sorted(pings, key=lambda ping: ping[0])


@HYPOTHESIS_SETTINGS
@given(BATCHES_PER_KEY, st.sets(st.integers(0, 72)))
def test_totals_are_independent_of_trigger_boundaries(keys, boundaries):
    pings, states, expired_pings = by_batch(keys), [KeyState() for _ in keys], []
    for start, end in pairwise(sorted({0, *boundaries, len(pings)})):
        expired_pings += take_in(states, pings[start:end])[1]
    for key, (state, batches) in enumerate(zip(states, keys, strict=True)):
        accepted_times = list(
            chain(*brute_force.drop_expired_times(batches, RETENTION))
        )
        expired_times = [
            event_ms
            for ping_key, _batch_id, event_ms, *_ in expired_pings
            if ping_key == key
        ]
        assert state.stay_ms == brute_force.dwell(accepted_times, GAP)
        assert state.visits == brute_force.visits(accepted_times, GAP)
        assert state.max_event_ms == max(accepted_times)
        assert (state.accepted_pings, state.expired_pings) == (
            len(accepted_times),
            len(expired_times),
        )
        assert sorted(accepted_times + expired_times) == sorted(chain(*batches))


@HYPOTHESIS_SETTINGS
@given(BATCHES_PER_KEY, st.integers(0, 12))
def test_changes_split_dwell_increments_into_in_order_and_late(keys, split_batch_id):
    expected = [
        [key, *change]
        for key, batches in enumerate(keys)
        for change in brute_force.changes(batches, GAP, RETENTION)
    ]
    pings = by_batch(keys)
    states = [KeyState() for _ in keys]
    first_changes, _ = take_in(
        states, [ping for ping in pings if ping[0] < split_batch_id]
    )
    second_changes, _ = take_in(
        states, [ping for ping in pings if ping[0] >= split_batch_id]
    )
    assert sorted(first_changes + second_changes) == expected


@HYPOTHESIS_SETTINGS
@given(BATCHES_PER_KEY, st.sets(st.integers(0, 72)))
def test_summed_batch_changes_are_independent_of_trigger_boundaries(keys, boundaries):
    pings = by_batch(keys)
    states = [KeyState() for _ in keys]
    merged = {}
    for start, end in pairwise(sorted({0, *boundaries, len(pings)})):
        for key, batch_id, in_order_ms, late_ms, stay_ms in take_in(
            states, pings[start:end]
        )[0]:
            acc = merged.get((key, batch_id), (0, 0))
            merged[key, batch_id] = acc[0] + in_order_ms, acc[1] + late_ms, stay_ms
    assert merged == {
        (key, change[0]): tuple(change[1:])
        for key, batches in enumerate(keys)
        for change in brute_force.changes(batches, GAP, RETENTION)
    }


def test_state_size_is_bounded_for_long_lived_key():
    state = KeyState()
    take_in([state], [(n, 0, 1 + n * (GAP + 1)) for n in range(10_000)])
    assert state.visits == 10_000
    assert len(state.starts) <= RETENTION // GAP + 3


def test_state_is_unchanged_for_key_without_pings():
    states = [KeyState(), KeyState(), KeyState()]
    take_in(states, [(0, 0, 10), (0, 2, 11), (0, 0, 12)])
    assert [state.stay_ms for state in states] == [2, 0, 0]
    assert states[1] == KeyState()


def test_ping_from_earlier_batch_is_processed_with_latest_batch():
    state = KeyState()
    take_in([state], [(1, 0, 50), (2, 0, 90)])
    assert take_in([state], [(0, 0, 29), (0, 0, 48)]) == [
        [[0, 2, 0, 2, 2]],
        [[0, 2, 29, 1, 50]],
    ]


@HYPOTHESIS_SETTINGS
@given(BATCHES_PER_KEY, BATCHES_PER_KEY, st.integers(1, 20))
def test_slicing_preserves_results_with_out_of_order_batches(
    first_batches, second_batches, slice_size
):
    unsliced_states, sliced_states = ([KeyState() for _ in range(3)] for _ in range(2))
    for pings in map(by_batch, (first_batches, second_batches)):
        expected = take_in(unsliced_states, pings)
        with patch("tarry.streaming.key_state._PINGS_PER_SLICE", slice_size):
            assert take_in(sliced_states, pings) == expected
        assert sliced_states == unsliced_states


def test_hot_key_alert_peak_memory_is_below_input_size():
    indices = np.arange(1_000_000)
    pings = np.array((indices * 0, indices, 1 + 2 * indices, indices * 0 + 1))
    state = KeyState()
    tracemalloc.start()
    try:
        changes, _expired = apply_pings(
            [state], pings, GAP, RETENTION, reaching_ms=1_000_000
        )
        _current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert changes.T.tolist() == [[0, 500_000, 2, 0, 1_000_000]]
    assert state.stay_ms == 1_999_998
    assert peak_bytes < pings.nbytes
