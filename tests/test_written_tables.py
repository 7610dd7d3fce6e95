"""Tests for batch job output tables and idempotent reruns."""

import pytest

from tarry.operators import saved_state
from tarry.plans import history_sql, ingest_sql
from tarry.plans.catalog import all_jobs
from tarry.plans.shared_sql import SAVED_HISTORY, VALID_PINGS
from tarry.settings import KEY_COLUMNS, POSITION_COLUMNS
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.doubles import FolderKeyValueStore


@pytest.fixture
def run(spark, odd_dir, store):
    return lambda name, **options: all_jobs()[name](
        spark, odd_dir, str(store.path), **options
    )


def read_all_tables(store):
    return {name: collect_sorted_rows(store.read(name)) for name in store.tables()}


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("dwell_backfill_job", ["quarantine", "totals"]),
        ("dwell_daily_snapshot", ["snapshots"]),
        ("late_dropped", ["expired"]),
        ("message_quarantine", ["quarantine", "reasons"]),
        ("offset_ledger_upsert", ["ledger"]),
    ],
)
def test_rerun_is_idempotent(run, store, name, tables):
    run(name)
    first_run_tables = read_all_tables(store)
    run(name)
    assert list(first_run_tables) == tables and all(first_run_tables.values())
    assert read_all_tables(store) == first_run_tables


def test_visit_table_excludes_superseded_visits(run, store, odd_dir):
    run("visit_table_merge")
    rerun_result = run("visit_table_merge")
    expected_sql = (
        f"SELECT id, mac, start_ms, end_ms FROM ({history_sql.VISIT_TABLE_MERGE})"
    )
    assert_matches_sql(store.read("visits"), expected_sql, odd_dir)
    assert collect_sorted_rows(rerun_result.select("action").distinct()) == [
        ("unchanged",)
    ]


def test_quarantined_messages_are_recovered_or_left_unchanged(run, store, odd_dir):
    run("quarantine_replay")
    recovered = set(
        collect_sorted_rows(store.read("recovered").select(*POSITION_COLUMNS))
    )
    original_rows = collect_sorted_rows(run_sql(ingest_sql.MESSAGE_QUARANTINE, odd_dir))
    assert recovered
    assert collect_sorted_rows(store.read("quarantine")) == [
        row for row in original_rows if row[:3] not in recovered
    ]


def test_every_stored_total_is_migrated_or_flagged_for_review(run, store):
    entries = collect_sorted_rows(run("store_key_migration"))
    valid_entries = [
        row for row in entries if row[1] == "resolved" and row[-1] is not None
    ]
    assert collect_sorted_rows(store.read("totals")) == sorted(
        row[3:] for row in valid_entries
    )
    assert collect_sorted_rows(store.read("review")) == [
        row for row in entries if row not in valid_entries
    ]


def test_purge_is_idempotent(run):
    purged = run("state_history_purge")
    assert collect_sorted_rows(saved_state.purge_expired_times(purged)) == [
        (*row[:-1], 0) for row in collect_sorted_rows(purged)
    ]


def test_exported_state_satisfies_invariants(run):
    assert saved_state.find_invariant_violations(run("key_state_export")).isEmpty()


def test_merged_state_retains_last_four_hours_of_both_inputs(run, store, odd_dir):
    run("state_merge")
    merged = store.read("key_states")
    violations = (
        saved_state.find_invariant_violations(merged).select("problem").distinct()
    )
    assert set(collect_sorted_rows(violations)) <= {("empty",), ("stay_too_low",)}
    expected_sql = f"""
    FROM (SELECT id, mac, event_ms FROM ({VALID_PINGS}) UNION {SAVED_HISTORY})
    QUALIFY max(event_ms) OVER (PARTITION BY id, mac) - event_ms <= 14400000
    """
    assert_matches_sql(
        merged.selectExpr(*KEY_COLUMNS, "explode(times) AS event_ms"),
        expected_sql,
        odd_dir,
    )


def test_rebuilt_store_is_published_with_colliding_keys_summed(
    spark, odd_dir, run, tmp_path
):
    client = FolderKeyValueStore(tmp_path / "totals")
    entries = run("dwell_store_rebuild", connect=client.connect)
    totals = all_jobs()["dwell_total"](spark, odd_dir).select(*KEY_COLUMNS, "stay_ms")
    dwell_by_key = {row[:2]: row[2] for row in collect_sorted_rows(totals)}
    assert client.content() == dict(collect_sorted_rows(entries))
    assert client.content()["a-b-c"] == str(
        dwell_by_key["a", "b-c"] + dwell_by_key["a-b", "c"]
    )
