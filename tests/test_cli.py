"""Test the CLI against an archived message log."""

import logging
import re
from pathlib import Path

import pytest

from tarry import cli
from tarry.operators.totals_store import to_store_entries
from tarry.plans import dwell_sql, streams_sql
from tarry.plans.catalog import all_jobs
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.doubles import FolderKeyValueStore


@pytest.fixture
def consume(spark, odd_dir, store):
    def run(command, *options):
        source_args = ["--archive", f"{odd_dir}/ping_messages.parquet", "--once"]
        cli.main(
            [
                command,
                "page-pings",
                "--output",
                str(store.path),
                *source_args,
                *options,
            ],
            spark,
        )

    return run


@pytest.mark.parametrize("command", ["dwell", "offsets", "ingest"])
def test_missing_topic_prints_hint_without_starting_spark(command, capsys, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    cli.main([command])
    assert "Name the topic" in capsys.readouterr().out


def test_lists_every_job_with_description(capsys):
    cli.main(["jobs"])
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(all_jobs())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert re.findall(r"(?m)^\*\*`(\w+)`", guide) == list(all_jobs())


def test_dwell_output_can_be_queried_and_exported(
    spark, odd_dir, store, consume, tmp_path, capsys, monkeypatch
):
    consume("dwell", "--state-partitions", "2")
    totals_df = store.read("totals").select("id", "mac", "stay_ms", "max_event_ms")
    assert_matches_sql(totals_df, streams_sql.DWELL_STREAM_JOB, odd_dir)
    assert store.tables() == ["expired", "offsets", "quarantine", "ranges", "totals"]

    cli.main(["show", str(store.path), "totals", "--where", "id = 'a-b'"], spark)
    assert capsys.readouterr().out.count("|a-b") == 1
    state_path = str(tmp_path / "state")
    offsets_path = str(tmp_path / "offsets")
    cli.main(["export-state", str(store.path), state_path, offsets_path], spark)
    exported_df = spark.read.parquet(state_path).select(
        "id", "mac", "stay_ms", "max_ms"
    )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(totals_df)
    assert collect_sorted_rows(spark.read.parquet(offsets_path)) == collect_sorted_rows(
        store.read("offsets")
    )

    client = FolderKeyValueStore(tmp_path / "flushed")
    redis_args = ["--totals-redis", "redis://example.invalid/5"]
    monkeypatch.setattr(cli, "redis_connector", lambda _url: client.connect)
    cli.main(["republish", str(store.path), *redis_args], spark)
    assert client.content() == dict(collect_sorted_rows(to_store_entries(totals_df)))
    for source_args in (redis_args, ["--output", str(store.path)]):
        cli.main(["lookup", "a-b-c", *source_args], spark)
        assert f"|true |{client.content()['a-b-c']}" in capsys.readouterr().out

    with pytest.raises(ValueError, match="was started with"):
        consume("dwell", "--gap-ms", "1000")


def test_offsets_are_loaded_logged_and_committed(
    odd_dir, consume, tmp_path, monkeypatch, caplog
):
    client = FolderKeyValueStore(tmp_path / "offsets")
    client.mset(dict(collect_sorted_rows(run_sql("FROM offset_store", odd_dir))))
    monkeypatch.setattr(cli, "redis_connector", lambda _url: client.connect)
    with caplog.at_level(logging.INFO, "tarry"):
        consume("offsets", "--offsets-redis", "redis://example.invalid/2")
    assert "{0: 60, 2: 99999, 10: 8589934632}" in caplog.text
    expected = collect_sorted_rows(run_sql(streams_sql.OFFSET_TRACKING_JOB, odd_dir))
    assert client.content() == {key: value for key, value, _advanced in expected}


def test_ingest_can_accept_free_form_times(store, consume):
    consume("ingest", "--free-form-times")
    quarantined_df = store.read("quarantine").where("reason = 'bad_time'")
    assert quarantined_df.where("msg_value LIKE '%03/1_/2025%'").isEmpty()
    assert not quarantined_df.isEmpty() and not store.read("pings").isEmpty()


def test_run_writes_job_result(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(["run", "dwell_total", small_dir, "--result", result_path], spark)
    assert_matches_sql(
        spark.read.parquet(result_path), dwell_sql.DWELL_TOTAL, small_dir
    )


def test_run_parses_typed_parameters_and_rejects_unknown_ones(spark, odd_dir, store):
    command = ["run", "offset_rewind", odd_dir, "--output", str(store.path)]
    cli.main([*command, "--set", "moment", "2020-01-01T00:00Z"], spark)
    assert ("page-pings-2", "900") in collect_sorted_rows(store.read("offsets"))
    with pytest.raises(ValueError, match="not .*gap_ms"):
        cli.main([*command, "--set", "gap_ms", "1"], spark)
