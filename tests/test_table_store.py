"""Tests for atomic multi-table commits and idempotent batch writes in TableStore."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tarry.sinks import compaction
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import append, replace, replace_partitions, upsert
from tests.compare import collect_sorted_rows


@pytest.fixture
def table(spark):
    def build_table(**values):
        rows_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
        return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(key, value)")

    return build_table


def test_upsert_updates_inserts_and_deletes_by_key(store, table):
    store.commit({"t": upsert(table(a=1, b=1, c=1), ["key"])})
    store.commit({"t": upsert(table(a=2, d=2), ["key"], removed=table(b=0))})
    assert collect_sorted_rows(store.read("t")) == [("a", 2), ("c", 1), ("d", 2)]
    assert collect_sorted_rows(store.read("t", version=1)) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_replace_does_not_modify_other_tables(store, table):
    store.commit({"t": append(table(a=1)), "u": append(table(a=1))})
    store.commit({"t": replace(table(b=2))})
    assert (
        collect_sorted_rows(store.read("t")),
        collect_sorted_rows(store.read("u")),
    ) == ([("b", 2)], [("a", 1)])


def test_replace_partitions_overwrites_only_matching_partitions(store, table):
    store.commit({"t": replace_partitions(table(a=1, b=2, c=2), "value")})
    store.commit({"t": replace_partitions(table(d=2, e=3), "value")})
    assert collect_sorted_rows(store.read("t")) == [("a", 1), ("d", 2), ("e", 3)]


def test_batch_commit_is_idempotent_after_reopening_store(spark, store, table):
    store.commit({"t": append(table(a=1))}, batch=("stream", 0))
    TableStore(spark, str(store.path)).commit(
        {"t": append(table(a=1))}, batch=("stream", 0)
    )
    store.commit({"t": append(table(b=1))}, batch=("another stream", 0))
    assert collect_sorted_rows(store.read("t")) == [("a", 1), ("b", 1)]


def test_failed_write_aborts_entire_commit(store, table):
    store.commit({"t": append(table(a=1))})
    failing_df = table(b=2).select(
        raise_error(lit("disk full")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            {"t": append(table(b=2)), "u": append(failing_df)}, batch=("stream", 0)
        )
    assert (store.tables(), collect_sorted_rows(store.read("t"))) == (["t"], [("a", 1)])
    store.commit({"t": append(table(b=2))}, batch=("stream", 0))
    assert collect_sorted_rows(store.read("t")) == [("a", 1), ("b", 2)]


def test_monotonic_upsert_ignores_lower_values(store, table):
    for values in ({"a": 5, "b": 5}, {"a": 4, "b": 6}):
        store.commit(
            {"t": upsert(table(**values), ["key"], never_lowering=col("value"))}
        )
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("b", 6)]


def test_single_version_keyed_table_is_read_without_shuffle(store, table, capsys):
    store.save("t", upsert(table(a=1), ["key"])).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_compaction_bounds_part_count_and_preserves_earlier_runs(
    spark, store, table, monkeypatch
):
    monkeypatch.setattr(compaction, "KEY_BUCKETS", 2)
    store.commit({"t": upsert(table(a=0, old=0, gone=0), ["key"])})
    compacting_store = TableStore(
        spark, str(store.path), compact_every=3, keep_versions=0
    )
    for value in range(1, 10):
        deletes = table(gone=0) if value == 1 else None
        compacting_store.commit({"t": upsert(table(a=value), ["key"], deletes)})
        assert collect_sorted_rows(store.read("t")) == [("a", value), ("old", 0)]
    parts = store.table("t").parts
    assert {part.value for part in parts} - {None} and min(
        part.version for part in parts
    ) > 3
    assert len(store.path.glob("v*/*/t/_SUCCESS")) < 10 and len(parts) <= 5
    assert collect_sorted_rows(store.read("t", version=1)) == [
        ("a", 0),
        ("gone", 0),
        ("old", 0),
    ]


def test_compaction_bounds_append_table_part_count(spark, store, table):
    compacting_store = TableStore(spark, str(store.path), compact_every=3)
    for value in range(30):
        compacting_store.commit({"t": append(table(a=value))}, batch=("stream", value))
        assert len(store.table("t").parts) <= 6
    compacting_store.commit({"t": append(table(a=29))}, batch=("stream", 29))
    assert collect_sorted_rows(store.read("t")) == [("a", value) for value in range(30)]
    assert len(store.read("t").inputFiles()) == 2


def test_table_is_readable_after_directory_rollover_at_version_1000(
    spark, store, table, tmp_path
):
    store.commit({"t": append(table(a=1))})
    version_group_dir = tmp_path / "output/v000000000"
    for version in range(2, 1_000):
        (version_group_dir / f"{version:03d}").mkdir()
        shutil.copy(
            version_group_dir / "001/manifest.json",
            version_group_dir / f"{version:03d}",
        )
    store.commit({"t": append(table(b=2))})
    reopened_store = TableStore(spark, str(store.path))
    assert reopened_store.version() == 1_000
    assert collect_sorted_rows(reopened_store.read("t")) == [("a", 1), ("b", 2)]


def test_reading_unknown_table_raises_key_error(store):
    with pytest.raises(KeyError, match="no table 'totals'"):
        store.read("totals")
