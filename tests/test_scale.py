"""Test scalability: data skew handling, column pruning, predicate pushdown and no Cartesian joins."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tarry.operators import dwell, history, lateness, page_links, skew, visits
from tarry.operators.marginal import with_added_dwell
from tarry.plans.catalog import all_jobs
from tarry.session import overridden
from tarry.settings import KEY_COLUMNS
from tarry.streaming.combine import pack_locally
from tests.compare import collect_sorted_rows
from tests.event_log import recorded

ROW_COUNT = 40_000
# Single-key skew patterns: pings spanning days, a burst lasting minutes, and duplicates of one ping.
HOT_KEY_EXPRS = ("id * 2 AS batch_id", "1 + id * 10000 AS event_ms")
BURST_EXPRS = ("id DIV 320 AS batch_id", "1 + id * 15 AS event_ms")
DUPLICATE_PING_EXPRS = ("7L AS batch_id", "1L AS event_ms")


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    conf = {
        skew.BROADCAST_LIMIT_SETTING: "0",
        skew.ROWS_PER_SALT_SETTING: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        yield


def create_hot_key_pings(spark, column_exprs):
    return spark.range(ROW_COUNT).selectExpr(
        "id AS ping_id", "'home' AS id", "'c' AS mac", *column_exprs
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of `df`."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        dwell.gaps,
        history.running_totals,
        lateness.explain_pings,
        lateness.marked_deliveries,
        lateness.per_ping_lateness,
        lambda df: with_added_dwell(df, KEY_COLUMNS, ["batch_id"]),
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    assert (
        get_max_partition_fraction(operator(create_hot_key_pings(spark, HOT_KEY_EXPRS)))
        < 0.2
    )


@pytest.mark.parametrize(
    "operator", [lateness.marked_deliveries, lateness.per_ping_lateness]
)
def test_burst_is_distributed_across_partitions(spark, operator):
    assert (
        get_max_partition_fraction(operator(create_hot_key_pings(spark, BURST_EXPRS)))
        < 0.2
    )


@pytest.mark.parametrize(
    "operator", [lateness.explain_pings, lateness.per_ping_lateness]
)
def test_retained_duplicates_are_distributed_across_partitions(spark, operator):
    assert (
        get_max_partition_fraction(
            operator(create_hot_key_pings(spark, DUPLICATE_PING_EXPRS))
        )
        < 0.2
    )


@pytest.mark.parametrize("operator", [lateness.explain_pings, lateness.compensations])
def test_hot_key_does_not_skew_any_shuffle_stage(spark, tmp_path, operator):
    with recorded(spark, tmp_path) as metrics:
        operator(create_hot_key_pings(spark, HOT_KEY_EXPRS)).toArrow()
    assert 0 < max(metrics.shuffled_rows) < 0.35 * ROW_COUNT


@pytest.mark.parametrize(
    "operator", [dwell.journeys, dwell.presence_time, page_links.transitions]
)
def test_device_with_many_pages_does_not_skew_any_shuffle_stage(
    spark, tmp_path, operator
):
    page_count = 100_000
    pings_df = spark.range(page_count).selectExpr(
        "string(id) id", "'c' AS mac", "1 + id % 7 AS event_ms"
    )
    with recorded(spark, tmp_path) as metrics:
        operator(pings_df).toArrow()
    assert 0 < max(metrics.shuffled_rows) < 0.25 * page_count


@pytest.mark.parametrize(
    "name", ["batch_compensation", "gateway_delivery_health", "late_marginal"]
)
def test_correction_jobs_scan_pings_at_most_twice(spark, small_dir, tmp_path, name):
    with recorded(spark, tmp_path) as metrics:
        all_jobs()[name](spark, small_dir).toArrow()
    assert 1 <= "".join(metrics.plans).count("/pings.parquet") <= 2


@pytest.mark.parametrize("columns", [HOT_KEY_EXPRS, BURST_EXPRS, DUPLICATE_PING_EXPRS])
def test_running_totals_parallelism_scales_with_input_size(spark, tmp_path, columns):
    input_dir = tmp_path / "pings"
    create_hot_key_pings(spark, columns).repartition(16).write.parquet(str(input_dir))
    pings_df = spark.read.parquet(str(input_dir))
    expected = collect_sorted_rows(history.running_totals(pings_df))
    input_bytes = sum(file.stat().st_size for file in input_dir.glob("*.parquet"))
    conf = {
        skew.TASK_BYTES_SETTING: str(
            input_bytes // (32 + spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.shuffle.partitions": "2",
    }
    with overridden(spark, conf), recorded(spark, tmp_path) as metrics:
        assert collect_sorted_rows(history.running_totals(pings_df)) == expected
    assert 0 < max(metrics.shuffled_rows) < 0.3 * ROW_COUNT


@pytest.mark.parametrize("key", ["home", None])
def test_skewed_join_key_is_distributed_across_partitions(spark, key):
    pings_df = create_hot_key_pings(spark, DUPLICATE_PING_EXPRS).withColumn(
        "id", lit(key).cast("string")
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('home', 1), ('shop', 2) AS t(id, value)"
    )
    joined_df = skew.join_lookup(
        pings_df.cache(), lookup_df, ["id"], spread_by="ping_id"
    )
    assert get_max_partition_fraction(joined_df) < 0.2
    assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
        (1 if key else None, ROW_COUNT)
    ]


def test_many_to_many_salted_join_emits_each_match_once(spark):
    left_df = spark.range(ROW_COUNT).selectExpr(
        "id AS ping_id", "if(id % 4 = 0, 'door', 'home') AS id"
    )
    right_df = spark.sql(
        "SELECT * FROM VALUES ('home', 1), ('home', 2), ('shop', 3) AS t(id, value)"
    )
    joined_df = skew.salted_join(left_df, right_df, ["id"], spread_by="ping_id")
    assert get_max_partition_fraction(joined_df) < 0.2
    assert collect_sorted_rows(joined_df.groupBy("value").count()) == [
        (1, 0.75 * ROW_COUNT),
        (2, 0.75 * ROW_COUNT),
    ]


@pytest.mark.parametrize(
    ("limit", "most_kept"), [(1 << 20, 4_010), (1 << 15, 4_500), (0, ROW_COUNT)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size_limit(
    spark, limit, most_kept
):
    with overridden(spark, {skew.BROADCAST_LIMIT_SETTING: str(limit)}):
        rows = collect_sorted_rows(
            skew.bloom_prefilter(
                spark.range(ROW_COUNT), ["id"], spark.range(0, ROW_COUNT, 10)
            )
        )
    assert (
        set(rows) >= {(n,) for n in range(0, ROW_COUNT, 10)} and len(rows) <= most_kept
    )


def test_hot_key_is_preaggregated_before_shuffle(spark):
    assert (
        visits.aggregate_time_buckets(
            create_hot_key_pings(spark, ["1 + id AS event_ms"])
        ).count()
        == 1
    )
    packed_df = pack_locally(
        create_hot_key_pings(spark, DUPLICATE_PING_EXPRS).coalesce(1),
        KEY_COLUMNS,
        ["event_ms"],
    )
    assert collect_sorted_rows(packed_df) == [("home", "c", [1], [10_000])] * 4


def test_dwell_total_prunes_columns_and_pushes_down_filter(spark, small_dir, capsys):
    plan = get_query_plan(all_jobs()["dwell_total"](spark, small_dir), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:string,mac:string,event_ms:bigint>"
    ]
    assert "GreaterThan(event_ms,0)" in plan


def test_point_lookup_pushes_down_filter(spark, small_dir, capsys):
    plan = get_query_plan(
        all_jobs()["dwell_point_lookup"](spark, small_dir, "a-c"), capsys
    )
    assert "EqualTo(store_key,a-c)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "batch_compensation",
        "dwell_lookup_as_of",
        "gap_limit_sensitivity",
        "late_marginal",
        "message_delivery_audit",
        "page_audience_overlap",
        "page_peak_occupancy",
        "retention_sensitivity",
        "skipped_offset_repair",
    ],
)
def test_range_and_pairwise_jobs_avoid_cartesian_joins_and_python_udfs(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(all_jobs()[name](spark, small_dir), capsys)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
