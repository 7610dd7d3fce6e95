"""Point-in-time dwell totals and visits, and the changes caused by later pings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    lead,
    lit,
    spark_partition_id,
    try_multiply,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from tarry.functions.clock import DAY_MS, MINUTE_MS, bucket, floor_to, utc_date
from tarry.functions.store_text import dwell_key
from tarry.operators.dwell import gaps
from tarry.operators.marginal import with_added_dwell
from tarry.operators.running import next_value, sum_before, with_window_measures
from tarry.operators.skew import (
    repartition_by_input_size,
    join_lookup,
    bloom_prefilter,
    estimate_partition_count,
)
from tarry.operators.stretches import with_fixed_batch_range
from tarry.operators.visits import (
    compute_dwell_by_subset,
    merge_spans,
    aggregate_time_buckets,
)
from tarry.settings import GAP_MS, KEY_COLUMNS
from tarry.workspace import materialize

VISIT_KEY = [*KEY_COLUMNS, "start_ms"]
_AS_OF_BLOCK_US = 30 * MINUTE_MS * 1_000
_SALT_BUCKETS_PER_BATCH = 16


def _added_dwell_per_arrival(
    time_buckets: DataFrame, arrival_col: str, gap_ms: int
) -> DataFrame:
    """Compute the incremental dwell of each time bucket for each value of `arrival_col`."""
    time_buckets = time_buckets.select(*KEY_COLUMNS, arrival_col, "start_ms", "end_ms")
    return with_added_dwell(
        time_buckets,
        KEY_COLUMNS,
        [arrival_col, "start_ms"],
        gap_ms,
        ("start_ms", "end_ms"),
    )


def _cells_per_batch(pings: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate pings into time buckets per batch.

    This barely reduces the row count, so large inputs are repartitioned before grouping. Salting
    spreads a hot key within one batch across tasks. A time bucket may then be split into several
    rows, which together add the same dwell.
    """
    if estimate_partition_count(pings) is None:
        return aggregate_time_buckets(pings, gap_ms=gap_ms, split_by=["batch_id"])
    salt = spark_partition_id() % _SALT_BUCKETS_PER_BATCH
    split_cols = ["batch_id", "lane"]
    salted_pings = pings.select(
        *KEY_COLUMNS, "batch_id", "event_ms", salt.alias("lane")
    )
    return aggregate_time_buckets(
        repartition_by_input_size(salted_pings, *KEY_COLUMNS, *split_cols),
        gap_ms=gap_ms,
        split_by=split_cols,
    )


def running_totals(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return each key's cumulative dwell after each of its batches, with its next batch ID."""
    increments = _added_dwell_per_arrival(
        _cells_per_batch(pings, gap_ms), "batch_id", gap_ms
    )
    per_batch = (
        repartition_by_input_size(
            with_fixed_batch_range(increments), *KEY_COLUMNS, "stretch"
        )
        .groupBy(*KEY_COLUMNS, "stretch", "batch_id")
        .agg(F.sum("added_ms").alias("added_ms"))
    )
    return with_window_measures(
        per_batch,
        KEY_COLUMNS,
        block=["stretch"],
        order=["batch_id"],
        earlier_ms=sum_before("added_ms"),
        next_batch_id=next_value("batch_id"),
    ).select(
        *KEY_COLUMNS,
        "batch_id",
        (zeroifnull("earlier_ms") + col("added_ms")).alias("stay_ms"),
        "added_ms",
        "next_batch_id",
    )


def daily_snapshots(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return every known key's end-of-day total for each day on which any ping was received."""
    pings = pings.withColumn("day", utc_date(unix_millis("received_at")))
    day_window = Window.partitionBy(*KEY_COLUMNS).orderBy("day")

    def is_in_effective_range(day: Column) -> Column:
        return (day >= col("day")) & (
            col("next_day").isNull() | (day < col("next_day"))
        )

    return (
        _added_dwell_per_arrival(
            aggregate_time_buckets(pings, gap_ms=gap_ms, split_by=["day"]),
            "day",
            gap_ms,
        )
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS, "day")
        .agg(F.sum("added_ms").alias("added_ms"))
        .withColumns(
            {
                "stay_ms": F.sum("added_ms").over(day_window),
                "next_day": lead("day").over(day_window),
            }
        )
        .withColumn("calendar", pings.agg(collect_set("day")).scalar())
        .withColumn(
            "snapshot_day", explode_outer(F.filter("calendar", is_in_effective_range))
        )
        .withColumn("active", col("snapshot_day") == col("day"))
        .select("snapshot_day", *KEY_COLUMNS, "stay_ms", "active")
    )


def _rises(pings: DataFrame, gap_ms: int) -> DataFrame:
    """Return the dwell increments for each store key, by both receive time and event time."""
    first_arrivals = pings.groupBy(*KEY_COLUMNS, "event_ms").agg(
        F.min(unix_micros("received_at")).alias("moment_us")
    )
    receive_time_increments = with_added_dwell(
        first_arrivals, KEY_COLUMNS, ["moment_us", "event_ms"], gap_ms
    ).select(
        dwell_key().alias("store_key"), "moment_us", col("added_ms").alias("known_rise")
    )
    event_time_increments = gaps(pings, gap_ms).select(
        dwell_key().alias("store_key"),
        try_multiply("event_ms", lit(1_000)).alias("moment_us"),
        col("counted_ms").alias("settled_rise"),
    )
    increments = receive_time_increments.unionByName(
        event_time_increments.dropna(), allowMissingColumns=True
    )
    return increments.withColumn("is_request", lit(False))


def totals_as_of(
    lookups: DataFrame, pings: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return the dwell total as of each past request, by both receive time and event time.

    Requests are unioned with their key's dwell increments and resolved with a running sum. For a
    hot key, the cost scales with the sum of its request and ping counts rather than their product.
    """
    join_keys = ["store_key", "moment_us"]
    requests = lookups.withColumn("moment_us", unix_micros("requested_at"))
    distinct_requests = (
        requests.select(*join_keys, lit(True).alias("is_request")).dropna().distinct()
    )
    pings = bloom_prefilter(pings, [dwell_key()], lookups.select("store_key"))
    increments = materialize(_rises(pings, gap_ms))
    timeline = increments.unionByName(distinct_requests, allowMissingColumns=True)
    totals = with_window_measures(
        timeline.withColumn("block", bucket("moment_us", _AS_OF_BLOCK_US)),
        ["store_key"],
        block=["block"],
        order=["moment_us", "is_request"],
        known_ms=sum_before("known_rise"),
        settled_ms=sum_before("settled_rise"),
    ).where("is_request")
    totals = materialize(totals.select(*join_keys, "known_ms", "settled_ms"))
    requests_with_totals = join_lookup(
        requests, totals, join_keys, spread_by="request_id"
    )
    return requests_with_totals.select("request_id", "known_ms", "settled_ms")


def daily_page_dwell(
    pings: DataFrame, subsets: dict[str, Column], gap_ms: int = GAP_MS
) -> DataFrame:
    """Compute each page's dwell per UTC day (`day_start_ms`) for several subsets of the pings.

    Days are computed independently: a gap that spans midnight counts toward neither day.
    """
    pings_with_day = pings.withColumn("day_start_ms", floor_to("event_ms", DAY_MS))
    return (
        compute_dwell_by_subset(
            pings_with_day, subsets, keys=[*KEY_COLUMNS, "day_start_ms"], gap_ms=gap_ms
        )
        .groupBy("id", "day_start_ms")
        .agg(*(F.sum(name).alias(name) for name in subsets))
    )


def find_restated_days(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return the daily page totals that were increased by pings received after the day ended."""
    is_on_time = unix_millis("received_at") - col("day_start_ms") < DAY_MS
    return (
        daily_page_dwell(
            pings, {"reported_ms": is_on_time, "final_ms": lit(True)}, gap_ms
        )
        .withColumn("correction_ms", col("final_ms") - col("reported_ms"))
        .where(col("correction_ms") != 0)
    )


def merge_into_visits(
    existing_visits: DataFrame, pings: DataFrame, gap_ms: int = GAP_MS
) -> DataFrame:
    """Incrementally merge new pings into a visits table without reading historical pings.

    Returns every visit after the merge, with the number of existing visits it contains
    (`old_visits`) and the merge `action`: inserted, joined, extended or unchanged.
    """
    bounds = ["start_ms", "end_ms"]
    duration = col("end_ms") - col("start_ms")
    existing_count = col("old_visits")
    spans = existing_visits.select(
        *KEY_COLUMNS, *bounds, duration.alias("old_length_ms")
    ).unionByName(
        aggregate_time_buckets(pings, gap_ms=gap_ms).select(*KEY_COLUMNS, *bounds),
        allowMissingColumns=True,
    )
    action = (
        when(existing_count == 0, "inserted")
        .when(existing_count > 1, "joined")
        .when(duration == col("old_length_ms"), "unchanged")
        .otherwise("extended")
    )
    return merge_spans(
        spans,
        KEY_COLUMNS,
        gap_ms,
        count("old_length_ms").alias("old_visits"),
        F.max("old_length_ms").alias("old_length_ms"),
    ).select(*KEY_COLUMNS, *bounds, "old_visits", action.alias("action"))
