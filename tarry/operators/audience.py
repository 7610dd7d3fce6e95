"""Page and audience reports derived from visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    row_number,
    struct,
)

from tarry.functions.clock import DAY_MS, HOUR_MS, bucket, floor_to, overlapping_periods
from tarry.operators.visits import (
    compute_dwell_per_key,
    find_visits,
    with_span_gaps,
    aggregate_time_buckets,
)
from tarry.settings import GAP_MS, KEY_COLUMNS


def _visits_by_start_day(pings: DataFrame, gap_ms: int) -> DataFrame:
    visits = find_visits(pings, gap_ms=gap_ms)
    return visits.withColumn("day_start_ms", floor_to("start_ms", DAY_MS))


def _with_page_share(selected_keys: DataFrame, all_keys: DataFrame) -> DataFrame:
    """Add each selected key's share of its page's total dwell."""
    page_totals = all_keys.groupBy("id").agg(F.sum("stay_ms").alias("page_ms"))
    share = col("stay_ms") / col("page_ms")
    return (
        selected_keys.join(page_totals, "id")
        .withColumn("page_share", share)
        .drop("page_ms")
    )


def daily_engagement(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Aggregate visits, bounces, visitors and dwell by page and visit start day."""
    return (
        _visits_by_start_day(pings, gap_ms)
        .groupBy("id", "day_start_ms")
        .agg(
            count("*").alias("visits"),
            count_if(col("length_ms") == 0).alias("bounces"),
            count_distinct("mac").alias("visitors"),
            count_if(col("visit_no") == 1).alias("new_visitors"),
            F.sum("length_ms").alias("stay_ms"),
            F.max("length_ms").alias("longest_ms"),
        )
    )


def rank_top_visitors(
    pings: DataFrame, top_n: int = 10, gap_ms: int = GAP_MS
) -> DataFrame:
    """Return the `top_n` visitors of each page, ranked by dwell.

    Spark also applies the limit on `place` before the shuffle, so a page's task receives only the
    top rows from each partition rather than all of the page's visitors.
    """
    key_dwell = compute_dwell_per_key(pings, gap_ms=gap_ms).where(col("stay_ms") > 0)
    rank_window = Window.partitionBy("id").orderBy(desc("stay_ms"), "mac")
    ranked = key_dwell.select(
        "id", row_number().over(rank_window).alias("place"), "mac", "stay_ms"
    )
    return _with_page_share(ranked.where(col("place") <= top_n), key_dwell)


def find_resident_devices(
    pings: DataFrame,
    long_day_ms: int = 3 * HOUR_MS,
    min_long_days: int = 3,
    gap_ms: int = GAP_MS,
) -> DataFrame:
    """Find devices with long daily dwell on a page on several days. Gaps count on their end day."""
    pings_with_day = pings.withColumn("day", bucket("event_ms", DAY_MS))
    per_key = (
        with_span_gaps(
            aggregate_time_buckets(pings_with_day, gap_ms=gap_ms, split_by=["day"]),
            gap_ms=gap_ms,
        )
        .groupBy(*KEY_COLUMNS, "day")
        .agg(F.sum("stay_ms").alias("stay_ms"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            count_if(col("stay_ms") >= long_day_ms).alias("long_days"),
            F.sum("stay_ms").alias("stay_ms"),
        )
    )
    return _with_page_share(per_key.where(col("long_days") >= min_long_days), per_key)


def peak_occupancy(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Return peak concurrent visitors per page and day, and when the peak was first reached.

    A visit emits an entry event in every hour it overlaps, so a busy page's sweep line can be
    partitioned by hour. Within the same millisecond, entries are ordered before exits.
    """
    events = create_map(
        lit(1), greatest("start_ms", "hour_start_ms"), lit(-1), "end_ms"
    )
    running_window = Window.partitionBy("id", "hour_start_ms").orderBy(
        "at_ms", desc("step")
    )
    return (
        find_visits(pings, gap_ms=gap_ms)
        .withColumn(
            "hour_start_ms", explode(overlapping_periods("start_ms", "end_ms", HOUR_MS))
        )
        .select("id", "hour_start_ms", explode(events).alias("step", "at_ms"))
        .groupBy("id", "hour_start_ms", "at_ms", "step")
        .agg(F.sum("step").alias("change"))
        .withColumn("present", F.sum("change").over(running_window))
        .groupBy("id", floor_to("hour_start_ms", DAY_MS).alias("day_start_ms"))
        .agg(
            F.max("present").alias("peak_visitors"),
            min_by("at_ms", struct(-col("present"), "at_ms")).alias("peak_at_ms"),
        )
    )


def cohort_retention(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first-seen day."""
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day_ms"))
    days_later = bucket(col("day_start_ms") - col("cohort_day_ms"), DAY_MS)
    return (
        _visits_by_start_day(pings, gap_ms)
        .groupBy("mac", "day_start_ms")
        .agg(F.sum("length_ms").alias("stay_ms"))
        .withColumn(
            "cohort_day_ms", F.min("day_start_ms").over(Window.partitionBy("mac"))
        )
        .groupBy("cohort_day_ms", days_later.alias("days_later"))
        .agg(count("*").alias("visitors"), F.sum("stay_ms").alias("stay_ms"))
        .withColumn("return_rate", col("visitors") / cohort_size)
    )
