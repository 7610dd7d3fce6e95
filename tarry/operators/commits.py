"""Audit committed offset ranges to check that each message was consumed exactly once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    last,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from tarry.functions.clock import HOUR_MS, bucket, floor_to
from tarry.functions.store_text import offset_key
from tarry.functions.time_text import get_time_parser
from tarry.operators.messages import decode, filter_valid_messages
from tarry.operators.running import (
    previous,
    split_skewed_blocks,
    sum_before,
    with_window_measures,
)
from tarry.operators.visits import compute_dwell_by_subset
from tarry.settings import (
    GAP_MS,
    KEY_COLUMNS,
    TOPIC_PARTITION_COLUMNS,
    POSITION_COLUMNS,
)

_COMMIT_ORDER = ["committed_at", "commit_id"]
_OFFSETS_PER_BLOCK = 1 << 16


def _hour_of(timestamp_col: str) -> Column:
    return floor_to(unix_millis(timestamp_col), HOUR_MS).alias("hour_start_ms")


def _last_until_offset() -> Column:
    return max_by("until_offset", struct(*_COMMIT_ORDER))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each partition's latest committed offset and flag whether it was rewound."""
    return commits.groupBy(offset_key().alias("store_key")).agg(
        _last_until_offset().cast("string").alias("store_value"),
        count("*").alias("writes"),
        (_last_until_offset() < F.max("until_offset")).alias("rewound"),
    )


def hourly_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute hourly consumer lag per partition: log end offset minus committed offset."""
    join_keys = [*TOPIC_PARTITION_COLUMNS, "hour_start_ms"]
    running_window = Window.partitionBy(*TOPIC_PARTITION_COLUMNS).orderBy(
        "hour_start_ms"
    )
    appended = messages.groupBy(*TOPIC_PARTITION_COLUMNS, _hour_of("appended_at")).agg(
        (F.max("msg_offset") + 1).alias("log_end_offset")
    )
    committed = commits.groupBy(*TOPIC_PARTITION_COLUMNS, _hour_of("committed_at")).agg(
        _last_until_offset().alias("committed_offset")
    )
    return (
        appended.join(committed, join_keys, "full")
        .select(
            *join_keys,
            F.max("log_end_offset").over(running_window).alias("log_end_offset"),
            last("committed_offset", ignorenulls=True)
            .over(running_window)
            .alias("committed_offset"),
        )
        .withColumn("lag_offsets", col("log_end_offset") - col("committed_offset"))
    )


def find_offset_discontinuities(commits: DataFrame) -> DataFrame:
    """Return commits that don't start where their partition's previous commit ended."""
    offset_delta = col("from_offset") - col("expected_offset")
    order_cols = ["committed_us", "commit_id"]
    timed_commits = commits.withColumns(
        {
            "hour_start_ms": _hour_of("committed_at"),
            "committed_us": unix_micros("committed_at"),
        }
    )
    timed_commits, block_cols = split_skewed_blocks(
        timed_commits, TOPIC_PARTITION_COLUMNS, "hour_start_ms", *order_cols
    )
    return (
        with_window_measures(
            timed_commits,
            TOPIC_PARTITION_COLUMNS,
            block_cols,
            order_cols,
            expected_offset=previous("until_offset"),
        )
        .where(offset_delta != 0)
        .select(
            "commit_id",
            *TOPIC_PARTITION_COLUMNS,
            "from_offset",
            "expected_offset",
            when(offset_delta < 0, "replay").otherwise("skip").alias("finding"),
            F.abs(offset_delta).alias("distance"),
        )
    )


def _explode_range_boundaries(ranges: DataFrame, delta_col: str) -> DataFrame:
    """Explode each non-empty range into two rows: `delta_col` is +1 at its start, -1 at its end."""
    boundaries = create_map("from_offset", lit(1), "until_offset", lit(-1))
    return ranges.where(col("from_offset") < col("until_offset")).select(
        *TOPIC_PARTITION_COLUMNS, explode(boundaries).alias("msg_offset", delta_col)
    )


def _with_delivery_counts(
    selected: DataFrame, messages: DataFrame, commits: DataFrame
) -> DataFrame:
    """Count the commits that cover each `selected` message and add a `skipped` flag.

    A message is skipped if it lies within its partition's committed span but no commit covers it.
    Counts come from a running sum over range boundaries interleaved with the messages, so
    overlapping or very wide ranges add no extra cost.
    """
    spans = commits.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
    )
    boundaries = (
        _explode_range_boundaries(commits, "commit_step")
        .unionByName(
            _explode_range_boundaries(spans, "span_step"), allowMissingColumns=True
        )
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.sum("commit_step").alias("commit_step"),
            F.sum("span_step").alias("span_step"),
        )
        .withColumn("is_message", lit(False))
    )

    def union_with_boundaries(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("is_message", lit(True))
            .unionByName(boundaries, allowMissingColumns=True)
            .withColumn("block", bucket("msg_offset", _OFFSETS_PER_BLOCK))
        )

    deliveries = zeroifnull("open_commits")
    return (
        with_window_measures(
            union_with_boundaries(selected.distinct()),
            TOPIC_PARTITION_COLUMNS,
            block=["block"],
            order=["msg_offset", "is_message"],
            summary_rows=union_with_boundaries(messages.select(*POSITION_COLUMNS)),
            open_commits=sum_before("commit_step"),
            open_spans=sum_before("span_step"),
        )
        .where("is_message")
        .select(
            *selected.columns,
            deliveries.alias("deliveries"),
            ((deliveries == 0) & col("open_spans").eqNullSafe(1)).alias("skipped"),
        )
    )


def audit_deliveries(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Count each partition's messages that were consumed once, repeatedly, or not at all."""
    deliveries = col("deliveries")
    return (
        _with_delivery_counts(messages.select(*POSITION_COLUMNS), messages, commits)
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            count_if(deliveries == 1).alias("once_messages"),
            count_if(deliveries > 1).alias("repeated_messages"),
            count_if("skipped").alias("skipped_messages"),
            count_if((deliveries == 0) & ~col("skipped")).alias("outside_messages"),
            F.max(deliveries).alias("max_deliveries"),
        )
    )


def repair_skipped(
    messages: DataFrame,
    commits: DataFrame,
    gap_ms: int = GAP_MS,
    free_form_times: bool = False,
) -> DataFrame:
    """For each key with skipped pings, compute dwell as consumed and with those pings restored."""
    skipped = col("skipped")
    decoded = decode(messages, get_time_parser(free_form_times))
    pings = filter_valid_messages(decoded).select(
        *POSITION_COLUMNS, *KEY_COLUMNS, "event_ms"
    )
    return (
        compute_dwell_by_subset(
            _with_delivery_counts(pings, messages, commits).where(
                skipped | (col("deliveries") > 0)
            ),
            subsets={"consumed_ms": ~skipped, "repaired_ms": lit(True)},
            sums={"skipped_pings": skipped.cast("int")},
            gap_ms=gap_ms,
        )
        .where(col("skipped_pings") > 0)
        .select(*KEY_COLUMNS, "skipped_pings", "consumed_ms", "repaired_ms")
    )
