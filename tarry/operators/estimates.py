"""Quantiles, distinct counts and frequent keys computed from mergeable summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_millis,
    xxhash64,
)

from tarry.functions.clock import bucket, delay_ms, utc_date
from tarry.operators.visits import find_visits
from tarry.settings import GAP_MS, KEY_COLUMNS

# 2^14 registers: a sketch of at most 16 kB with a standard error of 0.8%.
_SKETCH_PRECISION = 14
_SKETCH_MERGE_GROUPS = 1_024
_VALUES_PER_BIN = 1 << 16


def _received_day() -> Column:
    return utc_date(unix_millis("received_at")).alias("received_day")


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return each key's exact `median` of an integer column (the lower median for even counts).

    A coarse histogram locates the median's bin. Only that bin is then sorted, and it has at most
    65,536 distinct values regardless of the key's row count. If given, `weight` names a column of
    frequency weights.
    """
    binned = df.withColumn("bin", bucket(column, _VALUES_PER_BIN))
    count = (F.sum(weight) if weight else F.count("*")).alias("count")
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("count").over(key_window.orderBy("bin")) - col("count")
    median_bins = (
        binned.groupBy(*keys, "bin")
        .agg(count)
        .withColumn(
            "rank_in_bin",
            bucket(F.sum("count").over(key_window) + 1, 2) - preceding_count,
        )
        .where(col("rank_in_bin").between(1, col("count")))
        .drop("count")
    )
    return (
        binned.groupBy(*keys, "bin", column)
        .agg(count)
        .join(median_bins, [*keys, "bin"])
        .withColumn(
            "rank",
            F.sum("count").over(Window.partitionBy(*keys, "bin").orderBy(column)),
        )
        .where(col("rank") >= col("rank_in_bin"))
        .groupBy(*keys)
        .agg(F.min(column).alias("median"))
    )


def _approx_quantiles(
    df: DataFrame, key: str, column: str, quantiles: Mapping[str, float], accuracy: int
) -> DataFrame:
    """Estimate quantiles per key with a maximum rank error of about `count / accuracy`."""
    estimates = percentile_approx(column, list(quantiles.values()), accuracy)
    return df.groupBy(key).agg(
        F.count("*").alias("count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def visit_length_quantiles(pings: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Estimate the p50, p90 and p99 visit length per page, within 1% rank error."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    visits = find_visits(pings, gap_ms=gap_ms)
    return _approx_quantiles(
        visits, "id", "length_ms", quantiles, 1_000
    ).withColumnRenamed("count", "visits")


def delay_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate the p50, p99 and p99.9 delivery delay per day, within 0.05% rank error."""
    quantiles = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
    delays = pings.select(_received_day(), delay_ms().alias("delay_ms"))
    estimates = _approx_quantiles(delays, "received_day", "delay_ms", quantiles, 10_000)
    return estimates.withColumnRenamed("count", "ping_count")


def daily_visitor_sketches(pings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct devices per page and received day."""
    # Hash the MAC address first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("mac"), _SKETCH_PRECISION)
    return pings.groupBy("id", _received_day()).agg(sketch.alias("sketch"))


def estimate_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate each page's distinct visitors per day and across all days (period `all`)."""
    daily = sketches.select(
        "id", col("received_day").cast("string").alias("period"), "sketch"
    )
    overall = sketches.groupBy("id").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return daily.unionByName(overall).select(
        "id", "period", hll_sketch_estimate("sketch").alias("visitors")
    )


def find_hot_keys(pings: DataFrame, k: int) -> DataFrame:
    """Return the keys that account for at least `1 / k` of all pings, without shuffling all keys.

    A frequent-items sketch, merged in two stages, selects candidates. Its error is under half the
    threshold, so the top `2 * k` candidates include every hot key. Only those are counted exactly.
    """
    hashed = pings.withColumn("key_hash", xxhash64(*KEY_COLUMNS))
    max_items_tracked = 8 * k
    sketch = expr(f"approx_top_k_accumulate(key_hash, {max_items_tracked})")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * k})"
    )
    candidates = (
        hashed.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("pings"))
        .groupBy(lit(True))
        .agg(top_items["item"].alias("candidates"), F.sum("pings").alias("total_pings"))
        .select(explode("candidates").alias("key_hash"), "total_pings")
    )
    return (
        hashed.join(broadcast(candidates), "key_hash")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("ping_count"), F.max("total_pings").alias("total_pings")
        )
        .where(col("ping_count") * k >= col("total_pings"))
    )
