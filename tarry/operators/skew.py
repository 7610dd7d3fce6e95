"""Skew detection and joins that spread hot keys across tasks."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
)

# Session config keys and their defaults.
BROADCAST_LIMIT_SETTING = "spark.tarry.broadcastLimitBytes"
ROWS_PER_SALT_SETTING = "spark.tarry.rowsPerLane"
TASK_BYTES_SETTING = "spark.tarry.inputBytesPerTask"
_DEFAULTS = {
    BROADCAST_LIMIT_SETTING: 32 << 20,
    ROWS_PER_SALT_SETTING: 10_000,
    TASK_BYTES_SETTING: 8 << 20,
}

_MAX_SKEWED_KEYS = 100_000
_MAX_TASKS = 100_000
_BLOOM_WORDS_PER_PAGE = 64


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def get_rows_per_salt(df: DataFrame) -> int:
    """Return the number of rows per salt bucket configured in the session of `df`."""
    return _get_int_setting(df, ROWS_PER_SALT_SETTING)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, coarse: Sequence[str] = ()
) -> DataFrame | None:
    """Find keys with too many rows for one task, and the salt count (`key_lanes`) each needs.

    The salt bucket size is at least 1/100,000 of all rows and keys are hashed, so the result has
    at most 100,000 fixed-width rows, regardless of input size or key width.

    Rows are first counted by `coarse`, a low-cardinality subset of `keys`. Returns None if those
    counts already rule out skew.
    """
    total_count, max_count = (
        df.groupBy(*coarse).count().agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_salt = max(get_rows_per_salt(df), (total_count or 0) / _MAX_SKEWED_KEYS)
    if (max_count or 0) <= rows_per_salt:
        return None
    return (
        df.groupBy(xxhash64(*keys).alias("key_hash"))
        .agg(ceil(count("*") / rows_per_salt).alias("key_lanes"), *aggregates)
        .where(col("key_lanes") > 1)
    )


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], skewed_keys_df: DataFrame
) -> DataFrame:
    """Add the columns from `find_skewed_keys`. Other keys get one salt and null aggregates."""
    return (
        df.withColumn("key_hash", xxhash64(*keys))
        .join(broadcast(skewed_keys_df), "key_hash", "left")
        .fillna({"key_lanes": 1})
        .drop("key_hash")
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a table scan or a projection of one, else 0."""
    plan = source = df._jdf.queryExecution().optimizedPlan()
    while source.nodeName() == "Project":
        source = source.child()
    return (
        int(str(plan.stats().sizeInBytes()))
        if source.nodeName() == "LogicalRelation"
        else 0
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count from the size of the source files, without reading any rows.

    Returns None if the input is small enough for one task per core.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    tables = (source for source in sources if source.nodeName() == "LogicalRelation")
    input_bytes = sum(table.relation().sizeInBytes() for table in tables)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        input_bytes / (cores * _get_int_setting(df, TASK_BYTES_SETTING))
    )
    return min(tasks_per_core * cores, _MAX_TASKS) if tasks_per_core > 1 else None


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size.

    Spark only coalesces the configured shuffle partitions, based on their compressed size. A task
    that repeatedly sorts and groups narrow rows needs many times that much memory.
    """
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def fits_broadcast(df: DataFrame, as_widest: bool = False) -> bool:
    """Check whether the uncompressed size of `df` is within the session's broadcast limit.

    With `as_widest`, every row is sized as the widest, for values that may later move between rows.
    The scan is skipped if the table's file size already exceeds the limit.
    """
    limit_bytes = _get_int_setting(df, BROADCAST_LIMIT_SETTING)
    if _estimate_input_bytes(df) > limit_bytes:
        return False
    row_bytes = octet_length(to_json(struct("*")))
    total_bytes = df.agg(
        count("*") * F.max(row_bytes) if as_widest else F.sum(row_bytes)
    ).first()[0]
    return (total_bytes or 0) <= limit_bytes


def bloom_prefilter(
    df: DataFrame, keys: Sequence[Column | str], filter_keys_df: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop rows whose `keys` are not in `filter_keys_df` before any shuffle.

    This is only an optimization, as false positives can remain. The filter is capped at a quarter
    of the broadcast limit regardless of key count, so the false positive rate is negligible up to
    a few million keys and rises beyond that.
    """
    page_bytes = 8 * _BLOOM_WORDS_PER_PAGE
    page_index_bits = (
        _get_int_setting(df, BROADCAST_LIMIT_SETTING) // page_bytes // 8
    ).bit_length()

    def get_bloom_position(key_hash: Column) -> list[Column]:
        """Map a hash to its filter page, its 64-bit word within that page, and its bit mask."""
        word_index, *bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (34, 40, 46, 52, 58)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return [
            key_hash.bitwiseAND((1 << page_index_bits) - 1).alias("sieve_page"),
            word_index.alias("sieve_word"),
            reduce(Column.bitwiseOR, bit_masks).alias("sieve_bits"),
        ]

    word_indices = sequence(lit(0), lit(_BLOOM_WORDS_PER_PAGE - 1))
    bloom_df = (
        filter_keys_df.select(*get_bloom_position(xxhash64(*filter_keys_df.columns)))
        .groupBy("sieve_page", "sieve_word")
        .agg(bit_or("sieve_bits").alias("bits"))
        .groupBy("sieve_page")
        .agg(
            map_from_entries(collect_list(struct("sieve_word", "bits"))).alias("words")
        )
        .select(
            "sieve_page",
            transform(word_indices, lambda i: col("words")[i]).alias("sieve"),
        )
    )
    return (
        df.select("*", *get_bloom_position(xxhash64(*keys)))
        .join(broadcast(bloom_df), "sieve_page")
        .where("sieve[sieve_word] & sieve_bits = sieve_bits")
        .select(*df.columns)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `left_df` to a `right_df` of any size; `how` is `inner` or `left`.

    Left rows with a skewed key, including a null key, are salted by a hash of `spread_by`, and the
    matching right rows are replicated for each salt. Spark's AQE skew handling uses join input
    size, so it misses narrow rows that each match a wide row or many rows. `left_df` is counted
    first, so it should be cheap to recompute.
    """
    on = list(on)
    skewed_keys_df = find_skewed_keys(left_df, on)
    if skewed_keys_df is None:
        return left_df.join(right_df, on, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            with_salt_counts(df, on, skewed_keys_df)
            .withColumn("key_lane", salt)
            .drop("key_lanes")
        )

    salted_df = with_salt(left_df, pmod(F.hash(spread_by), "key_lanes"))
    replicated_df = with_salt(right_df, explode(sequence(lit(0), col("key_lanes") - 1)))
    return salted_df.join(replicated_df, [*on, "key_lane"], how).drop("key_lane")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    small: bool | None = None,
) -> DataFrame:
    """Left-join a possibly skewed `df` to a `lookup_df` with one row per key.

    Broadcasts the lookup if it fits the broadcast limit, and otherwise uses `salted_join`.
    Callers joining many lookups of the same size can check the size once and pass `small`.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), "left")
    return salted_join(df, lookup_df, on, spread_by, "left")
