"""Column expressions that compute dwell time from a single gap or an array of timestamps."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    greatest,
    least,
    lit,
    size,
    sort_array,
    when,
    zip_with,
)

from tarry.settings import GAP_MS


def gap_to_dwell(gap: Column, gap_ms: int = GAP_MS) -> Column:
    """Return `gap` if it is at most `gap_ms`, or 0 if it is longer or null."""
    return when(gap <= gap_ms, gap).otherwise(0)


def normalize_times(times: Column | str) -> Column:
    """Return an array's distinct positive timestamps in ascending order."""
    return sort_array(array_distinct(F.filter(times, lambda time: time > 0)))


def array_gaps(times: Column | str) -> Column:
    """Return the differences between consecutive array elements."""
    num_gaps = greatest(size(times) - 1, lit(0))
    return zip_with(
        F.slice(times, 1, num_gaps), F.slice(times, 2, num_gaps), lambda a, b: b - a
    )


def array_dwell(sorted_times: Column | str, gap_ms: int = GAP_MS) -> Column:
    """Return the total dwell time for an ascending array of timestamps."""
    zero = lit(0).cast("long")
    return aggregate(
        array_gaps(sorted_times),
        zero,
        lambda total, gap: total + gap_to_dwell(gap, gap_ms),
    )


def array_visit_count(times: str, gap_ms: int = GAP_MS) -> Column:
    """Count the visits in an ascending array of distinct timestamps."""
    long_gaps = F.filter(array_gaps(times), lambda gap: gap > gap_ms)
    return (least(size(times), lit(1)) + size(long_gaps)).cast("long")


def register_sql_function(spark: SparkSession) -> None:
    """Register the SQL function `dwell_ms(times [, gap_ms])`. `times` need not be sorted."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            dwell_ms(times ARRAY<BIGINT>, gap_ms BIGINT DEFAULT {GAP_MS})
        RETURNS BIGINT
        RETURN aggregate(
            sort_array(filter(times, t -> t > 0)),
            named_struct('total', 0L, 'previous', CAST(NULL AS BIGINT)),
            (seen, t) -> named_struct(
                'total', seen.total + if(t - seen.previous <= gap_ms, t - seen.previous, 0L),
                'previous', t),
            seen -> seen.total)
        """)
