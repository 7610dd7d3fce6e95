"""Batch ranges: consecutive batches of a key that one task processes in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tarry.functions.clock import floor_to
from tarry.operators.skew import find_skewed_keys, with_salt_counts
from tarry.settings import KEY_COLUMNS

_BATCHES_PER_RANGE = 128


def with_fixed_batch_range(df: DataFrame) -> DataFrame:
    """Add `stretch`, the first batch ID of a fixed range covering about ten minutes."""
    return df.withColumn("stretch", floor_to("batch_id", _BATCHES_PER_RANGE))


class BatchRanges:
    """Assigns pings to fixed-size batch ranges, or to single batches where a key is skewed."""

    def __init__(self, pings: DataFrame) -> None:
        fixed_ranges_df = with_fixed_batch_range(pings)
        self._crowded = find_skewed_keys(
            fixed_ranges_df, [*KEY_COLUMNS, "stretch"], coarse=["stretch"]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the batch range column `stretch` to the pings or a DataFrame derived from them."""
        df = with_fixed_batch_range(df)
        if self._crowded is None:
            return df
        first_batch = when(col("key_lanes") > 1, col("batch_id")).otherwise(
            col("stretch")
        )
        salt_counts_df = with_salt_counts(df, [*KEY_COLUMNS, "stretch"], self._crowded)
        return salt_counts_df.withColumn("stretch", first_batch).drop("key_lanes")
