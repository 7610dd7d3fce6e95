"""Key formatting and value parsing for the key-value stores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when


def dwell_key() -> Column:
    """Build the `<id>-<mac>` key. Either part may contain hyphens, so keys can collide."""
    return concat("id", lit("-"), "mac")


def offset_key() -> Column:
    """Build the `<topic>-<partition_no>` key."""
    return concat("topic", lit("-"), col("partition_no").cast("string"))


def parse_stored_number(column: str = "store_value") -> Column:
    """Parse a stored value of 1 to 18 ASCII digits as a long; return null for anything else."""
    text = col(column)
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long"))
