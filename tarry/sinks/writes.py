"""Write operations that a commit can apply to a `TableStore` table, and snapshot reads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType


class Part(NamedTuple):
    """A directory of data files belonging to a table.

    Attributes:
        value: The partition value, or the key bucket in a keyed table; None if it has neither.
        version: The version of the commit that wrote it.
        merges: The number of times its rows have been compacted into a larger part.
        size: The size in bytes.
    """

    folder: str
    value: str | None
    version: int
    merges: int
    size: int


@dataclass(frozen=True)
class Write:
    """A write operation on a single table within a commit.

    Attributes:
        layout: The `Table` fields that this write sets.
        filed_by: An expression that computes the `Part.value` of each row.
        supersedes: A predicate on an existing part and the new parts; True drops the existing one.
    """

    rows: DataFrame
    layout: Mapping[str, object]
    filed_by: Column | None = None
    supersedes: Callable[[Part, Sequence[Part]], bool] = lambda _part, _new_parts: False
    merges: int = 0

    def stamped(self, version: int) -> DataFrame:
        """Add any missing metadata columns needed to deduplicate rows by key."""
        defaults = {
            "_rank": lit(None).cast("long"),
            "_version": lit(version).cast("long"),
            "_removed": lit(False),
        }
        existing_cols = self.rows.columns
        return self.rows.withColumns(
            {k: v for k, v in defaults.items() if k not in existing_cols}
        )


def _build_layout(
    key: Sequence[str] = (), partition: str | None = None
) -> dict[str, object]:
    return {"key": list(key), "partition": partition}


def append(df: DataFrame, partition: str | None = None) -> Write:
    """Append rows, optionally partitioned by the `partition` column."""
    return Write(
        df, _build_layout(partition=partition), col(partition) if partition else None
    )


def upsert(
    df: DataFrame,
    key: Sequence[str],
    removed: DataFrame | None = None,
    never_lowering: Column | None = None,
) -> Write:
    """Insert or replace one row per key, and delete the other keys listed in `removed`.

    If `never_lowering` is set, a row never replaces one written with a higher value of it.
    """
    df = df.withColumn("_removed", lit(False))
    if never_lowering is not None:
        df = df.withColumn("_rank", never_lowering.cast("long"))
    if removed is not None:
        tombstones = removed.select(*key, lit(True).alias("_removed"))
        df = df.unionByName(tombstones, allowMissingColumns=True)
    return Write(df, _build_layout(key))


def replace(df: DataFrame) -> Write:
    """Overwrite the entire table."""
    return Write(df, _build_layout(), supersedes=lambda _part, _new_parts: True)


def replace_partitions(df: DataFrame, column: str) -> Write:
    """Overwrite only the partitions whose `column` value appears in `df`."""

    def is_overwritten(part: Part, new_parts: Sequence[Part]) -> bool:
        return any(part.value == new_part.value for new_part in new_parts)

    return Write(df, _build_layout(partition=column), col(column), is_overwritten)


@dataclass(frozen=True)
class Table:
    """A table snapshot at one version: its parts, oldest first, and the metadata to read them.

    `folded_until` holds the last version compacted into each bucket of a keyed table.
    """

    spark: SparkSession
    root: str
    schema: dict
    key: Sequence[str]
    partition: str | None
    parts: Sequence[Part]
    folded_until: Sequence[int]

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, including tombstones, and deduplicate by key if there is one."""
        reader = self.spark.read.schema(StructType.fromJson(self.schema))
        paths = (f"{self.root}/{part.folder}" for part in parts)
        df = reader.option("recursiveFileLookup", "true").parquet(*paths)
        if not self.key or len(parts) < 2:
            return df
        dedup_window = Window.partitionBy(*self.key).orderBy(
            desc("_rank"), desc("_version")
        )
        ranked_df = df.withColumn("_age", row_number().over(dedup_window))
        return ranked_df.where("_age = 1").drop("_age")

    def read(self) -> DataFrame:
        return (
            self.scan(self.parts)
            .where("NOT _removed")
            .drop("_rank", "_version", "_removed")
        )
