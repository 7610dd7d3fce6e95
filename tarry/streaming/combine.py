"""Map-side pre-aggregation per Arrow batch, for stateful operators without partial aggregation."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit

from tarry.settings import StreamSettings
from tarry.streaming.folding import fold

_MIN_PINGS_TO_SUMMARIZE = 500


def _map_arrow_batches(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], like: DataFrame
) -> DataFrame:
    """Apply `func` to each Arrow batch without a shuffle. `like` provides the output schema."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch)).to_batches()

    return df.mapInArrow(map_batches, like.schema.toNullable())


def _pack(table: pa.Table, keys: list[str]) -> pa.Table:
    array_cols = [*table.column_names[len(keys) :], "copies"]
    counts = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    by_key = counts.rename_columns([*keys, *array_cols]).group_by(
        keys, use_threads=False
    )
    return by_key.aggregate([(c, "list") for c in array_cols]).rename_columns(
        [*keys, *array_cols]
    )


def _build_packed_template(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    template_df = df.withColumn("copies", lit(0).cast("long"))
    return template_df.withColumns(
        {name: array(name) for name in [*value_cols, "copies"]}
    )


def pack_locally(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each Arrow batch to one row per key.

    The distinct combinations of `value_cols` are collected into parallel arrays, and `copies`
    holds the count of each combination.
    """
    keys, df = list(keys), df.select(*keys, *value_cols)
    return _map_arrow_batches(
        df, lambda table: _pack(table, keys), _build_packed_template(df, value_cols)
    )


def pack_pings(
    df: DataFrame,
    keys: Sequence[str],
    settings: StreamSettings,
    time_col: str = "event_ms",
) -> DataFrame:
    """Pack `batch_id` and `time_col` like `pack_locally`, and compress the pings of hot keys.

    A hot key's interior pings move to the `fold` column. `pings` concatenates the batch ID, time
    and count arrays. Rows with a null `id` are not pings and are never compressed.
    """
    keys, array_cols = list(keys), ["batch_id", time_col, "copies"]
    gap_ms = settings.gap_ms
    retention_ms = settings.retention_ms

    def compress_row(row: dict[str, pa.Scalar]) -> dict:
        pings = np.array([row[name].values.to_numpy() for name in array_cols])
        remaining_pings, block = fold(pings, gap_ms, retention_ms)
        return {
            **row,
            **dict(zip(array_cols, remaining_pings, strict=True)),
            "fold": block,
        }

    def pack_and_compress(table: pa.Table) -> pa.Table:
        packed = _pack(table, keys)
        packed = packed.append_column("fold", pa.nulls(len(packed), pa.binary()))
        is_large = pc.greater_equal(
            pc.list_value_length(packed[time_col]), _MIN_PINGS_TO_SUMMARIZE
        )
        is_hot = pc.and_(is_large, packed["id"].is_valid())
        hot_rows = zip(*packed.filter(is_hot).columns, strict=True)
        compressed = [
            compress_row(dict(zip(packed.column_names, row, strict=True)))
            for row in hot_rows
        ]
        uncompressed = packed.filter(pc.invert(is_hot))
        return pa.concat_tables(
            [uncompressed, pa.Table.from_pylist(compressed, packed.schema)]
        )

    df = df.select(*keys, "batch_id", time_col)
    template_df = _build_packed_template(df, ["batch_id", time_col]).withColumn(
        "fold", lit(None).cast("binary")
    )
    return _map_arrow_batches(df, pack_and_compress, template_df).withColumn(
        "pings", concat(*array_cols)
    )


def min_per_arrow_batch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Aggregate each Arrow batch to the minimum of `value_col` per key."""
    keys, df = list(keys), df.select(*keys, value_col)

    def aggregate_min(table: pa.Table) -> pa.Table:
        minimums = table.group_by(keys, use_threads=False).aggregate(
            [(value_col, "min")]
        )
        return minimums.rename_columns([*keys, value_col])

    return _map_arrow_batches(df, aggregate_min, like=df)
