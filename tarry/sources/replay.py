"""Replay a table as a stream in its original arrival order.

Rows are staged in files that are range-partitioned by arrival order. The files get ascending
modification times, which determine the read order of Spark's file source. Each run that finds new
rows appends a *segment*, so a job can resume from its checkpoint and read only those rows.
"""

import json
import math
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_micros, when

from tarry.settings import ROWS_PER_CORE_AND_TRIGGER
from tarry.workspace import SharedPath, write_once

_MIN_TRIGGERS = 3
_MIN_ROWS_PER_FILE = 30_000
# This cap leaves huge segments with few files per trigger. Small row groups keep them splittable.
_MAX_FILES = 20_000
_ROW_GROUP_BYTES = 4 << 20
_SEGMENTS = "segment-*"
_METADATA_FILE = "_copied.json"


class _SegmentMetadata(NamedTuple):
    """Source table statistics as of a segment's creation, and the settings to read its files."""

    subject: str
    rows: int = 0
    checksum: int | None = None
    last_arrival: int | None = None
    last_file_second: int = 0
    files_per_trigger: int = 1


def replay(
    df: DataFrame,
    order_by: Sequence[str],
    folder: SharedPath,
    rows_per_trigger: int | None = None,
    subject: str = "",
    drop_repeats: bool = False,
    cluster_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Stage any new rows in `folder` and stream the staged copy in ascending `order_by` order.

    Rows with equal sort keys share a trigger, and even a small table spans several triggers.
    Rows may be deleted from the source once staged. A new row that precedes a staged row in the
    first `order_by` column raises an error, since it would change results already written.

    Args:
        rows_per_trigger: The target rows per trigger; the default scales with the core count.
        subject: A label identifying `df`. A staged copy with a different label is rejected.
        drop_repeats: Whether to deduplicate rows. This requires no additional shuffle.
        cluster_by: The sort order within each file, so that tasks can pre-aggregate rows.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    segments = folder.glob(_SEGMENTS)
    metadata = (
        _read_segment_metadata(SharedPath(spark, segments[-1]))
        if segments
        else _SegmentMetadata(subject)
    )
    if metadata.subject != subject:
        raise ValueError(f"{folder} replays {metadata.subject}, not {subject}")
    new_df, new_count, new_metadata = _find_uncopied_rows(
        df, order_by, folder, metadata
    )

    def write_segment(target: SharedPath) -> None:
        triggers = math.ceil(
            new_count / (rows_per_trigger or cores * ROWS_PER_CORE_AND_TRIGGER)
        )
        triggers = max(triggers, 1 if segments else _MIN_TRIGGERS)
        max_files_by_size = new_count // (triggers * _MIN_ROWS_PER_FILE) + 1
        full_file_count = math.ceil(new_count / (triggers * ROWS_PER_CORE_AND_TRIGGER))
        waves = max(1, round(full_file_count / cores))
        files_per_trigger = min(
            max_files_by_size, waves * cores, math.ceil(_MAX_FILES / triggers)
        )
        segment_df = new_df.repartitionByRange(triggers * files_per_trigger, *order_by)
        segment_df = segment_df.distinct() if drop_repeats else segment_df
        segment_df = (
            segment_df.sortWithinPartitions(*cluster_by) if cluster_by else segment_df
        )
        segment_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            str(target)
        )
        files = sorted(target.glob("part-*"), key=_partition_index)
        mtime_s = max(int(time.time()) - len(files), metadata.last_file_second)
        for file in files:
            mtime_s += 1
            SharedPath(spark, file).set_modified(mtime_s * 1_000)
        record = new_metadata._replace(
            last_file_second=mtime_s, files_per_trigger=files_per_trigger
        )
        (target / _METADATA_FILE).write_text(json.dumps(record._asdict()))

    if new_count or not segments:
        write_once(segment := folder / f"segment-{len(segments):09d}", write_segment)
        metadata = _read_segment_metadata(segment)
    reader = spark.readStream.option("maxFilesPerTrigger", metadata.files_per_trigger)
    return reader.schema(df.schema).parquet(f"{folder}/{_SEGMENTS}")


def _read_segment_metadata(segment: SharedPath) -> _SegmentMetadata:
    return _SegmentMetadata(**json.loads((segment / _METADATA_FILE).read_text()))


def _to_numeric(df: DataFrame, column: str) -> Column:
    return (
        unix_micros(column) if dict(df.dtypes)[column] == "timestamp" else col(column)
    )


def _find_uncopied_rows(
    df: DataFrame,
    order_by: Sequence[str],
    folder: SharedPath,
    metadata: _SegmentMetadata,
) -> tuple[DataFrame, int, _SegmentMetadata]:
    """Return the rows not yet staged, their count, and the metadata to save after staging them.

    A single scan of the `order_by` columns checks whether rows have only been appended. Earlier
    rows are compared with the staged copy only if their count or checksum has changed.
    """
    arrival = _to_numeric(df, order_by[0])
    cutoff = lit(metadata.last_arrival)
    is_earlier = (arrival <= cutoff).eqNullSafe(True)
    count, checksum, last_arrival, earlier_count, earlier_checksum = df.agg(
        F.count("*"),
        F.sum(F.hash(*order_by)),
        greatest(F.max(arrival), cutoff),
        count_if(is_earlier),
        F.sum(when(is_earlier, F.hash(*order_by))),
    ).first()
    new_metadata = metadata._replace(
        rows=count, checksum=checksum, last_arrival=last_arrival
    )
    if not earlier_count or (earlier_count, earlier_checksum) == (
        metadata.rows,
        metadata.checksum,
    ):
        return df.where(~is_earlier), count - earlier_count, new_metadata

    staged_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{_SEGMENTS}")
    missed_df = df.where(is_earlier).subtract(staged_df)
    missed_count, late_count = missed_df.agg(
        F.count("*"), count_if(arrival < cutoff)
    ).first()
    if late_count:
        raise ValueError(
            f"{late_count} new rows have a lower {order_by[0]} than rows already replayed from"
            f" {folder}; start anew in another folder"
        )
    return (
        df.where(~is_earlier).union(missed_df),
        count - earlier_count + missed_count,
        new_metadata,
    )


def _partition_index(file: str) -> int:
    return int(file.rsplit("/", 1)[1].split("-")[1])
