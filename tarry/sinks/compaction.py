"""Incremental compaction that limits the folder count of tables with frequent commits.

New parts are merged in tiers, so the part count grows logarithmically with the number of commits.
Keyed tables are also compacted into hash buckets, one bucket per step, after which old parts can
be dropped. No step rewrites a whole table or changes the data that readers see.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql.functions import col, lit, pmod, xxhash64

from tarry.sinks.writes import Part, Table, Write

KEY_BUCKETS = 32
# Limits a merge that runs between two triggers to one wave of tasks.
_MERGE_BYTES_PER_CORE = 128 << 20


def _group_parts_by_value(table: Table) -> list[list[Part]]:
    groups = defaultdict(list)
    for part in table.parts:
        groups[part.value].append(part)
    return list(groups.values())


def _merge_parts(table: Table, parts: Sequence[Part]) -> Write:
    """Return a write that merges `parts` into one per partition, split into files by size."""
    df, source_parts = table.scan(parts), set(parts)
    return Write(
        df if table.partition else df.hint("rebalance"),
        layout={},
        filed_by=col(table.partition) if table.partition else None,
        supersedes=lambda part, _new_parts: part in source_parts,
        merges=max(part.merges for part in parts) + 1,
    )


def _compact_stalest_bucket(table: Table) -> Write:
    bucket_versions = list(table.folded_until) or [0] * KEY_BUCKETS
    bucket = bucket_versions.index(min(bucket_versions))
    bucket_versions[bucket] = table.parts[-1].version

    def is_superseded(part: Part, _new_parts: Sequence[Part]) -> bool:
        is_fully_compacted = part.value is None and part.version <= min(bucket_versions)
        return is_fully_compacted or part.value == str(bucket)

    df = table.scan([part for part in table.parts if part.value in (None, str(bucket))])
    df = df.where(pmod(xxhash64(*table.key), len(bucket_versions)) == bucket)
    layout = {"folded_until": bucket_versions}
    return Write(df.where("NOT _removed"), layout, lit(bucket), is_superseded)


def plan_next_compaction(table: Table, interval: int) -> Write | None:
    """Return the next compaction step, or None if none is due. `interval` is in commits."""
    max_bytes = _MERGE_BYTES_PER_CORE * table.spark.sparkContext.defaultParallelism
    for parts in _group_parts_by_value(table):
        latest_parts = parts[-interval:]
        is_full_tier = (
            len(latest_parts) == interval > 1
            and len({part.merges for part in latest_parts}) == 1
        )
        if is_full_tier and sum(part.size for part in latest_parts) <= max_bytes:
            return _merge_parts(table, latest_parts)
    unbucketed_versions = [
        part.version for part in table.parts if table.key and part.value is None
    ]
    if (
        unbucketed_versions
        and max(unbucketed_versions) - max(table.folded_until, default=0) >= interval
    ):
        return _compact_stalest_bucket(table)
    return None


def plan_partition_compaction(table: Table) -> Write | None:
    """Return a write that compacts every partition with new rows, or None if there are none."""
    uncompacted = (
        parts
        for parts in _group_parts_by_value(table)
        if len(parts) > 1 or not parts[0].merges
    )
    parts = [part for parts in uncompacted for part in parts]
    return _merge_parts(table, parts) if parts else None
