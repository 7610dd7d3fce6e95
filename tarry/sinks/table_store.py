"""Versioned Parquet output tables with exactly-once batch commits.

Each commit writes to a staging folder and renames it to its version folder. Commits are atomic
across tables, failed attempts are invisible to readers, and nothing is overwritten.
Like a streaming checkpoint, this needs a file system with atomic renames and a single writer.
"""

import json
import logging
import uuid
from collections import deque
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tarry.sinks import compaction
from tarry.sinks.writes import Part, Table, Write
from tarry.workspace import SharedPath, new_folder_path

logger = logging.getLogger(__name__)


def _folder_name(version: int) -> str:
    """Return a version's folder, nested in groups of 1,000 to keep directory listings small."""
    return f"v{version // 1_000:09d}/{version % 1_000:03d}"


class TableStore:
    """Named tables under one folder that are versioned and committed together."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        compact_every: int = 16,
        keep_versions: int = 720,
    ) -> None:
        """Open the store at `path`, or a new one in the session's shared folder.

        Args:
            compact_every: Number of commits to a table between compaction steps.
            keep_versions: Number of versions to retain superseded files for in-flight readers.
        """
        self.spark = spark
        self.path = SharedPath(spark, path or new_folder_path(spark, "output"))
        self._compact_every = compact_every
        self._keep_versions = keep_versions
        self._own_folders: set[str] = set()
        self._superseded: deque[tuple[int, str]] = deque()
        self._version = 0
        self._last_manifest = 0, ""

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        if not self._version:
            full_group_count = len(self.path.glob("v[0-9]*")) - 1
            self._version = max(0, full_group_count * 1_000 - 1)
        while (self.path / _folder_name(self._version + 1)).exists():
            self._version += 1
        return self._version

    def tables(self) -> list[str]:
        """Return the names of the tables that have been written."""
        return sorted(self._manifest(self.version())["tables"])

    def stream_batches(self) -> dict[str, int]:
        """Return the last committed batch id for each stream id."""
        return self._manifest(self.version())["batches"]

    def table(self, name: str, version: int | None = None) -> Table:
        """Return a table's metadata as of `version`, defaulting to the latest."""
        entry = self._manifest(self.version() if version is None else version)[
            "tables"
        ].get(name)
        if entry is None:
            raise KeyError(f"no table {name!r} in {self.path}")
        parts = [Part(*part) for part in entry.pop("parts")]
        return Table(self.spark, str(self.path), parts=parts, **entry)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table. Pass the same `version` for a consistent snapshot across tables."""
        return self.table(name, version).read()

    def save(self, name: str, write: Write) -> DataFrame:
        """Commit a single write and return the updated table."""
        self.commit({name: write})
        return self.read(name)

    def commit(
        self, writes: dict[str, Write], batch: tuple[str, int] | None = None
    ) -> None:
        """Atomically apply `writes`, keyed by table name, then run any compaction that is due.

        `batch` is a (stream id, batch id) pair. If that batch has already been committed,
        the call is a no-op.
        """
        if batch is not None and self.stream_batches().get(batch[0], -1) >= batch[1]:
            return
        self._add_version(writes, batch)
        for name in writes:
            while step := compaction.plan_next_compaction(
                self.table(name), self._compact_every
            ):
                self._add_version({name: step})
        # Only folders written by this instance are ever deleted.
        while (
            self._superseded
            and self._superseded[0][0] + self._keep_versions <= self._version
        ):
            (self.path / self._superseded.popleft()[1]).delete()

    def _manifest(self, version: int) -> dict:
        """Load the manifest for `version`. Manifests are immutable, so the last read is cached."""
        if version == 0:
            return {"batches": {}, "tables": {}}
        cached_version, text = self._last_manifest
        if cached_version != version:
            text = (self.path / f"{_folder_name(version)}/manifest.json").read_text()
            self._last_manifest = version, text
        return json.loads(text)

    def _add_version(
        self, writes: dict[str, Write], batch: tuple[str, int] | None = None
    ) -> None:
        version = self.version() + 1
        manifest = self._manifest(version - 1)
        manifest["batches"].update([batch] if batch else [])
        staging = self.path / f"_staging-{uuid.uuid4().hex}"
        with_job_context = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    with_job_context(_stage_write), write, staging, name, version
                )
                for name, write in writes.items()
            }
        written_folders, superseded_folders = set(), set()
        for name, write in writes.items():
            schema, new_parts = futures[name].result()
            entry = manifest["tables"].setdefault(
                name, {"parts": [], "folded_until": []}
            )
            old_parts = [Part(*part) for part in entry["parts"]]
            stale_folders = {
                part.folder for part in old_parts if write.supersedes(part, new_parts)
            }
            parts = [
                part for part in old_parts if part.folder not in stale_folders
            ] + new_parts
            entry.update(write.layout, schema=schema, parts=parts)
            written_folders |= {part.folder for part in new_parts}
            superseded_folders |= stale_folders & self._own_folders
        (staging / "manifest.json").write_text(json.dumps(manifest))
        staging.rename_to(self.path / _folder_name(version))
        logger.info(
            "committed %s as version %d of %s", ", ".join(writes), version, self.path
        )
        self._own_folders = self._own_folders - superseded_folders | written_folders
        self._superseded.extend((version, folder) for folder in superseded_folders)


def _stage_write(
    write: Write, staging: SharedPath, name: str, version: int
) -> tuple[dict, list[Part]]:
    """Write one table's new files to the staging folder and return their schema and parts."""
    df, partition_values = write.stamped(version), [None]
    if write.filed_by is None:
        df.write.parquet(f"{staging}/{name}")
    else:
        partitioned_df = df.withColumn("part", write.filed_by).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{staging}/{name}")
        partition_values = [
            folder.rpartition("/part=")[2] for folder in staging.glob(f"{name}/part=*")
        ]

    def build_part(value: str | None) -> Part:
        relative_path = name if value is None else f"{name}/part={value}"
        folder = f"{_folder_name(version)}/{relative_path}"
        return Part(
            folder, value, version, write.merges, (staging / relative_path).size()
        )

    return df.schema.jsonValue(), [build_part(value) for value in partition_values]
