"""Shared storage for job checkpoints, intermediate tables and default outputs."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A minimal path wrapper for any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this path that match `pattern`."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file; fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename_to(self, target: "SharedPath") -> None:
        """Move this path; fails if the target exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time; fails if the file system silently ignores the update."""
        self._fs.setTimes(self._path, epoch_ms, -1)
        if self._fs.getFileStatus(self._path).getModificationTime() != epoch_ms:
            raise OSError(f"the file system of {self} cannot set modification times")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create a directory that is deleted on application exit; fails if it already exists."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")
        self._fs.deleteOnExit(self._path)


def write_once(output_dir: SharedPath, write_fn: Callable[[SharedPath], None]) -> None:
    """Populate `output_dir` with `write_fn` unless it exists. Staging prevents partial output."""
    if not output_dir.exists():
        staging_dir = output_dir / f"../_staging-{uuid.uuid4().hex}"
        write_fn(staging_dir)
        staging_dir.rename_to(output_dir)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`; only a local session may lack one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tarry-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Create a scratch directory in shared storage that is deleted on application exit."""
    scratch_dir = SharedPath(spark, new_folder_path(spark, prefix))
    scratch_dir.create_until_exit()
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in a scratch directory and read it back.

    This avoids recomputation, survives executor loss, and gives the planner accurate size
    statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = str(create_scratch_folder(spark, "intermediate") / "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so the query plan doesn't grow across iterations."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
