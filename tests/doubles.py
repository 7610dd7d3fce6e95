"""Test doubles for the streaming jobs: a streaming source and a key-value store."""

import json
import os
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from fnmatch import fnmatchcase
from pathlib import Path
from time import time_ns

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class InputStream:
    """A file-based streaming source where each `add` call produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._files = 0
        folder.mkdir()

    def add(self, rows: Sequence[tuple]) -> None:
        self._files += 1
        file = self._folder / f"{self._files}.parquet"
        records = [dict(zip(self._schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(self._schema)), file
        )
        os.utime(file, (self._files, self._files))

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self._folder))


class FolderKeyValueStore:
    """A fake key-value client that logs writes to disk so they are visible across processes."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder
        folder.mkdir()

    def connect(self) -> "FolderKeyValueStore":
        return self

    def content(self) -> dict[str, str]:
        requests = (
            json.loads(file.read_text()) for file in sorted(self._folder.iterdir())
        )
        return {key: value for request in requests for key, value in request.items()}

    def mset(self, mapping: Mapping[str, str]) -> None:
        (self._folder / f"{time_ns()}-{uuid.uuid4().hex}").write_text(
            json.dumps(mapping)
        )

    def mget(self, keys: Sequence[str]) -> list[str | None]:
        return list(map(self.content().get, keys))

    def scan_iter(self, match: str) -> Iterator[str]:
        return (key for key in self.content() if fnmatchcase(key, match))

    def close(self) -> None:
        pass


def raise_connection_error() -> FolderKeyValueStore:
    raise ConnectionError("the store is down")
