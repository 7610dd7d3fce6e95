"""Read and write `store_key` and `store_value` rows in a key-value store such as Redis."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import replace, upsert

_ENTRIES_PER_REQUEST = 1_000
_ENTRY_SCHEMA = pa.schema({"store_key": pa.string(), "store_value": pa.string()})


class KeyValueClient(Protocol):
    """Key-value client interface, satisfied by `redis.Redis` with `decode_responses=True`."""

    def mset(self, mapping: Mapping[str, str]) -> object: ...

    def mget(self, keys: Sequence[str]) -> list[str | None]: ...

    def scan_iter(self, match: str) -> Iterator[str]: ...

    def close(self) -> None: ...


ClientFactory = Callable[[], KeyValueClient]
# Writes the given entries to a key-value store.
PublishFn = Callable[[DataFrame], None]


def redis_connector(url: str) -> ClientFactory:
    """Return a client factory for `url`. Requires the `redis` package on the executors."""

    def connect() -> "KeyValueClient":
        try:
            import redis
        except ImportError as error:
            raise RuntimeError("connecting to Redis needs the redis package") from error
        return redis.Redis.from_url(url, decode_responses=True)

    return connect


def publish(entries: DataFrame, connect: ClientFactory) -> None:
    """Write all entries from the executors, using one connection per partition.

    Values are absolute, so retrying a task or batch is idempotent. Errors fail the task.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with closing(connect()) as client:
            while batch := dict(islice(rows, _ENTRIES_PER_REQUEST)):
                client.mset(batch)

    entries.select("store_key", "store_value").foreachPartition(write_partition)


def fetch_by_prefix(
    spark: SparkSession, connect: ClientFactory, prefix: str, at_most: int
) -> DataFrame:
    """Fetch entries by key prefix on the driver, raising if more than `at_most` keys match."""
    pattern = re.sub(r"[\\*?\[\]]", r"\\\g<0>", prefix) + "*"
    with closing(connect()) as client:
        matched_keys = list(islice(client.scan_iter(match=pattern), at_most + 1))
    if len(matched_keys) > at_most:
        raise ValueError(f"more than {at_most} keys start with {prefix!r}")
    return fetch_keys(spark, connect, sorted(set(matched_keys)))


def fetch_keys(
    spark: SparkSession, connect: ClientFactory, keys: Sequence[str]
) -> DataFrame:
    """Fetch the entries for a small number of `keys`, omitting keys that do not exist."""
    with closing(connect()) as client:
        values = client.mget(keys) if keys else []
    return spark.createDataFrame(
        pa.table([keys, values], schema=_ENTRY_SCHEMA)
    ).dropna()


@dataclass(frozen=True)
class TableBackedKeyValueStore:
    """A key-value store backed by the `entries` table of a `TableStore`; needs no server."""

    store: TableStore

    def publish(self, entries: DataFrame) -> None:
        entries = entries.select("store_key", "store_value")
        self.store.commit({"entries": upsert(entries, ["store_key"])})

    def read(self) -> DataFrame:
        return self.store.read("entries")

    def clear(self) -> None:
        self.store.commit({"entries": replace(self.read().limit(0))})
