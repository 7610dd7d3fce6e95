"""Start and await streaming jobs that write to a table store."""

import dataclasses
import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarry.functions.clock import DAY_MS
from tarry.session import overridden
from tarry.settings import StreamSettings
from tarry.sinks.table_store import TableStore
from tarry.sinks.writes import Write, append, upsert
from tarry.streaming.dwell import SAVED_STATE_SCHEMA
from tarry.workspace import SharedPath, write_once

logger = logging.getLogger(__name__)

WritesFn = Callable[[DataFrame, int], dict[str, Write]]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, Spark's default checkpoint manager spawns subprocesses to rename files.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_IMMUTABLE_SETTINGS = (
    "gap_ms",
    "retention_ms",
    "batch_ms",
    "state_partitions",
    "key_groups",
)
_ROWS_PER_STATE_PARTITION = 25_000_000
# At roughly 30 pings per key, this gives about 100 keys per group.
_ROWS_PER_KEY_GROUP = 4_096
_MIN_GROUPS_PER_PARTITION = 16
_ROWS_PER_FILE = 100_000
_POLL_SECONDS = 0.05
_IDLE_MESSAGES = ("Waiting for next trigger", "Waiting for data to arrive")


def get_checkpoint_path(store: TableStore) -> SharedPath:
    """Return a job's checkpoint path, colocated with its tables since neither is usable alone."""
    return store.path / "checkpoint"


def _read_stream_id(store: TableStore) -> str:
    return json.loads((get_checkpoint_path(store) / "metadata").read_text())["id"]


def with_state_layout(settings: StreamSettings, store: TableStore) -> StreamSettings:
    """Fill in the state partition and key group counts if they are unset in `settings`.

    For a new job, both scale with the expected row count, with at least one partition per core.
    An existing job keeps its recorded layout, even if its input or cluster has since changed.
    """
    num_partitions = settings.state_partitions
    num_groups = settings.key_groups
    if (store.path / "rule").exists():
        recorded = read_recorded_settings(store)
        num_partitions = num_partitions or recorded["state_partitions"]
        num_groups = num_groups or recorded["key_groups"]
    num_cores = store.spark.sparkContext.defaultParallelism
    num_rows = settings.expected_rows
    num_rows = num_cores * _ROWS_PER_STATE_PARTITION if num_rows is None else num_rows
    num_partitions = num_partitions or max(
        num_cores, num_rows // _ROWS_PER_STATE_PARTITION
    )
    num_groups = num_groups or max(
        num_partitions * _MIN_GROUPS_PER_PARTITION, num_rows // _ROWS_PER_KEY_GROUP
    )
    return dataclasses.replace(
        settings, state_partitions=num_partitions, key_groups=num_groups
    )


def read_recorded_settings(store: TableStore) -> dict[str, int | None]:
    """Return the immutable settings recorded for the job in `store`, keyed by name."""
    return json.loads((store.path / "rule/settings.json").read_text())


def _require_compatible_settings(store: TableStore, settings: StreamSettings) -> None:
    """Record the settings that a job's state depends on, and raise if they differ on resume."""
    requested = {name: getattr(settings, name) for name in _IMMUTABLE_SETTINGS}
    settings_json = json.dumps(requested)
    write_once(
        store.path / "rule",
        lambda staging: (staging / "settings.json").write_text(settings_json),
    )
    if (recorded := read_recorded_settings(store)) != requested:
        raise ValueError(
            f"the job in {store.path} was started with {recorded}, not with {requested}"
        )


def start_job(
    stream: DataFrame,
    store: TableStore,
    build_writes: WritesFn,
    settings: StreamSettings,
    output_mode: str = "append",
    conf: Mapping[str, str] | None = None,
    allow_missing_checkpoint: bool = False,
    after_commit: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start `stream`, or resume it from its checkpoint, with one commit per trigger.

    `build_writes` maps a trigger's rows and number to that commit's writes, keyed by table name.
    A failed write fails the job, and the batch is replayed on restart. Replaying a committed batch
    rebuilds the state without modifying any table. `after_commit` is called with a trigger's rows
    once they are committed, and again if the batch is replayed.

    A job that has lost its checkpoint would append duplicate rows and overwrite totals with lower
    values, so it fails to start unless `allow_missing_checkpoint` is set.
    """
    spark = stream.sparkSession
    checkpoint = get_checkpoint_path(store)
    if (
        store.stream_batches()
        and not checkpoint.exists()
        and not allow_missing_checkpoint
    ):
        raise RuntimeError(
            f"{checkpoint} is gone; restore it, or start anew in another folder"
        )
    settings = with_state_layout(settings, store)
    _require_compatible_settings(store, settings)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Materialize the batch so state is updated exactly once, however many tables read it.
            coalesced = batch.coalesce(batch.count() // _ROWS_PER_FILE + 1)
            store.commit(
                build_writes(coalesced, batch_id), (_read_stream_id(store), batch_id)
            )
            if after_commit is not None:
                after_commit(coalesced)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    if settings.trigger_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_ms} milliseconds")
    shuffle_conf = {"spark.sql.shuffle.partitions": str(settings.state_partitions)}
    checkpoint_conf = _CHECKPOINT_MANAGER_CONF if checkpoint.scheme() == "file" else {}
    # A query copies the session config on start, so the overrides are only needed for this call.
    with overridden(
        spark,
        {**_ROCKSDB_STATE_CONF, **shuffle_conf, **checkpoint_conf, **(conf or {})},
    ):
        return writer.option("checkpointLocation", str(checkpoint)).start()


def run_with_retries(
    start_query: Callable[[], StreamingQuery],
    wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
    pauses_seconds: Sequence[float] = (1, 5, 25),
) -> None:
    """Run a job to completion, retrying a failed batch after each backoff delay before raising."""
    remaining_delays = list(pauses_seconds)
    while True:
        query = start_query()
        try:
            wait(query)
            return
        except StreamingQueryException as error:
            if query.lastProgress is not None:
                remaining_delays = list(pauses_seconds)
            if not remaining_delays:
                raise
            logger.warning(
                "a batch failed and is retried in %s s: %s", remaining_delays[0], error
            )
            time.sleep(remaining_delays.pop(0))


def stream_initial_states(
    states: DataFrame | None, store: TableStore
) -> DataFrame | None:
    """Return a job's initial `states`, if any, as a stream read in full by its first trigger.

    The checkpoint records that the persisted copy has been read, so a restart never reapplies
    initial state, regardless of the `states` passed in.
    """
    state_path = store.path / "saved_state"
    if states is not None and not get_checkpoint_path(store).exists():
        states = states.to(StructType.fromDDL(SAVED_STATE_SCHEMA))
        write_once(state_path, lambda staging: states.write.parquet(str(staging)))
    if not state_path.exists():
        return None
    return store.spark.readStream.schema(SAVED_STATE_SCHEMA).parquet(str(state_path))


def append_to(table: str) -> WritesFn:
    """Return a `WritesFn` that appends each trigger's rows to `table`."""
    return lambda df, _trigger_no: {table: append(df)}


def upsert_into(table: str, key_columns: list[str]) -> WritesFn:
    """Return a `WritesFn` that upserts each trigger's rows into `table`."""
    return lambda df, _trigger_no: {table: upsert(df, key_columns)}


def run_one_trigger(
    start_query: Callable[[DataFrame, TableStore, StreamSettings], StreamingQuery],
    stream: DataFrame,
    store: TableStore,
    settings: StreamSettings,
) -> None:
    """Start a job, wait for its next trigger to complete, and stop it."""
    # A one-day trigger interval ensures the job is idle between batches when it is stopped.
    query = start_query(stream, store, dataclasses.replace(settings, trigger_ms=DAY_MS))
    try:
        while (
            query.lastProgress is None and query.status["message"] not in _IDLE_MESSAGES
        ):
            if query.awaitTermination(_POLL_SECONDS):
                break
    finally:
        query.stop()


def read_state(store: TableStore) -> DataFrame:
    """Read the `key` and `value` of every state entry of a job's last stateful operator.

    The state is as of the last batch committed to the job's tables.
    """
    commit_files = get_checkpoint_path(store).glob("commits/[0-9]*")
    last_batch_id = max(
        (int(file.rpartition("/")[2]) for file in commit_files), default=None
    )
    if last_batch_id != store.stream_batches().get(_read_stream_id(store)):
        raise RuntimeError(
            f"the job in {store.path} broke off inside a batch; let it finish that"
        )
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with overridden(store.spark, {provider_key: _ROCKSDB_STATE_CONF[provider_key]}):
        return store.spark.read.format("statestore").load(
            str(get_checkpoint_path(store))
        )
