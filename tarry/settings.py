"""Dwell time defaults, key columns and streaming job settings."""

from dataclasses import dataclass

# Maximum gap between pings that still counts as dwell time, inclusive.
GAP_MS = 300_000
# Allowed lateness: how far a ping may lag its key's latest event time and still correct a total.
RETENTION_MS = 14_400_000
# Batch interval of the message log.
BATCH_MS = 5_000
# Default trigger size per core. The trigger size caps the rows that one key can send to a task.
ROWS_PER_CORE_AND_TRIGGER = 500_000

KEY_COLUMNS = ["id", "mac"]
TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "msg_offset"]


@dataclass(frozen=True)
class StreamSettings:
    """Dwell time rules and runtime options for a streaming job.

    Attributes:
        gap_ms: Maximum gap between pings that counts as dwell time.
        retention_ms: Pings that lag their key's latest event time by more than this are expired.
        batch_ms: Batch interval. Messages appended in the same interval form one batch.
        free_form_times: Accept free-form dates in messages instead of quarantining them.
        trigger_ms: Trigger interval for a job that runs indefinitely. If None, the job processes
            the available input and stops.
        rows_per_trigger: Maximum rows read per trigger. The default scales with the core count
            and is up to eight times higher when a large backlog is replayed into totals.
        expected_rows: Expected input rows over the job's lifetime, used to size its state.
            Defaults to an estimate based on the core count.
        state_partitions: Overrides the computed number of state store partitions.
        key_groups: Overrides the computed number of state entries that keys are hashed into. Each
            entry a trigger touches needs a Python call, which costs more than rewriting a hundred
            keys in it.
        idle_ttl_ms: Evict a key after this much wall-clock time without a ping, which resets
            its total to 0. If None, keys are never evicted.
    """

    gap_ms: int = GAP_MS
    retention_ms: int = RETENTION_MS
    batch_ms: int = BATCH_MS
    free_form_times: bool = False
    trigger_ms: int | None = None
    rows_per_trigger: int | None = None
    expected_rows: int | None = None
    state_partitions: int | None = None
    key_groups: int | None = None
    idle_ttl_ms: int | None = None

    def __post_init__(self) -> None:
        if self.gap_ms <= 0 or self.batch_ms <= 0:
            raise ValueError("gap_ms and batch_ms must be positive")
        if self.retention_ms < 0:
            raise ValueError("retention_ms must not be negative")
        if self.idle_ttl_ms is not None and self.trigger_ms is None:
            raise ValueError(
                "idle_ttl_ms follows the wall clock, so it needs a trigger_ms"
            )
        sizes = (
            self.rows_per_trigger,
            self.state_partitions,
            self.key_groups,
            self.idle_ttl_ms,
        )
        if any(size is not None and size <= 0 for size in sizes):
            raise ValueError(
                "rows, partitions, key groups and idle_ttl_ms must be positive"
            )
