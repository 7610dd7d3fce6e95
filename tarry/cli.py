"""Command-line interface for running streaming and built-in jobs and querying their results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarry.operators.offsets import MAX_PARTITIONS_PER_TOPIC
from tarry.operators.totals_store import look_up_key
from tarry.plans.catalog import all_jobs
from tarry.session import build_session
from tarry.settings import BATCH_MS, GAP_MS, RETENTION_MS, StreamSettings
from tarry.sinks.key_value import fetch_by_prefix, fetch_keys, publish, redis_connector
from tarry.sinks.table_store import TableStore
from tarry.sources.message_log import ArchivedLog, KafkaLog, MessageLog
from tarry.sources.tables import read_with_schema
from tarry.streaming import message_jobs
from tarry.streaming.ping_jobs import read_current_entries, export_state, republish
from tarry.streaming.progress import record_progress
from tarry.streaming.runner import run_with_retries

_Arguments = argparse.Namespace
_OPTION_READERS = {
    int: int,
    str: str,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _build_stream_settings(spark: SparkSession, args: _Arguments) -> StreamSettings:
    expected_rows = args.expected_rows
    if expected_rows is None and args.archive:
        expected_rows = read_with_schema(spark, args.archive, "ping_messages").count()
    return StreamSettings(
        gap_ms=args.gap_ms,
        retention_ms=args.retention_ms,
        batch_ms=args.interval_ms,
        free_form_times=args.free_form_times,
        trigger_ms=None if args.once else args.interval_ms,
        expected_rows=expected_rows,
        state_partitions=args.state_partitions,
        key_groups=args.key_groups,
        idle_ttl_ms=args.idle_ttl_ms,
    )


def _create_message_log(args: _Arguments, store: TableStore) -> MessageLog:
    if args.archive:
        messages = read_with_schema(store.spark, args.archive, "ping_messages")
        return ArchivedLog(messages, store.path / "replay", args.rows_per_trigger)
    options = dict(args.kafka_option)
    return KafkaLog(store.spark, args.kafka, args.rows_per_trigger, options)


def _load_stored_offsets(spark: SparkSession, args: _Arguments) -> DataFrame | None:
    if args.stored_offsets:
        return read_with_schema(spark, args.stored_offsets, "offset_store")
    if args.offsets_redis:
        return fetch_by_prefix(
            spark, args.offsets_redis, f"{args.topic}-", MAX_PARTITIONS_PER_TOPIC
        )
    return None


def _dwell(spark: SparkSession, args: _Arguments) -> None:
    """Stream a topic into dwell totals."""
    store = TableStore(spark, args.output)
    start_query = partial(
        message_jobs.start_dwell,
        _create_message_log(args, store),
        args.topic,
        store,
        _build_stream_settings(spark, args),
        stored_offsets=_load_stored_offsets(spark, args),
        saved_states=(
            read_with_schema(spark, args.saved_state, "key_states")
            if args.saved_state
            else None
        ),
        connect_totals=args.totals_redis,
        connect_offsets=args.offsets_redis,
    )
    monitor_store = TableStore(spark, f"{store.path}/monitor")
    run_with_retries(start_query, wait=partial(record_progress, monitor=monitor_store))


def _offsets(spark: SparkSession, args: _Arguments) -> None:
    """Consume a topic from stored offsets and store each partition's new position."""
    store = TableStore(spark, args.output)
    job_args = (
        _create_message_log(args, store),
        args.topic,
        store,
        _build_stream_settings(spark, args),
    )
    stored_offsets = _load_stored_offsets(spark, args)
    run_with_retries(
        partial(
            message_jobs.start_offset_tracking,
            *job_args,
            stored_offsets,
            args.offsets_redis,
        )
    )


def _ingest(spark: SparkSession, args: _Arguments) -> None:
    """Decode a topic into a table of pings and a quarantine of invalid messages."""
    store = TableStore(spark, args.output)
    job_args = (
        _create_message_log(args, store),
        args.topic,
        store,
        _build_stream_settings(spark, args),
    )
    run_with_retries(partial(message_jobs.start_ingest, *job_args))


def _parse_job_options(
    job: Callable, raw_options: Mapping[str, str]
) -> dict[str, object]:
    """Convert each option string to the type of the matching job parameter's default value."""
    converters = {
        name: _OPTION_READERS[type(parameter.default)]
        for name, parameter in inspect.signature(job).parameters.items()
        if type(parameter.default) in _OPTION_READERS
    }
    if "output_dir" in inspect.signature(job).parameters:
        converters["output_dir"] = str
    if unknown := sorted(set(raw_options) - set(converters)):
        raise ValueError(f"{job.__name__} takes {sorted(converters)}, not {unknown}")
    return {name: converters[name](value) for name, value in raw_options.items()}


def _run(spark: SparkSession, args: _Arguments) -> None:
    """Run a ready-made job over a folder of tables."""
    job = all_jobs()[args.job]
    raw_options = {
        **dict(args.set),
        **({"output_dir": args.output} if args.output else {}),
    }
    result = job(spark, args.data_dir, **_parse_job_options(job, raw_options))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def _show(spark: SparkSession, args: _Arguments) -> None:
    """Print the first rows of a table that a job has written."""
    TableStore(spark, args.output).read(args.table).where(args.where).show(
        truncate=False
    )


def _export_state(spark: SparkSession, args: _Arguments) -> None:
    """Save a stopped dwell job's state, and its offsets as of the same batch, for a new job."""
    store = TableStore(spark, args.output)
    export_state(store).write.parquet(args.target)
    if args.offsets_target:
        store.read("offsets").write.parquet(args.offsets_target)


def _republish(spark: SparkSession, args: _Arguments) -> None:
    """Refill a key-value store with all totals of a stopped job, idle keys included."""
    republish(
        TableStore(spark, args.output), partial(publish, connect=args.totals_redis)
    )


def _lookup(spark: SparkSession, args: _Arguments) -> None:
    """Print one key's total, from a job's output folder or from the key-value store it feeds."""
    if args.totals_redis:
        entries = fetch_keys(spark, args.totals_redis, [args.key])
    else:
        entries = read_current_entries(TableStore(spark, args.output))
    look_up_key(entries, args.key).show(truncate=False)


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("topic", nargs="?", help="the topic to consume")
    add(
        "--output",
        metavar="DIR",
        help="folder for the job's tables and checkpoint (required)",
    )
    add("--kafka", metavar="HOSTS", default="localhost:9092", help="bootstrap servers")
    add(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    add(
        "--archive",
        metavar="PATH",
        help="replay this Parquet table of messages instead of Kafka",
    )
    add(
        "--once",
        action="store_true",
        help="stop when the input that is there has been read",
    )
    add("--interval-ms", type=int, default=BATCH_MS, help="length of a batch")
    add(
        "--free-form-times",
        action="store_true",
        help="accept dates like 'Mar 17, 2025 9:30 AM'",
    )
    add(
        "--rows-per-trigger",
        type=int,
        help="the most that a trigger reads; follows the cores",
    )
    parser.set_defaults(**vars(StreamSettings()))


def _add_offset_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--stored-offsets",
        metavar="PATH",
        help="Parquet dump of the offsets to start from",
    )
    add(
        "--offsets-redis",
        metavar="URL",
        type=redis_connector,
        help="load and store offsets here",
    )


def _add_dwell_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--gap-ms",
        type=int,
        default=GAP_MS,
        help="longest silence that counts as dwell",
    )
    add("--retention-ms", type=int, default=RETENTION_MS, help="how late a ping may be")
    add(
        "--totals-redis",
        metavar="URL",
        type=redis_connector,
        help="publish the totals here too",
    )
    add(
        "--saved-state",
        metavar="PATH",
        help="Parquet table of per-key state to start from",
    )
    add(
        "--expected-rows",
        type=int,
        help="messages over the job's life, to size its state by",
    )
    add("--state-partitions", type=int, help="partitions of the state store")
    add("--key-groups", type=int, help="state entries to hash the keys into")
    add(
        "--idle-ttl-ms",
        type=int,
        help="forget keys that have been silent for this long",
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("job", choices=all_jobs(), metavar="job", help="see `tarry jobs`")
    add("data_dir", help="the folder of input tables")
    add("--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE"))
    add(
        "--output",
        metavar="DIR",
        help="folder for the job's own tables, if it writes any",
    )
    add(
        "--result",
        metavar="DIR",
        help="write the result to this new folder, not to the screen",
    )


def _add_read_arguments(parsers: Mapping[str, argparse.ArgumentParser]) -> None:
    redis_kwargs = {
        "metavar": "URL",
        "type": redis_connector,
        "help": "the key-value store of totals",
    }
    for name in ("show", "export-state", "republish"):
        parsers[name].add_argument("output", help="the job's output folder")
    parsers["show"].add_argument("table")
    parsers["show"].add_argument(
        "--where", metavar="SQL", default="true", help="a row filter"
    )
    parsers["export-state"].add_argument("target", help="a new folder for the state")
    parsers["export-state"].add_argument(
        "offsets_target", nargs="?", help="one for the offsets"
    )
    parsers["republish"].add_argument("--totals-redis", required=True, **redis_kwargs)
    parsers["lookup"].add_argument("key", help="<id>-<mac>")
    source_group = parsers["lookup"].add_mutually_exclusive_group(required=True)
    source_group.add_argument("--output", metavar="DIR", help="the job's output folder")
    source_group.add_argument("--totals-redis", **redis_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarry", description="Dwell-time analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    actions = {
        "dwell": _dwell,
        "offsets": _offsets,
        "ingest": _ingest,
        "run": _run,
        "show": _show,
        "export-state": _export_state,
        "republish": _republish,
        "lookup": _lookup,
    }
    parsers = {}
    for name, action in actions.items():
        parsers[name] = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        parsers[name].set_defaults(action=action)
    for name in ("dwell", "offsets", "ingest"):
        _add_stream_arguments(parsers[name])
    for name in ("dwell", "offsets"):
        _add_offset_arguments(parsers[name])
    _add_dwell_arguments(parsers["dwell"])
    _add_read_arguments(parsers)
    _add_run_arguments(parsers["run"])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a session only if one is needed and `spark` is not given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in all_jobs().items()
        }
        print("\n".join(f"{name}: {summary}" for name, summary in summaries.items()))
    elif "topic" in args and not args.topic:
        print(f"Name the topic to consume: tarry {args.command} TOPIC --output DIR")
    elif "topic" in args and not args.output:
        parser.error(
            "--output is required, so that a restarted job finds its checkpoint"
        )
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tarry").setLevel(logging.INFO)
        args.action(spark or build_session(), args)
