"""Capture shuffle metrics and query plans with a temporary Spark event log listener."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    """Shuffle records read per task and the physical plan of each query."""

    shuffled_rows: list[int]
    plans: list[str]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield an `ExecutionMetrics` that is populated on exit from all jobs run in the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics([], [])
    conf = sc.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    log_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *log_args, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.shuffled_rows.append(
                task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
        elif event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
