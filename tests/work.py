"""Collect task shuffle and memory metrics from Spark's event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class TaskMetrics:
    """Total shuffle writes, plus the maximum shuffle rows read and peak memory of any task."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_fetched: int = 0
    most_memory: int = 0


@contextmanager
def recorded_work(spark, folder):
    """Yield task metrics that are populated on exit. The event log is written under ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = TaskMetrics()
    log_dir = Path(tempfile.mkdtemp(prefix="events-", dir=folder))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "work").read_bytes().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert tasks
    for task in tasks:
        shuffle_write = task["Shuffle Write Metrics"]
        shuffle_read = task["Shuffle Read Metrics"]
        metrics.shuffled_rows += shuffle_write["Shuffle Records Written"]
        metrics.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]
        metrics.most_rows_fetched = max(
            metrics.most_rows_fetched, shuffle_read["Total Records Read"]
        )
        metrics.most_memory = max(metrics.most_memory, task["Peak Execution Memory"])
