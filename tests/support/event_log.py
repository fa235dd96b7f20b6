"""Collect Spark job metrics from a dedicated temporary event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    bytes_written: int = 0
    bytes_spilled: int = 0
    bytes_shuffled: int = 0
    rows_shuffled: int = 0
    most_rows_received: int = 0


@contextmanager
def measured(spark):
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkloadMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "work").read_text().splitlines()):
            metrics.jobs += event["Event"] == "SparkListenerJobStart"
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.bytes_written += task_metrics["Output Metrics"]["Bytes Written"]
                metrics.bytes_spilled += task_metrics["Disk Bytes Spilled"]
                metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_received = max(
                    metrics.most_rows_received, shuffle_rows_read
                )
