"""Collect input and shuffle metrics for the Spark jobs in a code block, using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass
class IOMetrics:
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    # Shuffle records read per task, and the RDD and operator names across all stages.
    task_rows: list[int] = field(default_factory=list)
    steps: set[str] = field(default_factory=set)

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.bytes_read += metrics["Input Metrics"]["Bytes Read"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.task_rows.append(metrics["Shuffle Read Metrics"]["Total Records Read"])
        for rdd_info in event.get("Stage Info", {}).get("RDD Info", []):
            self.steps |= {
                rdd_info["Name"],
                json.loads(rdd_info.get("Scope", "{}")).get("name", ""),
            }


@contextmanager
def traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield an IOMetrics instance that is populated when the context exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = IOMetrics()
    spark_conf = sc.getConf()
    hadoop_conf = sc.hadoopConfiguration()
    spark_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    # Hadoop doesn't count bytes from vectored reads, which Parquet uses by default.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener_args = (
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, spark_conf, hadoop_conf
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
            spark.conf.unset("parquet.hadoop.vectored.io.enabled")
        for line in (Path(log_dir) / "block").read_text().splitlines():
            metrics.add(json.loads(line))


def measure_io(df: DataFrame) -> IOMetrics:
    """Evaluate every column of a DataFrame with a noop write and return the I/O metrics."""
    with traffic(df.sparkSession) as metrics:
        df.write.format("noop").mode("overwrite").save()
    return metrics
