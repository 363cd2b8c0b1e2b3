"""Collect Spark shuffle write metrics from a temporary event log."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffled(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of ``rows`` and ``bytes`` shuffled in the ``with`` block, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    totals = Counter()
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for entry in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if write_metrics := entry.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            totals["rows"] += write_metrics["Shuffle Records Written"]
            totals["bytes"] += write_metrics["Shuffle Bytes Written"]
