"""Capture Spark's event log within a ``with`` block to inspect task metrics for each stage."""

import collections
import json
from contextlib import contextmanager


class EventLog:
    def __init__(self):
        self.events = []

    def rows_read(self):
        """Return the number of shuffle records read by each task, grouped by stage."""
        counts_by_stage = collections.defaultdict(list)
        for task in self._of("TaskEnd"):
            counts_by_stage[task["Stage ID"]].append(
                task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return list(counts_by_stage.values())

    def shuffles(self):
        """Return the number of shuffle map stages."""
        return len(
            {
                task["Stage ID"]
                for task in self._of("TaskEnd")
                if task["Task Type"] == "ShuffleMapTask"
            }
        )

    def bytes_shuffled(self):
        """Return the total shuffle bytes written across all tasks."""
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"]
            for task in self._of("TaskEnd")
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def bytes_written(self):
        """Return the total bytes written to output files across all tasks."""
        return sum(
            task["Task Metrics"]["Output Metrics"]["Bytes Written"]
            for task in self._of("TaskEnd")
        )

    def plans(self):
        """Return the physical plans of all started SQL executions as one string."""
        return "\n".join(
            event["physicalPlanDescription"] for event in self._of("SQLExecutionStart")
        )

    def _of(self, event_type):
        return [event for event in self.events if event["Event"].endswith(event_type)]


@contextmanager
def recorded(spark, folder):
    """Yield an :class:`EventLog` that is populated when the ``with`` block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    event_log = EventLog()
    conf = (
        jvm_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        jvm_context.hadoopConfiguration(),
    )
    listener.start()
    jvm_context.listenerBus().waitUntilEmpty()
    jvm_context.addSparkListener(listener)
    try:
        yield event_log
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as log_file:
        event_log.events = [json.loads(line) for line in log_file]
