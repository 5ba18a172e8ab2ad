"""Read executed query plans and stage metrics from a Spark session's event log."""

import io
import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import zstandard


def _read_event_lines(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with log_path.open("rb") as compressed:
        lines = io.BufferedReader(
            zstandard.ZstdDecompressor().stream_reader(compressed), 1 << 20
        )
        yield from (line for line in lines if line.endswith(b"\n"))


def _collect_operators(nodes):
    operators = set()
    while nodes:
        node = nodes.pop()
        operators.add(node["simpleString"])
        nodes += node["children"]
    return operators


def get_executed_operators(spark):
    """Return the operators of every plan executed so far, including intermediate writes."""
    start_events = (
        line for line in _read_event_lines(spark) if b"SQLExecutionStart" in line[:100]
    )
    return _collect_operators(
        [json.loads(line)["sparkPlanInfo"] for line in start_events]
    )


@dataclass
class ExecutionTrace:
    """Spark actions ordered by start time, each stored as a (plan, stage metrics) pair."""

    actions: list = field(default_factory=list)

    def until(self, path):
        """Return the trace up to and including the first write to a path ending in ``path``."""
        write_index = next(
            n
            for n, (plan, _) in enumerate(self.actions)
            if f"{path}, false" in str(plan)
        )
        return ExecutionTrace(self.actions[: write_index + 1])

    def _total(self, name):
        metrics = (
            metric for _, stage_metrics in self.actions for metric in stage_metrics
        )
        return sum(
            m["Value"] for m in metrics if m.get("Name") == f"internal.metrics.{name}"
        )

    steps = property(
        lambda self: _collect_operators([plan for plan, _ in self.actions])
    )
    bytes_read = property(lambda self: self._total("input.bytesRead"))
    rows_read = property(lambda self: self._total("input.recordsRead"))
    bytes_shuffled = property(lambda self: self._total("shuffle.write.bytesWritten"))


@contextmanager
def measured(spark):
    """Yield an ``ExecutionTrace`` of the block, populated on exit. Other threads are excluded."""
    tag, trace = uuid.uuid4().hex, ExecutionTrace()
    spark.sparkContext.addJobTag(tag)
    try:
        yield trace
    finally:
        spark.sparkContext.removeJobTag(tag)
    actions, metrics_by_stage = {}, {}
    for line in _read_event_lines(spark):
        if b"SQLExecutionStart" in line[:100] and tag.encode() in line:
            event = json.loads(line)
            actions[str(event["executionId"])] = event["sparkPlanInfo"], []
        elif actions and b"JobStart" in line[:100]:
            event = json.loads(line)
            if action := actions.get(event["Properties"].get("spark.sql.execution.id")):
                metrics_by_stage |= dict.fromkeys(event["Stage IDs"], action[1])
        elif metrics_by_stage and b"StageCompleted" in line[:100]:
            stage = json.loads(line)["Stage Info"]
            metrics_by_stage.get(stage["Stage ID"], []).extend(stage["Accumulables"])
    trace.actions += actions.values()
