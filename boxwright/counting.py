"""Job counters collected with ``Observation`` during writes, which avoids a second scan."""

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boxwright.runtime import materialize
from boxwright.storage import exists, write_text

_REPORT_PATH = "reports/counts.json"


class RunCounters:
    """Named counters for a single job run."""

    def __init__(self):
        self._observations: dict[str, Observation] = {}

    def watch(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Attach SQL aggregates as observed metrics. Write the result immediately and only once.

        Spark deduplicates metrics from retried tasks only in the final stage of an action.
        """
        observation = Observation()
        self._observations |= dict.fromkeys(aggregates, observation)
        return rows.observe(
            observation, *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
        )

    def __getitem__(self, name: str) -> int:
        return self._observations[name].get[name] or 0

    def write(self, output: str, job: str, *names: str) -> None:
        """Write the named counters to the job report. Call this last: it marks the run complete."""
        records = [{"job": job, "counter": name, "n": self[name]} for name in names]
        write_text(
            output,
            _REPORT_PATH,
            "".join(f"{json.dumps(record)}\n" for record in records),
        )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    counters = RunCounters()
    return materialize(counters.watch(rows, n_rows="count(*)")), counters["n_rows"]


def has_counts(output: str) -> bool:
    """Return whether the output directory contains the counter report of a completed run."""
    return exists(f"{output}/{_REPORT_PATH}")


def read_counts(spark: SparkSession, *outputs: str) -> DataFrame:
    """Return ``job``, ``counter`` and ``n`` for the latest run in each output directory."""
    reader = spark.read.schema("job STRING, counter STRING, n BIGINT")
    return reader.json([f"{output}/{_REPORT_PATH}" for output in outputs])
