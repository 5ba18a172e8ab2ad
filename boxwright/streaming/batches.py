"""Helpers for processing a stream's micro-batches with batch code via ``foreachBatch``."""

import contextvars
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boxwright.runtime import scratch_scope
from boxwright.sinks.tables import write_table
from boxwright.storage import exists


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` for each micro-batch, checkpointing under ``folder``.

    With an ``interval`` such as ``"30 seconds"`` the query keeps running; without one it stops
    after processing the available data. A restart may replay the last batch, so ``process_batch``
    must be idempotent.
    """

    def process_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Copy the context: batches run on a Spark thread that would not inherit the caller's scratch scope.
    run_in_context = partial(contextvars.copy_context().run, process_in_scratch_scope)
    writer = (
        stream.writeStream.foreachBatch(run_in_context)
        .outputMode(mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own table partition. Replaying the batch overwrites that partition."""
    write_table(df, f"{path}/batch={batch_id}")


def has_batch(path: str, batch_id: int) -> bool:
    """Return whether ``write_batch`` has committed the partition for ``batch_id``."""
    return exists(f"{path}/batch={batch_id}/_SUCCESS")
