"""Stream new files from a directory without collecting the listing on the driver.

Spark's file source lists the whole tree on the driver on every trigger, plus twice at startup, and
keeps every path there. Here, tasks list the tree and an anti join against a journal finds the new
files. The stream reads from that journal, so the driver only sees one part file per batch.
"""

import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwright.counting import RunCounters
from boxwright.operators.ranking import running_totals
from boxwright.runtime import materialize, scratch_scope
from boxwright.sources.files import is_skipped_by_spark
from boxwright.sources.listing import list_folder
from boxwright.storage import exists, to_absolute_path, escape_glob, locate
from boxwright.streaming.batches import start_stream

BYTES_PER_BATCH = 16 << 30
FILES_PER_BATCH = 1 << 19

_JOURNAL = "file_path STRING"
# Suffix that the Hadoop shell adds to a file until the copy completes.
_BEING_COPIED = "._COPYING_"

_journal_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


class FileArrivalLog:
    """A journal in ``<output>/arrivals`` that records each file discovered in a directory once.

    Empty and hidden files are skipped, as is any ``file_path`` in ``excluded``. A batch holds at
    most ``FILES_PER_BATCH`` files, and only its last file may take it over ``bytes_per_batch``.
    """

    def __init__(
        self,
        folder: str,
        output: str,
        excluded: DataFrame,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ):
        if not exists(folder):
            raise FileNotFoundError(f"there is no folder {folder}")
        if bytes_per_batch < 1:
            raise ValueError(f"bytes_per_batch must be positive, not {bytes_per_batch}")
        self._spark = excluded.sparkSession
        self._settled = excluded.select("file_path")
        self._folder = folder
        self._output = output
        self._bytes_per_batch = bytes_per_batch
        self._journal = f"{output}/arrivals"
        self._lock = _journal_locks[to_absolute_path(self._journal)]
        filesystem, path = locate(self._journal)
        filesystem.create_dir(path)

    def look(self, listed: DataFrame | None = None) -> None:
        """Poll for new files and record them, oldest first. Pass ``listed`` to reuse a listing.

        Part files are written atomically, so after an interruption the next poll records only the
        remaining files.
        """
        with self._lock, scratch_scope():
            listed = (
                list_folder(self._spark, self._folder) if listed is None else listed
            )
            seen = self._spark.read.schema(_JOURNAL).parquet(escape_glob(self._journal))
            visible = listed.filter(
                ~is_skipped_by_spark() & ~F.col("file_path").endswith(_BEING_COPIED)
            )
            new_files = visible.join(
                seen.union(self._settled), "file_path", "left_anti"
            )
            for batch in self._batches(new_files):
                batch.select("file_path").coalesce(1).write.parquet(
                    self._journal, "append"
                )

    def start(
        self,
        process_batch: Callable[[DataFrame, int], None],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Run ``start_stream`` on the journal, polling for new files every ``interval`` if set."""
        reader = self._spark.readStream.schema(_JOURNAL)
        reader = reader.options(maxFilesPerTrigger=1, maxFileAge="100000d")
        files = reader.parquet(escape_glob(self._journal))
        query = start_stream(files, process_batch, self._output, interval)
        return (
            _MonitoredQuery(self._spark, query, self.look, interval)
            if interval
            else query
        )

    def _batches(self, files: DataFrame) -> list[DataFrame]:
        max_bytes = self._bytes_per_batch
        counters = RunCounters()
        # Each file counts as at least 1 / FILES_PER_BATCH of a batch, which also caps file count.
        weight = F.greatest("n_bytes", F.lit(-(-max_bytes // FILES_PER_BATCH)))
        files = materialize(
            counters.watch(files.withColumn("weight", weight), total="sum(weight)")
        )
        if counters["total"] <= max_bytes:
            return [files] if counters["total"] else []
        cumulative = running_totals(
            files, [], ["modified_at", "file_path"], {"upto": F.col("weight")}
        )
        assignments = cumulative.selectExpr(
            "file_path", f"(upto - weight) DIV {max_bytes} AS batch"
        )
        batches = materialize(assignments, ["batch"])
        batch_ids = sorted(batches.select("batch").distinct().collect())
        return [batches.filter(F.col("batch") == batch_id) for (batch_id,) in batch_ids]


class _MonitoredQuery(StreamingQuery):
    """A streaming query fed by a background polling thread. If either stops, so does the other."""

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        look: Callable[[], None],
        interval: str,
    ):
        super().__init__(query._jsq)
        trigger = getattr(spark._jvm, "org.apache.spark.sql.streaming.Trigger")
        self._pause = max(trigger.ProcessingTime(interval).intervalMs(), 10) / 1000
        self._look, self._failure = look, None
        poll_loop = inheritable_thread_target(spark)(self._keep_looking)
        self._watcher = threading.Thread(target=poll_loop, daemon=True)
        self._watcher.start()

    def processAllAvailable(self) -> None:
        """Block until all files currently in the directory have been processed."""
        if self.isActive:
            self._look()
        # Wait twice: the first wait may be ended by a trigger that read the journal before this poll.
        super().processAllAvailable()
        super().processAllAvailable()
        self._raise_failure()

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        """Wait for the query to terminate, raising any batch or polling error."""
        terminated = super().awaitTermination(timeout)
        self._raise_failure()
        return terminated

    def exception(self) -> Exception | None:
        """Return the batch or polling error, if any."""
        return super().exception() or self._failure

    def stop(self) -> None:
        """Stop the query and wait for any in-progress poll to finish."""
        super().stop()
        self._watcher.join()

    def _keep_looking(self) -> None:
        try:
            while not super().awaitTermination(self._pause):
                self._look()
        except Exception as error:
            self._failure = error
            super().stop()

    def _raise_failure(self) -> None:
        if self._failure:
            raise self._failure
