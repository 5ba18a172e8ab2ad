"""Session setup, the shared working directory, and helpers for running Spark actions."""

import atexit
import contextvars
import functools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams and training loops compile the same query plans repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders slow down code generation, and every stream would have to redo it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default of 4,096 rows per batch takes gigabytes when each row contains an image.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A batch sent to Python has several in-memory copies, so 64 MB can strain a small executor.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    _SHUFFLE_CLEANUP_KEY: "true",
    # Streaming state has one row per image or run, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_BROADCAST_ROWS = 50_000
EXPENSIVE_ROWS_PER_TASK = 8192
_SMALL_SCAN_SPLITS = 16
_MAX_TASK_WAVES = 32

_folder_lock = threading.Lock()
_cleanup_lock = threading.Lock()
_cleanup_sessions: list[SparkSession] = []
_scratch_tables = contextvars.ContextVar("scratch_tables")
_outer_scratch_tables = contextvars.ContextVar("outer_scratch_tables")


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SESSION_SETTINGS`` applied as defaults for any unset keys.

    Jobs also work in any other session.
    """
    builder = SparkSession.builder.appName("boxwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as
    the process. A cluster without it is an error, as a machine's own disk dies with it.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir:
            return shared_dir.rstrip("/")
        if not _is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="boxwright-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared directory and read it back.

    The result survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for broadcast decisions. Upstream shuffle files are removed immediately, so a long
    job only needs enough disk for its largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "scratch")
    _scratch_tables.get([]).append(path)
    with _shuffle_cleanup(spark):
        rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


def outer_scope_scratch_path(spark: SparkSession) -> str:
    """Return a scratch table path that outlives the current ``scratch_scope``, e.g. a micro-batch.

    The table is removed when the enclosing scope exits, if there is one.
    """
    path = new_shared_path(spark, "scratch")
    _outer_scratch_tables.get([]).append(path)
    return path


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, unless the session already configures it.

    Sessions from ``get_session`` always do. Otherwise, the override is reference-counted and is
    unset when the last active block exits.
    """
    with _cleanup_lock:
        needs_override = (
            spark in _cleanup_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if needs_override:
            _cleanup_sessions.append(spark)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if needs_override:
                _cleanup_sessions.remove(spark)
                if spark not in _cleanup_sessions:
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Evaluate a DataFrame of narrow rows for use in joins.

    It is broadcast if it has at most ``limit`` rows. Otherwise it is materialized and joined with
    a regular shuffle.
    """
    head = rows.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return materialize(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch tables created within the block on exit.

    A job's result may depend on these tables, so consume or write it inside the block.
    """
    scratch_paths = []
    outer_token = _outer_scratch_tables.set(_scratch_tables.get([]))
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        _outer_scratch_tables.reset(outer_token)
        remove_scratch_tables(scratch_paths)


def releases_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to remove, on return, the scratch tables that its result does not depend on.

    The remaining tables are kept until the enclosing ``scratch_scope`` exits, if there is one.
    """

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_paths = _scratch_tables.get([])
        with scratch_scope():
            result = job(*args, **kwargs)
            scratch_paths = _scratch_tables.get()
            input_dirs = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if scratch_paths
                else set()
            )
            for path in [
                path for path in scratch_paths if path.split("/")[-1] in input_dirs
            ]:
                scratch_paths.remove(path)
                outer_paths.append(path)
            return result

    return wrapper


def remove_scratch_tables(paths: Iterable[str]) -> None:
    """Delete the given scratch tables created by this run."""
    spark = SparkSession.active()
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_dataframe(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost is not reflected in its input size."""
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    # Spark's default of 200 suits a cluster that may scale out, but not local mode.
    n_partitions = (
        spark.conf.get(conf_key, "1")
        if _is_local_mode(spark)
        else spark.conf.get(conf_key)
    )
    return max(int(n_partitions), sc.defaultParallelism)


def group_task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the number of tasks for groups that are expensive to process regardless of size.

    Uses one task per group, up to a cap of many tasks per core. A shuffle creates a block for every
    pair of tasks, so beyond the cap the task count scales with the cluster rather than the data.
    """
    min_tasks = target_task_count(spark)
    return min(max(n_groups, min_tasks), _MAX_TASK_WAVES * min_tasks)


def rebalance_scan(df: DataFrame, key: str | None = None) -> DataFrame:
    """Bound the rows per task for a scan whose rows are expensive to process, such as images.

    Spark plans splits by byte size before filtering, so this counts the rows per split, which reads
    only the filter columns. If the rows fall in too few splits or any split is oversized, the scan
    is repartitioned by ``key`` (default: its first column), preserving predicate pushdown.
    Otherwise it is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    split_counts = (
        df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    n_splits, max_split_rows, n_rows = split_counts.agg(
        F.count("*"), F.max("count"), F.sum("count")
    ).first()
    if (
        n_splits > min(n_cores, _SMALL_SCAN_SPLITS)
        and max_split_rows <= EXPENSIVE_ROWS_PER_TASK
    ):
        return df
    return repartition_by_row_count(df, n_rows or 0, key or df.columns[0])


def repartition_by_row_count(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition about ``n_rows`` expensive rows by key into full waves of bounded-size tasks."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = max(-(-n_rows // (n_cores * EXPENSIVE_ROWS_PER_TASK)), 1)
    return rows.repartition(n_waves * n_cores, key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
