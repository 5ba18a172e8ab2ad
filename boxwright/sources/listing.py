"""Distributed file listing that scales to deep trees and very large directories.

Spark's built-in listing skips empty files and names that start with ``.`` or ``_``, and collects
the rest on the driver. Here, tasks list the tree breadth-first. A task that finds too many entries
in a directory splits it into name-prefix ranges, which are then distributed across tasks.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxwright.counting import RunCounters
from boxwright.rowwise import bounded_batches
from boxwright.runtime import materialize, single_row_dataframe, target_task_count
from boxwright.storage import STAGING_FOLDER, locate

NAMES_PER_TASK = 100_000

# Each row is either a file or a directory whose name range ``[low, high)`` is still to be listed.
_LISTED = pa.schema(
    {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "low": pa.string(),
        "high": pa.string(),
    }
)


class ListingEntry(NamedTuple):
    """A directory entry. ``n_bytes`` is None for subdirectories."""

    name: str
    n_bytes: int | None
    modified_ns: int | None


# Takes a directory path, an inclusive lower bound and an exclusive upper bound (or None), and
# lazily yields the entries in that name range, in any order. Object store clients can paginate.
RangeLister = Callable[[str, str, str | None], Iterator[ListingEntry]]


def list_folder(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] = ("",),
    recursive: bool = True,
    names_per_task: int = NAMES_PER_TASK,
    lister: RangeLister | None = None,
) -> DataFrame:
    """Return each file's ``file_path`` (relative to ``folder``), ``n_bytes`` and ``modified_at``.

    Local and mounted directories are listed in ranges of at most ``names_per_task`` entries. On
    other storage PyArrow can only list whole directories, so pass a ``lister`` for very large ones.
    """
    filesystem, root = locate(folder)
    if lister is None and not isinstance(filesystem, fs.LocalFileSystem):
        lister, names_per_task = partial(_list_all_entries, filesystem), None

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_range = partial(_list_range, lister or list_mounted, root, names_per_task)
        ranges = (row.values() for batch in batches for row in batch.to_pylist())
        for rows in bounded_batches(
            row for bounds in ranges for row in list_range(*bounds)
        ):
            yield pa.RecordBatch.from_pylist(rows, _LISTED)

    pending = single_row_dataframe(spark).withColumn(
        "file_path", F.explode(F.lit(list(subfolders)))
    )
    pending = pending.selectExpr("*", "'' AS low", "STRING(NULL) AS high")
    levels = []
    is_pending = f"low IS NOT NULL AND file_path != '{STAGING_FOLDER}'"
    if not recursive:
        is_pending += " AND (low != '' OR high IS NOT NULL)"
    counters = RunCounters()
    while not levels or counters["waiting"]:
        repartitioned = pending.repartition(target_task_count(spark))
        entries = repartitioned.mapInArrow(list_ranges, from_arrow_schema(_LISTED))
        levels.append(
            materialize(counters.watch(entries, waiting=f"count_if({is_pending})"))
        )
        pending = levels[-1].where(is_pending).select("file_path", "low", "high")
    files = reduce(DataFrame.unionByName, levels).where("low IS NULL")
    modified_at = (
        "timestampadd(MICROSECOND, modified_ns DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
    )
    return files.selectExpr("file_path", "n_bytes", f"{modified_at} AS modified_at")


def list_mounted(folder: str, low: str, high: str | None) -> Iterator[ListingEntry]:
    """Yield the entries of a local directory with names in ``[low, high)``.

    Entries outside the range are scanned, but are neither stat'ed nor held in memory.
    """
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if low <= entry.name and (high is None or entry.name < high):
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    size = None if entry.is_dir() else file_stat.st_size
                    yield ListingEntry(entry.name, size, file_stat.st_mtime_ns)


def _list_all_entries(
    filesystem: fs.FileSystem, folder: str, *_: str | None
) -> Iterator[ListingEntry]:
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        yield ListingEntry(
            entry.base_name, entry.size if entry.is_file else None, entry.mtime_ns
        )


def _list_range(
    lister: RangeLister,
    root: str,
    limit: int | None,
    parent: str,
    low: str,
    high: str | None,
) -> list[dict]:
    """Return one row per entry in the range, or one per subrange if it exceeds ``limit``."""
    entries = list(
        islice(lister(f"{root}/{parent}".rstrip("/"), low, high), limit and limit + 1)
    )
    if limit and len(entries) > limit:
        splits = _prefixes([entry.name for entry in entries])
        bounds = [
            low,
            *sorted(s for s in splits if low < s and (high is None or s < high)),
            high,
        ]
        return [
            {"file_path": parent, "low": start, "high": end}
            for start, end in pairwise(bounds)
        ]
    return [
        {
            "file_path": f"{parent}/{entry.name}".removeprefix("/"),
            "n_bytes": entry.n_bytes,
            "modified_ns": entry.modified_ns,
            "low": "" if entry.n_bytes is None else None,
        }
        for entry in entries
    ]


def _prefixes(names: list[str]) -> set[str]:
    """Return the shortest prefixes that distinguish some of the names, to use as split points.

    A sorted listing only samples the start of the range, so the remainder is split as well.
    """
    common = os.path.commonprefix(names)
    prefixes = {name[: len(common) + 1] for name in names}
    if names == sorted(names):
        prefixes |= {
            common[:length] + p[-1] for p in prefixes for length in range(len(common))
        }
    return prefixes
