"""Write explicitly named files from the executors to shared storage.

Each file is committed by a rename and its content depends only on the input rows, so task retries
and reruns are idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.operators.skew import find_skewed_keys
from boxwright.rowwise import RowFunction, map_rows
from boxwright.runtime import target_task_count
from boxwright.storage import FileTarget, OutputFolder

_LINES_PER_CHUNK = 4096


def write_files_lazily(
    df: DataFrame, target: FileTarget, content_col: str
) -> DataFrame:
    """Write the bytes in ``content_col`` as files and pass the other columns through.

    Rows with null content write no file. Files are written whenever the result is evaluated, so
    save it to a table before using it more than once.
    """
    folder = OutputFolder(target.folder)

    @contextmanager
    def open_row_writer() -> Iterator[RowFunction]:
        with folder.writer() as write:

            def write_row(path: str, data: bytes | None) -> dict:
                if data is not None:
                    write(path, [data])
                return {}

            yield write_row

    input_cols = ["_path", content_col]
    return map_rows(
        df.withColumn("_path", target.path),
        open_row_writer,
        input_cols,
        drop=input_cols,
    )


def write_files(df: DataFrame, target: FileTarget, content_col: str) -> None:
    """Eagerly write the bytes in ``content_col`` as files."""
    files_df = df.select(target.path.alias("path"), content_col)
    force_evaluation(
        write_files_lazily(
            files_df, FileTarget(target.folder, F.col("path")), content_col
        )
    )


def write_line_files(df: DataFrame, target: FileTarget, line: Column) -> None:
    """Write each row's line to its target file. A null line only ensures that the file exists."""
    write_chunks(build_line_chunks(df, target.path, line), target.folder)


def build_line_chunks(df: DataFrame, path: Column, line: Column) -> DataFrame:
    """Concatenate the lines of each ``path`` into ``text`` chunks, numbered by ``chunk_no``.

    Lines of large files are assigned to chunks by hash, which spreads the work across tasks and
    keeps the line order deterministic.
    """
    lines = df.select(path.alias("path"), F.concat(line, F.lit("\n")).alias("line"))
    chunk_no = F.lit(0)
    skewed_paths = find_skewed_keys(lines, ["path"], _LINES_PER_CHUNK)
    if skewed_paths is not None:
        lines = lines.join(skewed_paths, "path", "left")
        chunk_no = F.zeroifnull(
            F.pmod(F.xxhash64("line"), F.ceil(lines.n_rows / _LINES_PER_CHUNK))
        )
    text = F.array_join(F.sort_array(F.collect_list("line")), "")
    return lines.groupBy("path", chunk_no.alias("chunk_no")).agg(text.alias("text"))


def write_chunks(chunks: DataFrame, output_dir: str) -> None:
    """Write the output of ``build_line_chunks`` to files.

    Each file has a single writer, which streams the chunks instead of buffering the whole file.
    """
    folder = OutputFolder(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        with folder.writer() as write:
            for path, group in groupby(pairs, key=itemgetter(0)):
                write(path, map(itemgetter(1), group))
        return iter(())

    partitioned_df = chunks.repartition(target_task_count(chunks.sparkSession), "path")
    sorted_df = partitioned_df.sortWithinPartitions("path", "chunk_no").selectExpr(
        "path", "BINARY(text)"
    )
    force_evaluation(sorted_df.mapInArrow(write_partition, "path STRING"))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects, such as file writes, and discard the rows."""
    df.write.save(format="noop", mode="append")
