"""Readers for CSV shards of any size, each with its own header row.

Spark maps CSV columns by position for all files in a scan. Tasks therefore first read only the
header of each file, and files with the same column layout then share one scan, which Spark is free
to split. Fields must not contain line breaks.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.rowwise import map_rows
from boxwright.runtime import empty_dataframe, target_task_count
from boxwright.storage import InputFolder, make_file_opener, escape_glob

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
BYTES_PER_SPLIT = 4 << 20


def source_path() -> Column:
    """Return the percent-decoded URI of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    expected_cols: Sequence[str],
    defaults: Mapping[str, str] | None = None,
    keep_others: bool = False,
) -> DataFrame:
    """Read a CSV file, folder or glob as string columns, plus ``source_path``.

    ``expected_cols`` are matched by exact name. A value is null if it is empty or missing from the
    file or line. Columns in ``defaults`` take their default in files that lack them. Blank lines
    and surplus fields are ignored, as are other columns unless ``keep_others`` is set. Like any
    Spark scan, this lists the files on the driver.
    """
    files_by_layout, expected_cols = defaultdict(list), {
        **dict.fromkeys(expected_cols),
        **(defaults or {}),
    }
    for file_path, header in _read_headers(spark, path).collect():
        names = [*expected_cols, *(name for name in header if keep_others and name)]
        # Spark column names are case-insensitive, so deduplicate them and keep the first spelling.
        unique_names = {name.lower(): name for name in reversed(names)}.values()
        positions = sorted(
            (header.index(name), name) for name in unique_names if name in header
        )
        files_by_layout[bool(header), tuple(positions)].append(escape_glob(file_path))

    def scan_layout(
        has_header: bool, positions: Sequence[tuple[int, str]], files: list[str]
    ) -> DataFrame:
        n_cols = positions[-1][0] + 1 if positions else 1
        schema = ", ".join(f"cell{index} STRING" for index in range(n_cols))
        raw_df = spark.read.csv(files, schema, header=has_header, **CSV_DIALECT)
        columns = {
            name: F.lit(default) for name, default in expected_cols.items() if default
        }
        columns |= {
            name: F.expr(f"nullif(cell{index}, '')") for index, name in positions
        }
        aliased_cols = [column.alias(name) for name, column in columns.items()]
        return raw_df.select(source_path().alias("source_path"), *aliased_cols)

    empty_df = empty_dataframe(
        spark, ", ".join(f"`{n}` STRING" for n in ["source_path", *expected_cols])
    )
    scans = [scan_layout(*layout, files) for layout, files in files_by_layout.items()]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), scans, empty_df
    )


def read_csv_splits(
    folder: str, files: DataFrame, split_size: int = BYTES_PER_SPLIT
) -> DataFrame:
    """Split listed files into ``file_data`` rows, each holding the header and complete lines.

    Use this for files that Spark will not scan. A split contains the lines that start within its
    ``split_size`` bytes, so each line is in exactly one split and large files are read in parallel.
    """
    input_folder = InputFolder(folder)

    def read_split(path: str, start: int) -> dict:
        with io.BufferedReader(input_folder.open(path)) as file:
            header = file.readline()
            if start > len(header):
                file.seek(start - 1)
                file.readline()
            remaining = start + split_size - file.tell()
            lines = file.read(remaining - 1) + file.readline() if remaining > 0 else b""
        return {"file_data": header + lines}

    offsets_expr = f"explode(sequence(0L, n_bytes - 1, {split_size}L)) AS start"
    splits = files.filter("n_bytes > 0").selectExpr("file_path", offsets_expr)
    partitioned_df = splits.repartition(target_task_count(files.sparkSession))
    output_schema = "file_data BINARY"
    return map_rows(
        partitioned_df,
        lambda: nullcontext(read_split),
        partitioned_df.columns,
        output_schema,
        drop=["start"],
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's ``path`` and parsed ``header``, which is empty if the first line is blank."""
    files = spark.read.format("binaryFile").load(path).select("path")
    open_file = make_file_opener(path)

    def read_header(file_path: str) -> dict:
        with open_file(file_path) as file:
            line = (
                io.BufferedReader(file).readline().decode("utf-8-sig", errors="replace")
            )
        return {
            "header": next(csv.reader(line.splitlines()[:1])) if line.strip() else []
        }

    partitioned_df = files.repartition(target_task_count(spark))
    return map_rows(
        partitioned_df,
        lambda: nullcontext(read_header),
        ["path"],
        "header ARRAY<STRING>",
    )
