"""Readers for bounding box and class dictionary CSV files, from storage or from a file table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.paths import base_name
from boxwright.functions.planning import once
from boxwright.schemas import (
    ANNOTATION_HEADERS,
    CLASSES_SCHEMA,
    COORDINATES,
    FLAG_HEADERS,
    LABEL_HEADERS,
)
from boxwright.sources.files import (
    decode_text_files,
    match_files,
    is_skipped_by_spark,
    path_matches,
)
from boxwright.sources.headed_csv import (
    CSV_DIALECT,
    read_csv_with_header,
    read_csv_splits,
)
from boxwright.sources.listing import list_folder
from boxwright.storage import escape_glob

_IS_COMPLETE_EXPR = " AND ".join(f"{name} IS NOT NULL" for name in ANNOTATION_HEADERS)


def read_classes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``id,name`` class dictionary."""
    return spark.read.csv(path, schema=CLASSES_SCHEMA, **CSV_DIALECT)


def read_annotations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw boxes from large CSV files with per-file headers; extra columns pass through."""
    headers = {**ANNOTATION_HEADERS, **FLAG_HEADERS, "box_source": "Source"}
    boxes = _read_csv_columns(spark, path, headers)
    flag_cols = [name for name in boxes.columns if name in FLAG_HEADERS]
    return boxes.withColumns({name: text.integer(name) for name in flag_cols})


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated label file."""
    return _read_csv_columns(spark, path, LABEL_HEADERS).select(
        *LABEL_HEADERS, "confidence"
    )


def _read_csv_columns(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read columns by header name and parse numeric ones. ``Confidence`` is 1 if a file lacks it."""
    raw_df = read_csv_with_header(
        spark, path, [*headers.values()], {"Confidence": "1"}, keep_others=True
    )
    renamed_df = raw_df.withColumnsRenamed(
        {header: name for name, header in headers.items()}
    )
    numeric_cols = {
        name: text.finite_number(name) for name in (*COORDINATES, "confidence")
    }
    return renamed_df.withColumns(numeric_cols).drop("source_path")


def read_annotation_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``scan_annotations``, for ``.csv`` files of any size directly in a storage folder."""
    shards = list_folder(spark, folder, recursive=False).filter(path_matches("*.csv"))
    # Spark's file sources skip hidden files, so read those separately.
    boxes = _parse_shards(
        decode_text_files(read_csv_splits(folder, shards.filter(is_skipped_by_spark())))
    )
    if shards.filter(~is_skipped_by_spark()).isEmpty():
        return boxes
    raw_df = read_csv_with_header(
        spark, f"{escape_glob(folder)}/*.csv", [*ANNOTATION_HEADERS.values()]
    )
    box_cols = [
        (text.finite_number(header) if name in COORDINATES else F.col(header)).alias(
            name
        )
        for name, header in ANNOTATION_HEADERS.items()
    ]
    parsed_df = raw_df.select(base_name("source_path").alias("file_path"), *box_cols)
    return boxes.unionByName(
        parsed_df.withColumn("is_complete", F.expr(_IS_COMPLETE_EXPR))
    )


def scan_annotations(files: DataFrame, folder: str = "annotations") -> DataFrame:
    """Parse CSV shards with per-file headers into boxes with an ``is_complete`` flag."""
    return _parse_shards(match_files(files, f"{folder}/*.csv"))


def _parse_shards(shards: DataFrame) -> DataFrame:
    positions = [
        F.array_position("header", header) for header in ANNOTATION_HEADERS.values()
    ]
    box_cols = []
    for index, name in enumerate(ANNOTATION_HEADERS):
        cell = F.expr(f"get(cells, INT(positions[{index}]) - 1)")
        value = (
            text.finite_number(cell)
            if name in COORDINATES
            else F.nullif(cell, F.lit(""))
        )
        box_cols.append(value.alias(name))
    return (
        shards.withColumn("header", text.csv_cells(text.header_line("file_text")))
        .withColumn("positions", F.array(*positions))
        .withColumn("line", F.explode(text.data_lines("file_text")))
        .withColumn("cells", text.csv_cells("line"))
        .withColumn("box", once(F.struct(*box_cols)))
        .select("file_path", "box.*")
        .withColumn("is_complete", F.expr(_IS_COMPLETE_EXPR))
    )


def scan_classes(files: DataFrame, folder: str = "classes") -> DataFrame:
    """Parse headerless class dictionary shards; empty or missing fields become null."""
    line = F.explode(text.non_blank_lines("file_text")).alias("line")
    return (
        match_files(files, f"{folder}/*.csv")
        .select("file_path", line)
        .withColumn("cells", text.csv_cells("line"))
        .selectExpr(
            "file_path",
            "nullif(get(cells, 0), '') AS label_id",
            "nullif(get(cells, 1), '') AS label_name",
        )
    )
