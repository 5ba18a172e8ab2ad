"""Outputs that Spark writes as a folder of part files: tables, reports, CSV and manifests.

Writing to an existing output replaces it. The previous content is moved to a sibling ``_replaced``
folder instead of being deleted, so a wrong path or a failed rerun causes no data loss.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.schemas import COORDINATES, LABEL_HEADERS
from boxwright.sources.headed_csv import CSV_DIALECT
from boxwright.storage import locate, write_text

logger = logging.getLogger(__name__)

BACKUP_FOLDER = "_replaced"
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d+.*|_SUCCESS.*)")


def _back_up_existing_output(location: str) -> None:
    """Move existing output to the backup folder. Raise if it contains non-Spark files."""
    filesystem, path = locate(location)
    if filesystem.get_file_info(path).is_file:
        raise FileExistsError(f"{location} is a file, not an earlier output")
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    files = [entry for entry in entries if entry.is_file]
    if not all(_SPARK_OUTPUT_PATTERN.fullmatch(file.base_name) for file in files):
        raise FileExistsError(f"{location} holds files that are not an earlier output")
    parent, _, name = path.rpartition("/")
    backup_dir = f"{parent}/{BACKUP_FOLDER}/{name}-{uuid.uuid4().hex}"
    logger.info("writing %s", location)
    if files:
        logger.info("its earlier content moves to %s", backup_dir)
    # Move the success marker first, so that a partially moved table never looks complete.
    for file in sorted(files, key=lambda file: file.base_name != "_SUCCESS"):
        target = backup_dir + file.path[len(path) :]
        filesystem.create_dir(target.rpartition("/")[0])
        filesystem.move(file.path, target)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a Parquet table and return it as read back from storage."""
    _back_up_existing_output(path)
    # Stores detect committed loads by the success marker, which a cluster may have disabled.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**(options or {})).parquet(path, "append", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a job's skipped rows or findings to ``<output_dir>/reports/<name>``."""
    return write_table(df, f"{output_dir}/reports/{name}")


def write_with_quarantine(df: DataFrame, path: str, is_accepted: Column) -> DataFrame:
    """Write rows to the ``verdict=accepted`` and ``verdict=quarantine`` partitions in one pass."""
    _back_up_existing_output(path)
    flagged_df = df.withColumn(
        "verdict", F.when(is_accepted, "accepted").otherwise("quarantine")
    )
    flagged_df.write.parquet(path, mode="append", partitionBy="verdict")
    return df.sparkSession.read.schema(flagged_df.schema).parquet(path).drop("verdict")


def write_labels_csv(labels: DataFrame, path: str) -> DataFrame:
    """Write labels as CSV with a header row and return them as read back from storage."""
    _back_up_existing_output(path)
    renamed_df = labels.selectExpr(
        *[f"{name} AS {header}" for name, header in LABEL_HEADERS.items()]
    )
    renamed_df.write.csv(path, mode="append", header=True, **CSV_DIALECT)
    return read_written_labels(labels.sparkSession, path)


def read_written_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read back exactly the rows that were passed to ``write_labels_csv``."""
    schema = ", ".join(
        f"{header} {'DOUBLE' if name in COORDINATES else 'STRING'}"
        for name, header in LABEL_HEADERS.items()
    )
    # With a nullValue that never occurs, an empty field reads as null and "" as an empty string.
    csv_options = {**CSV_DIALECT, "header": True, "multiLine": True, "nullValue": "\0"}
    return spark.read.csv(path, schema, **csv_options).toDF(*LABEL_HEADERS)


def write_manifest(images: DataFrame, path: str) -> None:
    """Write one ``<split>/<image_id>`` line per row."""
    _back_up_existing_output(path)
    images.select(F.concat_ws("/", "split", "image_id")).write.mode("append").text(path)


def write_stats_json(
    stats: DataFrame, folder: str, name: str = "dataset_stats.json"
) -> None:
    """Write a one-row summary as a JSON array containing a single object."""
    [record] = stats.selectExpr("to_json(array(struct(*))) AS json").collect()
    write_text(folder, name, record.json)
