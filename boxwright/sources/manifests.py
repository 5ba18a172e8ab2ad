"""Read and validate manifests: text files with one ``<split>/<image id>`` per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.planning import once
from boxwright.sources.files import match_files

# A valid line starts with one of the object store's dataset splits, a slash and a hexadecimal ID.
MANIFEST_LINE_PATTERN = r"^(test|train|validation|challenge2018)/([a-fA-F0-9]*)"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a manifest of any size from storage, in no particular order."""
    return spark.read.text(path).selectExpr("_metadata.file_path", "value AS line")


def scan_manifests(files: DataFrame, folder: str = "lists") -> DataFrame:
    """Return each line with its 0-based ``line_no``. An empty manifest yields one row of nulls."""
    numbered_lines = F.posexplode_outer(text.lines("file_text")).alias(
        "line_no", "line"
    )
    return match_files(files, f"{folder}/*.txt").select("file_path", numbered_lines)


def validate_manifest(lines: DataFrame) -> DataFrame:
    """Parse lines into ``split`` and ``image_id`` after trimming whitespace and removing ``.jpg``.

    ``is_valid`` only requires a valid prefix, so ``train/12xy`` passes with ID ``12``.
    ``is_strict`` also requires a non-empty ID with no trailing characters.
    """
    is_valid = F.regexp_like("cleaned", F.lit(MANIFEST_LINE_PATTERN))
    parsed_columns = {
        "split": F.when(
            is_valid, F.regexp_extract("cleaned", MANIFEST_LINE_PATTERN, 1)
        ),
        "image_id": F.when(
            is_valid, F.regexp_extract("cleaned", MANIFEST_LINE_PATTERN, 2)
        ),
        "is_valid": is_valid,
    }
    is_strict = "is_valid AND image_id != '' AND cleaned = concat(split, '/', image_id)"
    return (
        lines.withColumn("cleaned", F.replace(text.strip("line"), F.lit(".jpg")))
        .withColumns(parsed_columns)
        .withColumn("is_strict", F.expr(is_strict))
        .drop("line")
    )


def parse_manifest_ids(lines: DataFrame) -> DataFrame:
    """Parse IDs leniently, taking the text after the slash from lines with exactly one slash."""
    parts = lines.withColumn("parts", once(F.split(text.strip("line"), "/")))
    return parts.filter("size(parts) = 2").selectExpr(
        "file_path", "parts[1] AS image_id"
    )
