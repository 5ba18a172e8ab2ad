"""Jobs that read annotation shards, class dictionaries, manifests, media and label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.operators import classes, labels
from boxwright.queries.sql_parts import (
    WHITE_SPACE,
    file_lines,
    parse_finite_double,
    parse_integer,
    stem,
)
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.sinks.tables import write_with_quarantine
from boxwright.sources import annotations, dataset, files, manifests
from boxwright.sources.tables import read_table


@releases_scratch
def scan_annotation_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV annotation shards into a table and quarantine incomplete rows.

    Each file in ``annotations/`` has its own header, so columns are resolved by name. IDs remain
    strings and invalid numbers become null. Returns all rows with an ``is_complete`` flag.
    """
    output = output or new_shared_path(spark, "scan_annotation_files")
    boxes = annotations.scan_annotations(read_table(spark, data_dir, "text_files"))
    return write_with_quarantine(boxes, f"{output}/annotations", F.col("is_complete"))


@releases_scratch
def scan_class_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the class dictionary shards and quarantine incomplete entries and duplicate IDs.

    If two lines in ``classes/`` share an ID, both are quarantined. Returns every line with its
    ``status``.
    """
    output = output or new_shared_path(spark, "scan_class_files")
    entries = annotations.scan_classes(read_table(spark, data_dir, "text_files"))
    validated = classes.validate_class_entries(entries)
    return write_with_quarantine(
        validated, f"{output}/classes", F.expr("status = 'ok'")
    )


@releases_scratch
def concat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw boxes with the complete rows of the CSV shards and attach class names.

    Duplicates are preserved. Classes missing from the dictionary are labelled Unknown.
    """
    shards = annotations.scan_annotations(read_table(spark, data_dir, "text_files"))
    boxes = labels.union_label_shards(
        read_table(spark, data_dir, "box_annotations"), shards.filter("is_complete")
    )
    labelled = classes.attach_class_names(
        boxes, read_table(spark, data_dir, "class_descriptions")
    )
    return labels.project_labels(labelled)


@releases_scratch
def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every manifest line and flag those that are invalid or match only by prefix.

    Run this on ``lists/`` to debug why ``download_listed_images`` rejects a manifest or fetches
    an unexpected ID.
    """
    lines = manifests.scan_manifests(read_table(spark, data_dir, "text_files"))
    return manifests.validate_manifest(lines.filter("line_no IS NOT NULL"))


VALIDATE_MANIFESTS_SQL = f"""
    WITH cleaned AS (
        SELECT file_path, line_no, replace(trim(line, {WHITE_SPACE}), '.jpg', '') AS cleaned,
               regexp_matches(cleaned, '^(test|train|validation|challenge2018)/') AS is_valid
        FROM {file_lines("lists/[^/]*[.]txt")})
    SELECT file_path, line_no, cleaned, IF(is_valid, split_part(cleaned, '/', 1), NULL) AS split,
           IF(is_valid, regexp_extract(cleaned, '/([[:xdigit:]]*)', 1), NULL) AS image_id, is_valid,
           is_valid AND regexp_full_match(cleaned, '[^/]*/[[:xdigit:]]+') AS is_strict
    FROM cleaned
"""


@releases_scratch
def scan_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the media files that each pipeline stage would read.

    Stages differ in directory depth and extension case sensitivity: ``A.JPG`` is loaded but not
    exported directly. Returns one row per file and matching listing, regardless of file content.
    """
    return files.scan_media_files(read_table(spark, data_dir, "image_files"))


SCAN_MEDIA_FILES_SQL = f"""
    SELECT listing, file_path, string_split(file_path, '/')[-1] AS file_name,
           {stem("file_path")} AS stem, octet_length(file_data) AS n_bytes
    FROM image_files JOIN (VALUES
        ('load', 'data/[^/]*[.](?i:jpg)'), ('split', 'data/[^/]*[.]jpg'),
        ('crawl_pictures', 'crawl/.*[.](?i:png|jpg|jpeg)'),
        ('crawl_videos', 'crawl/[^/]*/videos/[^/]*[.]mp4')) listings(listing, pattern)
    ON regexp_full_match(file_path, pattern)
"""

LABEL_LINES_SQL = f"""
    SELECT *, parts[3] AS split, {parse_integer("tokens[1]")} AS class_id
    FROM {file_lines("dataset/labels/[^/]*/[^/]*[.]txt")} WHERE len(tokens) > 0
"""


def _read_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.scan_yolo_labels(
        dataset.label_files(read_table(spark, data_dir, "text_files"))
    )


@releases_scratch
def scan_yolo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training dataset's YOLO label files into a typed table of boxes.

    Returns one row per non-blank line. Unparseable tokens become null, so malformed lines remain
    visible.
    """
    return _read_label_lines(spark, data_dir).drop("file_path", "token")


SCAN_YOLO_LABELS_SQL = f"""
    SELECT split, parts[4][:-5] AS image_id, line_no, class_id,
           {parse_finite_double("tokens[2]")} AS x_center, {parse_finite_double("tokens[3]")} AS y_center,
           {parse_finite_double("tokens[4]")} AS width, {parse_finite_double("tokens[5]")} AS height
    FROM ({LABEL_LINES_SQL})
"""


@releases_scratch
def invalid_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label lines in the training dataset whose class ID a trainer would reject.

    ``reason`` distinguishes out-of-range IDs from non-integer tokens.
    """
    return labels.invalid_class_ids(_read_label_lines(spark, data_dir))


INVALID_CLASS_IDS_SQL = f"""
    SELECT file_path, line_no, tokens[1] AS token, class_id,
           IF(class_id IS NULL, 'not_integer', 'out_of_range') AS reason
    FROM ({LABEL_LINES_SQL}) WHERE class_id IS NULL OR class_id NOT BETWEEN 0 AND 3
"""
