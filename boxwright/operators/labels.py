"""Filter, deduplicate and audit label tables, and convert them to training format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import edges_to_centre, has_coordinates
from boxwright.functions.classes import CLASS_INDEX, class_id_of, class_name_of
from boxwright.runtime import single_row_dataframe
from boxwright.schemas import COORDINATES, LABEL_COLUMNS, MEASURES

ALL_SPLITS = "(all)"


def project_labels(boxes: DataFrame) -> DataFrame:
    """Select the six columns of the curated label schema."""
    return boxes.select(*LABEL_COLUMNS)


def union_label_shards(*shards: DataFrame) -> DataFrame:
    """Union shards by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), shards)


def filter_labels_by_images(labels: DataFrame, images: DataFrame) -> DataFrame:
    """Filter labels to the given images; duplicate ids in ``images`` do not duplicate rows."""
    return labels.join(images.select("image_id"), "image_id", "left_semi")


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels, counting rows (``n_copies``) and distinct confidences per label."""
    variants = labels.groupBy(*LABEL_COLUMNS, "confidence").count()
    return variants.groupBy(*LABEL_COLUMNS).agg(
        F.expr("sum(count) AS n_copies"), F.expr("count(*) AS n_variants")
    )


def diff_label_counts(
    incoming: DataFrame, stored: DataFrame, images: DataFrame
) -> DataFrame:
    """Return the images' incoming labels with ``n_incoming`` and ``surplus`` over the stored count.

    Labels are compared by value with null-safe equality, so reloading a file is idempotent while
    duplicate boxes within the file are preserved.
    """
    signed = incoming.selectExpr(*LABEL_COLUMNS, "1 AS sign").unionByName(
        stored.selectExpr(*LABEL_COLUMNS, "-1 AS sign")
    )
    count_diffs = signed.groupBy(*LABEL_COLUMNS).agg(
        F.expr("count_if(sign = 1) AS n_incoming"), F.expr("sum(sign) AS surplus")
    )
    return filter_labels_by_images(count_diffs.filter("n_incoming > 0"), images)


def training_class_id(names: Sequence[str] = CLASS_INDEX) -> Column:
    """Return a label's class id, or null if its name is unknown or a coordinate is missing."""
    return F.when(has_coordinates(), class_id_of("label_name", names))


def label_counts(labels: DataFrame, names: Sequence[str] = CLASS_INDEX) -> DataFrame:
    """Return ``n_labels`` per labelled image, and ``has_boxes`` if any label is trainable."""
    has_boxes = F.count(training_class_id(names)) > 0
    return labels.groupBy("image_id").agg(
        F.expr("count(*) AS n_labels"), has_boxes.alias("has_boxes")
    )


def labelled_images(
    labels: DataFrame, require_boxes: bool = False, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return the image ids that get a label file or, with ``require_boxes``, a non-empty one."""
    if require_boxes:
        labels = labels.filter(F.isnotnull(training_class_id(names)))
    return labels.select("image_id").distinct()


def distinct_boxes(labels: DataFrame, names: Sequence[str] = CLASS_INDEX) -> DataFrame:
    """Return each distinct trainable label as ``image_id``, ``class_id`` and edge coordinates."""
    boxes = labels.select(
        "image_id", training_class_id(names).alias("class_id"), *COORDINATES
    )
    return boxes.filter("class_id IS NOT NULL").distinct()


def training_boxes(labels: DataFrame, names: Sequence[str] = CLASS_INDEX) -> DataFrame:
    """Return the distinct trainable labels in centre format."""
    converted = distinct_boxes(labels, names).withColumns(edges_to_centre())
    return converted.select("image_id", "class_id", *MEASURES)


def label_lines(labels: DataFrame, names: Sequence[str] = CLASS_INDEX) -> DataFrame:
    """Return the ``class_id`` and formatted ``line`` of each distinct trainable label.

    An image's non-trainable labels collapse into one null line, so an image without trainable
    labels still gets an empty label file.
    """
    coord_cols = [
        F.when(F.isnotnull("class_id"), F.col(name)).alias(name) for name in COORDINATES
    ]
    with_class_ids = labels.withColumn("class_id", training_class_id(names))
    boxes = with_class_ids.select("image_id", "class_id", *coord_cols).distinct()
    tokens = [
        value.cast("string")
        for value in (F.col("class_id"), *edges_to_centre().values())
    ]
    line = F.when(F.isnotnull("class_id"), F.concat_ws(" ", *tokens))
    return boxes.select("image_id", "class_id", line.alias("line"))


def label_file_classes(
    lines: DataFrame, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return ``n_lines`` and ascending ``class_ids`` per image, built from per-class counts."""
    class_arrays = [
        f"array_repeat({n}, INT(count_if(class_id = {n})))" for n in range(len(names))
    ]
    return lines.groupBy("image_id").agg(
        F.expr("INT(count(line)) AS n_lines"),
        F.concat(*map(F.expr, class_arrays)).alias("class_ids"),
    )


def invalid_class_ids(
    lines: DataFrame, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return the parsed label lines whose class id is not an integer or is out of range."""
    invalid_lines = lines.filter(
        f"NOT coalesce(class_id BETWEEN 0 AND {len(names) - 1}, false)"
    )
    reason = "IF(class_id IS NULL, 'not_integer', 'out_of_range') AS reason"
    return invalid_lines.selectExpr("file_path", "line_no", "token", "class_id", reason)


def exported_class_counts(
    files: DataFrame, lines: DataFrame, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Count boxes per class, label files and invalid lines, per split and across all splits."""
    records = files.selectExpr(
        "split", "NULL AS class_id", "true AS is_file"
    ).unionByName(lines.selectExpr("split", "class_id", "false AS is_file"))
    with_rollup = records.withColumn(
        "split", F.explode(F.array("split", F.lit(ALL_SPLITS)))
    )
    total_placeholder = single_row_dataframe(files.sparkSession).withColumn(
        "split", F.lit(ALL_SPLITS)
    )
    by_split = with_rollup.unionByName(
        total_placeholder, allowMissingColumns=True
    ).groupBy("split")
    class_counts = [
        F.count_if(F.col("class_id") == class_id) for class_id in range(len(names))
    ]
    totals = by_split.agg(
        F.array(*class_counts).alias("boxes"),
        F.expr("count_if(is_file) AS n_images"),
        F.expr("count_if(NOT is_file) AS n_lines"),
    )
    return (
        totals.selectExpr(
            f"coalesce(split, '{ALL_SPLITS}') AS split",
            "posexplode(boxes) AS (class_id, n_boxes)",
            "n_images",
            "aggregate(boxes, n_lines, (rest, n) -> rest - n) AS n_invalid",
        )
        .withColumn("class_name", class_name_of("class_id", names))
        .select("split", "class_id", "class_name", "n_boxes", "n_images", "n_invalid")
    )
