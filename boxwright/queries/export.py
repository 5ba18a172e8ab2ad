"""Queries that export and audit training datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.classes import CLASS_INDEX
from boxwright.operators.labels import label_counts, training_boxes
from boxwright.operators.pictures import validate_images, filter_readable
from boxwright.plans import export
from boxwright.queries.inputs import Inputs
from boxwright.queries.scans import LABEL_LINES_SQL
from boxwright.queries.sql_parts import CLASS_NAMES, HAS_COORDINATES
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.schemas import MEASURES
from boxwright.sources.dataset import scan_dataset_images, label_files
from boxwright.sources.files import (
    decode_text_files,
    scan_downloaded_images,
    scan_images_by_id,
    scan_folder,
)
from boxwright.sources.tables import read_repartitioned, read_table


@releases_scratch
def export_training_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    names: Sequence[str] = CLASS_INDEX,
    **settings,
) -> DataFrame:
    """Export the image and label stores as a training dataset.

    Returns one row per label line or empty label file. An image labelled only with other classes
    gets an empty file and serves as a background example; its row has null label columns.
    ``names`` lists the classes to train, in class id order.
    Settings: ``seed``.
    """
    output = output or new_shared_path(spark, "export_training_dataset")
    images, labels = Inputs(spark, data_dir).stored(store)
    splits = export.export_training_dataset(
        images, labels, output, names=names, **settings
    )
    label_lines = training_boxes(labels, names).join(splits, "image_id")
    exported = label_lines.unionByName(
        splits.filter("NOT has_boxes"), allowMissingColumns=True
    )
    return exported.select("image_id", "split", "class_id", *MEASURES)


@releases_scratch
def export_clean_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "data",
    **settings,
) -> DataFrame:
    """Build and audit a training dataset directly from a download folder and the label file.

    This bypasses the stores: only images with a trainable box are exported, and they are copied
    unchanged. Returns each image with its split and label line count per class.
    Settings: ``seed``.
    """
    return export.export_clean_dataset(
        scan_images_by_id(read_table(spark, data_dir, "image_files"), folder),
        read_table(spark, data_dir, "vehicle_labels"),
        output or new_shared_path(spark, "export_clean_dataset"),
        **settings,
    )


EXPORT_CLEAN_DATASET_SQL = f"""
    SELECT image_id,
           IF(10 * row_number() OVER (ORDER BY md5('1610:' || image_id), image_id)
              <= 9 * count(*) OVER (), 'train', 'val') AS split,
           any_value(octet_length(file_data)) AS n_bytes,
           count(*) FILTER (label_name = 'Car') AS n_car,
           count(*) FILTER (label_name = 'Taxi') AS n_taxi,
           count(*) FILTER (label_name = 'Truck') AS n_truck,
           count(*) FILTER (label_name = 'Bus') AS n_bus
    FROM (SELECT DISTINCT * EXCLUDE (confidence) FROM vehicle_labels)
    JOIN image_files ON file_path = 'data/' || image_id || '.jpg'
    WHERE label_name IN {CLASS_NAMES} AND {HAS_COORDINATES} GROUP BY image_id
"""


@releases_scratch
def export_subset_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "dataset",
    source: str | None = None,
    **settings,
) -> DataFrame:
    """Export a small subset of a training dataset, keeping the full validation split.

    This allows a trial training run in minutes while scores stay comparable. The input is the
    ``source`` folder on storage if given, otherwise the rows under ``folder`` in the file tables.
    Returns the training candidates and validation images with an ``in_subset`` flag.
    Settings: ``size``, ``seed``.
    """
    if source is None:
        images = scan_dataset_images(
            read_table(spark, data_dir, "image_files"), f"{folder}/images"
        )
        labels = label_files(
            read_table(spark, data_dir, "text_files"), f"{folder}/labels"
        )
    else:
        images = scan_dataset_images(scan_folder(spark, source, ["images"]), "images")
        labels = label_files(
            decode_text_files(scan_folder(spark, source, ["labels"])), "labels"
        )
    output = output or new_shared_path(spark, "export_subset_dataset")
    return export.export_subset_dataset(images, labels, source, output, **settings)


EXPORT_SUBSET_DATASET_SQL = f"""
    WITH pictures AS (
        SELECT split_part(file_path, '/', 3) AS split,
               split_part(file_path, '/', 4)[:-5] AS image_id, octet_length(file_data) AS n_bytes
        FROM image_files WHERE regexp_full_match(file_path, 'dataset/images/[^/]*/[^/]*[.]jpg')),
    label_files AS (
        SELECT file_path, count(line_no) AS n_lines
        FROM text_files LEFT JOIN ({LABEL_LINES_SQL}) USING (file_path) GROUP BY file_path)
    SELECT split, image_id,
           split = 'val' OR row_number() OVER (PARTITION BY split ORDER BY md5('42:' || image_id))
               <= 50 AS in_subset,
           n_bytes, n_lines
    FROM pictures
    LEFT JOIN label_files ON file_path = 'dataset/labels/' || split || '/' || image_id || '.txt'
    WHERE split = 'val' OR (split = 'train' AND n_lines IS NOT NULL)
"""


@releases_scratch
def audit_exported_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "dataset",
) -> DataFrame:
    """Count a training dataset's boxes per class and split, and report invalid label lines.

    Run it before training to see whether a class is missing from a split. Every class has a row for
    each split and for ``(all)``.
    """
    labels = label_files(read_table(spark, data_dir, "text_files"), f"{folder}/labels")
    return export.audit_dataset(
        labels, output or new_shared_path(spark, "audit_exported_dataset")
    )


AUDIT_EXPORTED_DATASET_SQL = f"""
    WITH items AS (
        SELECT unnest([split_part(file_path, '/', 3), '(all)']) AS split, file_path, line_no,
               class_id AS written
        FROM text_files LEFT JOIN ({LABEL_LINES_SQL}) USING (file_path)
        WHERE regexp_full_match(file_path, 'dataset/labels/[^/]*/[^/]*[.]txt'))
    SELECT split, class_id, {CLASS_NAMES}[class_id + 1] AS class_name,
           count(*) FILTER (written = class_id) AS n_boxes, count(DISTINCT file_path) AS n_images,
           count(line_no) - count(*) FILTER (written BETWEEN 0 AND 3) AS n_invalid
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS class_id FROM items) GROUP BY split, class_id
"""


@releases_scratch
def write_yolo_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one YOLO label file per image in ``vehicle_labels``.

    Each line holds a class id and a box in centre format. Boxes are deduplicated, and an image
    without a trainable box gets an empty file. Returns each file with its text.
    """
    labels = read_table(spark, data_dir, "vehicle_labels")
    return export.write_yolo_labels(
        labels, output or new_shared_path(spark, "write_yolo_labels")
    )


@releases_scratch
def labels_for_images(
    spark: SparkSession, data_dir: str, folder: str = "data"
) -> DataFrame:
    """Flag whether each readable download would get a label file, and whether it would have boxes.

    This previews what ``export_training_dataset`` and ``export_clean_dataset`` would keep. Labels
    without a matching image are excluded.
    """
    images = scan_downloaded_images(
        read_repartitioned(spark, data_dir, "image_files"), folder
    )
    counts = label_counts(read_table(spark, data_dir, "vehicle_labels"))
    return (
        filter_readable(validate_images(images.drop("modified_at")))
        .join(counts, "image_id", "left")
        .selectExpr(
            "file_path",
            "image_id",
            "coalesce(n_labels, 0) AS n_labels",
            "n_labels IS NOT NULL AS has_label_file",
            "coalesce(has_boxes, false) AS has_boxes",
        )
    )
