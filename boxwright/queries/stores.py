"""Jobs that load and export the image, label and feedback stores."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.boxes import pixel_corners_to_edges
from boxwright.operators.detection import filter_detections, postprocess_detections
from boxwright.plans import loading
from boxwright.queries.inputs import Inputs
from boxwright.queries.sql_parts import stem
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.schemas import LABEL_COLUMNS
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sources.files import scan_crawled_images, scan_downloaded_images
from boxwright.sources.tables import read_repartitioned, read_table


@releases_scratch
def load_image_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "data",
    **settings,
) -> DataFrame:
    """Resize the images in a download folder and load them into the stores with their labels.

    Unreadable files are reported and their labels are skipped. Files with no available decoder are
    quarantined for ``replay_parked_pictures``. Returns every stored image with its load action.
    Settings: ``size``, ``encoder``, ``decoders``.
    """
    output = output or new_shared_path(spark, "load_image_store")
    return loading.load_image_store(
        Inputs(spark, data_dir).downloads(folder),
        read_table(spark, data_dir, "vehicle_labels"),
        Inputs(spark, data_dir).store_at(output),
        **settings,
    )


@releases_scratch
def unload_image_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Export the readable stored images as files and their labels as a single CSV.

    Intended for tools that cannot read the stores. Images that fail to decode are reported and
    their labels are excluded. Returns the label file, read back from the output.
    """
    output = output or new_shared_path(spark, "unload_image_store")
    return loading.unload_image_store(*Inputs(spark, data_dir).stored(store), output)


@releases_scratch
def upsert_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "data",
    **layout,
) -> DataFrame:
    """Upsert a folder's files into the image store, overwriting existing image bytes.

    Images are not decoded or resized. Returns every stored image with its action: inserted, updated
    or kept.
    Settings: ``rows_per_bucket``.
    """
    output = output or new_shared_path(spark, "upsert_images")
    store = Inputs(spark, data_dir).store_at(output, **layout).images
    images = scan_downloaded_images(read_table(spark, data_dir, "image_files"), folder)
    actions = loading.upsert_images(images.drop("modified_at"), store)
    summary_exprs = ["image_id", "BIGINT(length(image_data)) AS n_bytes", "data_md5"]
    return actions.select("image_id", "action").join(
        store.read().selectExpr(summary_exprs), "image_id"
    )


UPSERT_IMAGES_SQL = f"""
    WITH incoming AS (
        SELECT {stem("file_path")} AS image_id, max_by(file_data, file_path) AS data
        FROM image_files WHERE regexp_full_match(file_path, 'data/[^/]*[.](?i:jpg)') GROUP BY 1)
    SELECT image_id,
           IF(data IS NULL, 'kept', IF(image_data IS NULL, 'inserted', 'updated')) AS action,
           octet_length(coalesce(data, image_data)) AS n_bytes,
           md5(coalesce(data, image_data)) AS data_md5
    FROM stored_images FULL JOIN incoming USING (image_id)
"""


@releases_scratch
def insert_new_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "crawl",
    **settings,
) -> DataFrame:
    """Insert crawled images into their store, deduplicating by file name.

    Crawls reuse names such as ``image_1.png``. The earliest readable file is kept, and
    ``n_ignored`` counts the skipped duplicates.
    Settings: ``size``, ``encoder``, ``decoders``, ``rows_per_bucket``.
    """
    images = scan_crawled_images(
        read_repartitioned(spark, data_dir, "image_files"), folder
    )
    output = output or new_shared_path(spark, "insert_new_images")
    return loading.insert_new_images(images, output, **settings)


@releases_scratch
def append_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the label file to the label store, skipping orphaned and already stored rows.

    The append is idempotent, and existing rows keep their ids. Returns the full store with the new
    rows flagged.
    """
    images = read_table(spark, data_dir, "stored_images")
    output = output or new_shared_path(spark, "append_labels")
    store = Inputs(spark, data_dir).store_at(output).labels
    existing_ids = store.read().selectExpr("id", "id AS old_id")
    loading.append_labels(read_table(spark, data_dir, "vehicle_labels"), images, store)
    labels = store.read().join(existing_ids, "id", "left")
    return labels.selectExpr("id", "old_id", *LABEL_COLUMNS, "old_id IS NULL AS is_new")


@releases_scratch
def append_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Append high-confidence raw detections to the feedback log as normalised boxes.

    The append is idempotent: each detection is logged once. Returns the log with each row's
    ``detection_id``.
    Settings: ``min_confidence``, ``chosen``.
    """
    detections = postprocess_detections(read_table(spark, data_dir, "model_detections"))
    boxes = filter_detections(detections, **settings)
    log = FeedbackLog(spark, output or new_shared_path(spark, "append_feedback"))
    log.append(
        boxes.withColumns(pixel_corners_to_edges("image_width", "image_height")),
        "detection_id",
    )
    return log.read("detection_id")
