"""Model inference: serve uploads, batch-score folders and annotate images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import pixel_corners_to_edges
from boxwright.functions.classes import MIN_CONFIDENCE
from boxwright.functions.paths import file_name, join_path
from boxwright.imaging.batching import (
    INPUT_SIZE,
    INFERENCE_BATCH_SIZE,
    FixedInputModel,
    TensorModelLoader,
)
from boxwright.imaging.detector import ModelLoader
from boxwright.operators import uploads as upload_ops
from boxwright.operators.detection import detect_objects, filter_detections
from boxwright.operators.drawing import attach_annotations, draw_annotations
from boxwright.operators.pictures import filter_readable, unreadable
from boxwright.operators.skew import deduplicate_by_key
from boxwright.runtime import run_concurrently, materialize
from boxwright.schemas import COORDINATES
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sinks.tables import write_report, write_table
from boxwright.storage import FileTarget, claim_folder


def _annotated_file_target(output: str, key_column: str) -> FileTarget:
    return FileTarget(
        output,
        join_path("annotated", file_name(F.col(key_column).cast("string"), "png")),
    )


def serve_uploads(
    uploads: DataFrame, labels: DataFrame, load_model: ModelLoader, output: str
) -> DataFrame:
    """Return boxes for uploads, log the model's detections and save ``annotated/<upload_id>.png``.

    Redelivered uploads are deduplicated by id only. Each image is decoded, scored and annotated in
    a single pass.
    """
    spark = uploads.sparkSession
    claim_folder(output, "serve_uploads")
    requests = upload_ops.uploads_to_requests(deduplicate_by_key(uploads, "upload_id"))
    with_annotations = attach_annotations(requests, labels, "upload_id")
    flagged = with_annotations.withColumn("is_known", F.col("n_boxes") > 0)
    target = _annotated_file_target(output, "upload_id")
    scored = materialize(upload_ops.score_uploads(flagged, load_model, target))
    run_concurrently(
        spark,
        lambda: FeedbackLog(spark, output).append(
            upload_ops.predicted_boxes(scored), "upload_id"
        ),
        lambda: write_report(
            upload_ops.refused_uploads(scored), output, "refused_uploads"
        ),
    )
    return upload_ops.boxes_or_predictions(scored, labels)


def _record_annotated(annotated: DataFrame, output: str) -> DataFrame:
    saved = write_table(annotated, f"{output}/pictures")
    write_report(unreadable(saved, "image_id"), output, "unreadable_pictures")
    return filter_readable(saved)


def annotate_pictures(
    pictures: DataFrame, labels: DataFrame, output: str, captions: bool = True
) -> DataFrame:
    """Draw the labels on each readable image and save it as ``annotated/<image_id>.png``."""
    claim_folder(output, "annotate_pictures")
    with_annotations = attach_annotations(pictures, labels, captions=captions)
    return _record_annotated(
        draw_annotations(with_annotations, _annotated_file_target(output, "image_id")),
        output,
    )


def predict_and_annotate(
    pictures: DataFrame, load_model: ModelLoader, output: str
) -> DataFrame:
    """Score images and save each with its detections drawn, without a shuffle.

    Returns one row per detection, or one row with null detection columns for an image with none.
    """
    claim_folder(output, "predict_and_annotate")
    target = _annotated_file_target(output, "image_id")
    scored = detect_objects(
        pictures.select("image_id", "image_data"), load_model, target
    )
    return _record_annotated(scored, output).select(
        "image_id", F.inline_outer("detections")
    )


def score_images(
    pictures: DataFrame,
    load_model: ModelLoader,
    output: str,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Score image files and write detections that pass ``min_confidence`` to ``detections``."""
    scored = materialize(
        detect_objects(pictures.select("file_path", "image_data"), load_model)
    )
    filtered = filter_detections(
        scored.select("file_path", F.inline("detections")), min_confidence
    )
    detections, _ = run_concurrently(
        pictures.sparkSession,
        lambda: write_table(filtered, f"{output}/detections"),
        lambda: write_report(
            unreadable(scored, "file_path"), output, "unreadable_pictures"
        ),
    )
    return detections


def score_store(
    images: DataFrame,
    load_network: TensorModelLoader,
    model_name: str,
    version: int | None,
    output: str,
    batch_size: int = INFERENCE_BATCH_SIZE,
    size: tuple[int, int] = INPUT_SIZE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Run batch inference on all stored images, resized to the network's input ``size``.

    Detections that pass ``min_confidence`` are written to the ``detections`` table with normalised
    coordinates and the model's name and version. Unreadable images are reported and excluded from
    the batches.
    """
    pictures = images.select("image_id", "image_data")
    scored = materialize(
        detect_objects(
            pictures,
            lambda: FixedInputModel(load_network(), size),
            batch_size=batch_size,
        )
    )
    filtered = filter_detections(
        scored.select("image_id", F.inline("detections")), min_confidence
    )
    normalized = filtered.withColumns(pixel_corners_to_edges(*map(str, size))).select(
        *["image_id", "class_id", "label_name", "confidence", *COORDINATES],
        F.lit(model_name).alias("model_name"),
        F.lit(version).cast("long").alias("version"),
    )
    detections, _ = run_concurrently(
        images.sparkSession,
        lambda: write_table(normalized, f"{output}/detections"),
        lambda: write_report(
            unreadable(scored, "image_id"), output, "unreadable_pictures"
        ),
    )
    return detections
