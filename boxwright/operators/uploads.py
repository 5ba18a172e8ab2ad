"""Scoring of uploaded images: look up stored boxes by file name, or fall back to inference."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import (
    has_coordinates,
    pixel_corners_to_edges,
    edges_to_pixel_corners,
)
from boxwright.functions.classes import MIN_CONFIDENCE
from boxwright.functions.paths import IMAGE_EXTENSIONS, has_extension, stem
from boxwright.imaging.batching import INFERENCE_BATCH_SIZE, detect_all
from boxwright.imaging.codec import Decoders, encode_png
from boxwright.imaging.detector import Detection, ModelLoader
from boxwright.operators.detection import DETECTIONS_SCHEMA
from boxwright.operators.drawing import detection_annotations, draw_and_digest
from boxwright.operators.pictures import map_images, filter_readable, unreadable
from boxwright.schemas import CORNERS
from boxwright.storage import FileTarget
from boxwright.workers import WorkerCachedLoader


def is_accepted() -> Column:
    """Return a predicate for whether an upload's ``file_name`` has a supported image extension."""
    return has_extension("file_name", IMAGE_EXTENSIONS)


def uploads_to_requests(uploads: DataFrame) -> DataFrame:
    """Add ``image_id`` and ``image_data`` to uploads; the data is null for rejected file types."""
    image_data = F.when(is_accepted(), F.col("file_data"))
    requests = uploads.withColumns(
        {"image_id": stem("file_name"), "image_data": image_data}
    )
    return requests.drop("uploaded_at", "file_data")


def score_uploads(
    requests: DataFrame,
    load_model: ModelLoader,
    save: FileTarget | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Decode each request's image once and run inference on those not flagged ``is_known``.

    ``detections`` is filtered by the upload's own confidence threshold and selected classes. If
    ``save`` is set, write a copy annotated with those detections, or with the annotations from
    ``attach_annotations``, and add the digest from ``draw_and_digest``. Write the result to a table
    before reusing it, so inference runs only once.
    """
    load_model = WorkerCachedLoader(load_model)

    def build_response(
        pixels: np.ndarray, request: dict, detections: list[Detection]
    ) -> dict:
        selected_classes = {
            name and name.lower() for name in request["selected_objects"] or ()
        }
        filtered = [
            box
            for box in detections
            if box["confidence"] >= request["threshold"]
            and (not selected_classes or box["label_name"].lower() in selected_classes)
        ]
        if not drawing_cols:
            return {"detections": filtered}
        digest = draw_and_digest(
            pixels,
            request["marks"] or detection_annotations(filtered),
            request["overlay"],
        )
        return {
            "detections": filtered,
            "masked_md5": digest,
            "image_data": encode_png(pixels),
        }

    def score_batch(
        batch: Sequence[np.ndarray], batch_requests: Sequence[dict]
    ) -> Iterator[dict]:
        unknown_images = [
            pixels
            for pixels, request in zip(batch, batch_requests)
            if not request["is_known"]
        ]
        predictions = iter(unknown_images and detect_all(load_model(), unknown_images))
        for pixels, request in zip(batch, batch_requests):
            yield build_response(
                pixels, request, [] if request["is_known"] else next(predictions)
            )

    drawing_cols = ["marks", "overlay"] if save else []
    threshold = F.coalesce("min_confidence", F.lit(MIN_CONFIDENCE)).alias("threshold")
    request_struct = F.struct("is_known", threshold, "selected_objects", *drawing_cols)
    packed = requests.withColumn("request", request_struct).drop(
        "selected_objects", *drawing_cols
    )
    output_schema = f"{DETECTIONS_SCHEMA}, masked_md5 STRING"
    options = {"save": save, "batch_size": INFERENCE_BATCH_SIZE, "decoders": decoders}
    return map_images(
        packed, lambda: score_batch, output_schema, ["request"], **options
    )


def predicted_boxes(scored: DataFrame) -> DataFrame:
    """Explode ``detections`` into one row per box, with both pixel corners and edges."""
    return scored.select("*", F.inline("detections")).withColumns(
        pixel_corners_to_edges()
    )


def refused_uploads(scored: DataFrame) -> DataFrame:
    """Return the rejected or unreadable uploads, with the reason in ``error``."""
    reason = F.when(is_accepted(), F.col("error")).otherwise(
        "file type is not accepted"
    )
    return unreadable(scored, "upload_id", "file_name").withColumn("error", reason)


def boxes_or_predictions(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all stored boxes for uploads of known images, and filtered detections for the rest."""

    def select_output(boxes: DataFrame, origin: str) -> DataFrame:
        origin_col = F.lit(origin).alias("origin")
        return boxes.select(
            "upload_id", "image_id", origin_col, "label_name", "confidence", *CORNERS
        )

    stored_boxes = (
        filter_readable(scored)
        .filter("is_known")
        .join(labels.filter(has_coordinates()), "image_id")
        .withColumns(
            {
                **edges_to_pixel_corners(),
                "confidence": F.coalesce("confidence", F.lit(1.0)),
            }
        )
    )
    return select_output(stored_boxes, "stored").unionByName(
        select_output(predicted_boxes(scored), "model")
    )
