"""Run object detection on images, then post-process and filter the detections."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import truncate_corners
from boxwright.functions.classes import (
    CLASS_INDEX,
    MIN_CONFIDENCE,
    class_name_of,
    is_selected_class,
    meets_threshold,
)
from boxwright.imaging.batching import INFERENCE_BATCH_SIZE, detect_all
from boxwright.imaging.codec import encode_png
from boxwright.imaging.detector import Detection, ModelLoader
from boxwright.operators.drawing import detection_annotations, draw_on_pixels
from boxwright.operators.pictures import map_images
from boxwright.storage import FileTarget
from boxwright.workers import WorkerCachedLoader

DETECTIONS_SCHEMA = """detections ARRAY<STRUCT<class_id: INT, label_name: STRING, confidence: DOUBLE,
                                        x1: INT, y1: INT, x2: INT, y2: INT>>"""


def detect_objects(
    images: DataFrame,
    load_model: ModelLoader,
    save: FileTarget | None = None,
    batch_size: int = INFERENCE_BATCH_SIZE,
) -> DataFrame:
    """Add ``detections`` to each readable image, writing an annotated copy if ``save`` is set.

    Each worker loads the model once for all its tasks and runs inference on ``batch_size`` images
    per call.
    """
    load_model, should_save = WorkerCachedLoader(load_model), save is not None

    def build_result(pixels: np.ndarray, detections: list[Detection]) -> dict:
        if not should_save:
            return {"detections": detections}
        draw_on_pixels(pixels, detection_annotations(detections))
        return {"detections": detections, "image_data": encode_png(pixels)}

    def detect_batch(batch: Sequence[np.ndarray]) -> Iterator[dict]:
        return map(build_result, batch, detect_all(load_model(), batch))

    return map_images(
        images,
        lambda: detect_batch,
        DETECTIONS_SCHEMA,
        save=save,
        batch_size=batch_size,
    )


def postprocess_detections(
    detections: DataFrame, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Drop unknown class ids, add class names and truncate box corners to integer pixels."""
    valid = detections.filter(f"class_id BETWEEN 0 AND {len(names) - 1}")
    return valid.withColumns(
        {"label_name": class_name_of("class_id", names), **truncate_corners()}
    )


def filter_detections(
    detections: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    classes: Sequence[str] = (),
) -> DataFrame:
    """Filter by confidence and class name, ignoring case. Empty ``classes`` keeps all classes."""
    confident = detections.filter(meets_threshold("confidence", min_confidence))
    return (
        confident.filter(is_selected_class("label_name", F.lit(list(classes))))
        if classes
        else confident
    )
