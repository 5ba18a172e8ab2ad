"""Match detections to ground truth to identify true positives.

Each model is evaluated independently, with its detections ranked by descending confidence, then id.
A detection can only match its best box; see ``assignment`` for falling back to an unmatched one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import normalize_corners
from boxwright.functions.classes import CLASS_INDEX
from boxwright.operators.labels import distinct_boxes
from boxwright.operators.overlap import (
    SceneLimits,
    best_overlaps,
    effective_iou_threshold,
)
from boxwright.operators.skew import first_by
from boxwright.runtime import materialize
from boxwright.schemas import COORDINATES, CORNERS

MATCH_IOU_THRESHOLD = 0.5
SCENE_KEYS = ("image_id", "class_id")

# Sort key for a model's detections after ``prepare_for_ranking``, highest confidence first.
RANK_COLUMNS = ("doubt", "detection_id")


def ground_truth_boxes(
    labels: DataFrame, class_names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return the deduplicated trainable labels, with ``box`` as a per-image key and tiebreaker.

    The labels are materialized because matching reads them several times.
    """
    boxes = materialize(distinct_boxes(labels, class_names))
    return boxes.withColumn("box", F.struct("class_id", *COORDINATES))


def has_confidence() -> Column:
    """Return a predicate that is true when ``confidence`` is neither null nor NaN."""
    return F.expr("confidence IS NOT NULL AND NOT isnan(confidence)")


def prepare_for_ranking(detections: DataFrame) -> DataFrame:
    """Drop raw detections without a confidence, normalize corners and add the ``doubt`` sort key."""
    corners = normalize_corners("image_width", "image_height")
    scored = detections.filter(has_confidence())
    return scored.withColumns({**corners, "doubt": -F.col("confidence")})


def best_candidate_matches(
    detections: DataFrame,
    ground_truth: DataFrame,
    min_iou: float = MATCH_IOU_THRESHOLD,
    scene: Sequence[str] = SCENE_KEYS,
    limits: SceneLimits = SceneLimits(),
) -> DataFrame:
    """Return the ``box`` with the highest ``iou`` for each detection that meets ``min_iou``."""
    detection_boxes = detections.select(
        "model_id", *SCENE_KEYS, *RANK_COLUMNS, *CORNERS
    )
    return best_overlaps(detection_boxes, ground_truth, scene, min_iou, limits)


def top_match_per_box(
    candidates: DataFrame, scene: Sequence[str] = SCENE_KEYS
) -> DataFrame:
    """Return the highest-ranked candidate match for each model and box."""
    return first_by(candidates, ["model_id", *scene, "box"], RANK_COLUMNS).drop(
        "n_rows"
    )


def match_detections(
    detections: DataFrame,
    ground_truth: DataFrame,
    min_iou: float = MATCH_IOU_THRESHOLD,
    limits: SceneLimits = SceneLimits(),
) -> DataFrame:
    """Add the ``iou`` of each detection's best box and an ``is_true_positive`` flag.

    Only the highest-ranked detection matching a box with at least ``min_iou`` is a true positive.
    """
    candidates = materialize(
        best_candidate_matches(detections, ground_truth, 0.0, limits=limits)
    )
    matches = top_match_per_box(
        candidates.filter(F.col("iou") >= effective_iou_threshold(min_iou))
    )
    true_positives = matches.selectExpr("detection_id", "true AS is_true_positive")
    return (
        detections.join(
            candidates.select("detection_id", "iou"), "detection_id", "left"
        )
        .join(true_positives, "detection_id", "left")
        .fillna({"iou": 0.0, "is_true_positive": False})
    )
