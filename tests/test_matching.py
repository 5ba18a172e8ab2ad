"""Tests for matching and scoring. Low limits force small scenes onto the large-scene code paths."""

import random

import pytest

from boxwright.operators import evaluation
from boxwright.operators.assignment import match_one_to_one
from boxwright.operators.matching import (
    SCENE_KEYS,
    match_detections,
    prepare_for_ranking,
    ground_truth_boxes,
)
from boxwright.operators.neighbourhoods import with_grid_cells
from boxwright.operators.overlap import SceneLimits
from boxwright.queries.evaluation import (
    CLASS_AVERAGE_PRECISION_SQL,
    MATCH_DETECTIONS_SQL,
)
from boxwright.schemas import COORDINATES
from boxwright.sources.tables import read_table
from tests.support.brute_force import ReferenceJobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.made_up import NAN, frame, write_data_dir


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write dense, sparse and unlabelled scenes. Coarse values force IoU and confidence ties."""
    rng = random.Random(3)

    def random_box():
        x, y = rng.randint(-1, 6), rng.randint(0, 6)
        return x, x + rng.choice([-1, 0, 3, 4, 4, 5, 5, 6]), y, y + rng.randint(3, 5)

    labels = [
        (
            image_id,
            *[edge / 8 for edge in random_box()],
            rng.choice(["Car"] * 9 + ["Bus"]),
            1.0,
        )
        for image_id in ["crowded"] * 110 + ["quiet"] * 4
    ]
    detections = []
    for detection_id, image_id in enumerate(
        ["crowded"] * 220 + ["quiet"] * 10 + ["unlabelled"] * 50
    ):
        x1, x2, y1, y2 = random_box() if detection_id % 20 else (2, 6, 2, 6)
        model_id = rng.choice("mn")
        class_id = rng.choice([0] * 9 + [3])
        confidence = rng.choice([NAN, 0.0, 0.2, 0.4, 0.6, 0.8, 1.0])
        detections.append(
            (
                detection_id,
                model_id,
                image_id,
                8,
                8,
                class_id,
                confidence,
                x1,
                y1,
                x2,
                y2,
            )
        )
    data_dir = tmp_path_factory.mktemp("crowd")
    return write_data_dir(data_dir, vehicle_labels=labels, model_detections=detections)


def load_detections_and_truth(spark, data_dir):
    truth_df = ground_truth_boxes(read_table(spark, data_dir, "vehicle_labels"))
    return read_table(spark, data_dir, "model_detections"), truth_df


parametrize_scene_limits = pytest.mark.parametrize(
    "limits",
    [SceneLimits(crowd=8), SceneLimits(crowd=8, block=24, lookups_per_task=16)],
    ids=["one block", "several blocks"],
)


@parametrize_scene_limits
def test_blocked_matching_equals_all_pairs_matching(spark, crowd, limits):
    detections_df, truth_df = load_detections_and_truth(spark, crowd)
    columns, expected = run_sql(crowd, MATCH_DETECTIONS_SQL)
    matches_df = match_detections(
        prepare_for_ranking(detections_df), truth_df, limits=limits
    )
    assert_same_rows(matches_df.select(columns).collect(), expected)


@parametrize_scene_limits
def test_parallel_one_to_one_matching_equals_sequential_matching(spark, crowd, limits):
    detections_df, truth_df = load_detections_and_truth(spark, crowd)
    matches_df = match_one_to_one(
        prepare_for_ranking(detections_df), truth_df, limits=limits
    )
    columns = [
        "detection_id",
        "model_id",
        "image_id",
        "is_matched",
        "iou",
        *COORDINATES,
    ]
    expected = ReferenceJobs(crowd).match_detections_one_to_one()
    assert_same_rows(matches_df.select(columns).collect(), expected)


def test_grid_partitioning_of_large_scene_preserves_matches(spark, tmp_path):
    rng = random.Random(4)

    def jittered_box(x, y, size):
        left, top = (edge + size * rng.uniform(-0.2, 0.2) for edge in (x, y))
        return left, top, *(edge + size * rng.uniform(0.6, 1.5) for edge in (left, top))

    anchors = [(*rng.sample(range(-50, 999), 2), rng.uniform(2, 40)) for _ in range(99)]
    anchors += anchors[:1] * 60
    boxes = [jittered_box(*anchor) for anchor in anchors * 2]
    data_dir = write_data_dir(
        tmp_path,
        vehicle_labels=[
            ("lot", *(box[n] / 999 for n in (0, 2, 1, 3)), "Car") for box in boxes
        ],
        model_detections=[
            (
                detection_id,
                "m",
                "lot",
                999,
                999,
                0,
                rng.random(),
                *jittered_box(*anchor),
            )
            for detection_id, anchor in enumerate(anchors * 3)
        ],
    )
    detections_df, truth_df = load_detections_and_truth(spark, data_dir)
    gridded_df, _ = with_grid_cells(
        prepare_for_ranking(detections_df), truth_df, SCENE_KEYS, 0.5
    )
    assert gridded_df.select("neighbourhood").distinct().count() > 60
    limits = SceneLimits(crowd=32, lookups_per_task=100)
    matches_df = match_one_to_one(
        prepare_for_ranking(detections_df), truth_df, limits=limits
    )
    columns = [
        "detection_id",
        "model_id",
        "image_id",
        "is_matched",
        "iou",
        *COORDINATES,
    ]
    expected = ReferenceJobs(data_dir).match_detections_one_to_one()
    assert_same_rows(matches_df.select(columns).collect(), expected)


def test_range_partitioned_ranking_preserves_average_precision(spark, crowd):
    curves_df = evaluation.precision_recall_curves(
        *load_detections_and_truth(spark, crowd)
    )
    _, expected = run_sql(crowd, CLASS_AVERAGE_PRECISION_SQL)
    assert_same_rows(evaluation.average_precision(curves_df).collect(), expected)


def make_tp_fp_tp_case(*confidences):
    rows = [
        (detection_id, "m", "a", 10, 10, 0, confidence, left, 0, left + 2, 10)
        for detection_id, (confidence, left) in enumerate(zip(confidences, (0, 4, 8)))
    ]
    labels = [
        ("a", 0.0, 0.2, 0.0, 1.0, "Car", 1.0),
        ("a", 0.8, 1.0, 0.0, 1.0, "Car", 1.0),
    ]
    return frame(rows, "model_detections"), ground_truth_boxes(
        frame(labels, "vehicle_labels")
    )


TP_FP_TP_AP = (51 + 50 * 2 / 3) / 101


def test_average_precision_matches_hand_computed_value(spark):
    scores_df = evaluation.mean_average_precision(*make_tp_fp_tp_case(0.9, 0.8, 0.7))
    assert_same_rows(scores_df.collect(), [("m", TP_FP_TP_AP, TP_FP_TP_AP)])


@pytest.mark.parametrize("confidence", [None, NAN])
def test_detection_with_null_or_nan_confidence_is_excluded(spark, confidence):
    curves_df = evaluation.precision_recall_curves(
        *make_tp_fp_tp_case(0.9, confidence, 0.7), [50]
    )
    assert_same_rows(
        evaluation.average_precision(curves_df).collect(), [("m", 0, 50, 2, 2, 2, 1.0)]
    )


def test_approx_average_precision_falls_back_to_exact_on_ties(spark):
    estimates_df = evaluation.approx_average_precision(
        *make_tp_fp_tp_case(0.5, 0.5, 0.5)
    )
    assert_same_rows(estimates_df.collect(), [("m", 0, 2, 3, TP_FP_TP_AP)])


def test_all_detections_are_false_positives_without_ground_truth(spark):
    detections_df, truth_df = make_tp_fp_tp_case(0.9, 0.8, 0.1)
    scores_df = evaluation.mean_average_precision(detections_df, truth_df.limit(0))
    assert_same_rows(scores_df.collect(), [("m", 0.0, 0.0)])
    cells = evaluation.confusion_matrix(detections_df, truth_df.limit(0)).collect()
    assert len(cells) == 25
    assert_same_rows(
        [cell for cell in cells if cell.n], [("m", "background", "Car", 2, 1.0)]
    )
