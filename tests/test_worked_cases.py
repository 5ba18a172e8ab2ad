"""Check job outputs against hand-computed results on small synthetic datasets."""

import pytest

from boxwright.cli import jobs
from tests.support.compare import assert_same_rows
from tests.support.made_up import NAN, RESULTS_HEADER, day, write_data_dir

CLASSES = [("c", "Car"), ("b", "BUS"), ("p", "Person"), ("x", "Car ")]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(name, settings=(), **tables):
        return jobs()[name](
            spark, write_data_dir(tmp_path, **tables), **dict(settings)
        ).collect()

    return run_job


def files(contents):
    return [(path, content, day(0)) for path, content in contents.items()]


def boxes(*rows):
    return [(image_id, None, label, None, *coords) for image_id, label, *coords in rows]


def test_confidence_curves(result):
    ground_truth = [
        ("a", 0.0, 0.2, 0.0, 1.0, "Car", 1.0),
        ("a", 0.8, 1.0, 0.0, 1.0, "Car", 1.0),
    ]
    # A true positive, its lower-confidence duplicate, a false positive, a true positive on the
    # second box, and a detection with NaN confidence.
    preds = [(0.9, 0), (0.7, 0), (0.5, 4), (0.3, 8), (NAN, 8)]
    detections = [
        (i, "m", "a", 10, 10, 0, conf, x, 0, x + 2, 10)
        for i, (conf, x) in enumerate(preds)
    ]
    rows = result(
        "confidence_curves", vehicle_labels=ground_truth, model_detections=detections
    )
    segments = [
        (range(0, 31), 4, 2, 0.5, 1.0, 2 / 3),
        (range(31, 51), 3, 1, 1 / 3, 0.5, 0.4),
        (range(51, 71), 2, 1, 0.5, 0.5, 0.5),
        (range(71, 91), 1, 1, 1.0, 0.5, 2 / 3),
        (range(91, 101), 0, 0, None, 0.0, 0.0),
    ]
    assert_same_rows(
        rows,
        [
            ("m", 0, t, *metrics)
            for thresholds, *metrics in segments
            for t in thresholds
        ],
    )


def test_balanced_sample_prefers_exclusive_images(result):
    image_labels = [
        "car1 c",
        "car1 c",
        "car1 p",
        "car2 c",
        "both c",
        "both b",
        "bus b",
        "padded x",
    ]
    rows = result(
        "balanced_sample",
        {"quota": 2},
        class_descriptions=CLASSES,
        box_annotations=boxes(*map(str.split, image_labels)),
    )
    expected = [
        ("car", "car1", True, True, True),
        ("car", "car2", True, True, True),
        ("car", "both", False, False, True),
        ("bus", "bus", True, True, True),
        ("bus", "both", False, True, True),
    ]
    assert_same_rows(rows, expected)


RUN_FILES = files(
    {
        "runs/m/fell/results.csv": f"{RESULTS_HEADER}\n1,3,0.9,0.8,4\n2,1,0.6,nan,2\n\n",
        "runs/m/fell/args.yaml": "name: a: b\nepochs: 1\nepochs:  2 \nseed: 7\nimgsz 640\n",
        "runs/m/just/results.csv": f"{RESULTS_HEADER}\n1,1,0.7",
        "runs/m/none/results.csv": f"{RESULTS_HEADER}\n \n",
        "runs/m/odd/results.csv": "epoch,metrics/mAP50(B)\n1,0.9\n",
        "runs/m/plot/P_curve.png": None,
        "runs/m/plot/p_curve.png": None,
        "runs/m/plot/val_batch0_pred.jpg": None,
        "runs/m/plot/weights/best.pt": "{}",
        "runs/m/plot/weights/last.pt": "{}",
    }
)


def test_final_metrics(result):
    expected = [
        ("m", "fell", "ok", 0.6, None, 1.0, 2.0, False),
        ("m", "just", "ok", 0.7, None, 1.0, None, True),
        ("m", "none", "empty", None, None, None, None, False),
        ("m", "odd", "bad_header", None, None, None, None, False),
        ("m", "plot", "missing", None, None, None, None, False),
    ]
    assert_same_rows(result("final_metrics", text_files=RUN_FILES), expected)


def test_record_runs(result):
    fell_run = ("m", "fell", None, "a: b")
    just_run = ("m", "just", None, None)
    expected = [
        (*fell_run, "param", "epochs", "2", None),
        (*fell_run, "metric", "mAP50", None, 0.6),
        (*fell_run, "metric", "mAP50-95", None, None),
        (*fell_run, "metric", "train_box_loss", None, 1.0),
        (*fell_run, "metric", "val_box_loss", None, 2.0),
        (*just_run, "metric", "mAP50", None, 0.7),
        (*just_run, "metric", "mAP50-95", None, None),
        (*just_run, "metric", "train_box_loss", None, 1.0),
        (*just_run, "metric", "val_box_loss", None, None),
    ]
    assert_same_rows(result("record_runs", text_files=RUN_FILES), expected)


def test_artifact_catalog(result):
    expected = [
        (run, "results", "results.csv") for run in ("fell", "just", "none", "odd")
    ] + [
        ("plot", "training_plots", "training_plots/P_curve.png"),
        ("plot", "val_examples", "val_examples/val_batch0_pred.jpg"),
        ("plot", "weights", "best.pt"),
    ]
    assert_same_rows(
        [row[2:] for row in result("artifact_catalog", text_files=RUN_FILES)], expected
    )


def test_tag_model_versions(result):
    registry = {
        "tracking/models/m/version-4/meta.yaml": "run_id: fell\n",
        "tracking/models/old/version-1/meta.yaml": "",
    }
    base_tags = {"model_type": "YOLOv11", "task": "vehicle_detection"}
    description = "YOLOv11 model for vehicle detection"
    expected = [
        ("m", 4, "fell", False, {**base_tags, "epochs": "2"}, description),
        ("m", 5, "just", True, base_tags, description),
        ("old", 1, None, False, base_tags, description),
    ]
    assert_same_rows(
        result("tag_model_versions", text_files=RUN_FILES + files(registry)), expected
    )


def test_validate_manifests(result):
    manifest = " train/0aF.jpg\t\ntrain/12xy\ntest/\n\nTrain/1\nvalidation/1.JPG\n"
    expected = [
        (0, "train/0aF", "train", "0aF", True, True),
        (1, "train/12xy", "train", "12", True, False),
        (2, "test/", "test", "", True, False),
        (3, "", None, None, False, False),
        (4, "Train/1", None, None, False, False),
        (5, "validation/1.JPG", "validation", "1", True, False),
    ]
    rows = result("validate_manifests", text_files=files({"lists/a.txt": manifest}))
    assert_same_rows(rows, [("lists/a.txt", *line) for line in expected])


def test_scan_media_files(result):
    paths = "data/a.b.jpg data/.JPG data/old/a.jpg data/a.png crawl/c/d/e.JPEG crawl/c/videos/v.mp4"
    expected = [
        ("load", "data/a.b.jpg", "a.b.jpg", "a.b", 3),
        ("split", "data/a.b.jpg", "a.b.jpg", "a.b", 3),
        ("load", "data/.JPG", ".JPG", ".JPG", 3),
        ("crawl_pictures", "crawl/c/d/e.JPEG", "e.JPEG", "e", 3),
        ("crawl_videos", "crawl/c/videos/v.mp4", "v.mp4", "v", 3),
    ]
    media_files = files(dict.fromkeys([*paths.split(), "crawl/c/videos/w.MP4"], b"abc"))
    assert_same_rows(result("scan_media_files", image_files=media_files), expected)


def test_dedupe_labels(result):
    car = ("a", 0.1, 0.2, 0.3, 0.4, "Car")
    with_nulls = ("a", None, 0.2, 0.3, 0.4, None)
    padded = (*car[:-1], "Car ")
    labels = [(*car, 1.0), (*with_nulls, None)] * 2 + [(*car, None), (*padded, 1.0)]
    expected = [(*car, 3, 2), (*with_nulls, 2, 1), (*padded, 1, 1)]
    assert_same_rows(result("dedupe_labels", vehicle_labels=labels), expected)


def test_filter_detections(result):
    preds = [(0, 0.5), (0, 0.49), (0, NAN), (2, 0.9), (3, 0.9), (4, 0.9)]
    detections = [
        (i, "m", "a", 9, 9, *row, -0.9, 1.9, 3.0, 4.5) for i, row in enumerate(preds)
    ]
    expected = [
        (0, "m", "a", "Car", 0.5, 0, 1, 3, 4),
        (4, "m", "a", "Bus", 0.9, 0, 1, 3, 4),
    ]
    assert_same_rows(result("filter_detections", model_detections=detections), expected)


# Three car boxes with increasing x_center and width, decreasing y_center and constant height,
# plus one bus box with inverted x coordinates.
GEOMETRY_TABLES = {
    "class_descriptions": CLASSES,
    "box_annotations": boxes(
        ("a", "c", 0.0, 0.25, 0.5, 1.0),
        ("a", "c", 0.0, 0.5, 0.25, 0.75),
        ("a", "c", 0.0, 0.75, 0.0, 0.5),
        ("a", "c", None, 0.75, 0.0, 0.5),
        ("a", "p", 0.0, 0.75, 0.0, 0.5),
        ("a", "b", 1.5, 1.0, 0.0, 1.0),
    ),
}


def test_label_geometry_histograms(result):
    bins = {
        ("car", "x_center"): {6: 1, 12: 1, 18: 1},
        ("car", "y_center"): {37: 1, 25: 1, 12: 1},
        ("car", "width"): {12: 1, 25: 1, 37: 1},
        ("car", "height"): {25: 3},
        ("bus", "x_center"): {49: 1},
        ("bus", "y_center"): {25: 1},
        ("bus", "width"): {0: 1},
        ("bus", "height"): {49: 1},
    }
    expected = [
        (*key, *entry) for key, counts in bins.items() for entry in counts.items()
    ]
    assert_same_rows(result("label_geometry_histograms", **GEOMETRY_TABLES), expected)


def test_label_geometry_correlations(result):
    car_correlations = {
        ("x_center", "y_center"): -1.0,
        ("x_center", "width"): 1.0,
        ("x_center", "height"): None,
        ("y_center", "width"): -1.0,
        ("y_center", "height"): None,
        ("width", "height"): None,
    }
    expected = [("car", *pair, 3, value) for pair, value in car_correlations.items()]
    expected += [("bus", *pair, 1, None) for pair in car_correlations]
    assert_same_rows(result("label_geometry_correlations", **GEOMETRY_TABLES), expected)
