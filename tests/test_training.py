"""Tests that evaluate trained models on held-out images with independently implemented metrics."""

import csv
import json
import shutil

import numpy as np
import pytest
import yaml

from boxwright.imaging.detector import built_in_detector
from boxwright.imaging.network import Network
from boxwright.operators.learning import augment
from boxwright.queries import runs, serving, training
from tests.support import made_up, png
from tests.support.brute_force import (
    ReferenceJobs,
    average_precision,
    detect,
    group_by_key,
    iou,
)
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.made_up import CLASS_NAMES, CLASS_COLOURS, frame


def held_out(data_dir):
    """Yield (image_id, pixels, boxes in centre format) for each image in the validation split."""
    for image_id, pixels, lines in ReferenceJobs(data_dir).dataset_boxes("val"):
        yield image_id, pixels, {line[1:] for line in lines}


def read_validation_split(dataset_dir):
    for label_file in (dataset_dir / "labels/val").iterdir():
        pixels = png.read(
            (dataset_dir / f"images/val/{label_file.stem}.jpg").read_bytes()
        )
        lines = label_file.read_text().splitlines()
        yield label_file.stem, pixels, [
            tuple(map(float, line.split())) for line in lines
        ]


def predict_detections(weights, split):
    model = built_in_detector(weights)()
    for image_id, pixels, _ in split:
        height, width, _ = pixels.shape
        for det in model(pixels):
            bbox = (
                det["x1"] / width,
                det["x2"] / width,
                det["y1"] / height,
                det["y2"] / height,
            )
            yield image_id, det["class_id"], det["confidence"], *bbox


def compute_map50(detections, split):
    ground_truth = group_by_key(
        ((class_id, image_id), (x - w / 2, x + w / 2, y - h / 2, y + h / 2))
        for image_id, _, boxes in split
        for class_id, x, y, w, h in boxes
    )
    matched, tp_flags = set(), group_by_key([])
    for image_id, class_id, _, *pred_box in sorted(detections, key=lambda row: -row[2]):
        ious = [
            (iou(pred_box, box), box)
            for box in ground_truth.get((class_id, image_id), [])
        ]
        best_iou, box = max(ious, default=(0, None))
        tp_flags[class_id].append(
            best_iou >= 0.5 - 1e-9 and (class_id, image_id, box) not in matched
        )
        if tp_flags[class_id][-1]:
            matched.add((class_id, image_id, box))
    gt_counts = group_by_key(
        (class_id, len(boxes)) for (class_id, _), boxes in ground_truth.items()
    )
    return np.mean(
        [average_precision(tp_flags[c], sum(counts)) for c, counts in gt_counts.items()]
    )


@pytest.mark.parametrize(
    "job, data", [("train_detector", "sample"), ("train_detector", "awkward")]
)
def test_detector_finds_held_out_vehicles(run, job, data):
    result = run(job, data)
    for row in result.rows:
        assert row.class_id in range(4) and 0 <= row.confidence <= 1
        assert 0 <= row.x_min < row.x_max <= 1 and 0 <= row.y_min < row.y_max <= 1
    map50 = compute_map50(result.rows, held_out(result.data_dir))
    assert map50 >= 0.6
    [metrics] = csv.DictReader((result.output / "results.csv").read_text().splitlines())
    assert float(metrics["metrics/mAP50(B)"]) == pytest.approx(map50, abs=0.02)
    assert (
        0
        < float(metrics["metrics/mAP50-95(B)"])
        <= float(metrics["metrics/mAP50(B)"]) + 1e-9
    )
    assert (
        yaml.safe_load((result.output / "args.yaml").read_text())["names"]
        == CLASS_NAMES
    )


def test_saved_weights_reproduce_detections(run):
    result = run("train_detector")
    weights = (result.output / "weights/best.pt").read_text()
    assert_same_rows(
        predict_detections(weights, held_out(result.data_dir)), result.rows
    )


def test_trained_run_is_logged_selected_and_served(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    tracking_dir = f"{tmp_path}/tracking"
    training.train_detector(spark, data_dir, f"{tmp_path}/runs/mine/first")
    logged_df = runs.log_training_runs(
        spark, data_dir, tracking_dir, run_folders=f"{tmp_path}/runs"
    )
    assert logged_df.select("model_name", "run_id", "version").collect() == [
        ("mine", "first", 1)
    ]
    assert (
        runs.select_best_model(spark, data_dir, tracking=tracking_dir).first().run_id
        == "first"
    )

    predictions = serving.serve_uploads(
        spark, data_dir, model="best", tracking=tracking_dir
    ).collect()
    # The default weights spell these classes "car" and "TAXI", so this confirms they were not used.
    predicted_labels = {
        row.label_name for row in predictions if row.image_id == "no_edges"
    }
    assert predicted_labels == {"Car", "Taxi"}
    weights_path = f"{tmp_path}/runs/mine/first/weights/best.pt"
    assert_same_rows(
        serving.serve_uploads(spark, data_dir, model=weights_path).collect(),
        predictions,
    )
    served_df = serving.log_and_serve_best_model(spark, data_dir, tracking=tracking_dir)
    assert {row.run_id for row in served_df.collect()} == {"first"}


@pytest.mark.parametrize("job, data", [("finetune_and_register_detector", "sample")])
def test_finetuning_outperforms_pretrained_weights(run, job, data):
    result = run(job, data)
    split = list(read_validation_split(result.output / "dataset"))
    pretrained = Network.pretrained(
        ReferenceJobs(result.data_dir).default_weights(), CLASS_NAMES
    )
    baseline_map50 = compute_map50(
        predict_detections(pretrained.to_json(), split), split
    )
    assert [row.epoch for row in result.rows] == [1, 2, 3]
    assert all(row.map50 > baseline_map50 for row in result.rows)

    [best_epoch] = [row for row in result.rows if row.is_best]
    weights = (
        result.output / "runs/vehicle_detector/finetune/weights/best.pt"
    ).read_text()
    assert compute_map50(predict_detections(weights, split), split) == pytest.approx(
        best_epoch.map50, abs=0.02
    )


def test_augmentation_is_deterministic_and_varies_by_epoch(spark):
    features = [1.0, -1.0, 0.0, 0.5, 0.25, 0.9]
    rows = [(str(n), features) for n in range(50)]
    examples_df = frame(rows, "image_id STRING, features ARRAY<DOUBLE>")

    def augment_features(strength, epoch):
        settings = dict.fromkeys(("hsv_s", "hsv_v", "scale"), strength)
        return np.array(
            [row.features for row in augment(examples_df, settings, 1, epoch).collect()]
        )

    assert (augment_features(0, 0) == features).all()
    augmented = augment_features(0.5, 0)
    assert (augmented == augment_features(0.5, 0)).all() and (
        augmented != augment_features(0.5, 1)
    ).any()
    assert (augmented[:, 0] > augmented[:, 2]).all() and (
        augmented[:, 2] > augmented[:, 1]
    ).all()
    assert (augmented[:, 3] == 2 * augmented[:, 4]).all() and 0.3 < np.ptp(
        augmented[:, 3]
    ) <= 0.5


@pytest.mark.parametrize("job, data", [("train_weighted_box_classifier", "sample")])
def test_weighted_classifier_achieves_high_balanced_accuracy(run, job, data):
    result = run(job, data)
    correct_by_class = group_by_key(
        (r.true_class, r.predicted_class == r.true_class) for r in result.rows
    )
    assert len(correct_by_class) == 4
    assert (
        np.mean([np.mean(is_correct) for is_correct in correct_by_class.values()])
        >= 0.8
    )
    class_weights = json.loads((result.output / "class_weights.json").read_text())
    assert class_weights == {
        CLASS_NAMES[row.true_class]: row.class_weight for row in result.rows
    }


def test_validation_labels_do_not_leak_into_predictions(spark, run, tmp_path):
    baseline = run("train_weighted_box_classifier")
    shutil.copy(f"{baseline.data_dir}/image_files.parquet", tmp_path)
    relabelled_files = [
        (
            path,
            "3" + text[1:] if path.startswith("dataset/labels/val/d") else text,
            modified_at,
        )
        for path, text, modified_at in made_up.make_edge_case_tables()["text_files"]
    ]
    predictions_df = training.train_weighted_box_classifier(
        spark, made_up.write_data_dir(tmp_path, text_files=relabelled_files)
    )
    assert_same_rows(
        predictions_df.select("image_id", "line_no", "predicted_class").collect(),
        [(row.image_id, row.line_no, row.predicted_class) for row in baseline.rows],
    )


def test_rejects_reusing_run_folder_with_different_settings(spark, run):
    train_run = run("train_detector")
    with pytest.raises(FileExistsError):
        training.train_detector(
            spark, train_run.data_dir, str(train_run.output), iterations=1
        )
    finetune_run = run("finetune_and_register_detector")
    with pytest.raises(FileExistsError):
        training.finetune_and_register_detector(
            spark, finetune_run.data_dir, str(finetune_run.output), epochs=1
        )


def test_finetuning_corrects_colour_shift_and_promotes_model(spark, tmp_path):
    boxes = [(n % 4, 0.25, 0.75, 0.25, 0.75) for n in range(120)]
    shifted_classes = [
        {"name": n, "rgb": [v - 40 for v in rgb]}
        for n, rgb in zip(CLASS_NAMES, CLASS_COLOURS)
    ]
    pretrained = {
        "tolerance": 2,
        "classes": [*shifted_classes, {"name": "sky", "rgb": [1, 2, 3]}],
    }
    data_dir = made_up.write_data_dir(
        tmp_path / "tables",
        stored_images=[
            (f"i{n}", made_up.render_scene(box)) for n, box in enumerate(boxes)
        ],
        stored_labels=[
            (n, f"i{n}", *box[1:], CLASS_NAMES[box[0]]) for n, box in enumerate(boxes)
        ],
        text_files=[
            ("weights/default.pt", json.dumps(pretrained), made_up.day(0)),
            (
                "tracking/models/vehicle_detector/version-4/meta.yaml",
                "run_id: a",
                made_up.day(0),
            ),
        ],
    )
    output = tmp_path / "output"
    result_df = training.finetune_and_register_detector(
        spark, data_dir, str(output), epochs=4
    )
    epochs = result_df.orderBy("epoch").collect()
    assert [row.epoch for row in epochs] == [1, 2, 3, 4]
    assert not any(
        any(detect(json.dumps(pretrained), png.read(made_up.render_scene(b))))
        for b in boxes
    )
    assert (epochs[-1].map50, epochs[-1].map50_95, epochs[-1].val_box_loss) == (1, 1, 0)
    versions = read_table_rows(output / "tracking/versions", "version", "stage")
    assert sorted(versions) == [(4, None), (5, "Production")]
