"""Tests for per-worker model caching and batched inference."""

import json
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from boxwright.imaging.batching import FixedInputModel, as_tensor_model
from boxwright.imaging.detector import built_in_detector
from boxwright.imaging.onnx_model import onnx_detector
from boxwright.operators.detection import detect_objects
from boxwright.plans.serving import score_store
from boxwright.queries import runs, serving
from boxwright.workers import WorkerCachedLoader
from tests.support import made_up, onnx, png
from tests.support.brute_force import ReferenceJobs, detect
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.made_up import CAR, TRUNCATED_PNG, TRUCK_AND_BUS, frame

IMAGES = [(f"image {n}", [CAR, TRUNCATED_PNG, TRUCK_AND_BUS][n % 3]) for n in range(90)]


def test_worker_cache_keeps_most_recently_used_models():
    loads = []
    a, b, c = (
        WorkerCachedLoader(lambda name=name: loads.append(name)) for name in "abc"
    )
    for loader in (a, b, WorkerCachedLoader(a), c, a, b):
        loader()
    assert loads == list("abcb")


def test_tasks_share_one_model_load_per_worker(spark, tmp_path):
    def load_model():
        with open(tmp_path / "loads", "a") as log:
            log.write(f"{os.getpid()}\n")
        return lambda pixels: []

    detections_df = detect_objects(
        frame(IMAGES, "stored_images").repartition(45), load_model
    )
    assert detections_df.filter("error IS NULL").count() == 60
    loads_by_pid = Counter((tmp_path / "loads").read_text().split())
    # Concurrent jobs may occasionally evict this model from a worker's cache.
    assert loads_by_pid.total() < 1.5 * len(loads_by_pid) and loads_by_pid.total() < 30


def make_registry_files(**weights_by_run):
    for version, (run, content) in enumerate(weights_by_run.items(), 8):
        yield f"tracking/models/road_detector/version-{version}/meta.yaml", f"run_id: {run}\n"
        yield f"runs/road_detector/{run}/weights/best.pt", content


@pytest.mark.parametrize("batch_size", [1, 4])
def test_scoring_uses_latest_model_and_batch_size_and_matches_reference(
    spark, tmp_path, batch_size
):
    old, new = (
        made_up.weights(names=[f"{age} {n}" for n in range(4)])
        for age in ("old", "new")
    )
    files = [*make_registry_files(first=old, second=old, third=new, lost=None)]
    data_dir = made_up.write_data_dir(
        tmp_path, stored_images=IMAGES[:48], text_files=files
    )

    def make_model_loader(weights):
        def load_model():
            model = as_tensor_model(built_in_detector(weights))()

            def predict(tensor):
                assert (tensor.dtype, tensor.shape[1:]) == (np.float32, (3, 640, 640))
                with open(tmp_path / "calls", "a") as log:
                    log.write(f"{len(tensor)}\n")
                return model(tensor)

            return predict

        return load_model

    detections_df = serving.score_store_in_batches(
        spark,
        data_dir,
        f"{tmp_path}/out",
        open_network=make_model_loader,
        batch_size=batch_size,
    )
    assert_same_rows(
        detections_df.collect(), ReferenceJobs(data_dir).score_store_in_batches()
    )
    written = read_table_rows(
        tmp_path / "out/detections", "model_name", "version", "label_name"
    )
    assert set(written) == {("road_detector", 10, f"new {n}") for n in (0, 2, 3)}
    batch_sizes = list(map(int, (tmp_path / "calls").read_text().split()))
    assert (sum(batch_sizes), max(batch_sizes)) == (32, batch_size)
    assert (
        len(read_table_rows(tmp_path / "out/reports/unreadable_pictures", "image_id"))
        == 16
    )


def test_scores_loaded_store_with_weights_from_tracking_log(spark, run, tmp_path):
    load_result = run("load_image_store")
    tracking_dir = f"{tmp_path}/log"
    logged_run = (
        runs.log_training_runs(spark, load_result.data_dir, tracking_dir)
        .filter("run_id = 'late'")
        .first()
    )
    detections_df = serving.score_store_in_batches(
        spark,
        load_result.data_dir,
        store=str(load_result.output),
        tracking=tracking_dir,
        model_name="m",
    )
    assert {row.version for row in detections_df.collect()} == {logged_run.version}


def test_input_resize_uses_nearest_neighbour_with_floor_rounding():
    pixels = np.arange(3 * 2 * 3, dtype=np.uint8).reshape(3, 2, 3)
    [tensor] = FixedInputModel(lambda tensor: tensor, (5, 4)).detect_all([pixels])
    expected = pixels[[0, 0, 1, 2]][:, [0, 0, 0, 1, 1]].transpose(2, 0, 1) / 255
    assert tensor == pytest.approx(expected)


def test_scoring_does_not_copy_full_input_tensor():
    model = FixedInputModel(as_tensor_model(built_in_detector(made_up.weights()))())
    images = [png.read(CAR), png.read(TRUCK_AND_BUS)]
    first = model.detect_all(images)
    tracemalloc.start()
    try:
        second = model.detect_all(images)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert second == first and list(map(len, first)) == [1, 2]
    assert peak < np.empty((3, 640, 640), np.float32).nbytes


def test_rows_duplicated_by_upscaling_are_scored_once():
    calls = []

    class SpyDetector:
        def detect_in_runs(self, pixels, heights):
            calls.append((pixels.tolist(), heights.tolist()))
            return []

    # Adjacent rows differ in only one channel of one pixel.
    pixels = np.zeros((4, 2, 3), np.uint8)
    pixels[1:, 0, 0] = pixels[2:, 1, 1] = pixels[3:, 1, 2] = 1
    FixedInputModel(as_tensor_model(SpyDetector)(), (2, 10))(pixels)
    assert calls == [(pixels.tolist(), [3, 2, 3, 2])]


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (7, 1), (13, 5), (40, 48), (97, 60)])
def test_run_length_encoded_rows_give_same_detections_as_full_input(shape):
    weights = made_up.weights()
    rng = np.random.default_rng(0)
    model = built_in_detector(weights)()
    rle_model = FixedInputModel(as_tensor_model(lambda: model)(), (48, 40))
    full_model = FixedInputModel(
        as_tensor_model(lambda: lambda pixels: model(pixels))(), (48, 40)
    )
    colours = np.array([(0, 0, 0)] * 12 + [*made_up.CLASS_COLOURS], np.uint8)
    for pixels in rng.choice(colours, (20, *shape)):
        resized = pixels[np.arange(40) * shape[0] // 40][
            :, np.arange(48) * shape[1] // 48
        ]
        assert rle_model(pixels) == full_model(pixels)
        assert [tuple(box.values()) for box in rle_model(pixels)] == [
            *detect(weights, resized)
        ]


def test_score_store_keeps_all_detections_with_null_duplicate_and_empty_rows(
    spark, tmp_path
):
    rows = [
        ("a", CAR),
        ("a", CAR),
        (None, TRUCK_AND_BUS),
        ("null", None),
        ("empty", b""),
    ]
    images_df = frame(rows, "image_id STRING, image_data BINARY")
    load_model = as_tensor_model(built_in_detector(made_up.weights()))
    detections = score_store(images_df, load_model, "m", None, str(tmp_path)).collect()
    assert Counter((row.image_id, row.class_id) for row in detections) == {
        ("a", 0): 2,
        (None, 2): 1,
        (None, 3): 1,
    }
    unreadable = read_table_rows(tmp_path / "reports/unreadable_pictures", "image_id")
    assert sorted(unreadable) == [("empty",), ("null",)]


@pytest.mark.parametrize("tolerance", [-1, 0, 36, 90.5, 300])
def test_colour_ranges_are_clamped_to_uint8_bounds(tolerance):
    colours = [(0, 0, 0), (255, 255, 255), (10, 250, 128), (300, -20, 128)]
    classes = [{"name": str(rgb), "rgb": rgb} for rgb in colours]
    model = built_in_detector(
        json.dumps({"tolerance": tolerance, "classes": classes})
    )()
    levels = np.array([0, 10, 36, 37, 128, 218, 219, 250, 255], np.uint8)
    for pixels in np.random.default_rng(0).choice(levels, (20, 7, 9, 3)):
        expected = []
        for class_id, rgb in enumerate(colours):
            ys, xs = (
                (np.abs(pixels.astype(int) - rgb) <= tolerance).all(axis=2).nonzero()
            )
            if len(xs):
                x1 = xs.min()
                y1 = ys.min()
                x2 = xs.max() + 1
                y2 = ys.max() + 1
                fill_ratio = len(xs) / ((x2 - x1) * (y2 - y1))
                expected.append((class_id, str(rgb), fill_ratio, x1, y1, x2, y2))
        assert [tuple(box.values()) for box in model(pixels)] == expected


def test_onnx_batch_inference_matches_single_image_inference(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "network.onnx").write_bytes(onnx.build_red_detector_model())
    model = onnx_detector(f"{tmp_path}/network.onnx", made_up.CLASS_NAMES)()
    images = [png.read(data) for data in (CAR, TRUCK_AND_BUS, made_up.GREY_PNG)]
    assert model.detect_all(images) == [model(pixels) for pixels in images]
