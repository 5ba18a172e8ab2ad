"""Tests for the files, tables and reports that jobs write, read back without using boxwright."""

import csv
import json
from collections import Counter

import numpy as np
import pyarrow.dataset
import pytest
import yaml

from boxwright.cli import jobs
from tests.support import made_up, png
from tests.support.brute_force import ReferenceJobs, label, build_label_lines, md5
from tests.support.compare import (
    assert_same_rows,
    read_file_tree,
    read_part_lines,
    read_table_rows,
)

TABLES = made_up.make_edge_case_tables()
IMAGE_FILES = {path: data for path, data, _ in TABLES["image_files"]}
TEXT_FILES = {path: text for path, text, _ in TABLES["text_files"]}
FAILED_URLS = {
    f"https://a.example/{name}" for name in ("slow", "gone", "down", "unlisted")
}
INVALID_CONTENT_URLS = {
    f"https://a.example/{name}" for name in ("html", "empty", "no_payload")
}
CORRUPT_LOGS = {
    f"tracking/{run}/metrics/mAP50"
    for run in ("2/bad_line", "2/bad_value", "3/empty", "3/null")
}
UNUSABLE_RUNS = {"no_data", "null", "no_column", "no_results"}
BAD_DOWNLOADS = {"data/cut.jpg", "data/empty.jpg"}
OTHER_CLASS_IMAGES = {"a", "wide", "00000000000012e3", "a.copy"}
REJECTED_UPLOADS = {"wide.jpg", "a.gif", "image"}


def parse_label_lines(text):
    assert text == "" or text.endswith("\n")
    rows = (line.split(" ") for line in text.splitlines())
    return [(int(class_id), *map(float, coords)) for class_id, *coords in rows]


def read_csv_records(folder):
    return [
        record
        for part in folder.glob("part-*")
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def read_data_yaml(output):
    return yaml.safe_load((output / "data.yaml").read_text())


@pytest.mark.parametrize(
    "job, report, column, expected",
    [
        (
            "audit_exported_dataset",
            "invalid_class_ids",
            "token",
            "1.0 Car -1 4 2147483648".split(),
        ),
        ("download_listed_images", "missing_objects", "image_id", {"FF"}),
        ("download_search_images", "failures", "url", FAILED_URLS),
        ("draw_box_outlines", "unreadable_pictures", "image_id", {"cut", "empty"}),
        (
            "export_training_dataset",
            "boxes_without_coordinates",
            "image_id",
            {"a", "no_edges"},
        ),
        (
            "export_training_dataset",
            "boxes_of_other_classes",
            "image_id",
            OTHER_CLASS_IMAGES,
        ),
        ("export_training_dataset", "unreadable_images", "image_id", {"cut"}),
        (
            "insert_new_images",
            "unreadable_files",
            "file_path",
            {"crawl/c1/images/image_1.png"},
        ),
        ("load_image_store", "unreadable_files", "file_path", BAD_DOWNLOADS),
        ("log_training_runs", "unusable_runs", "run_id", UNUSABLE_RUNS),
        ("predict_validation_images", "unreadable_pictures", "image_id", {"cut"}),
        ("resize_images", "unreadable_files", "file_path", BAD_DOWNLOADS),
        ("scan_metric_logs", "damaged_logs", "file_path", CORRUPT_LOGS),
        ("scan_training_results", "missing_results", "run_id", {"no_results"}),
        ("search_result_urls", "damaged_responses", "search_id", {2, 3, 4, 5, 8}),
        ("select_best_model", "damaged_logs", "file_path", CORRUPT_LOGS),
        ("serve_uploads", "refused_uploads", "file_name", REJECTED_UPLOADS),
        ("stream_image_store", "unreadable_files", "file_path", BAD_DOWNLOADS),
        (
            "stream_search_downloads",
            "failures",
            "url",
            FAILED_URLS | INVALID_CONTENT_URLS,
        ),
        ("stream_upload_feedback", "refused_uploads", "file_name", REJECTED_UPLOADS),
        ("unload_image_store", "unreadable_images", "image_id", {"cut"}),
    ],
)
def test_report_lists_skipped_records(run, job, report, column, expected):
    reported = read_table_rows(run(job).output / "reports" / report, column)
    assert {value for (value,) in reported} == set(expected)


@pytest.mark.parametrize("job", ["crawl_and_store_media", "crawl_test_media"])
def test_crawl_reports_failure_reason_per_source(run, job):
    reasons = dict(
        read_table_rows(run(job).output / "reports/failures", "origin", "problem")
    )
    assert reasons["https://a.example/slow"] == "timeout"
    assert reasons["https://a.example/gone"] == "http_error"
    assert reasons["https://a.example/down"] == "no_connection"
    assert (reasons["short"], reasons["unknown"]) == ("too_short", "unknown_video")


def test_curation_writes_manifests_images_labels_and_statistics(run):
    result = run("curate_balanced_dataset")
    selected = {row.image_id for row in result.rows}
    fetched = {row.image_id: row.n_boxes for row in result.rows if row.fetched}
    assert set() < set(fetched) < selected
    for manifest, ids in (("selected.txt", selected), ("fetched.txt", fetched)):
        assert sorted(read_part_lines(result.output / manifest)) == sorted(
            f"train/{i}" for i in ids
        )
    expected_files = {
        f"{image_id}.jpg": IMAGE_FILES[f"train/{image_id}.jpg"] for image_id in fetched
    }
    assert read_file_tree(result.output / "data") == expected_files

    records = read_csv_records(result.output / "labels.csv")
    assert list(records[0]) == [
        "ImageID",
        "XMin",
        "XMax",
        "YMin",
        "YMax",
        "LabelName_Text",
    ]
    assert Counter(record["ImageID"] for record in records) == fetched
    assert json.loads((result.output / "dataset_stats.json").read_text()) == [
        {
            "total_images": len(fetched),
            "total_annotations": len(records),
            "class_distribution": Counter(
                record["LabelName_Text"] for record in records
            ),
        }
    ]


def test_multi_car_labels_include_unfetched_images(run):
    result = run("curate_multi_car_dataset")
    records = read_csv_records(result.output / "labels.csv")
    assert not all(row.fetched for row in result.rows)
    assert {record["ImageID"] for record in records} == {
        row.image_id for row in result.rows
    }
    top_classes = dict(
        read_table_rows(result.output / "reports/top_classes", "label_name", "n_boxes")
    )
    assert top_classes == Counter(record["LabelName_Text"] for record in records)


def test_only_accepted_manifests_are_fetched(run):
    output = run("download_listed_images").output
    # a1 exists in two splits, so one copy is written to a subfolder named after its split.
    destinations = {
        "test/a1": "a1",
        "train/a1": "train/a1",
        "train/": "",
        "train/a2": "a2",
    }
    destinations["train/a3"] = "a3"
    expected_files = {
        f"{dest}.jpg": IMAGE_FILES[f"{key}.jpg"] for key, dest in destinations.items()
    }
    assert read_file_tree(output / "data") == expected_files
    success_lists = read_file_tree(output / "lists").items()
    assert {name: sorted(data.decode().split()) for name, data in success_lists} == {
        "good_successful.txt": sorted([*destinations, "train/a1"]),
        "empty_successful.txt": [],
        "null_successful.txt": [],
    }


def test_load_writes_image_and_label_stores(run):
    result = run("load_image_store")
    stored = read_table_rows(result.output / "images", "image_id", "image_data")
    assert sorted(image_id for image_id, _ in stored) == sorted(
        row.image_id for row in result.rows
    )
    for row in result.rows:
        data = dict(stored)[row.image_id]
        if row.action == "kept":
            assert data == dict(TABLES["stored_images"])[row.image_id]
        else:
            expected = png.reference_bilinear_resize(
                png.read(IMAGE_FILES[row.file_path]), 224, 224
            )
            assert np.abs(png.read(data) - expected).max() <= 1
    labels = read_table_rows(result.output / "labels", "id", "image_id")
    assert len(dict(labels)) == len(labels)
    assert {row[:2] for row in TABLES["stored_labels"]} < set(labels)


def test_unload_writes_readable_images_unchanged(run):
    expected = {
        f"{name}.jpg": data for name, data in TABLES["stored_images"] if name != "cut"
    }
    assert read_file_tree(run("unload_image_store").output / "data") == expected


@pytest.mark.parametrize("job", ["append_labels", "append_feedback"])
def test_new_ids_are_unique(run, job):
    ids = [row.id for row in run(job).rows]
    assert None not in ids and len(set(ids)) == len(ids)


@pytest.mark.parametrize(
    "job", ["append_feedback", "serve_uploads", "stream_upload_feedback"]
)
def test_feedback_table_has_expected_columns_and_one_row_per_predicted_box(run, job):
    table = pyarrow.dataset.dataset(run(job).output / "feedback").to_table()
    assert table.column_names == run("append_feedback").columns[1:]
    assert table.num_columns == 24
    assert table.drop_null().num_rows == sum(
        "stored" not in tuple(row) for row in run(job).rows
    )


def test_export_writes_yolo_dataset_layout(run):
    result = run("export_training_dataset")
    names = {f"{row.split}/{row.image_id}" for row in result.rows}
    assert set(read_file_tree(result.output / "images")) == {
        f"{name}.jpg" for name in names
    }
    label_rows = [
        (*reversed(path.removesuffix(".txt").split("/")), *line)
        for path, data in read_file_tree(result.output / "labels").items()
        for line in parse_label_lines(data.decode()) or [(None,) * 5]
    ]
    assert_same_rows(label_rows, result.rows)
    config = read_data_yaml(result.output)
    assert config.pop("train") == f"{result.output}/images/train"
    assert config.pop("val") == f"{result.output}/images/val"
    assert (config.pop("nc"), config.pop("names")) == (4, made_up.CLASS_NAMES)
    assert (len(config), config["hsv_h"], config["mosaic"]) == (11, 0.015, 1.0)


@pytest.mark.parametrize(
    "job", ["export_training_dataset", "export_clean_dataset", "export_subset_dataset"]
)
def test_data_yaml_is_written_last(run, job):
    output = run(job).output
    mtimes = {
        path: (output / path).stat().st_mtime_ns for path in read_file_tree(output)
    }
    assert mtimes["data.yaml"] == max(mtimes.values())


def test_clean_export_copies_images_and_passes_audit(run):
    result = run("export_clean_dataset")
    assert read_file_tree(result.output / "images") == {
        f"{row.split}/{row.image_id}.jpg": IMAGE_FILES[f"data/{row.image_id}.jpg"]
        for row in result.rows
    }
    columns = ("split", "class_name", "n_boxes", "n_images", "n_invalid")
    audit = read_table_rows(result.output / "reports/class_counts", *columns)
    assert (
        "(all)",
        "Car",
        sum(row.n_car for row in result.rows),
        len(result.rows),
        0,
    ) in audit


def test_subset_export_copies_sampled_files_unchanged(run):
    result = run("export_subset_dataset")
    sampled = [
        f"train/{r.image_id}" for r in result.rows if r.split == "train" and r.in_subset
    ]
    assert len(sampled) == 50
    sampled += [f"val/{row.image_id}" for row in result.rows if row.split == "val"]
    images = {
        f"{name}.jpg": IMAGE_FILES[f"dataset/images/{name}.jpg"] for name in sampled
    }
    sampled.remove("val/unlabelled")
    labels = {
        f"{name}.txt": (TEXT_FILES[f"dataset/labels/{name}.txt"] or "").encode()
        for name in sampled
    }
    assert read_file_tree(result.output / "images") == images
    assert read_file_tree(result.output / "labels") == labels
    assert read_data_yaml(result.output) == {
        "train": f"{result.output}/images/train",
        "val": f"{result.output}/images/val",
        "nc": 4,
        "names": made_up.CLASS_NAMES,
    }


def test_label_files_preserve_full_precision(run):
    result = run("write_yolo_labels")
    texts = {row.file_name: row.file_text.encode() for row in result.rows}
    assert read_file_tree(result.output / "labels") == texts
    expected = build_label_lines(
        map(label, ReferenceJobs(result.data_dir).table("vehicle_labels"))
    )
    for row in result.rows:
        assert sorted(parse_label_lines(row.file_text)) == sorted(
            expected[row.image_id]
        )


def test_downloads_are_saved_unchanged_per_search(run):
    result = run("download_search_images")
    payloads = {url: payload or b"" for url, *_, payload in TABLES["web_responses"]}
    expected = {
        f"{row.search_id}/{row.file_name}": payloads[row.url] for row in result.rows
    }
    assert read_file_tree(result.output / "searches") == expected


def test_media_crawl_writes_downloads_and_frames_to_separate_folders(run):
    result = run("crawl_test_media")
    for folder in ("downloads", "frames"):
        rows = [
            row
            for row in result.rows
            if (row.frame_index is None) == (folder == "downloads")
        ]
        expected = {f"{row.search_id}/{row.file_name}" for row in rows}
        assert set(read_file_tree(result.output / folder)) == expected


@pytest.mark.parametrize("job", ["crawl_and_store_media", "insert_new_images"])
def test_crawled_images_are_stored_resized(run, job):
    stored = read_table_rows(run(job).output / "images", "image_data")
    assert [png.read(data).shape for (data,) in stored] == [(256, 256, 3)] * len(
        run(job).rows
    )


@pytest.mark.parametrize(
    "job, folder, name",
    [
        ("extract_key_frames", "frames", "{file_name}"),
        ("draw_box_outlines", "annotated", "{image_id}.png"),
        ("draw_box_captions", "annotated", "{image_id}.png"),
    ],
)
def test_saved_images_match_reported_pixel_md5(run, job, folder, name):
    saved_images = read_file_tree(run(job).output / folder)
    digests = {
        path: md5(png.read(data).tobytes()) for path, data in saved_images.items()
    }
    assert digests == {
        name.format(**row.asDict()): row.pixel_md5 for row in run(job).rows
    }


def test_resized_images_match_reference_within_tolerance(run):
    for row in run("resize_images").rows:
        pixels = png.read(bytes(row.image_data))
        expected = png.reference_bilinear_resize(
            png.read(IMAGE_FILES[row.file_path]), 224, 224
        )
        assert np.abs(pixels - expected).max() <= 1
        assert [row.mean_r, row.mean_g, row.mean_b] == pytest.approx(
            pixels.mean(axis=(0, 1))
        )


def test_only_uploads_with_boxes_are_annotated(run):
    result = run("serve_uploads")
    saved_images = read_file_tree(result.output / "annotated")
    accepted = {
        row[0]: row[3] for row in TABLES["uploads"] if row[2] not in REJECTED_UPLOADS
    }
    assert set(saved_images) == {f"{upload_id}.png" for upload_id in accepted}
    changed_ids = {
        upload_id
        for upload_id, original in accepted.items()
        if (png.read(saved_images[f"{upload_id}.png"]) != png.read(original)).any()
    }
    assert changed_ids == {row.upload_id for row in result.rows} != set(accepted)


def test_predictions_are_drawn(run):
    result = run("predict_validation_images")
    saved_images = read_file_tree(result.output / "annotated")
    assert set(saved_images) == {f"{row.image_id}.png" for row in result.rows}
    [car] = [row for row in result.rows if row.image_id == "odd"]
    assert tuple(png.read(saved_images["odd.png"])[car.y2, car.x2]) == (0, 128, 255)


@pytest.mark.parametrize(
    "job, table, is_accepted",
    [
        ("scan_annotation_files", "annotations", lambda row: row.is_complete),
        ("scan_class_files", "classes", lambda row: row.status == "ok"),
        ("decode_images", "pictures", lambda row: row.is_readable),
    ],
)
def test_invalid_rows_are_quarantined(run, job, table, is_accepted):
    expected = [
        (row.file_path, "accepted" if is_accepted(row) else "quarantine")
        for row in run(job).rows
    ]
    assert_same_rows(
        read_table_rows(run(job).output / table, "file_path", "verdict"), expected
    )


@pytest.mark.parametrize("job", ["log_training_runs"])
@pytest.mark.parametrize("times", [1, 2])
def test_run_logging_is_idempotent_and_preserves_registered_versions(run, job, times):
    result = run(job, times=times)
    assert len(result.rows) == (4 if times == 1 else 0)
    versions = read_table_rows(result.output / "versions", "model_name", "version")
    assert sorted(versions) == [
        ("m", 2),
        ("m", 10),
        ("m", 11),
        ("m", 12),
        ("m", 13),
        ("n", 1),
    ]
    assert ("late", "Production") in read_table_rows(
        result.output / "versions", "run_id", "stage"
    )
    runs = read_table_rows(result.output / "runs", "run_id", "experiment", "params")
    assert len(runs) == 4 and ("late", "a: b", [("epochs", "5"), ("lr0", "")]) in runs
    assert len(read_table_rows(result.output / "metrics", "name")) == 16
    artifacts = read_table_rows(
        result.output / "artifacts", "run_id", "artifact_path", "file_text"
    )
    assert ("late", "best.pt", made_up.weights()) in artifacts


# log_training_runs returns only newly logged runs, so it is tested separately above.
RERUNNABLE_JOBS = [
    name
    for name, job in jobs().items()
    if "output" in job.__annotations__ and name != "log_training_runs"
]
# These columns compare a store with its state before the run, so a rerun must report no inserts.
NO_OP_PREDICATES = {
    "action": lambda row: row.action != "inserted",
    "n_added": lambda row: row.n_added == 0,
    "is_new": lambda row: not row.is_new,
    "old_id": lambda row: row.old_id == row.id,
}


@pytest.mark.parametrize("times", [2])
@pytest.mark.parametrize("job", RERUNNABLE_JOBS)
def test_rerun_is_idempotent(run, job, times):
    # tag_model_versions detects new versions against the registry files, which a rerun leaves as is.
    predicates = {} if job == "tag_model_versions" else NO_OP_PREDICATES

    def get_stable_values(result):
        stable_columns = sorted(set(result.columns) - {"id", "timestamp", *predicates})
        return [[row[name] for name in stable_columns] for row in result.rows]

    def read_stable_files(result):
        files = read_file_tree(result.output).items()
        non_part_files = ((path, data) for path, data in files if "part-" not in path)
        return {
            path: data
            for path, data in non_part_files
            if path.endswith((".jpg", ".png", ".txt"))
        }

    first_run, rerun = run(job), run(job, times=times)
    assert_same_rows(get_stable_values(rerun), get_stable_values(first_run))
    assert read_stable_files(rerun) == read_stable_files(first_run)
    for column in predicates.keys() & rerun.columns:
        assert all(map(predicates[column], rerun.rows))
