"""Tests for folder-based jobs: file listing, CSV shards, artifacts and streaming image uploads."""

import os
import random
import shutil

import numpy as np
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boxwright import cli, folders
from boxwright.imaging.codec import decode, encode_png
from boxwright.imaging.detector import colour_detector
from boxwright.plans.tracking import RunLog
from boxwright.queries import runs, serving
from boxwright.sinks import artifacts
from boxwright.sinks.artifacts import ArtifactStore
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sinks.stores import AppendOnlyStore
from boxwright.sources import listing
from boxwright.sources.annotations import read_annotation_shards, read_annotations_csv
from boxwright.sources.headed_csv import read_csv_splits
from boxwright.sources.listing import list_mounted
from boxwright.streaming import uploads
from tests.support import made_up, png
from tests.support.brute_force import ReferenceJobs, md5
from tests.support.compare import assert_same_rows, read_file_tree, read_table_rows
from tests.support.events import measured
from tests.support.failures import Stop, delete_last_commit, inject_failure
from tests.support.made_up import CAR, frame, write_file_tree

TABLES = made_up.make_edge_case_tables()
ALL_BYTES = bytes(range(256))
RESULTS_CSV = f"{made_up.RESULTS_HEADER}\r\n1,0.5,0.9,0.6,0.4\r\n".encode()


@pytest.mark.parametrize("is_sorted", [False, True], ids=["mounted", "like a bucket"])
def test_large_folder_listing_is_split_across_tasks(spark, tmp_path, is_sorted):
    names = [f"IMG_2025_{n:04}.jpg" for n in range(600)] + [
        md5(str(n)) for n in range(300)
    ]
    files = {
        f"flat/{name}": b"x"
        for name in [*names, "IMG", "ünï.jpg", "漢.png", "sub/deep.jpg"]
    }
    files |= {"flat/.hidden.jpg": b"12", "flat/_empty.jpg": b""}
    write_file_tree(tmp_path / "tree", files)

    def lister(folder, low, high):
        entries = list_mounted(folder, low, high)
        for count, entry in enumerate(sorted(entries) if is_sorted else entries):
            assert count <= 150
            yield entry

    listing_df = listing.list_folder(
        spark, f"{tmp_path}/tree", names_per_task=150, lister=lister
    )
    expected_sizes = [(path, len(data)) for path, data in files.items()]
    assert_same_rows(listing_df.drop("modified_at").collect(), expected_sizes)
    part_counts_df = listing_df.groupBy(F.input_file_name()).count()
    assert part_counts_df.agg(F.max("count")).first()[0] < len(files) / 2


def test_non_recursive_listing_on_mounted_and_object_storage(
    spark, tmp_path, monkeypatch
):
    write_file_tree(tmp_path, {f"in/{name}": b"" for name in [*"abcdefg", "sub/h"]})
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "in"
    locate = listing.locate
    monkeypatch.setattr(
        listing, "locate", lambda path: bucket if path == "s3:" else locate(path)
    )
    for folder in (f"{tmp_path}/in", "s3:"):
        listing_df = listing.list_folder(
            spark, folder, recursive=False, names_per_task=4
        )
        assert sorted(row.file_path for row in listing_df.collect()) == list("abcdefg")


def test_media_folder_scan_matches_table_scan(spark, run, tmp_path):
    write_file_tree(tmp_path, {path: data for path, data, _ in TABLES["image_files"]})
    media_df = folders.scan_media_folder(spark, tmp_path.as_uri(), names_per_task=5)
    assert_same_rows(media_df.collect(), run("scan_media_files").rows)


def test_annotation_folder_scan_matches_reference(spark, tmp_path):
    texts = {
        path: text
        for path, text, _ in TABLES["text_files"]
        if path.startswith("annotations")
    }
    shard = 'YMax,imageid,ImageID,Other\n1,no,"a,""b""",no\n \t\nYMax,imageid,ImageID,Other\n'
    special_names = ["_under", ".dot", "_a=b", "a b+c%20[1]{2}*", "ü"]
    texts |= {f"annotations/{name}.csv": shard for name in special_names}
    texts |= {
        "annotations/blank.csv": " \nImageID\n7",
        "annotations/other.csv": "x,y\n1,2\n",
    }
    write_file_tree(
        tmp_path / "x [1]",
        {path: (text or "").encode() for path, text in texts.items()},
    )
    made_up.write_data_dir(tmp_path, text_files=list(texts.items()))
    result_df = folders.scan_annotation_folder(
        spark, f"{tmp_path}/x [1]/annotations", str(tmp_path)
    )
    rows = [(f"annotations/{path}", *values) for path, *values in result_df.collect()]
    assert_same_rows(rows, ReferenceJobs(tmp_path).scan_annotation_files())


def test_large_shard_is_split_across_partitions(spark, tmp_path):
    lines = "".join(
        f"{n:016x},/m/1,0.25,0.5,0.125,1,{'x' * 80}\r\n" for n in range(100_000)
    )
    shards = {
        "large.csv": f"\N{BYTE ORDER MARK}ImageID,LabelName,XMin,XMax,YMin,YMax,Note\r\n{lines}",
        "moved.csv": "Confidence,YMax,YMin,XMax,XMin,LabelName,ImageID\n0.5,1,0,0.5,0.25,/m/1,z",
    }
    write_file_tree(tmp_path, {name: text.encode() for name, text in shards.items()})
    boxes_df = read_annotation_shards(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    agg_exprs = F.count_if("is_complete"), F.count("*"), F.count_distinct("task") > 2
    assert sorted(boxes_df.groupBy("file_path").agg(*agg_exprs).collect()) == [
        ("large.csv", 100_000, 100_000, True),
        ("moved.csv", 1, 1, False),
    ]
    raw_df = read_annotations_csv(spark, str(tmp_path)).select(
        "x_min", "y_max", "confidence", "Note"
    )
    assert_same_rows(
        raw_df.distinct().collect(),
        [(0.25, 1.0, 1.0, "x" * 80), (0.25, 1.0, 0.5, None)],
    )


@pytest.mark.parametrize("size", [1, 7, 64])
def test_each_line_of_hidden_shard_is_in_exactly_one_split(spark, tmp_path, size):
    header = b"ImageID,Note\r\n"
    lines = [f"{n},{'é' * (n % 23)}\r\n".encode() for n in range(40)]
    content = b"".join([header, *lines, b"\n", b"last"])
    write_file_tree(tmp_path, {"_a.csv": content})
    files_df = frame(
        [("_a.csv", len(content)), ("_empty.csv", 0)],
        "file_path STRING, n_bytes BIGINT",
    )
    splits = [
        row.file_data
        for row in read_csv_splits(str(tmp_path), files_df, size).collect()
    ]
    assert all(split.startswith(header) and len(split) < size + 70 for split in splits)
    actual_lines = [
        line for split in splits for line in split.splitlines(keepends=True)[1:]
    ]
    assert sorted(actual_lines) == sorted([*lines, b"\n", b"last"])


def make_run_folders(root, **weights):
    """Write synthetic run folders for one model and return the root path.

    The binary files hold placeholder bytes, not valid weights or images.
    """
    for run_id, content in weights.items():
        files = {
            "weights/best.pt": content,
            "results.csv": RESULTS_CSV,
            "weights/last.pt": b"unwanted",
        }
        files |= {"results.png": b"\x89PNG\r\n\xff", "val_batch0.jpg": b""}
        write_file_tree(root / "model" / run_id, files)
    return str(root)


def test_artifacts_round_trip_and_are_deduplicated(spark, tmp_path):
    large_weights = random.Random(0).randbytes(9 << 20)
    first_dir = make_run_folders(tmp_path / "first", a=large_weights, _b=ALL_BYTES)
    original_files = read_file_tree(first_dir)
    store_dir = tmp_path / "store"
    folders.archive_run_artifacts(spark, first_dir, str(store_dir))
    assert read_file_tree(first_dir) == original_files
    mtimes = {path: path.stat().st_mtime_ns for path in store_dir.glob("objects/??/*")}
    second_dir = make_run_folders(tmp_path / "second", c=large_weights)
    rows = folders.archive_run_artifacts(spark, second_dir, str(store_dir)).collect()
    assert {
        path: path.stat().st_mtime_ns for path in store_dir.glob("objects/??/*")
    } == mtimes
    assert len(rows) == 12 and len(mtimes) == 5
    assert ("model", "c", "best.pt", len(large_weights), md5(large_weights), 2) in rows
    assert ("model", "_b", "val_examples/val_batch0.jpg", 0, md5(b""), 3) in rows

    shutil.rmtree(first_dir)
    store = ArtifactStore(spark, str(store_dir))
    assert store.read("model", "_b", "best.pt") == ALL_BYTES
    store.restore(f"{tmp_path}/restored", "run_id = 'a'")
    restored = read_file_tree(tmp_path / "restored/model/a")
    assert (len(restored), restored["best.pt"], restored["results.csv"]) == (
        4,
        large_weights,
        RESULTS_CSV,
    )

    [weights_path] = [path for path in mtimes if path.read_bytes() == ALL_BYTES]
    weights_path.write_bytes(ALL_BYTES[::-1])
    with pytest.raises(OSError, match="has changed"):
        store.read("model", "_b", "best.pt")


def test_failure_or_concurrent_modification_does_not_corrupt_artifacts(
    spark, tmp_path, monkeypatch
):
    source_dir = make_run_folders(tmp_path / "runs", a=ALL_BYTES)
    store_dir = f"{tmp_path}/store"
    original_copy = artifacts._copy

    def modify_and_copy(files, folder, target):
        if folder == source_dir:
            make_run_folders(tmp_path / "runs", a=b"changed")
        original_copy(files, folder, target)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="has changed"
    ):
        patch.setattr(artifacts, "_copy", modify_and_copy)
        folders.archive_run_artifacts(spark, source_dir, store_dir)
    assert b"changed" not in read_file_tree(store_dir).values()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, AppendOnlyStore, "append")
        folders.archive_run_artifacts(spark, source_dir, store_dir)
    for _ in range(2):
        assert folders.archive_run_artifacts(spark, source_dir, store_dir).count() == 4
    assert len(read_file_tree(f"{store_dir}/objects")) == 4


def test_logged_binary_weights_are_served_unchanged(spark, data_dirs, tmp_path):
    source_dir = make_run_folders(tmp_path / "runs", a=ALL_BYTES)
    log_dir = f"{tmp_path}/log"
    [logged_run] = runs.log_training_runs(
        spark, data_dirs["awkward"], log_dir, source_dir
    ).collect()
    assert logged_run.stage == "Production"
    assert (
        RunLog(spark, log_dir).read_weights("runs/model/a/weights/best.pt") == ALL_BYTES
    )

    def open_weights(content):
        return colour_detector(made_up.weights(names=[md5(content)]))

    detections_df = serving.log_and_serve_best_model(
        spark,
        data_dirs["awkward"],
        run_folders=source_dir,
        tracking=log_dir,
        open_weights=open_weights,
    )
    assert {(row.label_name, row.run_id) for row in detections_df.collect()} == {
        (md5(ALL_BYTES), "a")
    }


def test_uploads_are_processed_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    labels_df = frame(
        [("known", 0.25, 0.5, 0.5, 1, "Bus", None)] * 2 + [("a",)], "vehicle_labels"
    )

    def serve():
        model = colour_detector(made_up.weights())
        responses_df = folders.serve_upload_folder(
            spark, str(inbox), str(output), model, labels_df
        )
        return {
            row.file_path: row for row in responses_df.collect()
        }, responses_df.count()

    write_file_tree(
        inbox,
        {
            "a.png": CAR,
            "known.JPG": CAR,
            "cut.jpg": made_up.TRUNCATED_PNG,
            "a.gif": CAR,
        },
    )
    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="Stop"):
        inject_failure(patch, FeedbackLog, "append_new")
        serve()
    assert serve()[1] == 2
    delete_last_commit(output)
    write_file_tree(
        inbox,
        {"x y/a.png": CAR, "%41+ü.jpeg": made_up.GREY_PNG, "0.png": b"", ".part": CAR},
    )
    os.utime(inbox / "x y/a.png", (1e9, 1e9))
    responses, n_responses = serve()

    assert n_responses == 4 and {path: row[1:5] for path, row in responses.items()} == {
        "a.png": ("a", "model", 1, 1),
        "x y/a.png": ("a", "model", 1, 1),
        "known.JPG": ("known", "stored", 2, 0),
        "%41+ü.jpeg": ("%41+ü", "model", 0, 0),
    }
    assert (
        read_table_rows(output / "feedback", "image_id", "x_min") == [("a", 0.25)] * 2
    )
    rejected = read_table_rows(output / "reports/refused_uploads", "file_name")
    assert sorted(rejected) == [("a.gif",), ("cut.jpg",)]
    skipped = read_table_rows(output / "reports/unseen_files", "file_path", "error")
    assert sorted(skipped) == [(".part", "hidden"), ("0.png", "no content")]

    saved_images = read_file_tree(output / "annotated")
    assert set(saved_images) == {f"{row.upload_id}.png" for row in responses.values()}
    for path, colour in {"known.JPG": (255, 0, 255), "a.png": (0, 128, 255)}.items():
        pixels = png.read(saved_images[f"{responses[path].upload_id}.png"]).copy()
        text_mask = (pixels == 255).all(axis=2)
        pixels[text_mask] = colour
        assert text_mask.any() and md5(pixels.tobytes()) == responses[path].masked_md5


def test_backfill_processes_missed_uploads_exactly_once(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "in [1]"
    output = tmp_path / "out"
    job_args = spark, str(inbox), str(output), colour_detector(made_up.weights())
    # The WebP file and its decoder are fakes.
    fake_webp = b"RIFF\0\0\0\0WEBP" + CAR
    decoders = {"webp": lambda data: decode(data[12:])}
    unreadable = {
        "half.png": CAR[:40],
        "empty.png": b"",
        "foreign.jpg": fake_webp,
        "cut.png": CAR[:40],
    }
    write_file_tree(
        inbox, unreadable | {"whole.png": CAR, "_DSC1.JPG": CAR, "a.gif": CAR}
    )
    assert [
        row.file_path for row in folders.serve_upload_folder(*job_args).collect()
    ] == ["whole.png"]

    write_file_tree(
        inbox, {"half.png": CAR, "empty.png": CAR, "new.png": CAR, "whole.png": b"junk"}
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, AppendOnlyStore, "append")
        folders.answer_missed_uploads(*job_args)
    responses_df = folders.answer_missed_uploads(
        *job_args, decoders=decoders, with_hidden=True
    )
    expected_ids = [
        (name,) for name in ("_DSC1", "empty", "foreign", "half", "new", "whole")
    ]
    assert sorted(responses_df.select("image_id").collect()) == expected_ids
    assert read_table_rows(output / "reports/unanswered_files", "file_name") == [
        ("cut.png",)
    ]

    assert folders.serve_upload_folder(*job_args).count() == len(expected_ids)
    assert sorted(read_table_rows(output / "feedback", "image_id")) == expected_ids
    assert len(read_file_tree(output / "annotated")) == len(expected_ids)
    assert read_table_rows(output / "reports/unseen_files", "file_path") == []


def test_stream_limits_batch_size_and_does_not_shuffle_images(spark, tmp_path):
    noise_png = encode_png(
        np.random.default_rng(0).integers(0, 256, (300, 300, 3), np.uint8)
    )
    inbox = tmp_path / "inbox"
    output = f"{tmp_path}/out"
    labels_df = frame([], "vehicle_labels")
    write_file_tree(
        inbox, {f"{n}.png": noise_png for n in range(3)} | {"_late.png": noise_png}
    )
    options = {"bytes_per_batch": 2 * len(noise_png), "interval": "100 milliseconds"}
    model = colour_detector(made_up.weights())
    with measured(spark) as metrics:
        query = uploads.serve_upload_folder(
            str(inbox), labels_df, model, output, **options
        )
        try:
            query.processAllAvailable()
            (inbox / "_late.png").rename(inbox / "late.png")
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(read_table_rows(f"{output}/answers", "load")) == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]
    assert 0 < metrics.bytes_shuffled < len(noise_png) / 10


def test_cli_runs_folder_jobs(spark, tmp_path):
    labels_csv = b"ImageID,XMin,XMax,YMin,YMax,LabelName_Text\nb,0,1,0,1,Car\n"
    files = {
        "in/a.png": CAR,
        "in/b.png": CAR,
        "w.pt": made_up.weights().encode(),
        "l.csv": labels_csv,
    }
    write_file_tree(tmp_path, files)
    cli_args = [
        f"output={tmp_path}/out",
        f"model={tmp_path}/w.pt",
        f"labels={tmp_path}/l.csv",
    ]
    cli.main(["serve_upload_folder", f"{tmp_path}/in", *cli_args])
    origins = read_table_rows(tmp_path / "out/answers", "image_id", "origin")
    assert sorted(origins) == [("a", "model"), ("b", "stored")]
