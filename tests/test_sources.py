"""Tests for reading files, HTTP responses, videos and databases into DataFrames."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from boxwright.functions import paths, text
from boxwright.imaging.codec import encode_jpeg
from boxwright.operators import fetching
from boxwright.operators.pictures import decode_images, resize_pictures
from boxwright.plans.crawl import ingest_video_folder
from boxwright.plans.curation import fetch_objects
from boxwright.plans.importing import import_tables
from boxwright.queries import crawl, curation, serving, stores
from boxwright.sources import files
from boxwright.sources.database import build_id_range_predicates, read_database
from boxwright.sources.files import folder_object_store
from boxwright.sources.tables import read_table
from tests.support import made_up, onnx, png
from tests.support.compare import assert_same_rows, read_file_tree, read_table_rows
from tests.support.made_up import frame, write_file_tree


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.lines,
            {"": None, "\n": [""], "a\r\n\nb": ["a", "", "b"], "a\rb\n": ["a\rb"]},
        ),
        (
            text.tokens,
            {" a\t b\x0bc\N{NO-BREAK SPACE}d ": ["a", "b", "c\N{NO-BREAK SPACE}d"]},
        ),
        (
            text.csv_cells,
            {'a,"b,""c""", d,': ["a", 'b,"c"', " d", ""], '"",x': ["", "x"]},
        ),
        (
            text.integer,
            {"+07": 7, "1.0": None, "2147483648": None, " 1": None, "٣": None},
        ),
        (
            text.finite_number,
            {"-.5e1": -5.0, "1.": 1.0, "1d": None, "1e999": None, "nan": None},
        ),
        (
            lambda value: text.extract_setting(value, "a"),
            {"a: 1\r\n a :b: c\r\nba: 3": "b: c", "a": None},
        ),
        (
            paths.stem,
            {"x.y/a.b.jpg": "a.b", "A.JPG": "A", "..jpg": "..jpg", "a": "a", "a.": "a"},
        ),
    ],
)
def test_text_and_path_functions(spark, function, cases):
    df = frame([(value,) for value in [*cases, None]], "value STRING")
    assert dict(df.select("value", function("value")).collect()) == {
        **cases,
        None: None,
    }


def test_imports_csv_files(spark, tmp_path):
    csv_files = {
        "classes": b'/m/1,"Van, ""mini"""\n',
        "boxes": b"LabelName,ImageID,Source,XMin,XMax,YMin,YMax,IsInside,Extra\n"
        b"/m/1,00012e3,manual,0,0.5,oops,1,-1,x\n",
        "labels": b"ImageID,XMin,XMax,YMin,YMax,LabelName_Text,Confidence\n012,0,1,0,1,Car ,0.5\n",
    }
    write_file_tree(tmp_path, csv_files)
    data_dir = f"{tmp_path}/tables"
    csv_paths = {name: f"{tmp_path}/{name}" for name in csv_files}
    counts = dict(import_tables(spark, data_dir, **csv_paths).collect())
    assert {
        name: tuple(*read_table(spark, data_dir, name).collect()) for name in counts
    } == {
        "class_descriptions": ("/m/1", 'Van, "mini"'),
        "box_annotations": (
            "00012e3",
            "manual",
            "/m/1",
            1,
            0,
            0.5,
            None,
            1,
            *[None] * 4,
            -1,
        ),
        "vehicle_labels": ("012", 0, 1, 0, 1, "Car ", 0.5),
    }
    with pytest.raises(AnalysisException, match="already exists"):
        import_tables(spark, data_dir, **csv_paths)


def test_folder_import_includes_hidden_and_empty_files(spark, tmp_path):
    image_files = {
        "data/.hidden.jpg": b"1",
        "data/_deep/er/empty.PNG": b"",
        "runs/m/r/a.png": b"2",
    }
    text_files = {"labels/empty.txt": b"", "labels/straße 1.txt": b"0 \xff"}
    write_file_tree(tmp_path / "tree", image_files | text_files)
    import_tables(spark, str(tmp_path), files=f"{tmp_path}/tree")
    image_rows = read_table(spark, str(tmp_path), "image_files").collect()
    assert {row.file_path: row.file_data for row in image_rows} == image_files
    assert all(row.modified_at.year >= 2025 for row in image_rows)
    assert dict(
        read_table(spark, str(tmp_path), "text_files").drop("modified_at").collect()
    ) == {
        "labels/empty.txt": "",
        "labels/straße 1.txt": "0 \N{REPLACEMENT CHARACTER}",
        "runs/m/r/a.png": None,
    }


def test_object_store_reads_only_keys_under_its_root(spark, tmp_path):
    write_file_tree(tmp_path, {"store/train/a.jpg": b"a", "outside.jpg": b"no"})
    keys = ["train/a.jpg", "train/absent.jpg", "../outside.jpg", "train/a.jpg/b.jpg"]
    objects_df = folder_object_store(f"{tmp_path}/store")(
        frame(zip(keys), "file_path STRING")
    )
    assert objects_df.collect() == [("train/a.jpg", b"a", None)]


def test_unreadable_objects_are_reported_with_error_reason(
    spark, tmp_path, monkeypatch
):
    def failing_open(path):
        raise (PermissionError if "secret" in path else FileNotFoundError)(
            "made-up refusal"
        )

    real_locate = files.locate
    fake_bucket = (SimpleNamespace(open_input_file=failing_open), "")
    monkeypatch.setattr(
        files,
        "locate",
        lambda path: fake_bucket if path == "bucket" else real_locate(path),
    )
    images_df = frame(
        [("train", "secret"), ("train", "absent")], "split STRING, image_id STRING"
    )
    assert fetch_objects(
        images_df, folder_object_store("bucket"), str(tmp_path)
    ).isEmpty()
    errors = dict(
        read_table_rows(tmp_path / "reports/missing_objects", "image_id", "error")
    )
    assert errors == {
        "secret": "permission denied: made-up refusal",
        "absent": "no such object",
    }


def test_curation_fetches_objects_from_folder(spark, run, tmp_path):
    baseline = run("curate_balanced_dataset")
    write_file_tree(
        tmp_path,
        {
            path: data
            for path, data, _ in made_up.make_edge_case_tables()["image_files"]
        },
    )
    result_df = curation.curate_balanced_dataset(
        spark, baseline.data_dir, objects=str(tmp_path)
    )
    assert_same_rows(result_df.collect(), baseline.rows)


@pytest.mark.parametrize("count", [1, 2, 16])
def test_id_range_predicates_match_each_id_exactly_once(spark, count):
    ids = [None, "", "8", "8000", "zebra", "Z"] + [f"{n * 257:04x}" for n in range(256)]
    predicates = F.array(*map(F.expr, build_id_range_predicates(count)))
    matches = [
        row[0]
        for row in frame(zip(ids), "image_id STRING").select(predicates).collect()
    ]
    assert all(flags.count(True) == 1 for flags in matches)
    assert (
        max(Counter(flags.index(True) for flags in matches).values()) <= 256 / count + 6
    )


def test_read_database_preserves_decimal_value_of_coordinates(spark):
    # The JDBC reader is stubbed, so no database is involved.
    bbox_schema = "x_min FLOAT, x_max FLOAT, y_min FLOAT, y_max FLOAT"
    label = (1, "a", "Car", 0.1, 0.29, 0, None)
    tables = {
        "images": frame([("a", b"1")], "stored_images"),
        "labels": frame(
            [label], f"id INT, image_id STRING, label_name STRING, {bbox_schema}"
        ),
    }
    reader = SimpleNamespace(jdbc=lambda url, table, **options: tables[table])
    images_df, labels_df = read_database(SimpleNamespace(read=reader), "jdbc:made-up")
    assert images_df.collect() == [("a", b"1")]
    assert labels_df.collect() == [(1, "a", 0.1, 0.29, 0.0, None, "Car")]


def test_failed_request_does_not_affect_other_rows(spark):
    def request(url, timeout):
        if url.endswith("down"):
            raise ConnectionError("made-up outage")
        if url.endswith("slow"):
            raise TimeoutError("made-up delay")
        return (404, b"gone") if url.endswith("gone") else (200, str(timeout).encode())

    urls = [
        (f"https://a.example/{name}", name) for name in ("fine", "gone", "down", "slow")
    ]
    fetch = fetching.live_fetcher(request, timeout=7, pause=0)
    responses_df = fetch(
        frame([*urls, ("no address", "odd")], "url STRING, name STRING")
    )
    assert_same_rows(
        responses_df.select("name", "outcome", "payload").collect(),
        [
            ("fine", "ok", b"7"),
            ("odd", "ok", b"7"),
            ("gone", "http_error", None),
            ("down", "no_connection", None),
            ("slow", "timeout", None),
        ],
    )


def test_crawl_requests_each_url_once(spark, data_dirs, tmp_path):
    def request(url, timeout):
        with open(tmp_path / "requests", "a", encoding="utf-8") as log:
            log.write(f"{url}\n")
        return 200, b"made-up payload"

    fetch = fetching.live_fetcher(request, pause=0)
    saved_rows = crawl.download_search_images(
        spark, data_dirs["awkward"], fetch=fetch
    ).collect()
    requested_urls = (tmp_path / "requests").read_text(encoding="utf-8").splitlines()
    assert sorted(requested_urls) == sorted({row.url for row in saved_rows})


@pytest.mark.parametrize(
    "crawler, quota",
    [(crawl.download_search_images, "limit"), (crawl.crawl_test_media, "n_downloads")],
)
def test_crawl_stops_requesting_once_quota_is_met(spark, tmp_path, crawler, quota):
    def request(url, timeout):
        with open(tmp_path / "requests", "a") as log:
            log.write(f"{url}\n")
        return (404 if url.startswith("gone") else 200), b"made-up payload"

    hits = [
        ("gone1", "a", "gone2", "gone3", "b", "spare1"),
        ("a", "a", "spare2"),
        ("gone4",),
    ]
    searches = [
        (
            search_id,
            "query",
            "images",
            made_up.day(0),
            made_up.make_image_search_response(*urls),
        )
        for search_id, urls in enumerate(hits)
    ]
    data_dir = made_up.write_data_dir(tmp_path, search_responses=searches, videos=[])
    saved_df = crawler(
        spark, data_dir, fetch=fetching.live_fetcher(request, pause=0), **{quota: 2}
    )
    assert saved_df.count() == 4
    requested_urls = sorted((tmp_path / "requests").read_text().split())
    assert requested_urls == ["a", "b", "gone1", "gone2", "gone3", "gone4"]


def test_malformed_search_responses_yield_no_hits(spark, tmp_path):
    valid_json = made_up.make_image_search_response("u")
    responses = [
        f" {valid_json}\n",
        f'{valid_json},"x":1',
        f"{valid_json},1",
        f"{valid_json}]",
        json.dumps(valid_json),
        json.dumps({"images_results": [json.dumps({"original": "u"})]}),
        made_up.make_image_search_response("[u]"),
    ]
    rows = [
        (n, "query", "images", made_up.day(0), body) for n, body in enumerate(responses)
    ]
    hits_df = crawl.search_result_urls(
        spark, made_up.write_data_dir(tmp_path, search_responses=rows)
    )
    assert sorted(hits_df.select("search_id", "url").collect()) == [
        (0, "u"),
        (6, "[u]"),
    ]


def test_http_get_rejects_file_urls(tmp_path):
    (tmp_path / "private").write_text("x")
    with pytest.raises(ValueError):
        fetching.http_get((tmp_path / "private").as_uri(), 1)


@pytest.fixture
def video_folder(tmp_path):
    """Return a folder of fake videos holding only a frame count, and a reader that logs reads."""
    valid_frame = made_up.CAR
    corrupt_frame = made_up.TRUNCATED_PNG

    @contextmanager
    def open_video(file):
        def read_frame(index):
            with open(tmp_path / "asked", "a") as log:
                log.write(f"{Path(file.name).stem}@{index}\n")
            return corrupt_frame if index == 33 else valid_frame

        yield SimpleNamespace(frame_count=int(file.read()), frame=read_frame)

    frame_counts = {
        "a.mp4": b"100",
        "two.mp4": b"2",
        "short.mp4": b"1",
        "broken.mp4": b"?",
    }
    write_file_tree(
        tmp_path / "videos", frame_counts | {"upper.MP4": b"9", "old/deep.mp4": b"9"}
    )
    return f"{tmp_path}/videos", open_video


def test_extracts_key_frames_from_folder_with_custom_reader(
    spark, video_folder, tmp_path
):
    saved_df = crawl.extract_key_frames(
        spark, "unused", f"{tmp_path}/out", *video_folder, count=2
    )
    frames = saved_df.select("video_id", "frame_no", "frame_index").collect()
    assert_same_rows(frames, [("a", 2, 66), ("two", 1, 0), ("two", 2, 0)])
    assert sorted((tmp_path / "asked").read_text().split()) == ["a@33", "a@66", "two@0"]
    errors = dict(
        read_table_rows(tmp_path / "out/reports/failures", "video_id", "problem")
    )
    reasons = {video_id: error.split(":")[0] for video_id, error in errors.items()}
    assert reasons == {
        "a": "bad PNG",
        "short": "too_short",
        "broken": "cannot be opened",
    }


def test_reingesting_folder_adds_only_new_frames(spark, video_folder, tmp_path):
    def ingest():
        output_dirs = f"{tmp_path}/out", f"{tmp_path}/store"
        return ingest_video_folder(
            spark, *video_folder, *output_dirs, count=1
        ).collect()

    assert len(ingest()) == 3
    write_file_tree(tmp_path / "videos", {"a.mp4": b"8", "new.mp4": b"4"})
    stored_frames = {
        row.image_id: (row.frame_index, row.width, row.height) for row in ingest()
    }
    assert len(read_table_rows(tmp_path / "store/images", "image_id")) == 4
    assert stored_frames.keys() == read_file_tree(tmp_path / "out/frames").keys()
    assert stored_frames["a.mp4_frame_1.jpg"] == (50, 256, 256)


def test_video_ingest_from_uri_reads_only_key_frame_byte_ranges(spark, tmp_path):
    # Fake container format: a header line with the frame count and size, followed by the frames.
    frames = [
        made_up.render_scene(size=(n + 1, 4)).ljust(2000, b"\0") for n in range(70)
    ]
    write_file_tree(tmp_path / "videos", {"long.mp4": b"70 2000\n" + b"".join(frames)})

    @contextmanager
    def open_video(file):
        frame_count, frame_size = map(int, file.readline().split())
        data_offset = file.tell()

        def read_frame(index):
            file.seek(data_offset + index * frame_size)
            return file.read(frame_size)

        yield SimpleNamespace(frame_count=frame_count, frame=read_frame)

    uris = [(tmp_path / name).as_uri() for name in ("videos", "out", "store")]
    assert ingest_video_folder(spark, uris[0], open_video, *uris[1:]).count() == 6
    saved_rows = read_table_rows(
        tmp_path / "out/saved", "frame_index", "width", "bytes_read"
    )
    assert sorted(saved_rows) == [
        (10 * n, 10 * n + 1, 8 + 6 * 2000) for n in range(1, 7)
    ]


def test_loads_jpeg_on_executor(spark, tmp_path):
    jpeg_row = ("data/a.jpg", encode_jpeg(png.read(made_up.CAR)), made_up.day(0))
    data_dir = made_up.write_data_dir(
        tmp_path, image_files=[jpeg_row], vehicle_labels=[]
    )
    assert stores.load_image_store(spark, data_dir).first().action == "inserted"


def test_decodes_raw_pixels_and_resizes_with_custom_encoder(spark):
    images_df = frame([("a", made_up.CAR)], "stored_images")
    assert decode_images(images_df).first().pixels == png.read(made_up.CAR).tobytes()
    resized = resize_pictures(
        images_df, (5, 3), lambda pixels: pixels.tobytes()
    ).first()
    assert (resized.width, resized.height, len(resized.image_data)) == (5, 3, 45)


def test_onnx_model_returns_boxes_in_original_image_coordinates(
    spark, data_dirs, tmp_path
):
    pytest.importorskip("onnxruntime")
    model_path = tmp_path / "network.onnx"
    model_path.write_bytes(onnx.build_red_detector_model())
    detections_df = serving.predict_validation_images(
        spark, data_dirs["awkward"], model=str(model_path)
    )
    resized = png.reference_bilinear_resize(png.read(made_up.CAR), 8, 4)
    expected_confidence = pytest.approx(resized[..., 0].max() / 255, abs=0.003)
    [row] = detections_df.filter("image_id = 'odd'").collect()
    assert tuple(row) == ("odd", 2, "Truck", expected_confidence, 12, 4, 24, 12)


def test_serves_uploads_with_best_tracked_run(spark, data_dirs):
    predictions_df = serving.serve_uploads(spark, data_dirs["awkward"], model="best")
    # In each synthetic run's weights, the first class is named after the run.
    assert "1/tied_b" in {row.label_name for row in predictions_df.collect()}
