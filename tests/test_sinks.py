"""Tests that sinks tolerate failures, retries and reruns, and never overwrite unmanaged files."""

from datetime import datetime

import pytest
import yaml
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boxwright.imaging.codec import encode_png
from boxwright.imaging.detector import colour_detector
from boxwright.plans import end_to_end, loading
from boxwright.plans.importing import import_tables
from boxwright.queries import curation, export, serving, stores
from boxwright.schemas import LABELS_SCHEMA
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sinks.files import write_line_files
from boxwright.sinks.stores import ImageStore, AppendOnlyStore
from boxwright.sinks.tables import write_labels_csv, write_table
from boxwright.storage import FileTarget, OutputFolder, claim_folder
from tests.support import made_up
from tests.support.compare import assert_same_rows, read_file_tree, read_table_rows
from tests.support.failures import Stop, stop, inject_failure
from tests.support.made_up import frame


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(spark, tmp_path):
    def failing_chunks():
        yield b"ne"
        stop()

    with pytest.raises(Stop), OutputFolder(tmp_path.as_uri()).writer() as write:
        write("a/b.txt", [b"old"])
        write("a/b.txt", failing_chunks())
    assert read_file_tree(tmp_path) == {"a/b.txt": b"old"}


@pytest.mark.parametrize("path", ["../x", "/x", "a/../../x", "a/", ""])
def test_writer_rejects_path_traversal_and_invalid_paths(spark, tmp_path, path):
    with pytest.raises(ValueError), OutputFolder(
        str(tmp_path / "inner")
    ).writer() as write:
        write(path, [b""])
    assert read_file_tree(tmp_path) == {}


def test_rejects_image_id_with_path_separator(spark, tmp_path):
    data_dir = made_up.write_data_dir(tmp_path, vehicle_labels=[("sub/a",)])
    with pytest.raises(PySparkException, match="not usable as a file name"):
        export.write_yolo_labels(spark, data_dir)


def test_line_file_can_span_multiple_batches(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "IF(id > 0, 'long', 'empty') AS name", "nullif(id, 0) n"
    )
    for folder, input_df in (("first", df), ("again", df.repartition(3))):
        write_line_files(
            input_df, FileTarget(f"{tmp_path}/{folder}", F.col("name")), F.col("n")
        )
    files = read_file_tree(tmp_path / "first")
    assert files == read_file_tree(tmp_path / "again") and files["empty"] == b""
    assert sorted(files["long"].splitlines(True)) == sorted(
        b"%d\n" % n for n in range(1, 30_000)
    )


def test_label_csv_round_trip(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash\\",
        "#x",
        "NA",
        "ü",
    ]
    rows = [("00012e3", 0.1 + 0.2, 5e-324, None, -1e300, name) for name in names]
    rows += [("ImageID", 1.0, 1.0, 1.0, 1.0, "x"), ("#1", None, None, None, None, None)]
    assert_same_rows(
        write_labels_csv(frame(rows, LABELS_SCHEMA), f"{tmp_path}/out").collect(), rows
    )


def test_overwrite_backs_up_table_and_rejects_unmanaged_files(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/table")
    assert write_table(spark.range(5, 6), f"{tmp_path}/table").collect() == [(5,)]
    [backup_dir] = (tmp_path / "_replaced").iterdir()
    assert sorted(read_table_rows(backup_dir, "id")) == [(0,), (1,)]

    (tmp_path / "table/notes.txt").write_text("mine")
    files_before = read_file_tree(tmp_path)
    for path in ("table", "table/notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), f"{tmp_path}/{path}")
    assert read_file_tree(tmp_path) == files_before


def test_claim_folder_rejects_different_job_or_settings(spark, tmp_path):
    claim_folder(f"{tmp_path}/out", "job", seed=1)
    claim_folder(f"{tmp_path}/out", "job", seed=1)
    for folder, job, seed in [("out", "job", 2), ("out", "other", 1), ("", "job", 1)]:
        with pytest.raises(FileExistsError):
            claim_folder(f"{tmp_path}/{folder}", job, seed=seed)


def test_export_refuses_to_overwrite_different_split(spark, run):
    previous_run = run("export_training_dataset")
    with pytest.raises(FileExistsError):
        export.export_training_dataset(
            spark, previous_run.data_dir, str(previous_run.output), seed=43
        )


def test_uncommitted_load_is_ignored(spark, tmp_path):
    store = AppendOnlyStore(spark, str(tmp_path), "id BIGINT", initial=spark.range(1))
    store.insert_new(spark.range(2), ["id"])
    store.append(spark.range(7, 8))
    (tmp_path / "load=1/_SUCCESS").unlink()
    assert sorted(store.read().collect()) == [(0,), (1,)]
    store.insert_new(spark.range(3), ["id"])
    assert sorted(store.read().collect()) == [(0,), (1,), (2,)]


def test_ids_keep_increasing_after_empty_load(spark, tmp_path):
    store = AppendOnlyStore(
        spark, str(tmp_path), "id BIGINT", initial=spark.range(1, 3)
    )
    for count in (2, 0, 2):
        store.append(store.with_new_ids(spark.range(count, numPartitions=1)))
    assert sorted(row.id for row in store.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_upsert_replaces_images_and_writes_only_changed_rows(spark, tmp_path):
    def make_images_df(**data_by_id):
        return frame(data_by_id.items(), "stored_images")

    store = ImageStore(spark, f"{tmp_path}/store", make_images_df(a=b"0", b=b"0"))
    store.upsert(*store.changed(make_images_df(b=b"1", c=b"1")))
    store.upsert(*store.changed(make_images_df(b=b"1", c=b"2", d=b"2")))
    assert sorted(read_table_rows(tmp_path / "store/load=1", "image_id")) == [
        ("c",),
        ("d",),
    ]
    store.upsert(*store.changed(make_images_df(c=b"1")))
    store.compact(f"{tmp_path}/compact")
    compacted_rows = read_table_rows(tmp_path / "compact", "image_id", "image_data")
    assert sorted(compacted_rows) == [
        ("a", b"0"),
        ("b", b"1"),
        ("c", b"1"),
        ("d", b"2"),
    ]


def test_feedback_is_logged_exactly_once_after_failure_between_writes(spark, tmp_path):
    def make_boxes_df(*upload_ids):
        rows = [
            (upload_id, "a", 0.0, 1.0, 0.0, 1.0, "Car", 0.9) for upload_id in upload_ids
        ]
        return frame(rows, f"upload_id BIGINT, {LABELS_SCHEMA}, confidence DOUBLE")

    first_ts = datetime(2025, 1, 1)
    retry_ts = datetime(2025, 2, 1)
    failing_log = FeedbackLog(spark, str(tmp_path))
    failing_log.append(make_boxes_df(1, 1), "upload_id", first_ts)
    failing_log.table.put = stop
    with pytest.raises(Stop):
        failing_log.append(make_boxes_df(2), "upload_id")

    log = FeedbackLog(spark, str(tmp_path))
    log.append(make_boxes_df(1, 1, 2), "upload_id", retry_ts)
    logged_rows = log.read("upload_id").select("upload_id", "timestamp").collect()
    assert_same_rows(logged_rows, [(1, first_ts), (1, first_ts), (2, retry_ts)])
    ids = read_table_rows(tmp_path / "feedback", "id")
    assert len(ids) == len(set(ids)) == 3


def test_load_recovers_from_failure_before_label_write(
    spark, run, tmp_path, monkeypatch
):
    baseline = run("load_image_store")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, loading, "_append_surplus")
        stores.load_image_store(spark, baseline.data_dir, str(tmp_path))
    assert (tmp_path / "images").exists() and not (tmp_path / "labels").exists()

    stores.load_image_store(spark, baseline.data_dir, str(tmp_path))
    for table, column in [("images", "data_md5"), ("labels", "x_min")]:
        expected = read_table_rows(baseline.output / table, "image_id", column)
        assert_same_rows(
            read_table_rows(tmp_path / table, "image_id", column), expected
        )


def test_initial_load_does_not_require_existing_store(spark, tmp_path):
    data_dir = made_up.write_data_dir(
        tmp_path,
        image_files=[("data/a.jpg", made_up.CAR, made_up.day(0))],
        vehicle_labels=[("a", 0.0, 1.0, 0.0, 1.0, "Car", 1.0)],
    )
    loaded_rows = stores.load_image_store(spark, data_dir).collect()
    assert loaded_rows == [("a", "inserted", "data/a.jpg", 224, 224, 1, 1)]


def test_reload_resizes_only_changed_images(spark, tmp_path):
    def encoder(pixels):
        if pixels.any():
            with open(tmp_path / "encoded", "a") as log:
                log.write(".")
        return encode_png(pixels)

    def load_and_count(second_image, **settings):
        (tmp_path / "encoded").write_text("")
        files = {"a.jpg": made_up.CAR, "a.JPG": made_up.GREY_PNG, "b.jpg": second_image}
        rows = [(f"data/{name}", data, made_up.day(0)) for name, data in files.items()]
        data_dir = made_up.write_data_dir(tmp_path, image_files=rows, vehicle_labels=[])
        result_df = stores.load_image_store(
            spark, data_dir, store_dir, encoder=encoder, **settings
        )
        assert sorted(row.file_path for row in result_df.collect()) == [
            "data/a.jpg",
            "data/b.jpg",
        ]
        return len((tmp_path / "encoded").read_text())

    store_dir = f"{tmp_path}/store"
    assert [
        load_and_count(made_up.GREY_PNG),
        load_and_count(made_up.GREY_PNG),
        load_and_count(made_up.CAR),
    ] == [2, 0, 1]
    assert load_and_count(made_up.CAR, size=(32, 32)) == 2


def test_export_uses_custom_target_class_names(spark, data_dirs, tmp_path):
    targets = ["scarf", "person"]
    dataset_dir = tmp_path / "dataset"
    curation.curate_load_export(
        spark, data_dirs["awkward"], str(tmp_path), targets=targets
    )
    assert yaml.safe_load((dataset_dir / "data.yaml").read_text())["names"] == [
        "Scarf",
        "Person",
    ]
    lines = b"".join(read_file_tree(dataset_dir / "labels").values()).splitlines()
    assert {line.split()[0] for line in lines} == {b"0", b"1"}
    assert {data[:3] for data in read_file_tree(dataset_dir / "images").values()} == {
        b"\xff\xd8\xff"
    }


def test_subset_export_references_source_validation_split(spark, run, tmp_path):
    full_export = run("export_training_dataset")
    subset_df = export.export_subset_dataset(
        spark,
        full_export.data_dir,
        str(tmp_path),
        source=str(full_export.output),
        size=2,
    )
    assert subset_df.count() == len(read_file_tree(full_export.output / "images"))
    descriptor = yaml.safe_load((tmp_path / "data.yaml").read_text())
    assert descriptor["val"] == f"{full_export.output}/images/val"
    for subdir in ("images", "labels"):
        copies = read_file_tree(tmp_path / subdir)
        assert (
            len(copies) == 2
            and copies.items() <= read_file_tree(full_export.output / subdir).items()
        )


def test_load_reads_download_output(spark, run, tmp_path):
    import_tables(spark, str(tmp_path), files=str(run("download_listed_images").output))
    loaded_df = stores.load_image_store(
        spark, made_up.write_data_dir(tmp_path, vehicle_labels=[])
    )
    assert {row.image_id for row in loaded_df.collect()} == {".jpg", "a1", "a2", "a3"}


def test_export_reads_load_output(spark, run, tmp_path):
    load_run = run("load_image_store")
    exported_df = export.export_training_dataset(
        spark, load_run.data_dir, store=str(load_run.output)
    )
    labelled_ids = {row.image_id for row in load_run.rows if row.n_labels}
    assert {row.image_id for row in exported_df.collect()} == labelled_ids
    with pytest.raises(FileNotFoundError):
        export.export_training_dataset(
            spark, load_run.data_dir, store=f"{tmp_path}/misspelt"
        )


def test_restart_skips_completed_stages(spark, run, tmp_path, monkeypatch):
    baseline = run("curate_load_export")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, end_to_end.export, "write_descriptor")
        curation.curate_load_export(spark, baseline.data_dir, str(tmp_path))

    inject_failure(monkeypatch, end_to_end.curation, "curate_balanced_dataset")
    inject_failure(monkeypatch, end_to_end.loading, "load_image_store")
    result_df = curation.curate_load_export(spark, baseline.data_dir, str(tmp_path))
    assert_same_rows(result_df.collect(), baseline.rows)
    for subdir in ("dataset/images", "dataset/labels"):
        assert (
            read_file_tree(tmp_path / subdir)
            == read_file_tree(baseline.output / subdir)
            != {}
        )


def test_task_retries_do_not_change_output(spark, run, tmp_path):
    baseline = run("serve_uploads")
    load_model = colour_detector(made_up.weights())

    def load_on_second_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return load_model()

    result_df = serving.serve_uploads(
        spark, baseline.data_dir, str(tmp_path), load_on_second_attempt
    )
    assert_same_rows(result_df.collect(), baseline.rows)
    assert read_file_tree(tmp_path / "annotated") == read_file_tree(
        baseline.output / "annotated"
    )
    expected = read_table_rows(baseline.output / "feedback", "image_id", "x_min")
    assert_same_rows(
        read_table_rows(tmp_path / "feedback", "image_id", "x_min"), expected
    )
