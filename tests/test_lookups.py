"""Tests that a batch reads only the buckets it needs, regardless of store size or load history."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boxwright import folders
from boxwright.plans.loading import DatasetStore, append_labels
from boxwright.queries import stores
from boxwright.runtime import scratch_scope
from boxwright.schemas import STORED_LABELS_SCHEMA
from boxwright.sinks.buckets import BucketSpec, RepeatedLookup
from boxwright.sinks.stores import ImageStore, BucketedStore, AppendOnlyStore
from boxwright.storage import to_plain_path
from tests.support import made_up
from tests.support.brute_force import md5
from tests.support.compare import assert_same_rows, read_file_tree, read_table_rows
from tests.support.events import measured
from tests.support.failures import Stop, inject_failure
from tests.support.made_up import CAR, GREY_PNG, day, frame

ROW_SCHEMA = "name STRING, detail STRING"


def named(spark, start, end):
    return spark.range(start, end).selectExpr(
        "md5(STRING(id)) name", "sha(STRING(id)) detail"
    )


def test_small_upsert_bytes_read_does_not_scale_with_store_size(spark, tmp_path):
    batch = [(f"data/{md5(str(n))}.jpg", b"%d" % (n % 2), day(0)) for n in (-1, 0, 2)]

    def measure_bytes_read(store_size):
        data_dir = made_up.write_data_dir(
            tmp_path / str(store_size),
            stored_images=[(md5(str(n)), b"%d" % n) for n in range(store_size)],
            image_files=[],
        )
        stores.upsert_images(spark, data_dir, f"{data_dir}/out", rows_per_bucket=1024)
        made_up.write_data_dir(data_dir, image_files=batch)
        with measured(spark) as metrics:
            merged_df = stores.upsert_images(
                spark, data_dir, f"{data_dir}/out", rows_per_bucket=1024
            )
        action_counts = dict(merged_df.groupBy("action").count().collect())
        assert action_counts == {"inserted": 1, "updated": 2, "kept": store_size - 2}
        assert len(read_table_rows(f"{data_dir}/out/images/load=1", "image_id")) == 2
        # Exclude reads after the write: they build the job's result, which lists the whole store.
        return metrics.until("load=1").bytes_read

    assert measure_bytes_read(40_000) < 1.5 * measure_bytes_read(4_000)


def test_insert_new_images_scans_only_matching_buckets(spark, tmp_path):
    def insert_images(*image_numbers):
        files = [
            (f"crawl/{len(image_numbers)}/{n}.png", made_up.GREY_PNG, day(0))
            for n in image_numbers
        ]
        data_dir = made_up.write_data_dir(tmp_path, image_files=files)
        options = {"size": (2, 2), "rows_per_bucket": 8}
        with measured(spark) as metrics:
            stored_df = stores.insert_new_images(
                spark, data_dir, f"{tmp_path}/out", **options
            )
        return stored_df.count(), metrics

    assert insert_images(*range(120))[0] == 120
    assert len(list(tmp_path.glob("out/images/load=0/bucket=*"))) == 16
    n_stored, metrics = insert_images(7, 500)
    [lookup_scan] = {
        step
        for step in metrics.steps
        if step.startswith("FileScan") and "key_hash" in step
    }
    assert (
        n_stored == 121 and "(2 paths)" in lookup_scan and "In(key_hash" in lookup_scan
    )


@pytest.mark.parametrize("n_keys", [0, 300, 12_000])
def test_lookup_handles_any_number_of_keys(spark, tmp_path, n_keys):
    store = BucketedStore(spark, str(tmp_path), ROW_SCHEMA, BucketSpec(["name"], 5000))
    store.append(named(spark, 0, 20_000))
    keys_df = named(spark, -n_keys // 2, n_keys // 2)
    assert_same_rows(
        store.unknown(keys_df).collect(), named(spark, -n_keys // 2, 0).collect()
    )


def test_bloom_filters_skip_rows_in_buckets_without_matching_keys(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path), ROW_SCHEMA, BucketSpec(["name"], 5000))
    store.append(named(spark, 0, 40_000))
    matched_df = store.matching(named(spark, -300, 0))
    with measured(spark) as metrics:
        assert matched_df.collect() == []
    assert len(matched_df.inputFiles()) == 8 and metrics.rows_read <= 300


def test_lookup_opens_few_files_after_many_streaming_loads(spark, tmp_path):
    store = ImageStore(spark, str(tmp_path))
    keys_df = frame(zip("ab"), "image_id STRING")
    with scratch_scope():
        for load in range(10):
            with scratch_scope():
                store.gather_small_loads()
                store.upsert(
                    frame([("a" if load == 3 else "b", b"%d" % load)], "stored_images"),
                    1,
                )
        files = [
            Path(to_plain_path(file)) for file in store.matching(keys_df).inputFiles()
        ]
        assert len({file.parent for file in files}) == 3
        assert dict(store.describe(keys_df).collect()) == {"a": md5("3"), "b": md5("9")}
    assert {file.exists() for file in files if tmp_path not in file.parents} == {False}
    assert len(read_table_rows(tmp_path, "image_id")) == 10


def test_repeated_lookup_returns_same_rows_from_buckets(spark):
    source_df = named(spark, 0, 500).union(named(spark, 0, 5))
    lookup = RepeatedLookup(source_df, ["name"])
    keys_df = named(spark, -3, 9).select("name")
    first_df = lookup.matching(keys_df)
    second_df = lookup.matching(keys_df)
    assert (
        first_df.count() == 14 and not first_df.inputFiles() and second_df.inputFiles()
    )
    assert_same_rows(second_df.collect(), first_df.collect())


def test_lookup_on_unbucketed_store_raises_until_compacted(spark, tmp_path):
    AppendOnlyStore(spark, str(tmp_path), ROW_SCHEMA).append(named(spark, 0, 3))
    store = BucketedStore(spark, str(tmp_path), ROW_SCHEMA, BucketSpec(["name"]))
    with pytest.raises(ValueError, match="not written in buckets"):
        store.unknown(named(spark, 0, 3))
    store.compact(f"{tmp_path}/_new")
    compacted_store = BucketedStore(
        spark, f"{tmp_path}/_new", ROW_SCHEMA, BucketSpec(["name"])
    )
    assert compacted_store.unknown(named(spark, 0, 4)).select(F.count("*")).first() == (
        1,
    )


def boxes(*image_ids):
    return frame(
        [(image_id, 0, 1, 0, 1, "Car") for image_id in image_ids], "vehicle_labels"
    )


def test_small_label_append_avoids_full_scan(spark, tmp_path):
    def open_store(initial_df=None):
        bucket_spec = BucketSpec(["image_id"], 1000)
        return BucketedStore(
            spark, str(tmp_path), STORED_LABELS_SCHEMA, bucket_spec, initial_df
        )

    existing_df = frame(
        [(n, md5(str(n)), 0, 1, 0, 1, "Car") for n in range(30_000)], "stored_labels"
    )
    append_labels(boxes("a"), boxes("a"), open_store(existing_df))
    batch_df = boxes("a", "b", md5("7"), md5("7"))
    append_labels(batch_df, batch_df, open_store())
    assert sorted(read_table_rows(tmp_path / "load=1", "image_id")) == [
        (md5("7"),),
        ("b",),
    ]

    with measured(spark) as metrics:
        append_labels(boxes("c", md5("8")), boxes("c", md5("8")), open_store())
    ids = read_table_rows(tmp_path, "id")
    assert len(set(ids)) == len(ids) == 30_004 and metrics.rows_read < 2000


def test_unload_listed_images_reads_only_matching_buckets(spark, tmp_path):
    store = DatasetStore(spark, f"{tmp_path}/store", rows_per_bucket=64)
    store.images.upsert(frame([(f"{n:x}", CAR) for n in range(2000)], "stored_images"))
    store.images.upsert(frame([("a", GREY_PNG), ("c", GREY_PNG)], "stored_images"))
    append_labels(boxes("a", "a", "c"), store.images.read(), store.labels)
    (tmp_path / "list.txt").write_text("train/a\ntrain/b\ntest/a\ntrain/ffff\n")
    args = spark, store.folder, f"{tmp_path}/out"
    with measured(spark) as metrics:
        unloaded = folders.unload_listed_images(*args, f"{tmp_path}/list.txt").collect()
    assert [row.image_id for row in unloaded] == ["a", "a"] and metrics.rows_read < 1000
    assert read_file_tree(tmp_path / "out/data") == {"a.jpg": GREY_PNG, "b.jpg": CAR}
    assert read_table_rows(tmp_path / "out/reports/unknown_images", "image_id") == [
        ("ffff",)
    ]
    with pytest.raises(FileExistsError):
        folders.unload_listed_images(*args, boxes("c"))


def test_compacted_store_preserves_state_and_accepts_appends(
    spark, tmp_path, monkeypatch
):
    old_store = DatasetStore(spark, f"{tmp_path}/old")
    paths = (f"{tmp_path}/old", f"{tmp_path}/new")
    with pytest.raises(FileNotFoundError):
        folders.compact_store(spark, *paths)
    for image_id in "aba":
        old_store.images.upsert(
            frame([(image_id, b"%d" % old_store.images.next_load())], "stored_images"),
            1,
        )
        append_labels(boxes(image_id), boxes(image_id), old_store.labels)
    files_before = read_file_tree(old_store.folder)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, ImageStore, "compact")
        folders.compact_store(spark, *paths)
    (tmp_path / "new/labels/load=3/_SUCCESS").unlink()
    summary = folders.compact_store(spark, *paths).collect()
    assert sorted(summary) == [("images", 3, 3, 2), ("labels", 3, 2, 2)]
    assert read_file_tree(old_store.folder) == files_before

    new_store = DatasetStore(spark, paths[1])
    assert sorted(read_table_rows(new_store.images.path, "image_data")) == [
        (b"1",),
        (b"2",),
    ]
    assert_same_rows(
        new_store.labels.read().collect(), old_store.labels.read().collect()
    )
    append_labels(boxes("a", "c"), boxes("a", "c"), new_store.labels)
    assert [
        image_id
        for _, image_id in sorted(
            read_table_rows(new_store.labels.path, "id", "image_id")
        )
    ] == [*"abc"]
