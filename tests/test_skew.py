"""Tests that skew-handling operators return complete results and balance work across tasks."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from boxwright.operators import skew
from boxwright.operators.components import connected_components
from boxwright.operators.drawing import attach_annotations, draw_annotations
from boxwright.operators.fetching import recorded_fetcher
from boxwright.operators.ranking import running_totals
from boxwright.operators.videos import key_frames
from boxwright.plans.crawl import crawl_and_store_media
from boxwright.sources.tables import read_table
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(900).selectExpr(
        "IF(id < 600, 'hot', STRING(id)) AS key", "-id AS turn"
    )
    totals_df = running_totals(df, ["key"], ["turn"], {"total": F.col("turn")})
    hot_values = range(-599, 1)
    expected = [
        ("hot", value, total)
        for value, total in zip(hot_values, accumulate(hot_values))
    ]
    assert_same_rows(
        totals_df.collect(), expected + [(str(n), -n, -n) for n in range(600, 900)]
    )


def test_running_totals_keep_null_keys_and_ignore_null_values(spark):
    df = spark.range(100).selectExpr("STRING(NULL) AS key", "id")
    value = F.when(F.col("id") == 3, 5)
    totals_df = running_totals(df, ["key"], ["id"], {"total": value})
    assert_same_rows(totals_df.collect(), [(None, n, 5 * (n >= 3)) for n in range(100)])


def test_find_skewed_keys(spark):
    df = spark.range(5000).selectExpr("id % 2000 AS key", "IF(id = 7, 10, 1) AS weight")
    assert skew.find_skewed_keys(df, ["key"], 3) is None
    assert skew.find_skewed_keys(df, ["key"], 3, "weight").collect() == [(7, 12)]
    skewed_keys = skew.find_skewed_keys(df, ["key"], 2).collect()
    assert_same_rows(skewed_keys, [(key, 3) for key in range(1000)])


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(1001).selectExpr(
        "id", "id > 0 AS key", "IF(id > 0, 1000, 1) AS size"
    )
    lookup_df = frame(
        [(True, 1000, "hot"), (False, 1, "rare")], "key BOOLEAN, size INT, name STRING"
    )
    joined_df = skew.salted_join(df, lookup_df, ["key"], "size", lane=20)
    rows = joined_df.select("id", "name", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(n, "hot" if n else "rare") for n in range(1001)]
    )
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 500


def test_crawl_balances_resizing_across_partitions(spark, data_dirs, tmp_path):
    def encode_partition_id(pixels):
        return bytes([TaskContext.get().partitionId()])

    tables = "search_responses", "web_responses", "videos"
    searches_df, responses_df, videos_df = (
        read_table(spark, data_dirs["sample"], name) for name in tables
    )
    sources = searches_df, recorded_fetcher(responses_df), key_frames(videos_df)
    crawl_and_store_media(*sources, str(tmp_path), encoder=encode_partition_id)
    stored_df = (
        spark.read.parquet(f"{tmp_path}/images")
        .select("origin", "image_data")
        .distinct()
    )
    partition_counts = Counter(
        bytes(partition_id) for _, partition_id in stored_df.collect()
    )
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_bloom_prefilter_drops_unmatched_rows_without_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(50_000).selectExpr(
        "STRING(id) AS key", "BINARY('bytes') AS payload"
    )
    keys_df = spark.range(0, 50_000, 10).selectExpr("STRING(id) AS key")
    candidates_df = skew.bloom_prefilter(df, keys_df, "key")
    candidate_keys = {int(row.key) for row in candidates_df.collect()}
    assert set(range(0, 50_000, 10)) <= candidate_keys and len(candidate_keys) < 5010
    assert (
        "hashpartitioning(key"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )


def test_filter_by_keys_is_exact_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 2)
    filtered_df = skew.filter_by_keys(spark.range(1000), spark.range(0, 2000, 3), "id")
    assert sorted(row.id for row in filtered_df.collect()) == list(range(0, 1000, 3))


def test_deduplicate_by_key_keeps_one_row_per_key(spark):
    df = frame([("a", 1), ("a", 1), ("a", 1), ("b", 2)], "key STRING, value INT")
    assert_same_rows(skew.deduplicate_by_key(df, "key").collect(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    path = np.random.default_rng(1).permutation(60).tolist()
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200))] * 2
    edges_df = frame(
        [(max(edge), min(edge)) for edge in edges], "high BIGINT, low BIGINT"
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 200), 500)
    ]
    assert_same_rows(connected_components(edges_df, links_per_task).collect(), expected)


def test_repeat_rows(spark):
    counts = {"none": 0, "negative": -3, "one": 1, "even": 20_000, "huge": 25_001}
    df = frame(counts.items(), "name STRING, times BIGINT")
    actual_counts = dict(
        skew.repeat_rows(df, "times").groupBy("name").count().collect()
    )
    assert actual_counts == {name: times for name, times in counts.items() if times > 0}


def test_keep_latest_version_drops_superseded_rows_without_shuffle(spark):
    df = frame([("a", 1), ("a", 3), ("a", 2), ("b", 1)], "key STRING, version INT")
    latest_df = skew.keep_latest_version(df, "key", "version")
    assert_same_rows(latest_df.collect(), [("a", 3), ("b", 1)])
    assert (
        "hashpartitioning"
        not in latest_df._jdf.queryExecution().executedPlan().toString()
    )


def test_layered_rendering_of_dense_annotations_matches_single_pass(spark):
    coords = np.random.default_rng(5).uniform(-0.2, 1.2, (400, 4)).tolist()
    names = [None, "Bus", "car", "Taxi", "Truck"]
    boxes = [("crowded", *box, names[n % 5], n / 400) for n, box in enumerate(coords)]
    boxes += [
        ("quiet", *coords[0], "Car", None),
        *[("unseen", 2, 3, 2, 3, "Car", 1)] * 40,
    ]
    names = ["crowded", "quiet", "quiet", "unseen", "bare"]
    images = [(n, name, made_up.TRUCK_AND_BUS) for n, name in enumerate(names)]
    images.append((5, "crowded", made_up.CAR))
    uploads_df = frame(images, "upload_id BIGINT, image_id STRING, image_data BINARY")
    args = uploads_df, frame(boxes + boxes[:9], "vehicle_labels"), "upload_id"

    layered_df = attach_annotations(*args, marks_per_row=30)
    layered_rows = sorted(
        draw_annotations(
            layered_df.withColumn("n_marks", F.array_size("marks"))
        ).collect()
    )
    assert [row.n_boxes for row in layered_rows] == [409, 1, 1, 40, 0, 409]
    assert layered_rows[0].n_marks is None
    single_pass_rows = sorted(draw_annotations(attach_annotations(*args)).collect())
    for row, expected in zip(layered_rows, single_pass_rows, strict=True):
        assert expected.asDict().items() <= row.asDict().items()
