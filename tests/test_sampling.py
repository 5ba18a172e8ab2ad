"""Tests that samples are exact in size, uniform, and independent of partitioning."""

from collections import Counter

import pytest

from boxwright.operators import ranking, sampling
from boxwright.operators.classes import ClassNotFoundError, filter_by_class
from boxwright.queries import curation, statistics
from tests.support import made_up
from tests.support.brute_force import md5, split
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame


def images(spark, count, partitions=3):
    return spark.range(count, numPartitions=partitions).selectExpr(
        "STRING(id) AS image_id"
    )


@pytest.mark.parametrize(
    "count, n_train", [(1, 0), (5, 4), (10, 9), (19, 17), (2000, 1800)]
)
def test_split_has_exact_sizes(spark, count, n_train):
    split_by_image = dict(sampling.train_val_split(images(spark, count)).collect())
    assert Counter(split_by_image.values())["train"] == n_train
    assert split_by_image == split(map(str, range(count)), 42)


@pytest.mark.parametrize("share, size", [(0, 0), (0.29, 29), (1, 100)])
def test_training_share_is_treated_as_exact_fraction(spark, share, size):
    assert sampling.find_training_cutoff(images(spark, 100), share=share).size == size


def test_training_share_above_one_raises(spark):
    with pytest.raises(ValueError):
        sampling.find_training_cutoff(images(spark, 1), share=90)


def test_large_sample_refines_cutoff_over_multiple_passes(spark, monkeypatch):
    expected = sorted(
        map(str, range(20_000)), key=lambda image_id: md5(f"7:{image_id}")
    )[:6000]
    monkeypatch.setattr(sampling, "_SORTABLE_KEYS", 1)
    sampled_rows = sampling.sample_n(
        images(spark, 20_000, partitions=7), 6000, seed=7
    ).collect()
    assert sorted(row.image_id for row in sampled_rows) == sorted(expected)
    assert sum(int(row.image_id) < 10_000 for row in sampled_rows) == pytest.approx(
        3000, abs=150
    )


@pytest.mark.parametrize("quota, lanes", [(700, 128), (700, 2), (1500, 128)])
def test_balanced_sample_prioritizes_exclusive_images(spark, monkeypatch, quota, lanes):
    monkeypatch.setattr(ranking, "_LANES", lanes)
    candidates = [("car", f"{n:x}", n % 3 == 0) for n in range(3000)] + [
        ("bus", "1", False)
    ]
    candidates_df = frame(
        candidates, "class_name STRING, image_id STRING, is_exclusive BOOLEAN"
    )
    ranked_cars = sorted(
        candidates[:-1], key=lambda row: (not row[2], md5(f"1610:car:{row[1]}"))
    )
    expected = [(*row, rank) for rank, row in enumerate(ranked_cars[:quota], 1)] + [
        (*candidates[-1], 1)
    ]
    assert_same_rows(sampling.sample_balanced(candidates_df, quota).collect(), expected)


def test_balanced_report_matches_hand_computed_values(spark, tmp_path):
    boxes = (
        "a1:Car a1:Car a2:Car a3:Car a3:Truck a4:Truck a4:Person a5:Bus a6:Cart".split()
    )
    data_dir = made_up.write_data_dir(
        tmp_path,
        class_descriptions=[
            (name, name) for name in ("Car", "Truck", "Bus", "Person", "Cart")
        ],
        box_annotations=[(box[:2], None, box[3:]) for box in boxes],
    )
    # The car in a3 is counted even though that image is sampled for the Truck class.
    expected = [("Car", 4, 3, 7 / 12), ("Truck", 2, 2, 7 / 6), ("Bus", 1, 1, 7 / 3)]
    assert_same_rows(
        curation.balanced_class_report(spark, data_dir, quota=2).collect(), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        statistics.filter_boxes_by_class,
        curation.curate_balanced_dataset,
        curation.curate_multi_car_dataset,
    ],
)
def test_missing_target_classes_raise_class_not_found(spark, tmp_path, job):
    tables = made_up.make_empty_tables() | {
        "class_descriptions": [("1", "Cart"), ("2", "Car ")]
    }
    with pytest.raises(ClassNotFoundError):
        job(spark, made_up.write_data_dir(tmp_path, **tables))


def test_filter_by_class_joins_large_class_list(spark):
    boxes_df = spark.range(300).selectExpr("id AS image_id", "STRING(id) AS label_id")
    classes_df = spark.range(100).selectExpr(
        "STRING(id) AS label_id", "hex(id) AS label_name"
    )
    expected = [(n, str(n), f"{n:X}") for n in range(100)]
    assert_same_rows(filter_by_class(boxes_df, classes_df).collect(), expected)
