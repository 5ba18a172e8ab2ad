"""Tests that image processing is distributed across tasks regardless of the input file layout."""

from collections import Counter

import pytest
from pyspark import TaskContext

from boxwright.imaging.codec import encode_png
from boxwright.queries import pictures, stores
from tests.support.made_up import CAR, day, write_data_dir, write_rows


@pytest.mark.parametrize("load", [stores.load_image_store, pictures.resize_images])
def test_images_in_single_input_split_are_resized_across_tasks(
    spark, tmp_path, configure, load
):
    def encoder(pixels):
        if task_context := TaskContext.get():
            with open(tmp_path / "tasks", "a") as log:
                log.write(f"{task_context.partitionId()}\n")
        return encode_png(pixels)

    for folder in ["data", *(f"other {n}" for n in range(20))]:
        files = [(f"{folder}/{n}.jpg", CAR, day(0)) for n in range(90)]
        write_rows(
            f"{tmp_path}/image_files.parquet/{folder}.parquet", "image_files", files
        )
    data_dir = write_data_dir(tmp_path, vehicle_labels=[])
    configure("spark.sql.files.maxPartitionBytes", "4m")
    assert load(spark, data_dir, size=(4, 4), encoder=encoder).count() == 90
    partition_counts = Counter((tmp_path / "tasks").read_text().split())
    assert partition_counts.total() == 90 and max(partition_counts.values()) <= 30
