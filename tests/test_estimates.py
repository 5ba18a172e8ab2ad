"""Tests that approximate jobs stay within their stated error bounds of the exact results."""

import math

import pytest

from tests.support.brute_force import ReferenceJobs, box_edges, group_by_key

pytestmark = pytest.mark.parametrize("data", ["awkward", "sample"])


@pytest.mark.parametrize("job", ["approx_images_per_class"])
def test_images_per_class(run, job, data):
    result = run(job, data)
    reference = ReferenceJobs(result.data_dir)
    names = dict(reference.table("class_descriptions"))
    images = group_by_key(
        (row.label_id, row.image_id) for row in reference.table("box_annotations")
    )
    assert sorted(row.label_id for row in result.rows) == sorted(images)
    for label_id, name, n_boxes, estimate in result.rows:
        assert (name, n_boxes) == (
            names.get(label_id, "Unknown"),
            len(images[label_id]),
        )
        assert estimate == pytest.approx(len(set(images[label_id])), rel=0.05, abs=3)


@pytest.mark.parametrize("job", ["approx_box_size_quantiles"])
def test_box_size_quantiles(run, job, data):
    result = run(job, data)
    boxes = ReferenceJobs(result.data_dir).table("box_annotations")
    complete_boxes = [row for row in boxes if None not in box_edges(row)]
    sizes = group_by_key(
        ((row.label_id, "width"), row.x_max - row.x_min) for row in complete_boxes
    )
    sizes |= group_by_key(
        ((row.label_id, "height"), row.y_max - row.y_min) for row in complete_boxes
    )
    expected_keys = [
        (*key, percentile) for key in sizes for percentile in (5, 25, 50, 75, 95)
    ]
    assert sorted(row[:3] for row in result.rows) == sorted(expected_keys)
    for label_id, measure, percentile, n, value in result.rows:
        values = sorted(sizes[label_id, measure])
        min_rank = max(math.floor((percentile - 1) * n / 100), 1)
        max_rank = min(math.ceil((percentile + 1) * n / 100) + 1, n)
        assert n == len(values)
        assert values[min_rank - 1] <= value <= values[max_rank - 1]


@pytest.mark.parametrize("job", ["approx_average_precision"])
def test_average_precision(run, job, data):
    exact_rows = [
        row
        for row in run("class_average_precision", data).rows
        if row.iou_percent == 50
    ]
    assert sorted(map(tuple, run(job, data).rows)) == [
        (
            row.model_id,
            row.class_id,
            row.n_truth,
            row.n_detections,
            pytest.approx(row.ap, abs=0.02),
        )
        for row in sorted(exact_rows)
    ]
