"""Check each job's result against its reference SQL or brute-force implementation."""

import re
import sys

import pytest

from boxwright.cli import jobs
from tests.support.brute_force import ReferenceJobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.events import get_executed_operators
from tests.support.made_up import CLASS_NAMES

REFERENCE_SQL = {
    name: statement
    for name, job in jobs().items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
JOBS_WITH_REFERENCE = [name for name in jobs() if hasattr(ReferenceJobs, name)]
# These jobs have no exact expected result; test_estimates and test_training check error bounds.
JOBS_CHECKED_BY_BOUNDS = {
    "approx_average_precision",
    "approx_box_size_quantiles",
    "approx_images_per_class",
    "finetune_and_register_detector",
    "train_detector",
}

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sample"])


def test_every_job_is_covered():
    assert {*REFERENCE_SQL, *JOBS_WITH_REFERENCE, *JOBS_CHECKED_BY_BOUNDS} == set(
        jobs()
    )


@parametrize_datasets
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_result_equals_sql(run, job, data):
    result = run(job, data)
    columns, rows = run_sql(result.data_dir, REFERENCE_SQL[job])
    assert rows
    assert result.columns == columns
    assert_same_rows(result.rows, rows)


@parametrize_datasets
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE)
def test_result_equals_brute_force(run, job, data):
    result = run(job, data)
    stable_columns = [
        name
        for name in result.columns
        if name not in ReferenceJobs.OPEN_COLUMNS.get(job, [])
    ]
    expected = list(getattr(ReferenceJobs(result.data_dir), job)())
    assert expected
    assert_same_rows(
        [[row[name] for name in stable_columns] for row in result.rows], expected
    )


@pytest.mark.parametrize("job", ["decode_images"])
def test_physical_plans_avoid_unscalable_operators(spark, run, job):
    for name in jobs():
        run(name)
    operators = get_executed_operators(spark)
    # This job's result is a plain scan, so the decode operator only appears in earlier queries.
    assert any(str(run(job).output) in op and "InsertInto" in op for op in operators)
    assert any(op.startswith("MapInArrow") and "pixel_md5" in op for op in operators)
    forbidden = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SortAggregate.*e_data#"
    assert [op for op in operators if re.match(forbidden, op)] == []


EMPTY_INPUT_RESULTS = {
    "audit_exported_dataset": [
        ("(all)", n, name, 0, 0, 0) for n, name in enumerate(CLASS_NAMES)
    ],
    "dataset_stats": [(0, 0, {})],
    "images_per_class": [(name.lower(), 0, 0, 0) for name in CLASS_NAMES],
    "ingest_with_run_counts": [
        (job, counter, 0)
        for job, counters in {
            "curate": "picked fetched missing labels",
            "load": "unreadable stored labels",
            "crawl": "hits failed unreadable videos skipped frames stored ignored",
        }.items()
        for counter in counters.split()
    ],
    "select_best_model": [(None, None, None, "weights/default.pt", 0)],
    "validate_detector": [(class_id, 0, 0, 0, None, None) for class_id in range(4)],
}
JOBS_REQUIRING_TRAINING_DATA = [
    "finetune_and_register_detector",
    "train_detector",
    "train_weighted_box_classifier",
]


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "job", [name for name in jobs() if name not in JOBS_REQUIRING_TRAINING_DATA]
)
def test_empty_input_returns_empty_or_default_result(run, job, data):
    assert run(job, data).columns == run(job).columns
    assert_same_rows(run(job, data).rows, EMPTY_INPUT_RESULTS.get(job, []))


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", JOBS_REQUIRING_TRAINING_DATA)
def test_training_on_empty_input_raises(run, job, data):
    with pytest.raises(ValueError, match="nothing to learn from"):
        run(job, data)
