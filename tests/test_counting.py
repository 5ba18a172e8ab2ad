"""Tests that run counters count each row once, add no scans or requests, and survive restarts."""

from contextlib import nullcontext

import pytest
from pyspark import TaskContext

from boxwright.counting import RunCounters, materialize_with_count
from boxwright.operators.fetching import live_fetcher
from boxwright.plans import end_to_end
from boxwright.queries import curation
from boxwright.rowwise import map_rows
from tests.support import made_up
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.events import measured
from tests.support.failures import Stop, inject_failure


def test_retried_task_is_counted_once_in_single_pass(spark, tmp_path):
    def fail_first_attempt(row_id):
        if row_id % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        return {}

    df = map_rows(
        spark.range(2000, numPartitions=2),
        lambda: nullcontext(fail_first_attempt),
        ["id"],
    )
    with measured(spark) as metrics:
        assert materialize_with_count(df)[1] == 2000
    assert len(metrics.actions) == 1


def test_empty_dataframe_count_is_zero(spark):
    empty_df = spark.range(9).join(
        spark.range(3).filter("id > rand() + 5").distinct(), "id"
    )
    assert [materialize_with_count(df)[1] for df in (empty_df, empty_df.limit(0))] == [
        0,
        0,
    ]


def test_ingest_requests_each_url_once_but_counts_every_hit(spark, data_dirs, tmp_path):
    image_bytes = made_up.CAR

    def fake_request(url, timeout):
        with open(tmp_path / "requests", "a", encoding="utf-8") as log:
            log.write(f"{url}\n")
        return 200, image_bytes

    fetch = live_fetcher(fake_request, pause=0)
    report_df = curation.ingest_with_run_counts(
        spark, data_dirs["awkward"], fetch=fetch
    )
    assert all(file.endswith("/reports/counts.json") for file in report_df.inputFiles())
    counts = dict(report_df.filter("job = 'crawl'").drop("job").collect())
    requested_urls = (tmp_path / "requests").read_text(encoding="utf-8").splitlines()
    assert len(requested_urls) == len(set(requested_urls)) < counts["hits"]
    assert counts["stored"] + counts["ignored"] == counts["hits"] + counts["frames"]


def test_counts_are_unchanged_by_failure_before_each_report_write(
    spark, run, tmp_path, monkeypatch
):
    baseline = run("ingest_with_run_counts")
    for successful_writes in (0, 1, 1):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            inject_failure(patch, RunCounters, "write", after=successful_writes)
            curation.ingest_with_run_counts(spark, baseline.data_dir, str(tmp_path))

    inject_failure(monkeypatch, end_to_end.curation, "curate_balanced_dataset")
    inject_failure(monkeypatch, end_to_end.loading, "load_image_store")
    report_df = curation.ingest_with_run_counts(spark, baseline.data_dir, str(tmp_path))
    assert_same_rows(report_df.collect(), baseline.rows)
    for table in ("store/images", "store/labels", "crawled/images"):
        expected = read_table_rows(baseline.output / table, "image_id")
        assert_same_rows(read_table_rows(tmp_path / table, "image_id"), expected)
