"""A stream ends in the same state however its input is cut, ordered, stopped and replayed."""

import random
import shutil
from functools import partial

import pytest

from boxwright.cli import jobs
from boxwright.queries import streams
from boxwright.runtime import run_concurrently
from boxwright.sources.tables import stream_table
from boxwright.streaming import reports
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.failures import delete_last_commit
from tests.support.made_up import day, write_rows

STREAMED_TABLES = {
    "stream_best_model": "text_files",
    "stream_class_balance": "box_annotations",
    "stream_image_store": "image_files",
    "stream_search_downloads": "search_responses",
    "stream_upload_feedback": "uploads",
}


@pytest.fixture(scope="module")
def in_pieces(spark, data_dirs, tmp_path_factory):
    """Each stream's final rows after three shuffled deliveries, the first two of them replayed."""

    def feed(job, folder):
        table = STREAMED_TABLES[job]
        data_dir = folder / "tables"
        output = folder / "output"
        shutil.copytree(
            data_dirs["awkward"], data_dir, ignore=shutil.ignore_patterns(f"{table}.*")
        )
        rows = made_up.make_edge_case_tables()[table]
        random.Random(4).shuffle(rows)
        for piece in range(3):
            if piece:
                delete_last_commit(output)
            write_rows(
                data_dir / f"{table}.parquet/{piece}.parquet", table, rows[piece::3]
            )
            state = jobs()[job](spark, str(data_dir), str(output))
        return state.collect()

    feeds = [
        partial(feed, job, tmp_path_factory.mktemp(job)) for job in STREAMED_TABLES
    ]
    return dict(zip(STREAMED_TABLES, run_concurrently(spark, *feeds)))


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_batches_restarts_and_replays_do_not_matter(run, in_pieces, job):
    assert_same_rows(in_pieces[job], run(job).rows)


@pytest.fixture
def deliver(spark, tmp_path):
    """Add rows to the table of a stream, let it catch up and return its state."""

    def step(job, *rows, **settings):
        table = STREAMED_TABLES[job.__name__]
        folder = tmp_path / f"{table}.parquet"
        write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)
        return job(spark, str(tmp_path), str(tmp_path / "output"), **settings).collect()

    return step


def test_a_late_box_ends_exclusivity(deliver, tmp_path):
    made_up.write_data_dir(tmp_path, class_descriptions=[("c", "Car"), ("b", "Bus")])
    first = deliver(streams.stream_class_balance, ("x", None, "c"), ("y", None, "c"))
    assert_same_rows(first, [("car", 2, 2, 2, 1.0)])
    second = deliver(streams.stream_class_balance, ("x", None, "b"), ("y", None, "c"))
    assert_same_rows(second, [("car", 3, 2, 1, 2 / 3), ("bus", 1, 1, 0, 2.0)])


def test_only_a_newer_readable_file_replaces_a_picture(deliver):
    deliver(
        streams.stream_image_store,
        *[(f"data/{i}.jpg", made_up.CAR, day(5)) for i in "abc"],
    )
    store = deliver(
        streams.stream_image_store,
        ("data/a.JPG", made_up.GREY_PNG, day(4)),
        ("data/b.JPG", made_up.TRUNCATED_PNG, day(6)),
        *[("data/c.JPG", made_up.GREY_PNG, day(6))] * 2,
    )
    assert sorted(row.file_path for row in store) == [
        "data/a.jpg",
        "data/b.jpg",
        "data/c.JPG",
    ]


def test_a_redelivered_upload_is_not_scored_again(deliver, tmp_path):
    def model(pixels):
        with open(tmp_path / "scored", "a") as log:
            log.write(".")
        return []

    made_up.write_data_dir(tmp_path, vehicle_labels=[])
    first, second = ((n, day(0), "a.png", made_up.CAR, None, None) for n in (1, 2))
    deliver(streams.stream_upload_feedback, first, first, model=lambda: model)
    deliver(streams.stream_upload_feedback, first, second, model=lambda: model)
    assert (tmp_path / "scored").read_text() == ".."


def test_a_run_waits_across_restarts_for_its_weights(deliver):
    log = "tracking/1/r/metrics/mAP50"
    weights = "tracking/1/r/artifacts/best.pt"
    assert deliver(streams.stream_best_model, (log, "1 0.8 0", day(0))) == []
    best = deliver(streams.stream_best_model, (weights, made_up.weights(), day(150)))
    assert_same_rows(best, [("1", "r", 0.8, weights, 1)])


def test_a_stream_with_an_interval_keeps_running_and_follows_a_falling_score(
    spark, tmp_path
):
    def run_files(run, score, when):
        folder = f"tracking/1/{run}"
        log = f"{folder}/metrics/mAP50", f"1 {score} 0", day(when)
        return [log, (f"{folder}/artifacts/best.pt", made_up.weights(), day(when))]

    def deliver(name, rows):
        write_rows(tmp_path / name, "text_files", rows)
        (tmp_path / name).rename(tmp_path / "text_files.parquet" / name)
        query.processAllAvailable()
        return report.latest().select("run_id", "n_qualified").collect()

    (tmp_path / "text_files.parquet").mkdir()
    files = stream_table(spark, str(tmp_path), "text_files")
    output = f"{tmp_path}/output"
    report = reports.open_best_model_report(spark, output)
    query = reports.stream_best_model(files, output, interval="100 milliseconds")
    try:
        assert deliver("first", run_files("a", 0.9, 0) + run_files("b", 0.5, 0)) == [
            ("a", 2)
        ]
        assert deliver("second", run_files("a", 0.4, 1)) == [("b", 2)]
    finally:
        query.stop()
