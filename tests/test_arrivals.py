"""Tests that a watched folder is listed on executors and each file is streamed exactly once."""

import os
import time
from pathlib import Path

import pytest

from boxwright import folders
from boxwright.imaging.detector import colour_detector
from boxwright.streaming import arrivals
from boxwright.streaming.arrivals import FileArrivalLog
from tests.support import made_up
from tests.support.events import measured
from tests.support.failures import Stop, stop
from tests.support.made_up import CAR, frame, write_file_tree


def count_checkpointed_paths(output_dir):
    logs = Path(output_dir, "_checkpoint/sources/0").glob("[0-9]*")
    return sum(log.read_text().count('"path"') for log in logs)


def make_arrival_watcher(tmp_path, processed_paths=(), **options):
    """Return a FileArrivalLog for ``in``, a batch handler, and the list of batches it receives."""
    batches = []
    processed_df = frame([(path,) for path in processed_paths], "file_path STRING")

    def handle_batch(batch_df, batch_id):
        batches.append(sorted(path for (path,) in batch_df.collect()))

    return (
        FileArrivalLog(f"{tmp_path}/in", f"{tmp_path}/out", processed_df, **options),
        handle_batch,
        batches,
    )


def test_serving_lists_folder_once_and_only_on_executors(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_file_tree(input_dir, {f"{n}.png": CAR for n in range(50)})
    model = colour_detector(made_up.weights())
    with measured(spark) as metrics:
        assert (
            folders.serve_upload_folder(
                spark, str(input_dir), str(output_dir), model
            ).count()
            == 50
        )
    assert (
        sum("MapInArrow list_ranges" in str(plan) for plan, _ in metrics.actions) == 1
    )
    assert count_checkpointed_paths(output_dir) == 1


def test_rescan_lists_files_on_executors(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    args = spark, str(input_dir), str(output_dir), colour_detector(made_up.weights())
    write_file_tree(
        input_dir, {f"{n}/a.png": CAR if n % 3 else CAR[:40] for n in range(60)}
    )
    assert folders.serve_upload_folder(*args).count() == 40
    write_file_tree(input_dir, {f"{n}/a.png": CAR for n in range(70)})
    responses = folders.answer_missed_uploads(*args).select("file_path").collect()
    assert sorted(responses) == sorted((f"{n}/a.png",) for n in range(70))
    assert count_checkpointed_paths(output_dir) == 2


def test_batches_respect_file_limit_and_process_oldest_first(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_BATCH", 2)
    names = [*"edcba", "settled", "_hidden", "f._COPYING_"]
    write_file_tree(tmp_path / "in", dict.fromkeys(names, b"x") | {"empty": b""})
    for mtime, name in enumerate(names):
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    arrival_log, handle_batch, batches = make_arrival_watcher(tmp_path, ["settled"])
    for _ in range(2):
        arrival_log.look()
        arrival_log.start(handle_batch).awaitTermination()
    assert batches == [["d", "e"], ["b", "c"], ["a"]]


def test_watcher_polls_for_late_files_and_stops_on_listing_failure(
    spark, tmp_path, monkeypatch
):
    write_file_tree(tmp_path / "in", {"_late": b"x"})
    arrival_log, handle_batch, batches = make_arrival_watcher(tmp_path)
    query = arrival_log.start(handle_batch, "100 milliseconds")
    deadline = time.monotonic() + 120
    try:
        (tmp_path / "in/_late").rename(tmp_path / "in/late")
        while not batches and time.monotonic() < deadline:
            query.awaitTermination(0.1)
        assert batches == [["late"]]
        monkeypatch.setattr(arrivals, "list_folder", stop)
        with pytest.raises(Stop):
            query.awaitTermination(120)
        assert not query.isActive
    finally:
        query.stop()
