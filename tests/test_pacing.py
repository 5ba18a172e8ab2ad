"""Tests for per-host rate limiting. The network is stubbed, so no port is opened."""

import time
from itertools import pairwise

import pytest

from boxwright.operators import fetching, pacing
from boxwright.queries import crawl
from tests.support import made_up
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.failures import Stop, inject_failure
from tests.support.made_up import day, frame, make_image_search_response


def test_extract_host_handles_unusual_urls(spark):
    expected = {
        "HTTP://A.Example:80/x": "a.example",
        "x://a?b://c": "a",
        "a.example": "",
        "://#": "",
    }
    urls_df = frame(zip(expected), "url STRING")
    assert dict(urls_df.select("url", pacing.extract_host("url")).collect()) == expected


def test_host_delay_applies_across_tasks_and_rounds_without_blocking_other_hosts(
    spark, tmp_path
):
    def fake_request(url, timeout):
        start = time.time()
        time.sleep(0.02)
        with open(tmp_path / "requests", "a") as log:
            log.write(f"{url.split('/')[2].lower()} {start} {time.time()}\n")
        if url.endswith("1"):
            raise ConnectionError("made-up outage")
        return 200, b"made-up payload"

    urls = [f"https://{'BUSY' if n % 2 else 'busy'}.example/{n}" for n in range(7)]
    urls += [f"https://h{host}.example/{n}" for host in range(90) for n in range(2)]
    fetch = fetching.live_fetcher(fake_request, pause=0.3, turns_per_round=3)
    assert fetch(frame(zip(urls), "url STRING").repartition(5)).count() == len(urls)

    log_entries = map(str.split, (tmp_path / "requests").read_text().splitlines())
    intervals_by_host = group_by_key(
        (host, (float(start), float(end))) for host, start, end in log_entries
    )
    assert sum(map(len, intervals_by_host.values())) == len(urls)
    for intervals in intervals_by_host.values():
        assert all(
            start - end >= 0.3 for (_, end), (start, _) in pairwise(sorted(intervals))
        )
    # Delays overlap: far more hosts are waiting at the same time than there are tasks.
    delays = [
        (intervals[0][1], intervals[1][0]) for intervals in intervals_by_host.values()
    ]
    assert (
        max(
            sum(start <= timestamp < end for start, end in delays)
            for timestamp, _ in delays
        )
        > 10
    )


@pytest.fixture
def recorded(tmp_path):
    urls = [f"https://{'ab'[n % 4 == 0]}.example/{n}" for n in range(9)]
    searches = [
        (2, "query", "images", day(0), make_image_search_response(*urls[:3:-1])),
        (1, "query", "images", day(1), make_image_search_response(*urls, "no address")),
    ]
    status_latency_pairs = [
        (200, 5),
        (None, 70),
        (404, -3),
        (200, 10_001),
        (200, 10_000),
        (None, 20_000),
    ]
    responses = [(url, *pair, b"abc") for url, pair in zip(urls, status_latency_pairs)]
    return made_up.write_data_dir(
        tmp_path, search_responses=searches, web_responses=responses
    )


def test_restart_between_rounds_preserves_request_timing(
    spark, recorded, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        inject_failure(patch, pacing, "_round", after=1)
        crawl.crawl_with_host_pace(
            spark, recorded, f"{tmp_path}/out", turns_per_round=2
        )
    assert len(read_table_rows(tmp_path / "out/requests", "url")) == 5

    log_df = crawl.crawl_with_host_pace(
        spark, recorded, f"{tmp_path}/out", turns_per_round=2
    )
    assert_same_rows(
        log_df.collect(), run_sql(recorded, crawl.CRAWL_WITH_HOST_PACE_SQL)[1]
    )
    stored_outcomes = set(
        read_table_rows(tmp_path / "out/requests", "outcome", "payload")
    )
    failures = dict.fromkeys(["timeout", "http_error", "no_connection"])
    assert stored_outcomes == {("ok", b"abc"), *failures.items()}


def test_crawl_accepts_custom_fetcher_clock_timeout_and_pause(spark, recorded):
    options = {"clock": pacing.FakeClock, "timeout": 4, "pause": 60}
    log_df = crawl.crawl_with_host_pace(
        spark, recorded, None, lambda _, timeout: (200, bytes(timeout)), **options
    )
    assert set(
        log_df.selectExpr("start_ms - 60000 * (turn - 1)", "n_bytes").collect()
    ) == {(0, 4)}
