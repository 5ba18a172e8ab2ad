"""Fetch URLs from the network or from recorded responses, and assign download file names."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.functions.paths import download_name
from boxwright.operators.pacing import (
    TIMEOUT_SECONDS,
    AttemptFn,
    Clock,
    RateLimit,
    fetch_rate_limited,
)
from boxwright.operators.skew import bloom_prefilter
from boxwright.runtime import materialize, target_task_count

MAX_DOWNLOADS_PER_SEARCH = 50
_READ_CHUNK_BYTES = 1 << 16

# Takes rows with distinct ``url`` values and adds each request's ``outcome`` and, if that is
# ``ok``, its ``payload``. Materialize the result before using it more than once.
Fetcher = Callable[[DataFrame], DataFrame]

# Takes a URL and a timeout in seconds, and returns the HTTP status code and response body.
RequestFn = Callable[[str, float], tuple[int, bytes]]


def with_fetch_outcome(responses: DataFrame) -> DataFrame:
    """Derive ``outcome`` from ``failure`` (set if no response came in time) and ``http_status``."""
    outcome = F.expr("coalesce(failure, IF(http_status >= 400, 'http_error', 'ok'))")
    result_cols = {
        "outcome": outcome,
        "payload": F.when(outcome == "ok", F.col("payload")),
    }
    return responses.withColumns(result_cols).drop("failure", "http_status")


def recorded_fetcher(responses: DataFrame, timeout: float = TIMEOUT_SECONDS) -> Fetcher:
    """Return a fetcher that replays recorded responses; unknown URLs get ``no_connection``."""
    is_timed_out = F.col("elapsed_ms") > timeout * 1000
    failure = F.when(F.isnull("http_status"), "no_connection").when(
        is_timed_out, "timeout"
    )

    def fetch(urls: DataFrame) -> DataFrame:
        # Set the partition count explicitly, since URLs are small but their payloads are large.
        repartitioned = urls.repartition(target_task_count(urls.sparkSession), "url")
        joined = repartitioned.join(
            bloom_prefilter(responses, urls, "url"), "url", "left"
        )
        return with_fetch_outcome(
            joined.withColumn("failure", failure).drop("elapsed_ms")
        )

    return fetch


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request. Search results are untrusted, so only HTTP and HTTPS URLs are allowed.

    The timeout also applies to reading the whole body, so a slow host cannot stream indefinitely.
    """
    deadline = time.monotonic() + timeout
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {url}")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1(_READ_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer from {url}")
                body += chunk
            # The final read() raises if the body was shorter than its Content-Length.
            return response.status, bytes(body + response.read())
    except urllib.error.HTTPError as error:
        return error.code, b""
    except urllib.error.URLError as error:
        if isinstance(error.reason, TimeoutError):
            raise error.reason from None
        raise


def live_fetcher(request: RequestFn = http_get, **rate_limit_kwargs) -> Fetcher:
    """Return a fetcher that sends real requests from executors, with a per-host ``RateLimit``."""

    def fetch(urls: DataFrame) -> DataFrame:
        batches = fetch_rate_limited(
            materialize(urls), make_attempt_fn(request), RateLimit(**rate_limit_kwargs)
        )
        responses = with_fetch_outcome(reduce(DataFrame.unionByName, batches))
        return responses.select(*urls.columns, "payload", "outcome")

    return fetch


def make_attempt_fn(request: RequestFn) -> AttemptFn:
    """Adapt a request function to the ``AttemptFn`` interface used for rate-limited fetching."""
    return lambda row, _, timeout: request(row["url"], timeout)


def recorded_attempt(row: dict, clock: Clock, timeout: float) -> tuple[int, None]:
    """Replay a recorded request: sleep for ``elapsed_ms``, then return ``http_status`` or raise."""
    seconds = (row["elapsed_ms"] or 0) / 1000
    clock.sleep(min(max(seconds, 0), timeout))
    if row["http_status"] is None:
        raise ConnectionError(row["url"])
    if seconds > timeout:
        raise TimeoutError(row["url"])
    return row["http_status"], None


def fetch_until_quota(hits: DataFrame, fetch: Fetcher, limit: int) -> DataFrame:
    """Fetch the ``url`` of each search's hits in order until ``limit`` of them have succeeded.

    Each batch requests only as many hits as each search still needs, so nothing is fetched once
    its quota is met. Returns one materialized response per URL.
    """
    rank = F.row_number().over(Window.partitionBy("search_id").orderBy("hit_no"))
    pending = hits.filter(F.col("hit_no") <= limit)
    batches = []
    while not batches or not pending.isEmpty():
        batches.append(materialize(fetch(pending.select("url").distinct())))
        responses = reduce(DataFrame.unionByName, batches)
        candidates = hits.join(responses, "url", "left").filter(
            "outcome IS NULL OR outcome = 'ok'"
        )
        queued = candidates.withColumn("place", rank).filter(
            f"place <= {limit} AND outcome IS NULL"
        )
        pending = materialize(queued.select("url"))
    return responses


def assign_download_file_names(
    hits: DataFrame, limit: int = MAX_DOWNLOADS_PER_SEARCH, count_failures: bool = False
) -> DataFrame:
    """Assign a ``file_name`` to the successful hits within each search's quota.

    By default the quota counts successes. With ``count_failures`` it counts attempts, and failures
    leave gaps in the numbering.
    """
    # All hits of a search come from one response, so each window partition is small.
    success_rank = F.row_number().over(
        Window.partitionBy("search_id").orderBy("hit_no")
    )
    return (
        hits.filter("outcome = 'ok'")
        .withColumn("number", F.col("hit_no") if count_failures else success_rank)
        .filter(F.col("number") <= limit)
        .withColumn("file_name", download_name("number"))
        .drop("number")
    )
