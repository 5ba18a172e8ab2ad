"""Per-host rate limiting: one request at a time with a pause after each, with hosts in parallel.

Each host's URLs get a sequence number, ``turn``, and are batched into rounds. Within a round, each
host is assigned to one task, which handles many hosts concurrently. Each round is materialized
before the next starts. As a result, the rate limit holds across the whole job, no task buffers more
than one round per host, and executor loss repeats at most one round. Speculative execution must be
disabled, which is the default.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from http.client import HTTPException
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwright.counting import RunCounters
from boxwright.operators.ranking import add_row_numbers
from boxwright.rowwise import bounded_batches
from boxwright.runtime import materialize, target_task_count

TIMEOUT_SECONDS = 10.0
PAUSE_SECONDS = 0.2
_ANSWER = (
    "start_ms BIGINT, end_ms BIGINT, failure STRING, http_status INT, payload BINARY"
)


class Clock(Protocol):
    """Time source for a host's requests, in seconds. The ``time`` module satisfies this protocol."""

    def time(self) -> float:
        """Return the current time."""

    def sleep(self, seconds: float) -> None:
        """Wait for the given number of seconds."""


class FakeClock:
    """A simulated clock that starts at 0 and advances only on ``sleep``, without blocking."""

    def __init__(self):
        self._milliseconds = 0

    def time(self) -> float:
        """Return the total simulated time in seconds."""
        return self._milliseconds / 1000

    def sleep(self, seconds: float) -> None:
        """Advance the clock by the given number of seconds."""
        self._milliseconds += round(seconds * 1000)


# Takes a row with a ``url``, the host's clock and the timeout, and returns the HTTP status and
# body. Raises TimeoutError on a timeout, or another OSError if the connection fails.
AttemptFn = Callable[[dict, Clock, float], tuple[int, bytes | None]]


@dataclass(frozen=True)
class RateLimit:
    """Request timeout and pause between requests, in seconds, and a per-host ``clock`` factory."""

    timeout: float = TIMEOUT_SECONDS
    pause: float = PAUSE_SECONDS
    clock: Callable[[], Clock] = lambda: time
    hosts_per_task: int = 32
    turns_per_round: int = 4096


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text from ``://`` up to any port, path, query or fragment, or ''."""
    return F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1))


def fetch_rate_limited(
    urls: DataFrame,
    fetch: AttemptFn,
    rate_limit: RateLimit = RateLimit(),
    order_by: Sequence[str] = ("url",),
    previous: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> list[DataFrame]:
    """Fetch each ``url``, sorted per host by ``order_by``, and return each round's responses.

    Adds ``host``, ``turn``, ``start_ms`` and ``end_ms``, plus either ``http_status`` and
    ``payload`` or a ``failure``. ``keep`` materializes a round and returns it. Turn numbers and
    pauses resume from the ``previous`` responses, if given.
    """
    counters, rounds = RunCounters(), []
    queue = add_row_numbers(
        urls.withColumn("host", extract_host("url")), ["host"], order_by, "turn"
    )
    queue = materialize(counters.watch(queue, longest="max(turn)"))
    for offset in range(0, max(counters["longest"], 1), rate_limit.turns_per_round):
        pending = queue.where(
            F.col("turn").between(offset + 1, offset + rate_limit.turns_per_round)
        )
        rounds.append(
            keep(_round(pending, rounds[-1] if rounds else previous, fetch, rate_limit))
        )
    return rounds


def _round(
    pending: DataFrame,
    previous: DataFrame | None,
    fetch: AttemptFn,
    rate_limit: RateLimit,
) -> DataFrame:
    response_schema = StructType.fromDDL(_ANSWER)
    schema = StructType(
        pending.drop(*response_schema.names).schema.fields + response_schema.fields
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pause on a task retry, since the previous attempt may have failed right after a request.
        time.sleep(rate_limit.pause if TaskContext.get().attemptNumber() else 0)
        rows = (row for batch in batches for row in batch.to_pylist())
        host_streams = (
            _fetch_from_host(list(group), fetch, rate_limit)
            for _, group in groupby(rows, itemgetter("host"))
        )
        for responses in bounded_batches(
            _interleave_hosts(host_streams, rate_limit.hosts_per_task)
        ):
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    if previous is not None:
        last_request = F.struct(
            F.max("turn").alias("turn"), F.max("end_ms").alias("end_ms")
        )
        pending = pending.join(
            previous.groupBy("host").agg(last_request.alias("_last")), "host", "left"
        )
    partitioned = pending.repartition(target_task_count(pending.sparkSession), "host")
    return partitioned.sortWithinPartitions("host", "turn").mapInArrow(
        fetch_partition, schema
    )


def _fetch_from_host(
    rows: list[dict], fetch: AttemptFn, rate_limit: RateLimit
) -> Iterator[dict]:
    """Fetch one host's URLs sequentially, pausing after every request, including the last."""
    clock, last_turn = rate_limit.clock(), 0
    if last_request := rows[0].get("_last"):
        clock.sleep(
            max(0, last_request["end_ms"] / 1000 + rate_limit.pause - clock.time())
        )
        last_turn = last_request["turn"]
    for turn, row in enumerate(rows, last_turn + 1):
        response = {"turn": turn, "start_ms": round(clock.time() * 1000)}
        try:
            response["http_status"], response["payload"] = fetch(
                row, clock, rate_limit.timeout
            )
        except TimeoutError:
            response["failure"] = "timeout"
        except (OSError, ValueError, HTTPException):
            response["failure"] = "no_connection"
        response["end_ms"] = round(clock.time() * 1000)
        clock.sleep(rate_limit.pause)
        yield row | response


def _interleave_hosts(visits: Iterator[Iterator[dict]], width: int) -> Iterator[dict]:
    """Yield responses from up to ``width`` concurrent host iterators, one request each at a time."""
    with ThreadPoolExecutor(width) as pool:
        in_flight = {}
        while True:
            for host_stream in islice(visits, width - len(in_flight)):
                in_flight[pool.submit(next, host_stream, None)] = host_stream
            if not in_flight:
                return
            for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                host_stream = in_flight.pop(future)
                if response := future.result():
                    in_flight[pool.submit(next, host_stream, None)] = host_stream
                    yield response
