import os
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest

from boxwright.cli import jobs
from tests.support import made_up
from tests.support.session import shared_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return shared_session(tmp_path_factory)


@pytest.fixture
def configure(spark):
    """Override Spark config for one test. Background job runs must not depend on these settings."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Input directories for job tests: synthetic edge cases, empty tables and sample data."""
    make_dir = tmp_path_factory.mktemp
    return {
        "awkward": made_up.write_data_dir(
            make_dir("awkward"), **made_up.make_edge_case_tables()
        ),
        "empty": made_up.write_data_dir(
            make_dir("empty"), **made_up.make_empty_tables()
        ),
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
    }


@dataclass
class Run:
    data_dir: str
    output: Path
    columns: list[str]
    rows: list


def _get_requested_run(item):
    """Return the ``(job, data, times)`` key that a test is parametrised with, if any."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return "job" in params and (
        params["job"],
        params.get("data", "awkward"),
        params.get("times", 1),
    )


def pytest_collection_modifyitems(items):
    """Move tests that wait on background job runs to the end, so other tests run meanwhile."""
    items.sort(key=lambda item: bool(_get_requested_run(item)))


@pytest.fixture(scope="session")
def run(spark, data_dirs, tmp_path_factory, request):
    """Run a job once per data directory and cache the result across tests.

    With ``times`` above 1, the job is rerun on a copy of its previous output. Runs requested
    through test parameters start immediately in the background, because small Spark jobs spend
    most of their time waiting.
    """
    jobs_by_name = jobs()
    output_root = tmp_path_factory.mktemp("outputs")
    locks, cache = {}, {}

    def execute(job, data, times):
        output = output_root / f"{data}_{times}" / job
        settings = (
            {"output": str(output)}
            if "output" in jobs_by_name[job].__annotations__
            else {}
        )
        if times > 1:
            shutil.copytree(get_or_run(job, data, times - 1).output, output)
        result = jobs_by_name[job](spark, data_dirs[data], **settings)
        rows = result.collect()
        return Run(data_dirs[data], output, result.columns, rows)

    def get_or_run(job, data="awkward", times=1):
        key = job, data, times
        with locks.setdefault(key, threading.Lock()):
            if key not in cache:
                try:
                    cache[key] = execute(*key)
                except Exception as error:
                    cache[key] = error
        if isinstance(cache[key], Exception):
            raise cache[key]
        return cache[key]

    pool = ThreadPoolExecutor(4)
    for key in dict.fromkeys(
        filter(None, map(_get_requested_run, request.session.items))
    ):
        pool.submit(get_or_run, *key)
    yield get_or_run
    pool.shutdown(cancel_futures=True)
