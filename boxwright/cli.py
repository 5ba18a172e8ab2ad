"""Command-line interface: ``python -m boxwright <job> <data_dir> [name=value ...]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import textwrap
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from boxwright import folders, queries
from boxwright.plans.importing import import_tables
from boxwright.runtime import get_session, scratch_scope

logger = logging.getLogger(__name__)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``boxwright.queries``, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        registry |= discover_jobs(importlib.import_module(module_info.name))
    return dict(sorted(registry.items()))


def discover_jobs(
    module: ModuleType, source_param: str = "data_dir"
) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's own public functions whose signature starts ``(spark, <source_param>)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", source_param]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _setting(argument: str) -> tuple[str, object]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {argument!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(
    available: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = []
    for name, job in available.items():
        _, _, *parameters = inspect.signature(job).parameters.values()
        named_params = [p for p in parameters if p.kind is not p.VAR_KEYWORD]
        settings = [
            f" {p.name}=" if p.default is p.empty else f" [{p.name}=]"
            for p in named_params
        ]
        description = textwrap.indent(inspect.getdoc(job), "    ")
        summaries.append(f"  {name}{''.join(settings)}\n{description}\n")
    parser = argparse.ArgumentParser(
        prog="boxwright",
        description="Run a job over a folder of Parquet tables.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=available, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder that holds <table>.parquet, or the job's files"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        type=_setting,
        metavar="name=value",
        help="""arguments of the job, such as output=/data/out quota=500 'targets=["car"]'""",
    )
    parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job given on the command line, then show or write its result."""
    available = (
        available
        or {"import_tables": import_tables} | discover_jobs(folders, "folder") | jobs()
    )
    args = _build_parser(available).parse_args(argv)
    job = available[args.job]
    settings = dict(args.settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boxwright").setLevel(logging.INFO)
    if "output" in inspect.signature(job).parameters and "output" not in settings:
        logger.warning(
            "without output=, files go to spark.checkpoint.dir or a temporary folder"
        )

    with scratch_scope():
        result_df = job(get_session(), args.data_dir, **settings)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show()
