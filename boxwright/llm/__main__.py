"""CLI entry point: ``python -m boxwright.llm <job> <data_dir> [name=value ...]``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from boxwright import cli
from boxwright.llm import queries


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all text corpus jobs, keyed by name."""
    return cli.discover_jobs(queries)


if __name__ == "__main__":
    cli.main(available=jobs())
