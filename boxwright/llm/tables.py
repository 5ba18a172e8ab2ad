"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
