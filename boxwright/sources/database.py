"""Parallel JDBC reads of an existing SQL database's ``images`` and ``labels`` tables."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.schemas import COORDINATES

DEFAULT_CONNECTIONS = 16


def build_id_range_predicates(n_partitions: int) -> list[str]:
    """Return disjoint partition predicates that cover every ``image_id``, including null.

    Hexadecimal ids are distributed evenly, and each predicate can use the table's index.
    """
    bounds = [f"'{i * 16**4 // n_partitions:04x}'" for i in range(1, n_partitions)]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"image_id >= {low} AND image_id < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"image_id < {bounds[0]} OR image_id IS NULL",
        *inner_ranges,
        f"image_id >= {bounds[-1]}",
    ]


def read_database(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    n_connections: int = DEFAULT_CONNECTIONS,
) -> tuple[DataFrame, DataFrame]:
    """Read the ``images`` and ``labels`` tables. Spark needs the database's JDBC driver."""
    # Without a fetch size, some databases return an entire partition of images at once.
    jdbc_properties = {"fetchsize": "256", **(properties or {})}
    images, labels = (
        spark.read.jdbc(
            url,
            table,
            predicates=build_id_range_predicates(n_connections),
            properties=jdbc_properties,
        )
        for table in ("images", "labels")
    )
    # Cast via string so that a 32-bit 0.1 stays 0.1 instead of widening to 0.10000000149.
    coordinate_cols = [
        F.col(name).cast("string").cast("double").alias(name) for name in COORDINATES
    ]
    return (
        images.select("image_id", "image_data"),
        labels.select(
            F.col("id").cast("bigint"), "image_id", *coordinate_cols, "label_name"
        ),
    )
