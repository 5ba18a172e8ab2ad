"""Prepare documents for comparison operators, which require one row per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from boxwright.llm.texts import sanitize_text
from boxwright.runtime import materialize


def deduplicate_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Keep one row per id, choosing the minimum text value. Rows with a null id are all kept.

    Only ids are shuffled to detect duplicates, and only duplicate rows to resolve them.
    """
    id_counts = documents.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = (
        id_counts.filter(F.col("count") > 1)
        .select(F.col("id").alias(id_column))
        .dropna()
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_ids = materialize(duplicate_ids)
    min_text_row = F.min_by(F.struct("*"), sanitize_text(text_column)).alias("row")
    duplicates_df = documents.join(duplicate_ids, id_column, "left_semi")
    deduplicated_df = (
        duplicates_df.groupBy(F.col(id_column).alias("id"))
        .agg(min_text_row)
        .select("row.*")
    )
    unique_df = documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )
    return unique_df.unionByName(materialize(deduplicated_df))


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the integer id as ``doc`` and the full sanitized text as ``text``."""
    if not isinstance(documents.schema[id_column].dataType, IntegralType):
        raise TypeError(
            f"{id_column} must hold integers; xxhash64 makes some from other ids"
        )
    return documents.select(
        F.col(id_column).cast("long").alias("doc"),
        sanitize_text(text_column).alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name
