"""Similarity between consecutive documents, such as successive revisions or crawls."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.fingerprints import OrderMinHash
from boxwright.llm.identity import select_keyed_texts
from boxwright.runtime import target_task_count

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
_RANGES_PER_TASK = 8


def compare_with_next(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch: OrderMinHash = OrderMinHash(),
    **variants: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each row's id, ``text``, ``fingerprint`` and next-row similarity (``near_next``).

    Rows are ordered by integer id, then by text, wrapping around from the last id to the first.
    Null ids sort first; if all ids are null, the last row has no successor and its similarity is
    null. Null texts are treated as empty, other columns are ignored, and empty input returns an
    empty result.

    Each function in ``variants`` derives a new text from the current and next texts, adding the
    columns ``<name>_text``, ``<name>_fingerprint`` and ``near_<name>``.
    """
    window_spec = Window.partitionBy("range").orderBy("is_guest", "doc", "text")
    texts = select_keyed_texts(documents, id_column, text_column)
    df = _assign_overlapping_ranges(
        texts.withColumn("packed", F.unhex(sketch.fingerprint("text")))
    )
    lead_columns = {
        "following": F.lead("text", default=""),
        "next_packed": F.lead("packed"),
    }
    df = df.withColumns(
        {name: value.over(window_spec) for name, value in lead_columns.items()}
    )
    # Shuffle fingerprints as binary and hex-encode them only afterwards.
    hex_columns = {
        f"{prefix}fingerprint": F.lower(F.hex(f"{prefix}packed"))
        for prefix in ("", "next_")
    }
    df = df.filter(~F.col("is_guest")).withColumns(hex_columns)
    variant_texts = {
        f"{name}_text": transform(df.text, df.following)
        for name, transform in variants.items()
    }
    variant_fingerprints = {
        f"{name}_fingerprint": sketch.fingerprint(f"{name}_text") for name in variants
    }
    similarities = [
        sketch.likeness(F.col("fingerprint"), F.col(f"{name}_fingerprint")).alias(
            f"near_{name}"
        )
        for name in [*variants, "next"]
    ]
    columns = (
        F.col("doc").alias(id_column),
        "text",
        "fingerprint",
        *variant_texts,
        *variant_fingerprints,
        *similarities,
    )
    return (
        df.withColumns(variant_texts).withColumns(variant_fingerprints).select(*columns)
    )


def _assign_overlapping_ranges(texts: DataFrame) -> DataFrame:
    """Assign rows to id ranges, copying each range's first rows to the previous as ``is_guest``."""
    n_ranges = _RANGES_PER_TASK * target_task_count(texts.sparkSession)
    partitioned_ids = texts.select("doc").dropna().repartitionByRange(n_ranges, "doc")
    min_ids = (
        partitioned_ids.withColumn("part", F.spark_partition_id())
        .groupBy("part")
        .agg(F.min("doc"))
    )
    min_ids = sorted(min_id for _, min_id in min_ids.collect()) or [0]
    bounds = F.from_json(F.lit(str(min_ids)), "array<bigint>")
    steps = F.lit([1 << bit for bit in reversed(range(len(min_ids).bit_length()))])

    def advance(low: Column, step: Column) -> Column:
        return F.when(F.get(bounds, low + step) <= F.col("doc"), low + step).otherwise(
            low
        )

    range_index = F.aggregate(
        steps, F.lit(0), advance
    )  # Binary search over the range bounds.
    is_range_start = F.get(bounds, "home") == F.col("doc")
    overlap_flags = F.when(is_range_start, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        texts.withColumn("home", range_index)
        .withColumn("is_guest", F.explode(overlap_flags))
        .withColumn(
            "range", F.pmod(F.col("home") - F.col("is_guest").cast("int"), len(min_ids))
        )
        .drop("home")
    )
