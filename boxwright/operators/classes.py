"""Resolve classes from the class dictionary and select their boxes and images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.classes import TARGET_CLASSES, lookup
from boxwright.operators.skew import prepare_for_skew_join
from boxwright.runtime import broadcast_if_small

UNKNOWN_CLASS = "Unknown"
_MAX_INLINE_CLASSES = 64


class ClassNotFoundError(LookupError):
    """Raised when the class dictionary contains none of the requested classes."""


def resolve_classes(
    classes: DataFrame, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Return entries matching a target name, ignoring case, with the match as ``class_name``."""
    normalized = classes.withColumn("class_name", F.lower("label_name"))
    return normalized.filter(
        F.col("class_name").isin([target.lower() for target in targets])
    )


def resolve_classes_like(
    classes: DataFrame, keywords: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Return entries whose name contains any keyword, so ``car`` also matches Scarf."""
    substrings = F.lit([keyword.lower() for keyword in keywords])
    return classes.filter(
        F.exists(substrings, lambda s: F.contains(F.lower("label_name"), s))
    )


def filter_by_class(
    boxes: DataFrame, classes: DataFrame, required: bool = False
) -> DataFrame:
    """Filter boxes to the given class dictionary entries and add those entries' columns.

    A small selection is inlined as a predicate that is pushed down to the scan; a large one is
    joined. If ``required`` is set, an empty selection raises ``ClassNotFoundError``.
    """
    entries = classes.take(_MAX_INLINE_CLASSES + 1)
    if required and not entries:
        raise ClassNotFoundError(
            "the class dictionary has none of the requested classes"
        )
    class_cols = classes.drop("label_id").columns
    if not 0 < len(entries) <= _MAX_INLINE_CLASSES:
        return boxes.join(broadcast_if_small(classes), "label_id").select(
            *boxes.columns, *class_cols
        )
    lookup_exprs = {
        name: lookup({entry.label_id: entry[name] for entry in entries}, "label_id")
        for name in class_cols
    }
    is_selected = F.col("label_id").isin([entry.label_id for entry in entries])
    return boxes.filter(is_selected).withColumns(lookup_exprs)


def attach_class_names(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the display name for each ``label_id``, defaulting to Unknown if there is none."""
    names = broadcast_if_small(classes.select("label_id", "label_name"))
    return df.join(names, "label_id", "left").fillna(UNKNOWN_CLASS, ["label_name"])


def image_class_sets(boxes: DataFrame) -> DataFrame:
    """Return the distinct classes per image, flagging single-class images as ``is_exclusive``."""
    class_names = F.expr("sort_array(collect_set(class_name)) AS class_names")
    return (
        boxes.groupBy("image_id")
        .agg(class_names)
        .selectExpr(
            "*",
            "size(class_names) AS n_classes",
            "size(class_names) = 1 AS is_exclusive",
        )
    )


def distinct_class_images(boxes: DataFrame) -> DataFrame:
    """Return the distinct images per class, with the ``is_exclusive`` flag."""
    class_sets = image_class_sets(boxes)
    return class_sets.selectExpr(
        "explode(class_names) AS class_name", "image_id", "is_exclusive"
    )


def validate_class_entries(entries: DataFrame) -> DataFrame:
    """Add a ``status``: ``incomplete``, ``repeated_id`` (all rows of a duplicate id) or ``ok``."""
    is_complete = "label_id IS NOT NULL AND label_name IS NOT NULL"
    duplicates = (
        entries.filter(is_complete).groupBy("label_id").count().filter("count > 1")
    )
    status = f"""
        CASE WHEN NOT ({is_complete}) THEN 'incomplete'
             WHEN count IS NOT NULL THEN 'repeated_id'
             ELSE 'ok' END AS status
    """
    return entries.join(
        prepare_for_skew_join(duplicates), "label_id", "left"
    ).selectExpr(*entries.columns, status)
