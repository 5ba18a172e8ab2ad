"""Column expressions for class names, training class IDs, display colours and captions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxwright.imaging.raster import CLASS_COLOURS, DEFAULT_COLOUR

# The target classes for curation, and the class names for training IDs 0 to 3.
TARGET_CLASSES = ("car", "truck", "bus", "taxi")
CLASS_INDEX = ("Car", "Taxi", "Truck", "Bus")

MIN_CONFIDENCE = 0.5


def lookup(mapping: Mapping, key: Column | str) -> Column:
    """Look up a column's value in a small mapping, returning null for unknown keys."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
    return F.try_element_at(map_col, key)


def class_id_of(label_name: Column | str, names: Sequence[str] = CLASS_INDEX) -> Column:
    """Return the class ID for an exactly matching name, or null."""
    return lookup({name: class_id for class_id, name in enumerate(names)}, label_name)


def class_name_of(class_id: Column | str, names: Sequence[str] = CLASS_INDEX) -> Column:
    """Return the name for a class ID, or null."""
    return F.get(F.lit(list(names)), class_id)


def explode_class_ids(names: Sequence[str] = CLASS_INDEX) -> Column:
    """Explode to one row per class ID, so reports can include classes with no boxes."""
    return F.expr(f"explode(sequence(0, {len(names) - 1}))")


def meets_threshold(score: Column | str, threshold: Column | float) -> Column:
    """Return whether a score is at least the threshold; false for null and NaN.

    A plain comparison would accept NaN, because Spark orders it above every number.
    """
    return F.coalesce(F.nanvl(score, F.lit(None)) >= threshold, F.lit(False))


def is_selected_class(label_name: Column | str, selected: Column | str) -> Column:
    """Return whether a name is in an array, ignoring case. A null or empty array selects all."""
    is_match = F.array_contains(
        F.transform(selected, lambda name: F.lower(name)), F.lower(label_name)
    )
    return F.when(
        F.array_size(selected) > 0, F.coalesce(is_match, F.lit(False))
    ).otherwise(True)


def box_colour(label_name: Column | str) -> Column:
    """Return the colour of a class as an RGB array."""
    colours = {name: F.expr(f"array{rgb}") for name, rgb in CLASS_COLOURS.items()}
    return F.coalesce(lookup(colours, label_name), F.expr(f"array{DEFAULT_COLOUR}"))


def box_caption(label_name: Column | str, confidence: Column | str) -> Column:
    """Return a caption such as ``Car 0.87``. A null confidence defaults to 1.0."""
    return F.concat(
        label_name, F.format_string(" %.2f", F.coalesce(confidence, F.lit(1.0)))
    )
