"""Bounding-box format conversions and intersection over union (IoU).

Conversions return a mapping of name to column for ``DataFrame.withColumns``. They never clamp or
reorder coordinates, so malformed boxes remain detectable.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxwright.schemas import COORDINATES, CORNERS

# An IoU within this tolerance of a threshold meets it, so rounding error cannot decide a match.
IOU_TOLERANCE = 1e-9


def _to_columns(**expressions: str) -> dict[str, Column]:
    return {name: F.expr(expression) for name, expression in expressions.items()}


def has_coordinates() -> Column:
    """Return whether all four edge coordinates are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in COORDINATES))


def edges_to_centre() -> dict[str, Column]:
    """Convert edges to centre and size."""
    return _to_columns(
        x_center="(x_min + x_max) / 2",
        y_center="(y_min + y_max) / 2",
        width="x_max - x_min",
        height="y_max - y_min",
    )


def centre_to_edges() -> dict[str, Column]:
    """Convert centre and size to edges."""
    return _to_columns(
        x_min="x_center - width / 2",
        x_max="x_center + width / 2",
        y_min="y_center - height / 2",
        y_max="y_center + height / 2",
    )


def edges_to_pixel_corners(
    width: str = "width", height: str = "height"
) -> dict[str, Column]:
    """Convert normalized edges to pixel corners, truncating toward zero."""
    return _to_columns(
        x1=f"try_cast(x_min * {width} AS INT)",
        y1=f"try_cast(y_min * {height} AS INT)",
        x2=f"try_cast(x_max * {width} AS INT)",
        y2=f"try_cast(y_max * {height} AS INT)",
    )


def truncate_corners() -> dict[str, Column]:
    """Truncate fractional pixel corners toward zero."""
    return _to_columns(**{name: f"try_cast({name} AS INT)" for name in CORNERS})


def pixel_corners_to_edges(
    width: str = "width", height: str = "height"
) -> dict[str, Column]:
    """Convert pixel corners to normalized edges."""
    return _to_columns(
        x_min=f"x1 / {width}",
        x_max=f"x2 / {width}",
        y_min=f"y1 / {height}",
        y_max=f"y2 / {height}",
    )


def normalize_corners(
    width: str = "width", height: str = "height"
) -> dict[str, Column]:
    """Normalize pixel corners by the image width and height."""
    return _to_columns(
        x1=f"x1 / {width}", y1=f"y1 / {height}", x2=f"x2 / {width}", y2=f"y2 / {height}"
    )


def edges_to_click_points() -> dict[str, Column]:
    """Convert edges to four click points: top left, top right, bottom left, bottom right."""
    return _to_columns(
        xclick1x="x_min",
        xclick2x="x_max",
        xclick3x="x_min",
        xclick4x="x_max",
        xclick1y="y_min",
        xclick2y="y_min",
        xclick3y="y_max",
        xclick4y="y_max",
    )


def iou() -> Column:
    """Return the IoU of a row's corner box and edge box, which must use the same units.

    The result is 0 if the boxes do not overlap, or if either has zero area or is inverted.
    """
    overlap_w = "greatest(least(x2, x_max) - greatest(x1, x_min), 0)"
    overlap_h = "greatest(least(y2, y_max) - greatest(y1, y_min), 0)"
    union = f"(x2 - x1) * (y2 - y1) + (x_max - x_min) * (y_max - y_min) - {overlap_w} * {overlap_h}"
    return F.expr(f"greatest(0, try_divide({overlap_w} * {overlap_h}, {union}))")
