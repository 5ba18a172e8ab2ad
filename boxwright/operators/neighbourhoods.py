"""Partition a skewed scene into neighbourhoods that can be matched independently.

Neighbourhoods are connected components: two boxes are connected if one detection could match
either. Boxes with a high IoU have a similar size and position, so each box is assigned to one cell
of a grid for its size, and each detection probes a few dozen cells. A cell with many boxes is
collapsed into a single node to limit join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import iou
from boxwright.operators.components import connected_components
from boxwright.operators.overlap import effective_iou_threshold
from boxwright.operators.skew import prepare_for_skew_join
from boxwright.runtime import materialize
from boxwright.schemas import COORDINATES

# Below this IoU, each detection probes too many cells for the grid to be worthwhile.
MIN_GRID_IOU = 0.25
_BOXES_PER_CELL = 32
_AXES = (("x_min", "x_max", "x1", "x2"), ("y_min", "y_max", "y1", "y2"))


def with_grid_cells(
    detections: DataFrame, ground_truth: DataFrame, scene: Sequence[str], min_iou: float
) -> tuple[DataFrame, DataFrame]:
    """Add a ``neighbourhood`` key to both inputs, dropping detections and boxes that cannot match."""
    threshold = effective_iou_threshold(min_iou)
    axis_cells = [_grid_cell(F.col(low), F.col(high)) for low, high, _, _ in _AXES]
    boxes = ground_truth.filter(_has_area(*COORDINATES)).withColumn(
        "_cell", F.xxhash64(*scene, *axis_cells)
    )
    is_sparse_cell = F.col("count") <= _BOXES_PER_CELL
    boxes = materialize(
        boxes.join(prepare_for_skew_join(boxes.groupBy("_cell").count()), "_cell")
        .withColumn("_edges", F.when(is_sparse_cell, F.struct(*COORDINATES)))
        .withColumn("_node", F.xxhash64("_cell", "_edges"))
    )
    nodes = prepare_for_skew_join(boxes.select("_cell", "_node", "_edges.*").distinct())

    probes = detections.filter(_has_area("x1", "x2", "y1", "y2"))
    for axis, (_, _, low, high) in zip(("_across", "_down"), _AXES):
        probes = probes.withColumn(
            axis, F.explode(_candidate_cells(F.col(low), F.col(high), threshold))
        )
    candidates = materialize(
        probes.withColumn("_cell", F.xxhash64(*scene, "_across", "_down"))
        .join(nodes, "_cell")
        .filter(F.isnull("x_min") | (iou() >= threshold))
        .select("detection_id", F.col("_node").alias("high"))
    )
    min_nodes = candidates.groupBy("detection_id").agg(F.min("high").alias("low"))
    roots = connected_components(
        candidates.join(min_nodes, "detection_id").filter("high != low")
    )

    def assign_neighbourhood(df: DataFrame, columns: list[str]) -> DataFrame:
        with_roots = df.join(roots, F.col("_node") == F.col("high"), "left")
        return materialize(
            with_roots.selectExpr(*columns, "coalesce(low, _node) AS neighbourhood")
        )

    detection_nodes = detections.join(
        min_nodes.withColumnRenamed("low", "_node"), "detection_id"
    )
    return assign_neighbourhood(
        detection_nodes, detections.columns
    ), assign_neighbourhood(boxes, ground_truth.columns)


def _has_area(left: str, right: str, top: str, bottom: str) -> Column:
    width = F.col(right) - F.col(left)
    height = F.col(bottom) - F.col(top)
    return (width > 0) & (height > 0) & (width * height < float("inf"))


def _grid_cell(low: Column, high: Column) -> Column:
    """Return a box's cell on one axis: its log2 size level and its centre's index at that level."""
    level = F.floor(F.log2(high - low))
    return F.struct(level, F.floor((low + high) / 2 / F.pow(2, level)))


def _candidate_cells(low: Column, high: Column, threshold: float) -> Column:
    """Return the cells on one axis that could contain a box with an IoU of at least ``threshold``."""
    min_ratio = 0.999 * threshold
    size = high - low
    centre = (low + high) / 2
    max_offset = size * (1 - min_ratio) / (2 * min_ratio)

    def cells_at_level(level: Column) -> Column:
        first, last = (
            F.floor(edge / F.pow(2, level))
            for edge in (centre - max_offset, centre + max_offset)
        )
        return F.transform(
            F.sequence(first, last), lambda index: F.struct(level, index)
        )

    levels = F.sequence(
        F.floor(F.log2(size * min_ratio)), F.floor(F.log2(size / min_ratio))
    )
    return F.flatten(F.transform(levels, cells_at_level))
