"""Spatial join that finds the ground truth box with the highest IoU for each detection.

Detections have a unique ``detection_id`` and corners. Ground truth boxes have edges and a ``box``
struct that serves as identifier and tiebreaker. All coordinates are normalized to the image size.
The ``scene`` columns, such as image and class, are the join key.

Most scenes have few boxes and use a plain join with an IoU filter. Skewed scenes are partitioned
into blocks of similar boxes. Each detection is routed only to the blocks that could contain its
best box and looked up in a spatial index, so pairs are never enumerated. Both strategies are exact.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxwright.functions.boxes import IOU_TOLERANCE, iou
from boxwright.functions.planning import once
from boxwright.imaging.box_index import UPPER_BOUND_MARGIN, BoxIndex
from boxwright.operators.ranking import add_row_numbers
from boxwright.operators.skew import split_by_keys, first_by, find_skewed_keys
from boxwright.runtime import broadcast_if_small, materialize, target_task_count
from boxwright.schemas import COORDINATES

# Detection corner columns, ordered to match the edges in ``COORDINATES``.
DETECTION_EDGES = ("x1", "x2", "y1", "y2")
LOOKUPS_PER_BATCH = 256
_MAX_DETECTIONS_PER_BOX = 8


@dataclass(frozen=True)
class SceneLimits:
    """Thresholds for when and how finely to partition a scene. These only affect performance."""

    crowd: int = 1024  # max boxes in a scene that uses the plain join
    block: int = 250_000  # max boxes per task
    lookups_per_task: int = 20_000


def effective_iou_threshold(min_iou: float) -> float:
    """Return ``min_iou`` minus the tolerance, kept positive so that zero overlap never matches."""
    return max(min_iou - IOU_TOLERANCE, sys.float_info.min)


def find_skewed_scenes(
    detections: DataFrame,
    ground_truth: DataFrame,
    scene: Sequence[str],
    limits: SceneLimits,
) -> DataFrame | None:
    """Return the scenes whose weighted count of boxes and detections is over the limit, or None."""
    weighted_keys = ground_truth.select(
        *scene, F.lit(_MAX_DETECTIONS_PER_BOX).alias("weight")
    ).unionByName(detections.select(*scene, F.lit(1).alias("weight")))
    return find_skewed_keys(
        weighted_keys, scene, _MAX_DETECTIONS_PER_BOX * limits.crowd, "weight"
    )


def overlapping_pairs(
    detections: DataFrame, ground_truth: DataFrame, scene: Sequence[str], min_iou: float
) -> DataFrame:
    """Join detections to the boxes whose ``iou`` meets ``min_iou``. Use for non-skewed scenes.

    The result is partitioned by scene, so later aggregations within a scene need no shuffle.
    """
    pairs = (
        detections.repartition(*scene)
        .join(ground_truth, list(scene))
        .withColumn("iou", iou())
    )
    return pairs.filter(F.col("iou") >= effective_iou_threshold(min_iou))


def best_overlaps(
    detections: DataFrame,
    ground_truth: DataFrame,
    scene: Sequence[str],
    min_iou: float,
    limits: SceneLimits = SceneLimits(),
) -> DataFrame:
    """Keep detections that meet ``min_iou``, replacing corners with the best ``box`` and ``iou``."""
    ground_truth = ground_truth.select(*scene, *COORDINATES, "box")
    columns = [*detections.drop(*DETECTION_EDGES).columns, "box", "iou"]

    def select_best(candidates: DataFrame) -> DataFrame:
        with_sort_key = candidates.select(*columns, (-F.col("iou")).alias("_gap"))
        return first_by(
            with_sort_key, [*scene, "detection_id"], ["_gap", "box"]
        ).select(columns)

    skewed_scenes = find_skewed_scenes(detections, ground_truth, scene, limits)
    if skewed_scenes is None:
        return select_best(overlapping_pairs(detections, ground_truth, scene, min_iou))
    skewed_detections, regular_detections = split_by_keys(
        detections, skewed_scenes, scene
    )
    skewed_boxes, regular_boxes = split_by_keys(ground_truth, skewed_scenes, scene)
    return select_best(
        overlapping_pairs(regular_detections, regular_boxes, scene, min_iou)
    ).unionByName(
        select_best(
            BoxBlocks(skewed_boxes, skewed_scenes, limits).search(
                skewed_detections, min_iou
            )
        )
    )


class BoxBlocks:
    """Ground truth boxes of the scenes from ``find_skewed_scenes``, split into task-sized blocks."""

    def __init__(
        self, ground_truth: DataFrame, crowded: DataFrame, limits: SceneLimits
    ):
        self._scene = crowded.drop("n_rows").columns
        self._limits = limits
        self.key = [*self._scene, "_block"]
        oversized_scenes = crowded.filter(
            F.col("n_rows") > _MAX_DETECTIONS_PER_BOX * limits.block
        )
        self._is_one_each = oversized_scenes.isEmpty()
        valid_boxes = ground_truth.filter("x_max > x_min AND y_max > y_min")
        if self._is_one_each:
            self.boxes = valid_boxes.selectExpr("*", "0L AS _block")
        else:
            with_z_order = valid_boxes.withColumn("_z", _z_order())
            numbered = add_row_numbers(
                with_z_order, self._scene, ["_z", "box"], "_place"
            )
            block_id = F.floor((F.col("_place") - 1) / limits.block)
            self.boxes = materialize(
                numbered.select(*ground_truth.columns, block_id.alias("_block"))
            )

    def visits(self, detections: DataFrame, min_iou: float) -> DataFrame:
        """Pair each detection with the blocks whose IoU upper bound ``_ceiling`` meets ``min_iou``."""
        if self._is_one_each:
            return detections.selectExpr("*", "0L AS _block", "1D AS _ceiling")
        edge_ranges = [
            F.array(F.min(edge), F.max(edge)).alias(edge) for edge in COORDINATES
        ]
        block_bounds = broadcast_if_small(
            self.boxes.groupBy(*self.key).agg(*edge_ranges)
        )
        clamped_edges = [
            F.least(F.greatest(detection_edge, F.get(edge, 0)), F.get(edge, 1)).alias(
                edge
            )
            for edge, detection_edge in zip(COORDINATES, DETECTION_EDGES)
        ]
        return (
            detections.join(block_bounds, self._scene)
            .withColumn("closest", once(F.struct(*clamped_edges)))
            .select(*detections.columns, "_block", "closest.*")
            .withColumn("_ceiling", F.nullifzero(iou()) + UPPER_BOUND_MARGIN)
            .filter(F.col("_ceiling") >= effective_iou_threshold(min_iou))
            .select(*detections.columns, "_block", "_ceiling")
        )

    def search(self, detections: DataFrame, min_iou: float) -> DataFrame:
        """Return candidate matches, with ``box`` and ``iou``, that include each detection's best.

        The block with the highest upper bound is searched first; its result prunes most others.
        """
        probes = self.visits(detections, min_iou)
        if self._is_one_each:
            return self._look_up(probes, min_iou)
        by_upper_bound = Window.partitionBy("detection_id").orderBy(
            F.desc("_ceiling"), "_block"
        )
        probes = materialize(
            probes.withColumn("_is_first", F.row_number().over(by_upper_bound) == 1)
        )
        first_matches = materialize(self._look_up(probes.filter("_is_first"), min_iou))
        lower_bounds = first_matches.select("detection_id", "iou")
        remaining = probes.filter("NOT _is_first").join(
            lower_bounds, "detection_id", "left"
        )
        unpruned = materialize(
            remaining.filter("iou IS NULL OR _ceiling >= iou").drop("iou")
        )
        return first_matches.unionByName(self._look_up(unpruned, min_iou))

    def _look_up(self, probes: DataFrame, min_iou: float) -> DataFrame:
        """Find the best box for each probe. Hot blocks are salted and replicated across tasks."""
        threshold = effective_iou_threshold(min_iou)

        def search_block(queries: pa.Table, boxes: pa.Table) -> pa.Table:
            if not queries.num_rows or not boxes.num_rows:
                return pa.table({})
            boxes = boxes.sort_by("box")
            index = BoxIndex(edge_array(boxes, COORDINATES))
            batches = queries.to_batches(LOOKUPS_PER_BATCH)
            results = [
                index.best(edge_array(batch, DETECTION_EDGES), threshold)
                for batch in batches
            ]
            positions, ious = map(np.concatenate, zip(*results))
            with_boxes = queries.append_column(
                "box", boxes["box"].take(positions.clip(0))
            )
            return with_boxes.append_column("iou", pa.array(ious)).filter(
                positions >= 0
            )

        n_salts = F.ceil(F.count("*") / self._limits.lookups_per_task).alias("_n_lanes")
        salt_counts = broadcast_if_small(probes.groupBy(*self.key).agg(n_salts))
        salt = F.pmod(F.xxhash64("detection_id"), "_n_lanes")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_lanes") - 1))
        salted_probes = probes.join(salt_counts, self.key).select(
            *probes.columns, salt.alias("_lane")
        )
        replicated_boxes = self.boxes.join(salt_counts, self.key).withColumn(
            "_lane", all_salts
        )
        schema = StructType([*salted_probes.schema, self.boxes.schema["box"]]).add(
            "iou", "double"
        )
        return cogroup(
            salted_probes, replicated_boxes, [*self.key, "_lane"]
        ).applyInArrow(search_block, schema)


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Cogroup two DataFrames, forcing more partitions than their small size would otherwise get."""
    n_partitions = target_task_count(left.sparkSession)
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)


def edge_array(table: pa.Table | pa.RecordBatch, edges: Sequence[str]) -> np.ndarray:
    """Return the four edge columns as an array in the layout that ``BoxIndex`` expects."""
    return np.array([table[edge].to_numpy() for edge in edges])


def _z_order() -> Column:
    """Return a Z-order key that interleaves 15 bits of each edge, so similar boxes sort together."""
    bits = [
        F.bin(F.least(F.greatest(edge, F.lit(0)), F.lit(1)) * 32767)
        for edge in COORDINATES
    ]
    # Parsing binary digits as hexadecimal spaces them four bits apart.
    return sum(
        F.conv(digits, 16, 10).cast("bigint") * 2**n for n, digits in enumerate(bits)
    )
