"""Greedy one-to-one matching: each detection, in rank order, gets the best unmatched box.

A *match group* is one model's detections for one image and class. Very large groups are first split
into spatial neighbourhoods, which are independent groups. A small group is resolved in one pass
over its overlapping pairs. For groups that are still large, the boxes are partitioned into blocks
and each block's detections into batches of consecutive ranks (``_turn``). All batches then run in
parallel, in rounds:

- A detection's *candidate* in a block (``hope``) is the best box that may still be available there.
  The detection claims that box only if it beats its candidates in all other blocks.
- A box claimed this way can never end up matched to a lower-ranked detection. The next round
  therefore excludes it from later batches, so a detection's candidates never improve.

A group has converged once every detection with a candidate has claimed a box and no box is claimed
twice. The result is then identical to sequential greedy matching. With one block and one batch,
this takes a single round.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwright.imaging.box_index import BoxIndex
from boxwright.operators.matching import MATCH_IOU_THRESHOLD, RANK_COLUMNS, SCENE_KEYS
from boxwright.operators.neighbourhoods import MIN_GRID_IOU, with_grid_cells
from boxwright.operators.overlap import (
    DETECTION_EDGES,
    LOOKUPS_PER_BATCH,
    BoxBlocks,
    SceneLimits,
    cogroup,
    find_skewed_scenes,
    edge_array,
    effective_iou_threshold,
    overlapping_pairs,
)
from boxwright.operators.ranking import add_row_numbers
from boxwright.operators.skew import split_by_keys
from boxwright.runtime import broadcast_if_small, materialize
from boxwright.schemas import COORDINATES, CORNERS

_MATCH_GROUP_KEY = ["model_id", *SCENE_KEYS]
_MATCH_COLUMNS = ["detection_id", "iou", *COORDINATES]


def match_one_to_one(
    detections: DataFrame,
    ground_truth: DataFrame,
    min_iou: float = MATCH_IOU_THRESHOLD,
    limits: SceneLimits = SceneLimits(),
) -> DataFrame:
    """Add ``is_matched`` and the matched box's ``iou`` and coordinates to each detection.

    ``detections`` must have been through ``prepare_for_ranking``.
    """
    match_input = detections.select(*_MATCH_GROUP_KEY, *RANK_COLUMNS, *CORNERS)
    skewed_scenes = find_skewed_scenes(match_input, ground_truth, SCENE_KEYS, limits)
    if skewed_scenes is not None and min_iou >= MIN_GRID_IOU:
        oversized_scenes = skewed_scenes.filter(
            F.col("n_rows") > limits.lookups_per_task
        )
        if not oversized_scenes.isEmpty():
            match_input, ground_truth = _split_crowded_scenes(
                match_input, ground_truth, oversized_scenes, min_iou
            )
            skewed_scenes = find_skewed_scenes(
                match_input, ground_truth, SCENE_KEYS, limits
            )
    if skewed_scenes is None:
        matches = _match_small_groups(match_input, ground_truth, min_iou)
    else:
        skewed_detections, regular_detections = split_by_keys(
            match_input, skewed_scenes, SCENE_KEYS
        )
        skewed_boxes, regular_boxes = split_by_keys(
            ground_truth, skewed_scenes, SCENE_KEYS
        )
        blocks = BoxBlocks(skewed_boxes, skewed_scenes, limits)
        matches = _match_small_groups(
            regular_detections, regular_boxes, min_iou
        ).unionByName(
            _match_large_groups(
                skewed_detections, blocks, min_iou, turn_size=limits.block
            )
        )
    joined = detections.join(matches, "detection_id", "left")
    return joined.withColumn("is_matched", F.isnotnull("iou"))


def _split_crowded_scenes(
    detections: DataFrame,
    ground_truth: DataFrame,
    skewed_scenes: DataFrame,
    min_iou: float,
) -> list[DataFrame]:
    """Split skewed scenes by giving each neighbourhood its own synthetic ``image_id``."""
    skewed_dfs, regular_dfs = zip(
        split_by_keys(detections, skewed_scenes, SCENE_KEYS),
        split_by_keys(ground_truth, skewed_scenes, SCENE_KEYS),
    )
    synthetic_image_id = F.expr(
        "concat(coalesce(STRING(neighbourhood), ''), '/', image_id)"
    )
    return [
        gridded_df.unionByName(regular_df, allowMissingColumns=True)
        .withColumn("image_id", synthetic_image_id)
        .drop("neighbourhood")
        for gridded_df, regular_df in zip(
            with_grid_cells(*skewed_dfs, SCENE_KEYS, min_iou), regular_dfs
        )
    ]


def _match_small_groups(
    detections: DataFrame, ground_truth: DataFrame, min_iou: float
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        last_matched_id = None
        matched_boxes = set()
        for batch in batches:
            group_keys = zip(*[batch[name].to_pylist() for name in _MATCH_GROUP_KEY])
            boxes = zip(*edge_array(batch, COORDINATES).tolist())
            is_match = []
            for group_key, detection_id, box in zip(
                group_keys, batch["detection_id"].to_pylist(), boxes
            ):
                if group_key != current_key:
                    current_key, matched_boxes = group_key, set()
                is_match.append(
                    detection_id != last_matched_id and box not in matched_boxes
                )
                if is_match[-1]:
                    last_matched_id = detection_id
                    matched_boxes.add(box)
            yield batch.select(_MATCH_COLUMNS).filter(pa.array(is_match, pa.bool_()))

    pairs = overlapping_pairs(detections, ground_truth, SCENE_KEYS, min_iou)
    pairs = pairs.select(*_MATCH_GROUP_KEY, "doubt", *_MATCH_COLUMNS).repartition(
        *SCENE_KEYS
    )
    sorted_pairs = pairs.sortWithinPartitions(
        *_MATCH_GROUP_KEY, *RANK_COLUMNS, F.desc("iou"), *COORDINATES
    )
    return sorted_pairs.mapInArrow(match_partition, pairs.select(_MATCH_COLUMNS).schema)


def _match_large_groups(
    detections: DataFrame, blocks: BoxBlocks, min_iou: float, turn_size: int
) -> DataFrame:
    ranked = add_row_numbers(
        blocks.visits(detections, min_iou),
        ["model_id", *blocks.key],
        RANK_COLUMNS,
        "_place",
    )
    # ``hope`` is [-iou, *coordinates], so the best candidate sorts first. It initially holds only
    # the negated upper bound on the IoU.
    candidates = ranked.select(
        *detections.columns,
        "_block",
        F.floor((F.col("_place") - 1) / turn_size).alias("_turn"),
        F.array(-F.col("_ceiling")).alias("hope"),
        F.lit(False).alias("is_taken"),
    )
    match_dfs = []
    while True:
        candidates = materialize(
            _run_assignment_round(candidates, blocks, min_iou).filter(
                "hope IS NOT NULL"
            )
        )
        unresolved = broadcast_if_small(_unresolved_groups(candidates))
        candidates, resolved = split_by_keys(candidates, unresolved, _MATCH_GROUP_KEY)
        match_dfs.append(_matched_boxes(resolved).select(_MATCH_COLUMNS))
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, match_dfs)


def _matched_boxes(candidates: DataFrame) -> DataFrame:
    coordinates = {
        name: F.get("hope", position) for position, name in enumerate(COORDINATES, 1)
    }
    return candidates.filter("is_taken").withColumns(
        {"iou": -F.get("hope", 0), **coordinates}
    )


def _unresolved_groups(candidates: DataFrame) -> DataFrame:
    claimed_box = F.when(F.col("is_taken"), F.slice("hope", 2, len(COORDINATES)))
    is_resolved = F.count_distinct("detection_id") == F.count_distinct(claimed_box)
    return (
        candidates.groupBy(*_MATCH_GROUP_KEY)
        .agg(is_resolved.alias("is_settled"))
        .filter("NOT is_settled")
    )


def _run_assignment_round(
    candidates: DataFrame, blocks: BoxBlocks, min_iou: float
) -> DataFrame:
    """Run greedy assignment once for every batch, updating ``hope`` and ``is_taken``."""
    batch_key = ["model_id", *blocks.key, "_turn"]
    box_key = [*_MATCH_GROUP_KEY, *COORDINATES]
    claimed_boxes = (
        _matched_boxes(candidates)
        .groupBy(*box_key)
        .agg(F.min("_turn").alias("_taken_in"))
    )
    available_boxes = (
        blocks.boxes.join(
            broadcast_if_small(candidates.select(batch_key).distinct()), blocks.key
        )
        .join(claimed_boxes, box_key, "left")
        .filter("_taken_in IS NULL OR _taken_in >= _turn")
        .select(*batch_key, *COORDINATES)
    )
    window = Window.partitionBy("detection_id").orderBy("hope", "_block")
    second_best = F.when(F.row_number().over(window) == 1, F.lead("hope").over(window))
    best_alternative = second_best.otherwise(F.first("hope").over(window))
    with_alternatives = candidates.withColumn("rival", best_alternative)
    iou_threshold = effective_iou_threshold(min_iou)
    columns = candidates.columns

    def assign_batch(detections: pa.Table, boxes: pa.Table) -> pa.Table:
        detections = detections.sort_by([(name, "ascending") for name in RANK_COLUMNS])
        new_candidates, is_claimed = zip(
            *_assign_greedily(detections, boxes, iou_threshold)
        )
        updated = {
            "hope": pa.array(new_candidates, pa.list_(pa.float64())),
            "is_taken": pa.array(is_claimed),
        }
        return pa.table({name: updated.get(name, detections[name]) for name in columns})

    return cogroup(
        with_alternatives, materialize(available_boxes), batch_key
    ).applyInArrow(assign_batch, candidates.schema.toNullable())


def _assign_greedily(
    detections: pa.Table, boxes: pa.Table, iou_threshold: float
) -> Iterator[tuple[list[float] | None, bool]]:
    """Yield each detection's best candidate among the remaining boxes, and whether it claims it."""
    if not boxes.num_rows:
        yield from [(None, False)] * detections.num_rows
        return
    box_coords = edge_array(
        boxes.sort_by([(name, "ascending") for name in COORDINATES]), COORDINATES
    )
    index, claimed = BoxIndex(box_coords), set()
    position_by_box = {
        box: position for position, box in enumerate(zip(*box_coords.tolist()))
    }
    for batch in detections.to_batches(LOOKUPS_PER_BATCH):
        detection_coords, candidates = (
            edge_array(batch, DETECTION_EDGES),
            batch["hope"].to_pylist(),
        )
        # A detection's best box from the previous round is still its best if it remains available.
        positions = np.array(
            [position_by_box.get(tuple(candidate[1:]), -1) for candidate in candidates]
        )
        ious = np.array([-candidate[0] for candidate in candidates])
        is_stale = [
            position < 0 or position in claimed for position in positions.tolist()
        ]
        positions[is_stale], ious[is_stale] = index.best(
            detection_coords[:, is_stale], iou_threshold
        )
        choices = zip(positions, ious, batch["rival"].to_pylist())
        for row, (position, iou, alternative) in enumerate(choices):
            if position in claimed:
                [position], [iou] = index.best(
                    detection_coords[:, [row]], iou_threshold
                )
            candidate = (
                [-float(iou), *box_coords[:, position].tolist()]
                if position >= 0
                else None
            )
            is_claimed = candidate is not None and (
                alternative is None or candidate < alternative
            )
            if is_claimed:
                index.remove(position)
                claimed.add(position)
            yield candidate, is_claimed
