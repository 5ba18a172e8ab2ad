"""Spatial index for finding the highest-IoU box in a block without an exhaustive scan."""

import numpy as np

# Added to IoU upper bounds so that rounding error never prunes a valid match.
UPPER_BOUND_MARGIN = 1e-9

_MIN_LEAF_CAPACITY = 128


class BoxIndex:
    """Spatial index that partitions boxes into leaves with similar coordinates.

    All box arrays have the rows x_min, x_max, y_min and y_max. Moving a box edge toward the
    detection's edge never lowers their IoU, so clamping the detection to a leaf's coordinate ranges
    gives an upper bound on the IoU in that leaf. Searches visit leaves in descending bound order.
    """

    def __init__(self, boxes: np.ndarray):
        leaves = [np.arange(boxes.shape[1])]
        # A search checks every leaf's bound but scans only a few, so balance leaf count and size.
        while len(leaves[0]) > max(_MIN_LEAF_CAPACITY, len(leaves)):
            leaves = [half for leaf in leaves for half in _split_at_median(boxes, leaf)]
        # Pad shorter leaves by repeating a member so that all leaves fit in one array.
        self._members = np.array(
            [np.resize(np.sort(leaf), len(leaves[0])) for leaf in leaves]
        )
        self._leaf_of = np.empty(boxes.shape[1], np.intp)
        self._leaf_of[self._members] = np.arange(len(leaves))[:, None]
        self._boxes = boxes.take(self._members, axis=1)
        self._low, self._high = self._boxes.min(axis=2), self._boxes.max(axis=2)

    def best(
        self, detections: np.ndarray, min_iou: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and IoU of each detection's best match. Ties go to the lowest index.

        The index is -1 if no box reaches ``min_iou``, which must be positive.
        """
        detections = detections[:, :, None]
        clamped = np.minimum(
            np.maximum(detections, self._low[:, None]), self._high[:, None]
        )
        upper_bounds = _iou(detections, clamped)
        upper_bounds += UPPER_BOUND_MARGIN * (upper_bounds > 0)
        active = np.arange(len(upper_bounds))
        best_indices = np.full(len(active), -1)
        best_ious = np.full(len(active), min_iou)
        while True:
            leaves = upper_bounds[active].argmax(axis=1)
            can_improve = upper_bounds[active, leaves] >= best_ious[active]
            active = active[can_improve]
            leaves = leaves[can_improve]
            if not len(active):
                return best_indices, best_ious
            upper_bounds[active, leaves] = 0
            leaf_ious = _iou(
                detections.take(active, axis=1), self._boxes.take(leaves, axis=1)
            )
            iou = leaf_ious.max(axis=1)
            index = self._members[leaves, leaf_ious.argmax(axis=1)]
            wins_tie = (best_indices[active] < 0) | (index < best_indices[active])
            is_better = (iou > best_ious[active]) | (
                (iou == best_ious[active]) & wins_tie
            )
            improved = active[is_better]
            best_indices[improved], best_ious[improved] = (
                index[is_better],
                iou[is_better],
            )

    def remove(self, index: int) -> None:
        """Exclude a box from subsequent searches."""
        leaf = self._leaf_of[index]
        boxes = self._boxes[:, leaf]
        boxes[:, self._members[leaf] == index] = np.nan
        self._low[:, leaf] = np.fmin.reduce(boxes, axis=1)
        self._high[:, leaf] = np.fmax.reduce(boxes, axis=1)


def _split_at_median(boxes: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Split boxes at the median of the coordinate with the widest range."""
    edges = boxes.take(members, axis=1)
    return np.array_split(members[edges[np.ptp(edges, axis=1).argmax()].argsort()], 2)


def _iou(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute IoU in the same operation order as ``functions.boxes.iou``, for identical results."""
    overlap_w = np.maximum(np.minimum(a[1], b[1]) - np.maximum(a[0], b[0]), 0)
    overlap_h = np.maximum(np.minimum(a[3], b[3]) - np.maximum(a[2], b[2]), 0)
    with np.errstate(all="ignore"):
        intersection = overlap_w * overlap_h
        union = (
            (a[1] - a[0]) * (a[3] - a[2]) + (b[1] - b[0]) * (b[3] - b[2]) - intersection
        )
        return np.fmax(intersection / union, 0)
