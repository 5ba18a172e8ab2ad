"""The detection model interface used by jobs, and the two built-in detectors."""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import TypedDict

import numpy as np

from boxwright.imaging.network import Network
from boxwright.imaging.regions import N_FEATURES, propose_regions


class Detection(TypedDict):
    """An object detected in an image. ``x2`` and ``y2`` are exclusive pixel bounds."""

    class_id: int
    label_name: str
    confidence: float
    x1: int
    y1: int
    x2: int
    y2: int


# A model takes RGB pixels and may implement ``detect_all`` for batch inference. Jobs take a loader
# rather than a model so that large weights are loaded where they are used, once per worker.
Model = Callable[[np.ndarray], list[Detection]]
ModelLoader = Callable[[], Model]


def built_in_detector(weights: str | bytes) -> ModelLoader:
    """Return a loader for the built-in detector that matches the contents of a weights file."""
    try:
        is_network = "layers" in json.loads(weights)
    except ValueError as error:
        raise ValueError(
            "these weights are of no built-in kind; supply their loader"
        ) from error
    return region_detector(weights) if is_network else colour_detector(weights)


def region_detector(weights: str) -> ModelLoader:
    """Return a loader for a trained ``Network`` that classifies an image's region proposals."""

    def load() -> Model:
        network = Network.from_json(weights)

        def detect(pixels: np.ndarray) -> list[Detection]:
            height, width, _ = pixels.shape
            scales = {"x1": width, "y1": height, "x2": width, "y2": height}
            regions = propose_regions(pixels, network.proposals)
            features = np.reshape(
                [region["features"] for region in regions], (-1, N_FEATURES)
            )
            return [
                Detection(
                    class_id=int(class_id),
                    label_name=network.names[class_id],
                    confidence=float(probability * region["objectness"]),
                    **{
                        corner: round(region[corner] * scale)
                        for corner, scale in scales.items()
                    },
                )
                for region, class_id, probability in zip(
                    regions, *network.classify(features)
                )
                if class_id < len(network.names)
            ]

        return detect

    return load


def colour_detector(weights: str) -> ModelLoader:
    """Return a loader for JSON weights ``{"tolerance": t, "classes": [{"name", "rgb"}]}``.

    Pixels within the tolerance of a class's colour in all three channels form one detection. Its
    box is their bounding box, and its confidence is the fraction of that box they cover.
    """
    config = json.loads(weights)
    return lambda: _ColourDetector(config["classes"], config["tolerance"])


class _ColourDetector:
    def __init__(self, classes: Sequence[dict], tolerance: float):
        self._names = [entry["name"] for entry in classes]
        colours = np.array([entry["rgb"] for entry in classes]).reshape(-1, 3)
        in_tolerance = np.abs(colours[:, :, None] - np.arange(256)) <= tolerance
        self._lows = in_tolerance.argmax(axis=2, keepdims=True).astype(np.uint8)
        self._highs = 255 - in_tolerance[..., ::-1].argmax(
            axis=2, keepdims=True
        ).astype(np.uint8)
        self._has_levels = in_tolerance.any(axis=2, keepdims=True)
        # Reuse the mask buffers; allocating them per image would cost more than the comparisons.
        self._masks_of = lru_cache(1)(lambda shape: np.empty((2, *shape), bool))

    def __call__(self, pixels: np.ndarray) -> list[Detection]:
        return [
            _mask_to_detection(mask, row_slice.start, class_id, self._names[class_id])
            for class_id, row_slice, mask in self._matches(pixels)
        ]

    def detect_in_runs(
        self, pixels: np.ndarray, run_lengths: np.ndarray
    ) -> list[Detection]:
        """Score a run-length encoded image, where row ``i`` repeats ``run_lengths[i]`` times."""
        detections = []
        for class_id, row_slice, mask in self._matches(pixels):
            y_offset = int(run_lengths[: row_slice.start].sum())
            expanded_mask = mask.repeat(run_lengths[row_slice], axis=0)
            detections.append(
                _mask_to_detection(
                    expanded_mask, y_offset, class_id, self._names[class_id]
                )
            )
        return detections

    def _matches(self, pixels: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (class ID, row slice, mask) per class found. Each iteration overwrites the mask."""
        planes = np.ascontiguousarray(pixels.transpose(2, 0, 1), np.uint8)
        lows, highs = self._lows, self._highs
        # A row can contain a class only if its value range overlaps the class's in every channel.
        overlaps_range = (
            self._has_levels
            & (planes.max(axis=2) >= lows)
            & (planes.min(axis=2) <= highs)
        )
        is_candidate_row = overlaps_range.all(axis=1)
        for class_id in np.flatnonzero(is_candidate_row.any(axis=1)).tolist():
            row_slice = slice(*_nonzero_bounds(is_candidate_row[class_id]))
            mask, scratch = self._masks_of(pixels.shape[:2])[:, row_slice]
            if _fill_in_range_mask(
                planes[:, row_slice], lows[class_id], highs[class_id], mask, scratch
            ):
                yield class_id, row_slice, mask


def _fill_in_range_mask(
    planes: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    mask: np.ndarray,
    scratch: np.ndarray,
) -> bool:
    """Set ``mask`` where all channels are in range, and return whether any pixel matches."""
    mask.fill(True)
    for plane, low, span in zip(planes, lows.flat, (highs - lows).flat):
        # uint8 underflow wraps values below the range above it, so one comparison tests both ends.
        mask &= np.less_equal(
            np.subtract(plane, low, out=scratch.view(np.uint8)), span, out=scratch
        )
        if not mask.any():
            return False
    return True


def _nonzero_bounds(flags: np.ndarray, offset: int = 0) -> tuple[int, int]:
    indices = np.flatnonzero(flags)
    return offset + int(indices[0]), offset + int(indices[-1]) + 1


def _mask_to_detection(
    mask: np.ndarray, y_offset: int, class_id: int, label_name: str
) -> Detection:
    (x1, x2), (y1, y2) = _nonzero_bounds(mask.any(axis=0)), _nonzero_bounds(
        mask.any(axis=1), y_offset
    )
    confidence = int(np.count_nonzero(mask)) / ((x2 - x1) * (y2 - y1))
    return dict(
        class_id=class_id,
        label_name=label_name,
        confidence=confidence,
        x1=x1,
        y1=y1,
        x2=x2,
        y2=y2,
    )
