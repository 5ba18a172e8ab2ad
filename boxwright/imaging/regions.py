"""Region proposals and feature extraction for the trainable models.

The features are red, green and blue centred on mid-grey, width and height normalized to the image
size, and the fill ratio (the fraction of the box that has that colour).
"""

from typing import NamedTuple

import numpy as np

N_FEATURES = 6
MID_GREY = 128
COLOUR_SCALE = 32

_SHADE_BITS = 5


class ProposalConfig(NamedTuple):
    """Thresholds for a detector's region proposals, saved alongside its weights."""

    min_pixels: int = 2  # minimum component area; 1 allows single pixels
    min_fill: float = (
        0.2  # minimum fraction of its bounding box a component covers; 0 disables
    )


def propose_regions(
    pixels: np.ndarray, config: ProposalConfig = ProposalConfig()
) -> list[dict]:
    """Return a normalized box for each compact connected component of one quantized colour."""
    height, width, _ = pixels.shape
    quantized = (pixels >> (8 - _SHADE_BITS)) @ (
        1 << _SHADE_BITS * np.arange(3, dtype=np.uint16)
    )
    run_starts, labels = _label_connected_runs(quantized)
    run_lengths = np.diff(run_starts, append=quantized.size)
    order = np.argsort(labels, kind="stable")
    first_runs = np.flatnonzero(np.diff(labels[order], prepend=-1))
    rows, columns = np.divmod(run_starts[order], width)
    top = rows[first_runs]
    bottom = np.maximum.reduceat(rows, first_runs) + 1
    left = np.minimum.reduceat(columns, first_runs)
    right = np.maximum.reduceat(columns + run_lengths[order], first_runs)
    areas = np.add.reduceat(run_lengths[order], first_runs)
    fills = areas / ((right - left) * (bottom - top))
    colours = (pixels[top, columns[first_runs]] - float(MID_GREY)) / COLOUR_SCALE
    features = np.column_stack(
        [colours, (right - left) / width, (bottom - top) / height, fills]
    )
    return [
        {
            "x1": left[i] / width,
            "y1": top[i] / height,
            "x2": right[i] / width,
            "y2": bottom[i] / height,
            # A component that fills its bounding box is more likely to be a whole object.
            "objectness": fills[i] ** 0.5,
            "features": features[i],
        }
        for i in np.flatnonzero(
            (areas >= config.min_pixels) & (fills >= config.min_fill)
        )
    ]


def _label_connected_runs(quantized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start index and component label of each horizontal run of one colour."""
    is_start = np.ones(quantized.shape, bool)
    is_start[:, 1:] = quantized[:, 1:] != quantized[:, :-1]
    run_ids = is_start.cumsum().reshape(quantized.shape) - 1
    is_connected = (quantized[1:] == quantized[:-1]) & (is_start[1:] | is_start[:-1])
    edges = np.array([run_ids[:-1][is_connected], run_ids[1:][is_connected]])
    labels = np.arange(run_ids[-1, -1] + 1)
    while edges.size:
        labels[edges.max(axis=0)] = edges.min(axis=0)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.flatnonzero(is_start), labels


def box_features(pixels: np.ndarray, box: dict) -> list[float]:
    """Compute a box's features from its per-channel median. The crop is at least one pixel."""

    def to_pixel_slice(low: float, high: float, size: int) -> slice:
        start, stop = sorted(round(min(max(edge, 0), 1) * size) for edge in (low, high))
        return slice(min(start, size - 1), max(stop, start + 1))

    height, width, _ = pixels.shape
    rows = to_pixel_slice(box["y_min"], box["y_max"], height)
    crop = pixels[rows, to_pixel_slice(box["x_min"], box["x_max"], width)]
    sorted_values = np.sort(crop.reshape(-1, 3), axis=0, kind="stable")
    median = sorted_values[len(sorted_values) // 2]
    fill = np.count_nonzero(sorted_values == median) / sorted_values.size
    colour = [(value - MID_GREY) / COLOUR_SCALE for value in median.tolist()]
    return [*colour, crop.shape[1] / width, crop.shape[0] / height, fill]
