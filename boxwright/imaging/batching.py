"""Batch inference for networks with a fixed input size."""

from collections.abc import Callable, Sequence

import numpy as np

from boxwright.imaging.detector import Detection, Model, ModelLoader

# Network input size as (width, height), and the number of images per inference batch.
INPUT_SIZE = (640, 640)
INFERENCE_BATCH_SIZE = 16

_VALUES_PER_CHUNK = 1 << 16

# Takes a float32 RGB tensor of shape (n, 3, height, width) with values in [0, 1], and returns the
# detections for each of the n images in the tensor's pixel coordinates.
TensorModel = Callable[[np.ndarray], Sequence[list[Detection]]]
TensorModelLoader = Callable[[], TensorModel]


def detect_all(model: Model, images: Sequence[np.ndarray]) -> Sequence[list[Detection]]:
    """Score images as a batch if the model implements ``detect_all``, otherwise one at a time."""
    if images and hasattr(model, "detect_all"):
        return model.detect_all(images)
    return [model(pixels) for pixels in images]


class FixedInputModel:
    """A ``Model`` that resizes images to a network's input size and returns boxes at that scale.

    Resizing uses nearest-neighbour sampling, with source coordinates rounded down.
    """

    def __init__(self, network: TensorModel, size: tuple[int, int] = INPUT_SIZE):
        self.network, self.size = network, size
        self._tensor = np.empty(0, np.float32)

    def __call__(self, pixels: np.ndarray) -> list[Detection]:
        return self.detect_all([pixels])[0]

    def detect_all(self, images: Sequence[np.ndarray]) -> Sequence[list[Detection]]:
        """Run the network on all images in a single batch."""
        if len(images) > len(self._tensor):
            self._tensor = np.empty((len(images), 3, *reversed(self.size)), np.float32)
        for planes, pixels in zip(self._tensor, images):
            self.stretch(pixels, planes)
        return self.network(self._tensor[: len(images)])

    def stretch(self, pixels: np.ndarray, planes: np.ndarray) -> None:
        """Resize and normalize an image into ``planes``, processing only the sampled rows."""
        rows, columns = (
            np.arange(dst) * src // dst
            for dst, src in zip(planes.shape[1:], pixels.shape)
        )
        unique_rows, inverse_indices = np.unique(rows, return_inverse=True)
        scanlines = pixels[unique_rows].reshape(len(unique_rows), -1)
        for channel, plane in enumerate(planes):
            resized_rows = scanlines.take(3 * columns + channel, axis=1) / np.float32(
                255
            )
            resized_rows.take(inverse_indices, axis=0, out=plane, mode="clip")


def as_tensor_model(load_model: ModelLoader) -> TensorModelLoader:
    """Adapt a single-image model, such as a built-in detector, to the ``TensorModel`` interface.

    Upscaling duplicates rows, so a model that implements ``detect_in_runs`` receives run-length
    encoded input: one row per run of identical rows, plus the run lengths.
    """

    def load() -> TensorModel:
        model = load_model()

        def detect(planes: np.ndarray) -> list[Detection]:
            height = planes.shape[1]
            if not hasattr(model, "detect_in_runs"):
                return model(_tensor_to_pixels(planes, np.arange(height)))
            run_starts = _find_row_run_starts(planes)
            return model.detect_in_runs(
                _tensor_to_pixels(planes, run_starts),
                np.diff(run_starts, append=height),
            )

        return lambda tensor: [detect(planes) for planes in tensor]

    return load


def _find_row_run_starts(planes: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows."""
    is_start = np.arange(planes.shape[1]) == 0
    for plane in planes:
        if not is_start.all():
            is_start[1:] |= (plane[1:] != plane[:-1]).any(axis=1)
    return np.flatnonzero(is_start)


def _tensor_to_pixels(planes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Round the given rows of an image tensor to uint8 RGB, in chunks that fit the CPU cache."""
    quantized = np.empty((3, len(rows), planes.shape[2]), np.uint8)
    chunk_size = max(_VALUES_PER_CHUNK // planes[:, 0].size, 1)
    for start in range(0, len(rows), chunk_size):
        scaled = planes.take(rows[start : start + chunk_size], axis=1)
        scaled *= 255
        scaled += 0.5
        quantized[:, start : start + chunk_size] = scaled
    return quantized.transpose(1, 2, 0)
