"""Inference with an externally trained detection model exported to ONNX.

The model takes RGB values in [0, 1] with shape (n, 3, height, width). It must apply non-maximum
suppression itself and return (n, boxes, 6): x1, y1, x2, y2, confidence and a class id that indexes
the given names. Rows with a confidence of 0 are padding. Executors require ``onnxruntime``.
"""

from collections.abc import Sequence

import numpy as np

from boxwright.imaging.batching import INPUT_SIZE, FixedInputModel, TensorModelLoader
from boxwright.imaging.detector import Detection, ModelLoader
from boxwright.imaging.raster import BilinearResizer
from boxwright.schemas import CORNERS
from boxwright.storage import locate


def onnx_network(location: str, names: Sequence[str]) -> TensorModelLoader:
    """Return a loader for an ONNX model file on shared storage."""
    filesystem, path = locate(location)

    def load() -> _OnnxModel:
        with filesystem.open_input_file(path) as file:
            return _OnnxModel(file.read(), names)

    return load


def onnx_detector(location: str, names: Sequence[str]) -> ModelLoader:
    """Like ``onnx_network``, but for images of any size, with boxes in source image pixels."""
    load_network = onnx_network(location, names)
    return lambda: _RescalingDetector(load_network())


class _OnnxModel:
    def __init__(self, model_bytes: bytes, names: Sequence[str]):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_bytes, options)
        self._names = names
        [self._input] = self._session.get_inputs()
        self._count, _, height, width = (
            isinstance(dim, int) and dim for dim in self._input.shape
        )
        self.size = width or INPUT_SIZE[0], height or INPUT_SIZE[1]

    def __call__(self, tensor: np.ndarray) -> list[list[Detection]]:
        # If the model was exported with a fixed batch size, split and pad the input to match it.
        batch_size, preds = self._count or len(tensor), []
        for start in range(0, len(tensor), batch_size):
            batch = np.resize(
                tensor[start : start + batch_size], (batch_size, *tensor.shape[1:])
            )
            preds += self._session.run(None, {self._input.name: batch})[0].tolist()
        return [
            [self._box(*row) for row in rows if row[4] > 0]
            for rows in preds[: len(tensor)]
        ]

    def _box(self, *row: float) -> Detection:
        *corners, confidence, class_id = row
        return Detection(
            class_id=int(class_id),
            label_name=self._names[int(class_id)],
            confidence=confidence,
            **dict(zip(CORNERS, corners)),
        )


class _RescalingDetector(FixedInputModel):
    def __init__(self, network: _OnnxModel):
        super().__init__(network, network.size)
        self._smoothly = BilinearResizer(*network.size)

    def stretch(self, pixels: np.ndarray, out: np.ndarray) -> None:
        np.divide(self._smoothly(pixels).transpose(2, 0, 1), np.float32(255), out=out)

    def detect_all(self, images: Sequence[np.ndarray]) -> list[list[Detection]]:
        results = zip(images, super().detect_all(images))
        return [
            [self._fitted(box, pixels) for box in boxes] for pixels, boxes in results
        ]

    def _fitted(self, box: Detection, pixels: np.ndarray) -> Detection:
        dims = zip(CORNERS, pixels.shape[1::-1] * 2, self.size * 2)
        return box | {
            k: int(np.clip(box[k] * orig / resized, 0, orig))
            for k, orig, resized in dims
        }
