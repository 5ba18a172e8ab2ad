"""A synthetic ONNX model, encoded as raw protocol buffers so that no exporter is needed."""

import numpy as np


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def _encode_value_info(name, shape):
    dimensions = _encode_message(*[(1, _encode_message((1, size))) for size in shape])
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, dimensions)))))
    )


def _encode_tensor(name, values):
    array = np.array(values, "<f4")
    return _encode_message(
        *[(1, size) for size in array.shape], (2, 1), (8, name), (9, array.tobytes())
    )


def _node(op_type, inputs, output):
    return _encode_message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def build_red_detector_model():
    """Build a model that always detects a truck in the right half of an 8 x 4 input.

    The confidence is the maximum value of the red channel.
    """
    graph = _encode_message(
        (1, _node(b"Mul", [b"images", b"red_only"], b"red")),
        (1, _node(b"ReduceMax", [b"red"], b"peak")),
        (1, _node(b"Squeeze", [b"peak"], b"redness")),
        (1, _node(b"Mul", [b"redness", b"slot"], b"scores")),
        (1, _node(b"Add", [b"scores", b"boxes"], b"found")),
        (2, b"redness"),
        (5, _encode_tensor(b"red_only", [[[1]], [[0]], [[0]]])),
        (5, _encode_tensor(b"slot", [[[0, 0, 0, 0, 1, 0], [0] * 6]])),
        (5, _encode_tensor(b"boxes", [[[4, 1, 9, 3, 0, 2], [0] * 6]])),
        (11, _encode_value_info(b"images", [1, 3, 4, 8])),
        (12, _encode_value_info(b"found", [1, 2, 6])),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
