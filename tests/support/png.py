"""A byte-by-byte reference PNG encoder and decoder that shares no code with the library."""

import struct
import zlib
from functools import cache

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6
CHANNELS = {GREY: 1, RGB: 3, PALETTE: 1, GREY_ALPHA: 2, RGBA: 4}


def _filter_predictor(filter_type, row, prev_row, x, channels):
    left, upper_left = (
        (row[x - channels], prev_row[x - channels]) if x >= channels else (0, 0)
    )
    up = prev_row[x]
    if filter_type == 4:
        return min(
            (left, up, upper_left),
            key=lambda value: abs(left + up - upper_left - value),
        )
    return (0, left, up, (left + up) // 2)[filter_type]


def encode_chunk(chunk_type, body=b""):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def write(samples, colour_type=RGB, filters=(0,), palette=None):
    """Encode a sample array as a PNG with two IDAT chunks, cycling through the row filters."""
    samples = np.asarray(samples, np.uint8)
    height, width = samples.shape[:2]
    channels = CHANNELS[colour_type]
    raw, prev_row = bytearray(), [0] * (width * channels)
    for y, row in enumerate(samples.reshape(height, -1).tolist()):
        filter_type = filters[y % len(filters)]
        raw.append(filter_type)
        raw += bytes(
            (v - _filter_predictor(filter_type, row, prev_row, x, channels)) % 256
            for x, v in enumerate(row)
        )
        prev_row = row
    compressed = zlib.compress(raw)
    return b"".join(
        [
            SIGNATURE,
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            (
                b""
                if palette is None
                else encode_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
            ),
            encode_chunk(b"IDAT", compressed[:5]),
            encode_chunk(b"IDAT", compressed[5:]),
            encode_chunk(b"IEND"),
        ]
    )


@cache
def read(data):
    """Return RGB pixels, or None if the bytes are not a complete PNG."""
    if (
        not data
        or not data.startswith(SIGNATURE)
        or not data.endswith(encode_chunk(b"IEND"))
    ):
        return None
    chunks, offset = {}, len(SIGNATURE)
    while offset < len(data):
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + data[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = CHANNELS[colour_type]
    rows = [[0] * (width * channels)]
    filtered = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), "B").reshape(height, -1)
    for filter_type, *row in filtered.tolist():
        for x in range(len(row) if filter_type else 0):
            row[x] = (
                row[x] + _filter_predictor(filter_type, row, rows[-1], x, channels)
            ) % 256
        rows.append(row)
    samples = np.array(rows[1:], np.uint8).reshape(height, width, channels)
    if colour_type == PALETTE:
        return np.frombuffer(chunks[b"PLTE"], "B").reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def reference_bilinear_resize(pixels, width, height):
    """Resize with bilinear interpolation in double precision, without rounding."""

    def interpolate_1d(values, size):
        positions = (np.arange(size) + 0.5) * len(values) / size - 0.5
        return np.interp(positions, np.arange(len(values)), values)

    resized_rows = np.apply_along_axis(interpolate_1d, 1, pixels.astype(float), width)
    return np.apply_along_axis(interpolate_1d, 0, resized_rows, height)
