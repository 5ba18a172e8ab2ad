"""Decode image bytes to RGB pixels and encode pixels to image bytes.

An image is unreadable only if it is corrupt, never because of its size or format. Decoding is
delegated to ``native`` or to caller-supplied decoders, except for simple PNGs whose pixel data was
already decompressed during validation.
"""

import re
import struct
import zlib
from collections.abc import Callable, Mapping

import numpy as np

from boxwright.imaging.native import (
    MissingDecoderError,
    NativeCodecs,
    UnreadableImageError,
)

# Maps a format name to a function that decodes bytes to a (height, width, 3) uint8 RGB array.
# Decoders raise OSError or ValueError for a corrupt file.
Decoders = Mapping[str, Callable[[bytes], np.ndarray]]

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Regular expressions for each format's magic bytes.
_FORMAT_SIGNATURES = {
    "png": re.escape(_PNG_SIGNATURE),
    "jpeg": rb"\xff\xd8\xff",
    "gif": rb"GIF8[79]a",
    "bmp": rb"BM....\0{4}",
    "tiff": rb"II\*\0|MM\0\*",
    "webp": rb"RIFF....WEBP",
    "avif": rb"....ftypavi",
    "heif": rb"....ftyp(?:hei|mif)",
    "jpeg2000": rb"....jP  ",
}
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOUR_TYPE = 3
_FILTER_NONE, _FILTER_SUB, _FILTER_UP = range(3)
_PNG_HEADER = ">IIBBBBB"
# Chunk sequence of a PNG with no ancillary chunks.
_MINIMAL_CHUNK_LAYOUT = re.compile(rb"IHDR(PLTE)?(IDAT)+IEND")

_NATIVE_CODECS = NativeCodecs()


def detect_image_format(data: bytes) -> str | None:
    """Return the image format indicated by the magic bytes, or None if unrecognized."""
    return next(
        (
            name
            for name, signature in _FORMAT_SIGNATURES.items()
            if re.match(signature, data, re.S)
        ),
        None,
    )


def decode(data: bytes | None, decoders: Decoders | None = None) -> np.ndarray:
    """Decode to a (height, width, 3) uint8 RGB array, expanding greyscale and dropping alpha.

    Raises ``UnreadableImageError`` for corrupt or non-image data, and ``MissingDecoderError`` for a
    known format that neither ``decoders`` nor the installed codecs support.
    """
    if not data:
        raise UnreadableImageError("no content")
    image_format = detect_image_format(data)
    if image_format in (decoders or {}):
        try:
            return np.array(decoders[image_format](data), np.uint8)
        except (OSError, ValueError) as error:
            raise UnreadableImageError(f"damaged picture: {error}") from error
    if not _NATIVE_CODECS.reads(image_format):
        raise (
            MissingDecoderError(image_format)
            if image_format
            else UnreadableImageError("not a picture")
        )
    if image_format == "png":
        try:
            pixels = _try_decode_simple_png(*_validate_png(data))
        except (
            LookupError,
            OverflowError,
            ValueError,
            struct.error,
            zlib.error,
        ) as error:
            raise UnreadableImageError(f"bad PNG: {error}") from error
        if pixels is not None:
            return pixels
    return _NATIVE_CODECS.decode(data)


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode RGB pixels as lossless PNG, favouring speed over compression ratio."""
    height, width, _ = pixels.shape
    flat = pixels.reshape(height, -1)
    scanlines = np.empty((height, 1 + 3 * width), np.uint8)
    scanlines[:, 0] = _FILTER_UP
    scanlines[0, 1:] = flat[0]
    np.subtract(flat[1:], flat[:-1], out=scanlines[1:, 1:])
    chunks = (
        b"IHDR" + struct.pack(_PNG_HEADER, width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines, level=1),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def encode_jpeg(pixels: np.ndarray, quality: int = 95) -> bytes:
    """Encode RGB pixels as JPEG, which is much smaller than PNG for photographs."""
    return _NATIVE_CODECS.encode_jpeg(pixels, quality)


def _validate_png(data: bytes) -> tuple[bytes, dict[bytes, bytearray], bytes]:
    """Validate a PNG's integrity, since the native codecs ignore bad checksums and truncation.

    Returns the chunk types concatenated in file order, the chunk data keyed by type, and the
    decompressed scanlines (empty for an interlaced file).
    """
    chunk_types = []
    chunks = {}
    scanlines = b""
    start = len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if end + 4 > len(data):
            raise ValueError("file is cut off")
        if zlib.crc32(data[start + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise ValueError("checksum does not match")
        chunk_types.append(data[start + 4 : start + 8])
        chunks.setdefault(chunk_types[-1], bytearray()).extend(data[start + 8 : end])
        start = end + 4
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        _PNG_HEADER, chunks[b"IHDR"]
    )
    if not interlace:
        expected_size = height * (
            1 + (width * _CHANNELS_BY_COLOUR_TYPE[colour_type] * depth + 7) // 8
        )
        decompressor = zlib.decompressobj()
        scanlines = decompressor.decompress(chunks[b"IDAT"], expected_size + 1)
        if len(scanlines) != expected_size or not decompressor.eof:
            raise ValueError("pixel data does not fit the size")
    return b"".join(chunk_types), chunks, scanlines


def _try_decode_simple_png(
    layout: bytes, chunks: dict[bytes, bytearray], scanlines: bytes
) -> np.ndarray | None:
    """Return a validated PNG's RGB pixels, or None if a native codec must decode or reject it.

    This fast path handles 8-bit images whose scanlines all use the same filter: None, Sub or Up.
    That includes the output of ``encode_png``, which uses Up.
    """
    width, height, depth, colour_type, *methods = struct.unpack(
        _PNG_HEADER, chunks[b"IHDR"]
    )
    if not (
        width and height and depth == 8 and _MINIMAL_CHUNK_LAYOUT.fullmatch(layout)
    ) or any(methods):
        return None
    if (b"PLTE" in chunks) != (colour_type == _PALETTE_COLOUR_TYPE):
        return None
    filter_type, *other_filters = set(scanlines[:: len(scanlines) // height])
    if other_filters or filter_type not in (_FILTER_NONE, _FILTER_SUB, _FILTER_UP):
        return None

    samples = (
        np.frombuffer(scanlines, np.uint8)
        .reshape(height, -1)[:, 1:]
        .reshape(height, width, -1)
    )
    is_rgb = samples.shape[2] >= 3
    samples = samples[..., : 3 if is_rgb else 1]
    if filter_type == _FILTER_NONE:
        samples = samples.copy()
    else:
        samples = samples.cumsum(
            axis=1 if filter_type == _FILTER_SUB else 0, dtype=np.uint8
        )
    if colour_type != _PALETTE_COLOUR_TYPE:
        return samples if is_rgb else samples.repeat(3, axis=2)
    n_colours, remainder = divmod(len(chunks[b"PLTE"]), 3)
    if remainder or not int(samples.max()) < n_colours <= 256:
        return None
    return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
