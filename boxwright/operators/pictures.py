"""Image transformations over a DataFrame with encoded images in the ``image_data`` column.

None of these operations shuffle. An unreadable image fails only its own row, with the reason in
``error``. The same applies to a possibly valid image whose format has no decoder; use
``IS_MISSING_DECODER`` to identify those rows.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.imaging.codec import Decoders, decode, encode_png
from boxwright.imaging.native import MissingDecoderError, UnreadableImageError
from boxwright.imaging.raster import BilinearResizer
from boxwright.rowwise import RowStream, stream_rows
from boxwright.storage import FileTarget, OutputFolder

# Stored (width, height) of training images and crawled images.
TRAINING_SIZE = (224, 224)
CRAWL_SIZE = (256, 256)

_NO_DECODER_ERROR = "no decoder"
IS_MISSING_DECODER = f"startswith(error, '{_NO_DECODER_ERROR}')"

# Flush a batch early once its decoded pixels use this much memory.
_MAX_BYTES_PER_BATCH = 128 << 20

Encoder = Callable[[np.ndarray], bytes]
TransformFn = Callable[..., dict]


def map_images(
    pictures: DataFrame,
    make_transform: Callable[[], TransformFn],
    fields: str = "",
    inputs: Sequence[str] = (),
    keep: Sequence[str] = (),
    save: FileTarget | None = None,
    batch_size: int | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Decode each image and add ``width``, ``height``, ``error`` and the output of a transform.

    ``make_transform`` is called once per task. The transform receives the pixels and the ``inputs``
    columns, and returns a dict of values for ``fields``. With ``batch_size``, it receives sequences
    for up to that many images and returns one result per image. ``image_data`` and the inputs are
    dropped unless listed in ``keep``. If ``fields`` includes ``image_data``, images without a
    decoder keep their original bytes in that column.

    With ``save``, each readable image is also written to a file, using the ``image_data`` returned
    by the transform or else the original. In that case, materialize the result before reusing it.
    """
    open_writer = OutputFolder(save.folder).writer if save else nullcontext

    @contextmanager
    def open_task() -> Iterator[RowStream]:
        transform = make_transform()

        def process_rows(rows: Iterator[tuple]) -> Iterator[dict]:
            for results, decoded in _decoded_batches(rows, batch_size or 1, decoders):
                columns = list(zip(*[(pixels, *row[2:]) for _, pixels, row in decoded]))
                outputs = decoded and (
                    transform(*columns) if batch_size else map(transform, *columns)
                )
                for (result, _, (path, data, *_)), values in zip(
                    decoded, outputs, strict=True
                ):
                    result |= values
                    if write:
                        write(path, [result.pop("image_data", data)])
                yield from results

        with open_writer() as write:
            yield process_rows

    input_columns = ["_path", "image_data", *inputs]
    return stream_rows(
        pictures.withColumn("_path", save.path if save else F.lit("")),
        open_task,
        input_columns,
        f"width INT, height INT, error STRING, {fields}".rstrip(", "),
        drop=[name for name in input_columns if name not in keep],
    )


def _decoded_batches(
    rows: Iterator[tuple], size: int, decoders: Decoders | None
) -> Iterator[tuple[list[dict], list[tuple]]]:
    """Decode rows in batches, yielding all results and a (result, pixels, row) per readable image."""
    results, decoded, n_bytes = [], [], 0
    for row in rows:
        try:
            pixels = decode(row[1], decoders)
        except UnreadableImageError as error:
            results.append({"error": str(error)})
        except MissingDecoderError as error:
            results.append(
                {"error": f"{_NO_DECODER_ERROR}: {error}", "image_data": row[1]}
            )
        else:
            results.append({"width": pixels.shape[1], "height": pixels.shape[0]})
            decoded.append((results[-1], pixels, row))
            n_bytes += pixels.nbytes
        if not 0 < len(decoded) < size or n_bytes >= _MAX_BYTES_PER_BATCH:
            yield results, decoded
            results, decoded, n_bytes = [], [], 0
    yield results, decoded


def validate_images(
    pictures: DataFrame,
    keep_data: bool = False,
    save: FileTarget | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Fully decode each image and record its dimensions or the decoding error."""

    def transform(pixels: np.ndarray) -> dict:
        return {}

    keep = ["image_data"] if keep_data else []
    return map_images(
        pictures, lambda: transform, keep=keep, save=save, decoders=decoders
    )


def filter_readable(validated: DataFrame) -> DataFrame:
    """Keep the rows whose image decoded successfully."""
    return validated.filter("error IS NULL").drop("error")


def unreadable(validated: DataFrame, *key_columns: str) -> DataFrame:
    """Return the key columns and ``error`` of the rows whose image failed to decode."""
    return validated.filter("error IS NOT NULL").select(*key_columns, "error")


def pixel_digest(pixels: np.ndarray) -> str:
    """Return the MD5 hash of the decoded pixels, which is independent of the file encoding."""
    return hashlib.md5(pixels.tobytes(), usedforsecurity=False).hexdigest()


def fingerprint_pictures(
    pictures: DataFrame,
    keep_data: bool = False,
    save: FileTarget | None = None,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Validate images as in ``validate_images`` and add a ``pixel_md5`` column."""

    def transform(pixels: np.ndarray) -> dict:
        return {"pixel_md5": pixel_digest(pixels)}

    keep = ["image_data"] if keep_data else []
    fields = "pixel_md5 STRING"
    return map_images(
        pictures, lambda: transform, fields, keep=keep, save=save, decoders=decoders
    )


def decode_images(pictures: DataFrame) -> DataFrame:
    """Replace the encoded bytes with ``pixels``: RGB in row-major order from the top left."""

    def transform(pixels: np.ndarray) -> dict:
        return {"pixels": pixels.tobytes()}

    return map_images(pictures, lambda: transform, "pixels BINARY")


def resize_pictures(
    pictures: DataFrame,
    size: tuple[int, int] = TRAINING_SIZE,
    encoder: Encoder = encode_png,
    decoders: Decoders | None = None,
    skip: str = "false",
) -> DataFrame:
    """Resize images to a fixed size, ignoring aspect ratio so that normalized boxes stay valid.

    Adds the source image's dimensions and ``pixel_md5``, and the resized image's channel means.
    Rows matching the SQL predicate ``skip`` are only decoded and hashed, and get no ``image_data``.
    """
    width, height = size

    def make_transform() -> TransformFn:
        resize = BilinearResizer(width, height)

        def transform(pixels: np.ndarray, is_skipped: bool) -> dict:
            if is_skipped:
                return {"pixel_md5": pixel_digest(pixels)}
            resized = resize(pixels)
            means = resized.sum(axis=0, dtype=np.uint32).sum(axis=0) / (width * height)
            return {
                "source_width": pixels.shape[1],
                "source_height": pixels.shape[0],
                "pixel_md5": pixel_digest(pixels),
                "width": resized.shape[1],
                "height": resized.shape[0],
                **dict(zip(("mean_r", "mean_g", "mean_b"), means.tolist())),
                "image_data": encoder(resized),
            }

        return transform

    fields = """source_width INT, source_height INT, pixel_md5 STRING,
                mean_r DOUBLE, mean_g DOUBLE, mean_b DOUBLE, image_data BINARY"""
    flagged = pictures.withColumn("_skip", F.expr(skip))
    return map_images(flagged, make_transform, fields, ["_skip"], decoders=decoders)
