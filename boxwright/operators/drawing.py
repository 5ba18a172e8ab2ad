"""Draw bounding box annotations on copies of images."""

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.classes import box_caption
from boxwright.imaging.codec import encode_png
from boxwright.imaging.detector import Detection
from boxwright.imaging.raster import WHITE, strokes
from boxwright.operators.pictures import (
    Encoder,
    validate_images,
    map_images,
    pixel_digest,
)
from boxwright.operators.skew import (
    prepare_for_skew_join,
    split_by_keys,
    find_skewed_keys,
)
from boxwright.runtime import materialize, target_task_count
from boxwright.schemas import CORNERS
from boxwright.storage import FileTarget

MARKS_PER_ROW = 4096

_EDGES_AS_CORNERS = ("x_min", "y_min", "x_max", "y_max")
_CANVAS = ["image_id", "width", "height"]
# An overlay stores one 64-bit integer per pixel: -1 if nothing is drawn, otherwise the packed layer
# index, a flag bit for caption text, and three colour bytes.
_INK = 1 << 24
_OVERLAYS = "image_id STRING, width BIGINT, height BIGINT, overlay BINARY"


def box_annotation(
    box: Column, captions: bool = True, is_relative: bool = False
) -> Column:
    """Build a box's annotation struct. Annotations are drawn in sort order: by name, nulls first.

    ``box`` is a struct with ``label_name`` and pixel corners or, if ``is_relative``, relative edge
    coordinates. Captions also require its ``confidence`` field.
    """
    name = box["label_name"]
    coord_fields = _EDGES_AS_CORNERS if is_relative else CORNERS
    caption = (
        box_caption(name, box["confidence"]) if captions else F.lit(None).cast("string")
    )
    return F.struct(
        name.alias("label_name"),
        caption.alias("caption"),
        *[
            box[field].cast("double").alias(corner)
            for field, corner in zip(coord_fields, CORNERS)
        ],
        F.lit(is_relative).alias("is_relative"),
    )


def detection_annotations(detections: Sequence[Detection]) -> list[dict]:
    """Return the annotations for an image's detections, in draw order."""
    annotations = [
        {
            **box,
            "caption": f"{box['label_name']} {box['confidence']:.2f}",
            "is_relative": False,
        }
        for box in detections
    ]
    return sorted(annotations, key=itemgetter("caption", *CORNERS))


def attach_annotations(
    pictures: DataFrame,
    boxes: DataFrame,
    key: str = "image_id",
    captions: bool = True,
    marks_per_row: int = MARKS_PER_ROW,
    read: Callable[[DataFrame], DataFrame] = lambda pictures: pictures,
) -> DataFrame:
    """Add ``n_boxes`` and the box annotations (``marks``) to each image, matched on ``image_id``.

    ``key`` is the column that uniquely identifies an image row. Boxes have either pixel corners or
    relative edge coordinates. An image with more than ``marks_per_row`` annotations gets a
    pixel-identical ``overlay`` instead, rendered in parallel once per image id and size. If the
    input has no ``image_data``, ``read`` loads it for the images whose size an overlay requires.
    """
    is_relative = "x1" not in boxes.columns
    drawable = boxes.dropna(subset=list(_EDGES_AS_CORNERS if is_relative else CORNERS))
    annotation = box_annotation(F.struct("*"), captions, is_relative)
    annotations = drawable.select("image_id", annotation.alias("mark"))

    skewed_keys = find_skewed_keys(annotations, ["image_id"], marks_per_row)
    skewed, unskewed = (
        (None, annotations)
        if skewed_keys is None
        else split_by_keys(annotations, skewed_keys, ["image_id"])
    )
    aggregated = unskewed.groupBy("image_id").agg(
        F.count("*").alias("n_boxes"),
        F.sort_array(F.collect_list("mark")).alias("marks"),
    )
    if key != "image_id":
        # image_id may be heavily skewed, so join on the key columns only, without the image bytes.
        ids = pictures.select(key, "image_id")
        aggregated = ids.join(prepare_for_skew_join(aggregated), "image_id").drop(
            "image_id"
        )
    aggregated = aggregated.withColumn("overlay", F.lit(None).cast("binary"))
    if skewed_keys is not None:
        overlays = _render_overlays(
            read(pictures.join(skewed_keys, "image_id")), skewed, key
        )
        aggregated = aggregated.unionByName(overlays, allowMissingColumns=True)
    return pictures.join(aggregated, key, "left").fillna(0, ["n_boxes"])


def draw_on_pixels(
    pixels: np.ndarray,
    annotations: Sequence[dict] | None,
    overlay: bytes | None = None,
    text_mask: np.ndarray | None = None,
) -> int:
    """Draw annotations or an overlay on ``pixels`` in place and return the number of pixels drawn.

    If ``text_mask`` is given, caption bars are left blank and the text pixels are recorded in the
    mask instead.
    """
    height, width, _ = pixels.shape
    drawn_mask = np.zeros((height, width), bool)
    if overlay:
        layers = _deserialize_overlay(overlay).reshape(height, width)
        drawn_mask = layers >= 0
        pixels[drawn_mask] = layers[drawn_mask, None].view(np.uint8)[:, :3]
        if text_mask is None:
            pixels[drawn_mask & (layers & _INK > 0)] = WHITE
        else:
            text_mask |= drawn_mask & (layers & _INK > 0)
    for annotation in annotations or ():
        for index, colour in strokes(annotation, width, height):
            if text_mask is not None:
                text_mask[index] = colour == WHITE
            if text_mask is None or colour != WHITE:
                pixels[index] = colour
                drawn_mask[index] = True
    return np.count_nonzero(drawn_mask)


def draw_and_digest(
    pixels: np.ndarray, annotations: Sequence[dict] | None, overlay: bytes | None
) -> str:
    """Draw in place and return a font-independent digest, computed with blank caption bars."""
    text_pixels = np.zeros(pixels.shape[:2], bool)
    draw_on_pixels(pixels, annotations, overlay, text_pixels)
    # Finding indices in the flattened mask is several times faster than boolean indexing.
    text_pixels = np.unravel_index(np.flatnonzero(text_pixels), text_pixels.shape)
    digest = pixel_digest(pixels)
    pixels[text_pixels] = WHITE
    return digest


def draw_annotations(
    pictures: DataFrame, save: FileTarget | None = None, encoder: Encoder = encode_png
) -> DataFrame:
    """Draw the output of ``attach_annotations``, adding ``n_painted`` and ``pixel_md5``.

    The annotated image replaces ``image_data`` or, if ``save`` is set, is written directly to file.
    """

    def annotate_image(
        pixels: np.ndarray, marks: list | None, overlay: bytes | None
    ) -> dict:
        return {
            "n_painted": draw_on_pixels(pixels, marks, overlay),
            "pixel_md5": pixel_digest(pixels),
            "image_data": encoder(pixels),
        }

    schema = "n_painted BIGINT, pixel_md5 STRING" + (
        "" if save else ", image_data BINARY"
    )
    return map_images(
        pictures, lambda: annotate_image, schema, inputs=["marks", "overlay"], save=save
    )


def _render_overlays(
    pictures: DataFrame, annotations: DataFrame, key: str
) -> DataFrame:
    """Render each range partition of a skewed image's annotations as a layer, then merge them."""

    def render_layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (image_id, width, height), group in groupby(rows, key=itemgetter(*_CANVAS)):
            layer = np.full((height, width), -1, "<i8")
            for row in group:
                for index, colour in strokes(row["mark"], width, height):
                    if colour == WHITE:
                        layer[index] |= _INK
                    else:
                        layer[index] = row["layer"] << 25 | int.from_bytes(
                            colour, "little"
                        )
            yield _serialize_overlay((image_id, width, height), layer)

    def merge_layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composite = -1
        for row in (row for batch in batches for row in batch.to_pylist()):
            composite = np.maximum(composite, _deserialize_overlay(row["overlay"]))
        yield _serialize_overlay(itemgetter(*_CANVAS)(row), composite)

    keyed_images = pictures.select(
        F.col(key).alias("picture"), "image_id", "n_rows", "image_data"
    )
    image_sizes = materialize(validate_images(keyed_images))
    layers = (
        annotations.join(image_sizes.select(_CANVAS).dropna().distinct(), "image_id")
        .repartitionByRange(
            target_task_count(annotations.sparkSession), *_CANVAS, "mark"
        )
        .sortWithinPartitions(*_CANVAS, "mark")
        .withColumn("layer", F.spark_partition_id())
        .mapInArrow(render_layers, _OVERLAYS)
    )
    merged = materialize(layers.groupBy(*_CANVAS).applyInArrow(merge_layers, _OVERLAYS))
    return image_sizes.join(merged, _CANVAS, "left").selectExpr(
        f"picture AS {key}", "n_rows AS n_boxes", "overlay"
    )


def _serialize_overlay(canvas: tuple, layers: np.ndarray) -> pa.RecordBatch:
    row = {**dict(zip(_CANVAS, canvas)), "overlay": zlib.compress(layers, level=1)}
    return pa.RecordBatch.from_pylist([row])


def _deserialize_overlay(overlay: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(overlay), "<i8")
