"""Readers for a training dataset: ``images/<split>/<id>.jpg`` and ``labels/<split>/<id>.txt``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.classes import CLASS_INDEX
from boxwright.functions.planning import once
from boxwright.schemas import MEASURES
from boxwright.sources.files import match_files, match_images

IMAGE_KEY = ["split", "image_id"]


def scan_dataset_images(files: DataFrame, folder: str = "dataset/images") -> DataFrame:
    """Return ``split``, ``image_id`` and ``image_data`` for every image."""
    images = match_images(files, f"{folder}/<split>/<image_id>.jpg")
    return images.select(*IMAGE_KEY, "image_data")


def label_files(files: DataFrame, folder: str = "dataset/labels") -> DataFrame:
    """Return ``file_path``, ``split``, ``image_id`` and ``file_text`` for every label file."""
    matched_df = match_files(files, f"{folder}/<split>/<image_id>.txt")
    return matched_df.select("file_path", *IMAGE_KEY, "file_text")


def scan_yolo_labels(labels: DataFrame) -> DataFrame:
    """Parse each non-blank line of the label files; unparseable values become null.

    ``token`` is the raw class token and ``line_no`` is the zero-based line number, counting blanks.
    """
    numbered_lines = F.posexplode(text.lines("file_text")).alias("line_no", "line")
    fields = {"token": F.get("tokens", 0), "class_id": text.integer(F.get("tokens", 0))}
    for position, name in enumerate(MEASURES, 1):
        fields[name] = text.finite_number(F.get("tokens", position))
    return (
        labels.select("file_path", *IMAGE_KEY, numbered_lines)
        .withColumn("tokens", once(text.tokens("line")))
        .filter("size(tokens) > 0")
        .withColumns(fields)
        .drop("line", "tokens")
    )


def filter_valid_boxes(
    labels: DataFrame, class_names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return the label lines with a known class id in canonical form and four finite box values."""
    valid_tokens = [str(class_id) for class_id in range(len(class_names))]
    boxes = scan_yolo_labels(labels).filter(F.col("token").isin(valid_tokens))
    parsed_df = boxes.withColumn("measures", once(F.struct(*MEASURES)))
    return parsed_df.select(*IMAGE_KEY, "line_no", "class_id", "measures.*").dropna()
