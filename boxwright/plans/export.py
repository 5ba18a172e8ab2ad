"""Export and audit YOLO training datasets: ``{images,labels}/{train,val}`` and ``data.yaml``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions import text
from boxwright.functions.boxes import has_coordinates
from boxwright.functions.classes import CLASS_INDEX, class_id_of
from boxwright.functions.paths import base_name, file_name, join_path
from boxwright.operators import labels as label_ops
from boxwright.operators.pictures import validate_images, unreadable
from boxwright.operators.sampling import (
    CURATION_SEED,
    SPLIT_SEED,
    TRAIN_SHARE,
    exclude_images,
    sample_n,
    find_training_cutoff,
)
from boxwright.runtime import run_concurrently, materialize
from boxwright.sinks.files import (
    build_line_chunks,
    write_chunks,
    write_files,
    write_line_files,
)
from boxwright.sinks.tables import write_report, write_table
from boxwright.sources.dataset import IMAGE_KEY, scan_yolo_labels
from boxwright.sources.files import decode_text_files, read_files
from boxwright.storage import FileTarget, claim_folder, to_absolute_path, write_text

DESCRIPTOR = "data.yaml"
SPLITS_TABLE = "splits"
SUBSET_SIZE = 50

# Train-time augmentation settings, passed to the trainer through data.yaml.
AUGMENTATION = {
    "hsv_h": 0.015,
    "hsv_s": 0.7,
    "hsv_v": 0.4,
    "degrees": 15.0,
    "translate": 0.1,
    "scale": 0.5,
    "shear": 0.0,
    "flipud": 0.5,
    "fliplr": 0.5,
    "mosaic": 1.0,
    "mixup": 0.0,
}


def image_path() -> Column:
    """Return a row's image path, relative to the dataset folder."""
    return join_path("images", "split", file_name("image_id", "jpg"))


def label_path() -> Column:
    """Return a row's label file path, relative to the dataset folder."""
    return join_path("labels", "split", file_name("image_id", "txt"))


def write_descriptor(
    output: str,
    val_folder: str,
    names: Sequence[str],
    augmentation: Mapping[str, float],
) -> None:
    """Write ``data.yaml``. Exports write it last, so it also serves as a completion marker."""
    entries = {
        "train": to_absolute_path(f"{output}/images/train"),
        "val": to_absolute_path(val_folder),
        "nc": len(names),
        "names": list(names),
        **augmentation,
    }
    # JSON values are valid YAML and safely escape any path or name.
    content = "".join(
        f"{key}: {json.dumps(value, ensure_ascii=False)}\n"
        for key, value in entries.items()
    )
    write_text(output, DESCRIPTOR, content)


def _image_set_checksum(images: DataFrame) -> int | None:
    """Return an order-independent checksum of a set of distinct image ids."""
    return images.agg(F.bit_xor(F.xxhash64("image_id"))).first()[0]


def write_dataset_layout(
    pictures: DataFrame,
    labels: DataFrame,
    members: DataFrame,
    output: str,
    seed: int = SPLIT_SEED,
    share: float = TRAIN_SHARE,
    names: Sequence[str] = CLASS_INDEX,
) -> DataFrame:
    """Split ``members`` into train and val sets and write their image and label files.

    ``members`` must be a materialized table of distinct labelled images. The folder is tied to this
    exact split, so a rerun cannot leave an image in both sets. Returns ``members`` with a ``split``
    column. Call ``write_descriptor`` afterwards to complete the export.
    """
    spark = members.sparkSession
    cutoff, checksum = run_concurrently(
        spark,
        lambda: find_training_cutoff(members, seed, share),
        lambda: _image_set_checksum(members),
    )
    claim_folder(output, "export_dataset", members=checksum, **asdict(cutoff))

    def with_split(df: DataFrame) -> DataFrame:
        return df.withColumn("split", cutoff.split())

    def write_images() -> None:
        # The excluded set is usually small. If Spark can broadcast it, no image bytes are shuffled.
        excluded = materialize(exclude_images(pictures.select("image_id"), members))
        exported = with_split(exclude_images(pictures, excluded))
        write_files(exported, FileTarget(output, image_path()), "image_data")

    def write_label_files() -> None:
        lines = with_split(
            label_ops.filter_labels_by_images(
                label_ops.label_lines(labels, names), members
            )
        )
        write_line_files(lines, FileTarget(output, label_path()), F.col("line"))

    def report_dropped(report_name: str, is_dropped: Column) -> None:
        write_report(
            label_ops.filter_labels_by_images(labels.filter(is_dropped), members),
            output,
            report_name,
        )

    splits, *_ = run_concurrently(
        spark,
        lambda: write_table(with_split(members), f"{output}/{SPLITS_TABLE}"),
        write_images,
        write_label_files,
        lambda: report_dropped("boxes_without_coordinates", ~has_coordinates()),
        lambda: report_dropped(
            "boxes_of_other_classes", class_id_of("label_name", names).isNull()
        ),
    )
    return splits


def read_exported_images(splits: DataFrame, folder: str) -> DataFrame:
    """Read the exported image file for each row of ``splits``."""
    files = read_files(
        folder, splits.select(*IMAGE_KEY, image_path().alias("file_path"))
    )
    return files.selectExpr(*IMAGE_KEY, "file_data AS image_data")


def read_exported_labels(splits: DataFrame, folder: str) -> DataFrame:
    """Read the exported label file for each row of ``splits``."""
    requests = splits.select(*IMAGE_KEY, label_path().alias("file_path"))
    return decode_text_files(read_files(folder, requests))


def export_training_dataset(
    images: DataFrame,
    labels: DataFrame,
    output: str,
    seed: int = SPLIT_SEED,
    names: Sequence[str] = CLASS_INDEX,
) -> DataFrame:
    """Export the readable stored images that have at least one label, even if none is trainable.

    ``names`` are the training classes, ordered by class id. Returns each exported image with its
    ``split``, ``n_labels`` and ``has_boxes``.
    """
    pictures = images.select("image_id", "image_data")
    validated = validate_images(pictures).select("image_id", "error")
    image_status = materialize(
        validated.join(label_ops.label_counts(labels, names), "image_id", "left")
    )
    members = image_status.filter("error IS NULL AND n_labels IS NOT NULL").drop(
        "error"
    )
    splits = write_dataset_layout(pictures, labels, members, output, seed, names=names)
    write_report(unreadable(image_status, "image_id"), output, "unreadable_images")
    write_descriptor(output, f"{output}/images/val", names, AUGMENTATION)
    return splits


def export_clean_dataset(
    pictures: DataFrame, labels: DataFrame, output: str, seed: int = CURATION_SEED
) -> DataFrame:
    """Export the images that have a trainable box, unmodified, then audit the written labels.

    Returns each image with its ``split``, size in bytes and number of label lines per class.
    """
    trainable = label_ops.labelled_images(labels, require_boxes=True)
    sizes = pictures.selectExpr("image_id", "BIGINT(length(image_data)) AS n_bytes")
    members = materialize(sizes.join(trainable, "image_id", "left_semi"))
    splits = write_dataset_layout(pictures, labels, members, output, seed)
    label_files = materialize(read_exported_labels(splits, output))
    audit_dataset(label_files, output)
    write_descriptor(output, f"{output}/images/val", CLASS_INDEX, AUGMENTATION)
    count_exprs = {
        f"n_{name.lower()}": f"count_if(class_id = {class_id})"
        for class_id, name in enumerate(CLASS_INDEX)
    }
    counts = (
        scan_yolo_labels(label_files)
        .groupBy("image_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
    )
    return splits.join(counts, "image_id").select(
        "image_id", "split", "n_bytes", *count_exprs
    )


def audit_dataset(label_files: DataFrame, output: str) -> DataFrame:
    """Report a dataset's invalid label lines and return its counts per split and class."""
    lines = scan_yolo_labels(label_files)
    counts = label_ops.exported_class_counts(label_files, lines)
    counts_report, _ = run_concurrently(
        label_files.sparkSession,
        lambda: write_report(counts, output, "class_counts"),
        lambda: write_report(
            label_ops.invalid_class_ids(lines), output, "invalid_class_ids"
        ),
    )
    return counts_report


def export_subset_dataset(
    pictures: DataFrame,
    label_files: DataFrame,
    source: str | None,
    output: str,
    size: int = SUBSET_SIZE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Export a small sample of a dataset's labelled training images for a trial run.

    ``data.yaml`` points to the full validation split in the ``source`` dataset folder. If
    ``source`` is None (the dataset exists only as DataFrames), that split is written out too.
    Returns every candidate and validation image with an ``in_subset`` flag.
    """
    n_lines = F.coalesce(
        F.array_size(text.non_blank_lines("file_text")), F.lit(0)
    ).cast("bigint")
    inventory = materialize(
        pictures.selectExpr(*IMAGE_KEY, "BIGINT(length(image_data)) AS n_bytes")
        .join(
            label_files.select(*IMAGE_KEY, n_lines.alias("n_lines")), IMAGE_KEY, "left"
        )
        .filter("split = 'val' OR (split = 'train' AND n_lines IS NOT NULL)")
    )
    sampled = materialize(
        sample_n(inventory.filter("split = 'train'").select(*IMAGE_KEY), size, seed)
    )
    claim_folder(output, "export_subset_dataset", members=_image_set_checksum(sampled))
    val_images = inventory.filter("split = 'val'")

    def select_files(files: DataFrame, path: Column, content_expr: str) -> DataFrame:
        selected = files.join(sampled, IMAGE_KEY, "left_semi")
        if source is None:
            selected = selected.unionByName(
                files.join(val_images, IMAGE_KEY, "left_semi")
            )
        return selected.select(path.alias("name"), F.expr(f"{content_expr} AS content"))

    files = select_files(pictures, image_path(), "image_data").unionByName(
        select_files(label_files, label_path(), "BINARY(coalesce(file_text, ''))")
    )
    write_files(files, FileTarget(output, F.col("name")), "content")
    write_descriptor(output, f"{source or output}/images/val", CLASS_INDEX, {})
    flagged = inventory.join(
        sampled.selectExpr("*", "true AS is_drawn"), IMAGE_KEY, "left"
    )
    return flagged.selectExpr(
        *IMAGE_KEY,
        "coalesce(is_drawn, split = 'val') AS in_subset",
        "n_bytes",
        "n_lines",
    )


def write_yolo_labels(labels: DataFrame, output: str) -> DataFrame:
    """Write ``labels/<id>.txt`` for every labelled image and return each file with its text."""
    claim_folder(output, "write_yolo_labels")
    lines = materialize(label_ops.label_lines(labels))
    label_file_name = file_name("image_id", "txt")
    chunks = materialize(
        build_line_chunks(lines, join_path("labels", label_file_name), F.col("line"))
    )
    write_chunks(chunks, output)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_no", "text")))["text"]
    file_texts = chunks.groupBy(base_name("path").alias("file_name")).agg(
        F.array_join(sorted_chunks, "").alias("file_text")
    )
    files = label_ops.label_file_classes(lines).withColumn("file_name", label_file_name)
    columns = "image_id", "file_name", "n_lines", "class_ids", "file_text"
    return files.join(file_texts, "file_name").select(*columns)
