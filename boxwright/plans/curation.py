"""Curation pipelines that select images from the raw box table, fetch them and write their labels.

An output folder contains ``data/<id>.jpg``, the manifests ``selected.txt`` and ``fetched.txt``,
``labels.csv`` and ``reports/``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.counting import RunCounters
from boxwright.functions.classes import TARGET_CLASSES
from boxwright.functions.paths import file_name, join_path, object_key, stem
from boxwright.operators import statistics
from boxwright.operators.classes import (
    distinct_class_images,
    filter_by_class,
    resolve_classes,
    resolve_classes_like,
)
from boxwright.operators.labels import filter_labels_by_images
from boxwright.operators.sampling import (
    CURATION_SEED,
    IMAGES_PER_CLASS,
    sample_balanced,
    sample_n,
    distinct_sampled_images,
)
from boxwright.operators.skew import (
    prepare_for_skew_join,
    split_by_keys,
    find_skewed_keys,
)
from boxwright.runtime import run_concurrently, materialize
from boxwright.sinks.files import write_files_lazily, write_line_files
from boxwright.sinks.tables import (
    write_labels_csv,
    write_manifest,
    write_report,
    write_stats_json,
    write_table,
)
from boxwright.sources.dataset import IMAGE_KEY
from boxwright.sources.files import ObjectStore
from boxwright.sources.manifests import parse_manifest_ids, validate_manifest
from boxwright.storage import FileTarget, claim_folder

PICTURE_FOLDER = "data"
PICKS_TABLE = "picks"
SELECTED_MANIFEST = "selected.txt"
FETCHED_MANIFEST = "fetched.txt"
LABEL_FILE = "labels.csv"

MULTI_CAR_IMAGES = 5000


def fetch_objects(
    images: DataFrame,
    objects: ObjectStore,
    output: str,
    colliding_ids: DataFrame | None = None,
    counts: RunCounters | None = None,
) -> DataFrame:
    """Copy the object for each distinct split and id to ``data/<id>.jpg`` and return those fetched.

    Failures are reported with their reason. ``colliding_ids`` are ids that may occur in several
    splits. For these, the first split that was fetched uses the default path and the others are
    written to ``data/<split>/``.
    """
    image_file_name = file_name("image_id", "jpg")
    counts = counts or RunCounters()

    def fetch(requests: DataFrame, path: Column) -> DataFrame:
        responses = objects(
            requests.select(*IMAGE_KEY, object_key(*IMAGE_KEY).alias("file_path"))
        )
        n_bytes = F.expr("BIGINT(length(file_data)) AS n_bytes")
        return responses.select(
            *IMAGE_KEY, "error", n_bytes, "file_data", path.alias("saved_as")
        )

    if colliding_ids is None:
        files = fetch(images, image_file_name)
    else:
        colliding, unique = split_by_keys(images, colliding_ids, ["image_id"])
        first_split = F.expr(
            "min(IF(error IS NULL, split, NULL)) OVER (PARTITION BY image_id)"
        )
        path = F.concat_ws("/", F.nullif("split", first_split), image_file_name)
        files = fetch(unique, image_file_name).unionByName(fetch(colliding, path))
    target = FileTarget(output, join_path(PICTURE_FOLDER, "saved_as"))
    saved = counts.watch(
        write_files_lazily(files, target, "file_data"), fetched="count(n_bytes)"
    )
    results = write_table(saved, f"{output}/fetched")
    failed = images.join(results, IMAGE_KEY, "left").filter("n_bytes IS NULL")
    errors = failed.selectExpr(*IMAGE_KEY, "coalesce(error, 'no such object') AS error")
    write_report(counts.watch(errors, missing="count(*)"), output, "missing_objects")
    return results.filter("error IS NULL").select(*IMAGE_KEY, "n_bytes")


def _download_selection(
    selected: DataFrame, objects: ObjectStore, output: str, counts: RunCounters
) -> DataFrame:
    manifest_rows = counts.watch(selected, picked="count(*)")
    fetched, _ = run_concurrently(
        selected.sparkSession,
        lambda: fetch_objects(selected, objects, output, counts=counts),
        lambda: write_manifest(manifest_rows, f"{output}/{SELECTED_MANIFEST}"),
    )
    return fetched


def curate_balanced_dataset(
    boxes: DataFrame,
    classes: DataFrame,
    objects: ObjectStore,
    output: str,
    targets: Sequence[str] = TARGET_CLASSES,
    quota: int = IMAGES_PER_CLASS,
    seed: int = CURATION_SEED,
) -> DataFrame:
    """Sample ``quota`` images per class, fetch them and write manifests, labels and counts.

    Images that cannot be fetched are not replaced. The labels include every target box of the
    fetched images, regardless of which class an image was sampled for. Returns each sampled row
    with ``fetched`` and ``n_boxes``.
    """
    spark, counts = boxes.sparkSession, RunCounters()
    target_boxes = filter_by_class(
        boxes, resolve_classes(classes, targets), required=True
    )
    claim_folder(
        output, "curate_balanced_dataset", targets=list(targets), quota=quota, seed=seed
    )
    sampled = sample_balanced(distinct_class_images(target_boxes), quota, seed)
    samples = write_table(sampled, f"{output}/{PICKS_TABLE}")
    selected = distinct_sampled_images(samples).withColumn("split", F.lit("train"))
    fetched = _download_selection(selected, objects, output, counts)

    def write_labels() -> DataFrame:
        fetched_boxes = counts.watch(
            filter_labels_by_images(target_boxes, fetched), labels="count(*)"
        )
        labels = write_labels_csv(fetched_boxes, f"{output}/{LABEL_FILE}")
        write_stats_json(statistics.dataset_stats(labels), output)
        return labels

    labels, _ = run_concurrently(
        spark,
        write_labels,
        lambda: write_manifest(fetched, f"{output}/{FETCHED_MANIFEST}"),
    )
    counts.write(output, "curate", "picked", "fetched", "missing", "labels")
    # Every sampled image has a target box, so it has labels if and only if it was fetched.
    return samples.join(
        statistics.count_boxes(labels, "image_id"), "image_id", "left"
    ).selectExpr(
        "class_name",
        "pick_no",
        "image_id",
        "is_exclusive",
        "n_boxes IS NOT NULL AS fetched",
        "coalesce(n_boxes, 0) AS n_boxes",
    )


def curate_multi_car_dataset(
    boxes: DataFrame,
    classes: DataFrame,
    objects: ObjectStore,
    output: str,
    size: int = MULTI_CAR_IMAGES,
    min_cars: int = 2,
    seed: int = CURATION_SEED,
) -> DataFrame:
    """Sample images with several cars, fetch them and write their vehicle-like labels.

    Labels are written for every sampled image, fetched or not. Returns one row per candidate image.
    """
    spark = boxes.sparkSession
    car_class = resolve_classes(classes, ["car"]).orderBy("label_id").limit(1)
    car_boxes = filter_by_class(boxes, car_class, required=True)
    claim_folder(
        output, "curate_multi_car_dataset", size=size, min_cars=min_cars, seed=seed
    )
    candidates = materialize(
        statistics.images_with_min_boxes(car_boxes, min_cars).selectExpr(
            "image_id", "n_boxes AS n_cars"
        )
    )
    sampled = sample_n(candidates, size, seed).selectExpr(
        "'train' AS split", "image_id"
    )
    samples = write_table(sampled, f"{output}/{PICKS_TABLE}")

    def write_labels() -> DataFrame:
        vehicle_boxes = filter_by_class(boxes, resolve_classes_like(classes))
        labels = write_labels_csv(
            filter_labels_by_images(vehicle_boxes, samples), f"{output}/{LABEL_FILE}"
        )
        write_report(statistics.top_classes(labels), output, "top_classes")
        return labels

    fetched, labels = run_concurrently(
        spark,
        lambda: _download_selection(samples, objects, output, RunCounters()),
        write_labels,
    )
    outcomes = samples.join(fetched, IMAGE_KEY, "left").join(
        statistics.count_boxes(labels, "image_id"), "image_id", "left"
    )
    return candidates.join(outcomes, "image_id", "left").selectExpr(
        "image_id",
        "n_cars",
        "split IS NOT NULL AS is_picked",
        "coalesce(n_boxes, 0) AS n_labels",
        "n_bytes IS NOT NULL AS fetched",
    )


def download_listed_images(
    lines: DataFrame, objects: ObjectStore, output: str
) -> DataFrame:
    """Fetch the images in each valid manifest and write its ``<manifest>_successful.txt``.

    A single invalid line rejects the whole manifest. Each object is fetched once, and every line
    that references a fetched object counts as a success. Returns one row per manifest.
    """
    claim_folder(output, "download_listed_images")
    # Aggregate duplicate lines first, so a heavily repeated object is reduced to a few rows.
    entries = materialize(
        validate_manifest(lines)
        .groupBy("file_path", *IMAGE_KEY, "is_valid")
        .agg(F.count("line_no").alias("n_lines"), F.min("line_no").alias("line_no"))
    )
    rejected = entries.filter("NOT is_valid").selectExpr(
        "file_path", "line_no AS first_bad_line"
    )
    accepted = entries.join(rejected, "file_path", "left_anti")
    requests = materialize(accepted.filter("is_valid").select(*IMAGE_KEY).distinct())

    fetched = fetch_objects(
        requests, objects, output, find_skewed_keys(requests, ["image_id"], 1)
    )
    results = materialize(accepted.join(fetched, IMAGE_KEY, "left"))
    success_file = FileTarget(
        output, F.format_string("lists/%s_successful.txt", stem("file_path"))
    )
    repeated_lines = F.array_repeat(
        F.concat_ws("/", *IMAGE_KEY), F.col("n_lines").cast("int")
    )
    success_lines = F.when(F.isnotnull("n_bytes"), F.concat_ws("\n", repeated_lines))
    write_line_files(results, success_file, success_lines)
    totals = (
        results.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.expr("min(first_bad_line) AS first_bad_line"),
            F.expr("sum(n_lines) AS n_requested"),
            F.expr("sum(n_lines) FILTER (WHERE n_bytes IS NOT NULL) AS n_fetched"),
            F.expr("sum(n_bytes) AS n_bytes"),
        )
    )
    return totals.fillna(0, ["n_requested", "n_fetched", "n_bytes"])


def extract_listed_labels(
    boxes: DataFrame,
    classes: DataFrame,
    lines: DataFrame,
    output: str,
    targets: Sequence[str] = TARGET_CLASSES,
) -> DataFrame:
    """Write and return the target boxes of every image listed in the manifest lines."""
    image_ids = prepare_for_skew_join(
        parse_manifest_ids(lines).select("image_id").distinct()
    )
    target_boxes = filter_by_class(boxes, resolve_classes(classes, targets))
    return write_labels_csv(
        filter_labels_by_images(target_boxes, image_ids), f"{output}/{LABEL_FILE}"
    )
