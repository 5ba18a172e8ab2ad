"""Queries that sample the raw box annotations and curate datasets from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.classes import TARGET_CLASSES
from boxwright.operators import classes, sampling, statistics
from boxwright.operators.fetching import Fetcher
from boxwright.operators.labels import filter_labels_by_images
from boxwright.operators.videos import key_frames
from boxwright.plans import curation, end_to_end
from boxwright.queries.inputs import Inputs
from boxwright.queries.scans import VALIDATE_MANIFESTS_SQL
from boxwright.queries.sql_parts import TARGET_BOXES, WHITE_SPACE, file_lines
from boxwright.runtime import (
    broadcast_if_small,
    materialize,
    new_shared_path,
    releases_scratch,
)
from boxwright.sources.manifests import parse_manifest_ids, scan_manifests
from boxwright.sources.tables import read_table

_DRAWN_SQL = f"""
    {TARGET_BOXES},
    members AS (
        SELECT class_name, image_id, count(*) OVER (PARTITION BY image_id) = 1 AS is_exclusive
        FROM (SELECT DISTINCT class_name, image_id FROM target_boxes)),
    drawn AS (
        SELECT *, row_number() OVER (
            PARTITION BY class_name
            ORDER BY NOT is_exclusive, md5('1610:' || class_name || ':' || image_id), image_id
        )::INT AS pick_no FROM members)
"""
_IS_FETCHED_SQL = (
    "'train/' || image_id || '.jpg' IN (SELECT file_path FROM image_files)"
)


@releases_scratch
def balanced_sample(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES, **draw
) -> DataFrame:
    """Flag the images that balanced sampling selects for each class, and for any class.

    Single-class images are sampled before multi-class ones, so that filling one class's quota
    inflates the other classes as little as possible.
    Settings: ``quota``, ``seed``.
    """
    class_images = materialize(
        classes.distinct_class_images(Inputs(spark, data_dir).target_boxes(targets))
    )
    sampled = sampling.sample_balanced(class_images, **draw)
    classes_by_image = sampled.groupBy("image_id").agg(
        F.expr("collect_list(class_name) AS picked_by")
    )
    return class_images.join(
        broadcast_if_small(classes_by_image), "image_id", "left"
    ).selectExpr(
        *class_images.columns,
        "coalesce(array_contains(picked_by, class_name), false) AS is_picked",
        "picked_by IS NOT NULL AS is_selected",
    )


BALANCED_SAMPLE_SQL = f"""
    WITH {_DRAWN_SQL}
    SELECT class_name, image_id, is_exclusive, pick_no <= 1000 AS is_picked,
           min(pick_no) OVER (PARTITION BY image_id) <= 1000 AS is_selected
    FROM drawn
"""


@releases_scratch
def balanced_class_report(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES, **draw
) -> DataFrame:
    """Report the box counts, image counts and class weights of a balanced sample.

    All target boxes of a sampled image are included, so equal quotas still give unequal box counts;
    the weights compensate for this imbalance.
    Settings: ``quota``, ``seed``.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    sampled = sampling.sample_balanced(classes.distinct_class_images(boxes), **draw)
    sampled_boxes = filter_labels_by_images(
        boxes, broadcast_if_small(sampled.select("image_id"))
    )
    return statistics.with_class_weights(statistics.class_distribution(sampled_boxes))


BALANCED_CLASS_REPORT_SQL = f"""
    WITH {_DRAWN_SQL}
    SELECT label_name, count(*) AS n_boxes, count(DISTINCT image_id) AS n_images,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM target_boxes WHERE image_id IN (SELECT image_id FROM drawn WHERE pick_no <= 1000)
    GROUP BY label_name
"""


@releases_scratch
def train_val_split(spark: SparkSession, data_dir: str, **draw) -> DataFrame:
    """Split all annotated images into training and validation sets of exact size.

    Images are sampled uniformly, regardless of their boxes.
    Settings: ``seed``, ``share``.
    """
    images = statistics.count_boxes(
        read_table(spark, data_dir, "box_annotations"), "image_id"
    )
    splits = sampling.train_val_split(materialize(images), **draw)
    return splits.select("image_id", "split", "n_boxes")


TRAIN_VAL_SPLIT_SQL = """
    SELECT image_id,
           IF(10 * row_number() OVER (ORDER BY md5('42:' || image_id), image_id)
              <= 9 * count(*) OVER (), 'train', 'val') AS split,
           count(*) AS n_boxes
    FROM box_annotations GROUP BY image_id
"""


@releases_scratch
def curate_balanced_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objects: str | None = None,
    **settings,
) -> DataFrame:
    """Sample a quota of images per class, fetch them and write manifests, labels and statistics.

    Returns each class's sampled images in order, with whether each was fetched and how many boxes
    were written for it.
    Settings: ``targets``, ``quota``, ``seed``.
    """
    return curation.curate_balanced_dataset(
        *Inputs(spark, data_dir).boxes_and_classes(),
        Inputs(spark, data_dir).objects(objects),
        output or new_shared_path(spark, "curate_balanced_dataset"),
        **settings,
    )


CURATE_BALANCED_DATASET_SQL = f"""
    WITH {_DRAWN_SQL}
    SELECT class_name, pick_no, image_id, is_exclusive, {_IS_FETCHED_SQL} AS fetched,
           IF({_IS_FETCHED_SQL}, n, 0) AS n_boxes
    FROM drawn JOIN (SELECT image_id, count(*) AS n FROM target_boxes GROUP BY 1) USING (image_id)
    WHERE pick_no <= 1000
"""


@releases_scratch
def curate_multi_car_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objects: str | None = None,
    **settings,
) -> DataFrame:
    """Sample images with multiple cars, fetch them and write their vehicle-like labels.

    This collects busy street scenes. Returns every candidate with its sampling and fetch status.
    Settings: ``size``, ``min_cars``, ``seed``.
    """
    return curation.curate_multi_car_dataset(
        *Inputs(spark, data_dir).boxes_and_classes(),
        Inputs(spark, data_dir).objects(objects),
        output or new_shared_path(spark, "curate_multi_car_dataset"),
        **settings,
    )


CURATE_MULTI_CAR_DATASET_SQL = f"""
    WITH car AS (SELECT min(label_id) FROM class_descriptions WHERE lower(label_name) = 'car'),
    candidates AS (
        SELECT image_id, count(*) FILTER (label_id = (FROM car)) AS n_cars,
               count(*) FILTER (regexp_matches(lower(label_name), 'car|truck|taxi|bus')) AS n
        FROM box_annotations JOIN class_descriptions USING (label_id) GROUP BY image_id),
    drawn AS (
        SELECT *, row_number() OVER (ORDER BY md5('1610:' || image_id)) <= 5000 AS is_picked
        FROM candidates WHERE n_cars >= 2)
    SELECT image_id, n_cars, is_picked, IF(is_picked, n, 0) AS n_labels,
           is_picked AND {_IS_FETCHED_SQL} AS fetched
    FROM drawn
"""


@releases_scratch
def download_listed_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objects: str | None = None,
) -> DataFrame:
    """Validate each manifest, fetch the images it lists and record the successful downloads.

    A manifest with an invalid line is skipped entirely, as it was probably generated incorrectly;
    a missing object is only reported. Returns counts per manifest.
    """
    return curation.download_listed_images(
        scan_manifests(read_table(spark, data_dir, "text_files")),
        Inputs(spark, data_dir).objects(objects),
        output or new_shared_path(spark, "download_listed_images"),
    )


DOWNLOAD_LISTED_IMAGES_SQL = rf"""
    WITH lines AS ({VALIDATE_MANIFESTS_SQL}),
    bad AS (SELECT file_path, min(line_no) AS line_no FROM lines WHERE NOT is_valid GROUP BY 1),
    requests AS (
        SELECT l.file_path, count(*) AS n, any_value(octet_length(f.file_data)) AS size
        FROM lines l LEFT JOIN image_files f ON f.file_path = split || '/' || image_id || '.jpg'
        WHERE l.file_path NOT IN (SELECT file_path FROM bad) GROUP BY l.file_path, split, image_id)
    SELECT file_path, min(line_no) AS first_bad_line, coalesce(sum(n), 0)::BIGINT AS n_requested,
           coalesce(sum(n) FILTER (size IS NOT NULL), 0)::BIGINT AS n_fetched,
           coalesce(sum(size), 0)::BIGINT AS n_bytes
    FROM text_files LEFT JOIN bad USING (file_path) LEFT JOIN requests USING (file_path)
    WHERE regexp_full_match(file_path, 'lists/[^/]*\.txt') GROUP BY file_path
"""

_LISTED_SQL = rf"""
    listed AS (
        SELECT cells[2] AS image_id FROM (
            SELECT string_split(trim(line, {WHITE_SPACE}), '/') AS cells
            FROM {file_lines("lists/[^/]*[.]txt")})
        WHERE len(cells) = 2)
"""


@releases_scratch
def extract_listed_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Write the target boxes of all images listed in the manifests to a label file.

    Duplicate manifest entries do not duplicate boxes. Returns the rows read back from the file.
    """
    return curation.extract_listed_labels(
        *Inputs(spark, data_dir).boxes_and_classes(),
        scan_manifests(read_table(spark, data_dir, "text_files")),
        output or new_shared_path(spark, "extract_listed_labels"),
        **settings,
    )


EXTRACT_LISTED_LABELS_SQL = f"""
    WITH {TARGET_BOXES}, {_LISTED_SQL}
    SELECT image_id, x_min, x_max, y_min, y_max, label_name
    FROM target_boxes SEMI JOIN listed USING (image_id)
"""


@releases_scratch
def remaining_images(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """List holdout candidates: images with target boxes that are not in any manifest.

    Returns each image with its target box count.
    """
    images = statistics.count_boxes(
        Inputs(spark, data_dir).target_boxes(targets), "image_id"
    )
    manifest_ids = parse_manifest_ids(
        scan_manifests(read_table(spark, data_dir, "text_files"))
    )
    return sampling.exclude_images(
        images, sampling.distinct_sampled_images(manifest_ids)
    )


REMAINING_IMAGES_SQL = f"""
    WITH {TARGET_BOXES}, {_LISTED_SQL}
    SELECT image_id, count(*) AS n_boxes FROM target_boxes ANTI JOIN listed USING (image_id)
    GROUP BY image_id
"""


@releases_scratch
def curate_load_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objects: str | None = None,
    **settings,
) -> DataFrame:
    """Build a training dataset from the raw box annotations in three restartable stages.

    Returns each sampled image with its ``outcome``: missing, unreadable, train or val.
    Settings: ``targets``, ``quota``, ``curation_seed``, ``split_seed``, ``encoder``, ``names``.
    """
    return end_to_end.curate_load_export(
        *Inputs(spark, data_dir).boxes_and_classes(),
        Inputs(spark, data_dir).objects(objects),
        output or new_shared_path(spark, "curate_load_export"),
        **settings,
    )


@releases_scratch
def ingest_with_run_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    objects: str | None = None,
    fetch: Fetcher | str = "recorded",
    **settings,
) -> DataFrame:
    """Run the curate, load and crawl jobs and report each one's selected, dropped and stored counts.

    The counts are collected during the jobs' own writes, so they need no extra reads or requests.
    Settings: ``targets``, ``quota``, ``seed``, ``encoder``.
    """
    inputs = Inputs(spark, data_dir)
    return end_to_end.ingest_with_run_counts(
        *inputs.boxes_and_classes(),
        inputs.objects(objects),
        read_table(spark, data_dir, "search_responses"),
        inputs.fetcher(fetch),
        key_frames(read_table(spark, data_dir, "videos")),
        output or new_shared_path(spark, "ingest_with_run_counts"),
        **settings,
    )
