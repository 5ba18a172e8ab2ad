"""Jobs that profile the raw box table and the curated label file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.classes import TARGET_CLASSES
from boxwright.operators import classes, labels, statistics
from boxwright.queries.inputs import Inputs
from boxwright.queries.sql_parts import HAS_COORDINATES, TARGET_BOXES
from boxwright.runtime import materialize, new_shared_path, releases_scratch
from boxwright.sinks.tables import write_stats_json
from boxwright.sources.tables import read_table


@releases_scratch
def filter_boxes_by_class(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Filter the raw boxes to the target classes and attach class names.

    Dictionary names are matched case-insensitively, so several IDs may map to one ``class_name``.
    Raises if none of the targets is in the dictionary, which usually indicates a misspelling.
    """
    return Inputs(spark, data_dir).target_boxes(targets, required=True)


FILTER_BOXES_BY_CLASS_SQL = f"WITH {TARGET_BOXES} SELECT * FROM target_boxes"


@releases_scratch
def image_class_sets(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """List the target classes in each image and flag images that contain only one.

    Non-target classes are ignored, so an image with a car and people is still exclusive. Exclusive
    images are the cleanest way to fill a single class's quota.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    return classes.image_class_sets(boxes)


IMAGE_CLASS_SETS_SQL = f"""
    WITH {TARGET_BOXES}
    SELECT image_id, list_sort(list(DISTINCT class_name)) AS class_names,
           count(DISTINCT class_name)::INT AS n_classes, n_classes = 1 AS is_exclusive
    FROM target_boxes GROUP BY image_id
"""


@releases_scratch
def images_per_class(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Count the candidate images for each target class's quota.

    An image counts towards every target class it contains. Targets with no boxes get zero counts.
    """
    return statistics.images_per_class(
        image_class_sets(spark, data_dir, targets), targets
    )


IMAGES_PER_CLASS_SQL = f"""
    SELECT class_name, count(image_id) AS n_images,
           count(*) FILTER (is_exclusive) AS n_exclusive,
           count(*) FILTER (NOT is_exclusive) AS n_shared
    FROM (VALUES ('car'), ('truck'), ('bus'), ('taxi')) targets(class_name)
    LEFT JOIN (SELECT *, unnest(class_names) AS class_name FROM ({IMAGE_CLASS_SETS_SQL}))
    USING (class_name)
    GROUP BY class_name
"""


@releases_scratch
def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw boxes and distinct images per display name, ranked by box count.

    Names are case-sensitive, and IDs that share a name are aggregated together. IDs missing from
    the dictionary are counted as Unknown.
    """
    boxes = read_table(spark, data_dir, "box_annotations")
    labelled = classes.attach_class_names(
        boxes, read_table(spark, data_dir, "class_descriptions")
    )
    return statistics.rank_classes(statistics.class_distribution(labelled))


CLASS_DISTRIBUTION_SQL = """
    SELECT *, row_number() OVER (ORDER BY n_boxes DESC, label_name)::INT AS rank_no FROM (
        SELECT coalesce(c.label_name, 'Unknown') AS label_name, count(*) AS n_boxes,
               count(DISTINCT image_id) AS n_images
        FROM box_annotations LEFT JOIN class_descriptions c USING (label_id) GROUP BY 1)
"""


@releases_scratch
def class_weights(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Compute inverse-frequency class weights to balance training on all target boxes.

    Weight times box count is the same for every distinct (case-sensitive) ``label_name``.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    counts = statistics.count_boxes(boxes, "label_name")
    return statistics.with_class_weights(counts)


CLASS_WEIGHTS_SQL = f"""
    WITH {TARGET_BOXES}
    SELECT label_name, count(*) AS n_boxes,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM target_boxes GROUP BY label_name
"""


@releases_scratch
def top_classes(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = TARGET_CLASSES,
    limit: int = 10,
) -> DataFrame:
    """List the most frequent classes whose name contains any of ``words``.

    This shows what a substring match would include: ``car`` also matches Cart and Scarf.
    """
    matched_classes = classes.resolve_classes_like(
        read_table(spark, data_dir, "class_descriptions"), words
    )
    boxes = classes.filter_by_class(
        read_table(spark, data_dir, "box_annotations"), matched_classes
    )
    return statistics.top_classes(boxes, limit)


TOP_CLASSES_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, label_name)::INT AS rank_no, label_name,
           count(*) AS n_boxes
    FROM box_annotations JOIN class_descriptions USING (label_id)
    WHERE regexp_matches(lower(label_name), 'car|truck|taxi|bus')
    GROUP BY label_name QUALIFY rank_no <= 10
"""


@releases_scratch
def images_with_min_boxes(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = TARGET_CLASSES,
    minimum: int = 2,
) -> DataFrame:
    """Find images with at least ``minimum`` boxes of the same target class.

    Returns one row per qualifying image and class. Duplicate boxes count towards the minimum.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    return statistics.images_with_min_boxes(boxes, minimum)


IMAGES_WITH_MIN_BOXES_SQL = f"""
    WITH {TARGET_BOXES}
    SELECT image_id, class_name, count(*) AS n_boxes FROM target_boxes
    GROUP BY ALL HAVING n_boxes >= 2
"""


@releases_scratch
def dataset_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the label file in one record, also written as ``dataset_stats.json``.

    Rows without a name count in the totals but not in ``class_distribution``.
    """
    stats = materialize(
        statistics.dataset_stats(read_table(spark, data_dir, "vehicle_labels"))
    )
    write_stats_json(stats, output or new_shared_path(spark, "dataset_stats"))
    return stats


DATASET_STATS_SQL = """
    SELECT count(DISTINCT image_id) AS total_images, count(*) AS total_annotations,
           coalesce(histogram(label_name), map())::MAP(VARCHAR, BIGINT) AS class_distribution
    FROM vehicle_labels
"""


@releases_scratch
def dedupe_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the boxes in the label file and count the occurrences of each.

    Confidence is not part of the deduplication key; ``n_variants`` is the number of distinct
    confidence values per box.
    """
    return labels.dedupe_labels(read_table(spark, data_dir, "vehicle_labels"))


DEDUPE_LABELS_SQL = """
    SELECT image_id, x_min, x_max, y_min, y_max, label_name, count(*) AS n_copies,
           count(DISTINCT [confidence]) AS n_variants
    FROM vehicle_labels GROUP BY ALL
"""

_MEASURED_SQL = f"""
    {TARGET_BOXES},
    measured AS (
        SELECT class_name, row_number() OVER () AS box_no, unnest([1, 2, 3, 4]) AS position,
               unnest(['x_center', 'y_center', 'width', 'height']) AS measure,
               unnest([(x_min + x_max) / 2, (y_min + y_max) / 2, x_max - x_min, y_max - y_min]) AS v
        FROM target_boxes WHERE {HAS_COORDINATES}),
    binned AS MATERIALIZED (
        SELECT *, least(greatest(floor(v * 50), 0), 49)::INT AS bin FROM measured),
    paired AS (
        SELECT a.class_name, a.measure AS measure_a, b.measure AS measure_b,
               a.v AS v_a, b.v AS v_b, a.bin AS bin_a, b.bin AS bin_b
        FROM binned a JOIN binned b ON a.box_no = b.box_no AND a.position < b.position)
"""


@releases_scratch
def label_geometry_histograms(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Compute per-class histograms of box centre and size.

    Each measure uses 50 bins. The histograms reveal datasets biased towards large or centred
    objects. Boxes with a null coordinate are excluded.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    return statistics.geometry_histograms(boxes)


LABEL_GEOMETRY_HISTOGRAMS_SQL = f"""
    WITH {_MEASURED_SQL}
    SELECT class_name, measure, bin, count(*) AS n_boxes FROM binned GROUP BY ALL
"""


@releases_scratch
def label_geometry_correlogram(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Compute per-class 2D histograms for every pair of box centre and size measures.

    The counts can be plotted as a scatter-plot matrix. Empty bins are omitted.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    return statistics.geometry_correlogram(boxes)


LABEL_GEOMETRY_CORRELOGRAM_SQL = f"""
    WITH {_MEASURED_SQL}
    SELECT class_name, measure_a, measure_b, bin_a, bin_b, count(*) AS n_boxes
    FROM paired GROUP BY ALL
"""


@releases_scratch
def label_geometry_correlations(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Compute per-class pairwise correlations between box centre and size measures.

    A strong correlation, such as large boxes always appearing near the bottom of the image, is a
    spurious feature that a model may learn.
    """
    boxes = Inputs(spark, data_dir).target_boxes(targets)
    return statistics.geometry_correlations(boxes)


LABEL_GEOMETRY_CORRELATIONS_SQL = f"""
    WITH {_MEASURED_SQL}
    SELECT class_name, measure_a, measure_b, count(*) AS n_boxes,
           IF(min(v_a) < max(v_a) AND min(v_b) < max(v_b), corr(v_a, v_b), NULL) AS correlation
    FROM paired GROUP BY class_name, measure_a, measure_b
"""


@releases_scratch
def approx_images_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct image count per class, to help choose targets and quotas.

    Box counts are exact. This is cheaper than ``class_distribution`` because it shuffles only
    sketches rather than every image ID.
    """
    counts = statistics.approx_images_per_class(
        read_table(spark, data_dir, "box_annotations")
    )
    labelled = classes.attach_class_names(
        counts, read_table(spark, data_dir, "class_descriptions")
    )
    return labelled.select("label_id", "label_name", "n_boxes", "approx_images")


@releases_scratch
def approx_box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of box width and height for every class.

    The 5th to 95th percentiles indicate the input size needed to detect a class's smallest objects.
    """
    return statistics.approx_size_quantiles(
        read_table(spark, data_dir, "box_annotations")
    )
