"""Queries that evaluate candidate models' raw detections against the ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.operators import assignment, evaluation, matching
from boxwright.operators.runs import passes_gate
from boxwright.queries.sql_parts import CLASS_NAMES, HAS_COORDINATES, HAS_CONFIDENCE
from boxwright.runtime import releases_scratch
from boxwright.schemas import COORDINATES
from boxwright.sources.tables import read_table


def _detections_and_ground_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ground_truth = matching.ground_truth_boxes(
        read_table(spark, data_dir, "vehicle_labels")
    )
    return read_table(spark, data_dir, "model_detections"), ground_truth


_PAIRS_SQL = f"""
    truth AS (
        SELECT DISTINCT image_id, list_position({CLASS_NAMES}, label_name)::INT - 1 AS true_class,
               x_min, x_max, y_min, y_max
        FROM vehicle_labels WHERE label_name IN {CLASS_NAMES} AND {HAS_COORDINATES}),
    ranked AS (
        SELECT * REPLACE (x1 / image_width AS x1, x2 / image_width AS x2,
                          y1 / image_height AS y1, y2 / image_height AS y2)
        FROM model_detections WHERE {HAS_CONFIDENCE}),
    pairs AS (
        SELECT *, [true_class, x_min, x_max, y_min, y_max] AS box,
               greatest(least(x2, x_max) - greatest(x1, x_min), 0)
                   * greatest(least(y2, y_max) - greatest(y1, y_min), 0) AS shared,
               IF(shared > 0,
                  shared / ((x2 - x1) * (y2 - y1) + (x_max - x_min) * (y_max - y_min) - shared),
                  0) AS iou
        FROM ranked JOIN truth USING (image_id))
"""
_VERDICTS_SQL = f"""
    {_PAIRS_SQL},
    claims AS (
        SELECT detection_id, box, iou FROM pairs WHERE class_id = true_class
        QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY iou DESC, box) = 1),
    tries AS (
        SELECT *, coalesce(iou >= iou_percent / 100 - 1e-9, false) AS is_close
        FROM (SELECT *, unnest(range(50, 100, 5))::INT AS iou_percent
              FROM ranked LEFT JOIN claims USING (detection_id))),
    verdicts AS (
        SELECT *, is_close AND 1 = row_number() OVER (
            PARTITION BY model_id, image_id, box, iou_percent, is_close
            ORDER BY confidence DESC, detection_id) AS is_true FROM tries),
    curves AS (
        SELECT unnest((SELECT list(DISTINCT model_id) FROM model_detections)) AS model_id,
               true_class AS class_id, count(*) AS n_truth
        FROM truth GROUP BY true_class),
    points AS (
        SELECT model_id, class_id, iou_percent, confidence,
               count(*) FILTER (is_true) OVER so_far AS hits, count(*) OVER so_far AS seen
        FROM verdicts WINDOW so_far AS (
            PARTITION BY model_id, class_id, iou_percent ORDER BY confidence DESC, detection_id)),
    levels AS (
        SELECT *, unnest(range(101))::INT AS recall_percent
        FROM (SELECT *, unnest(range(50, 100, 5))::INT AS iou_percent FROM curves)),
    interpolated AS (
        SELECT model_id, class_id, iou_percent, recall_percent, n_truth,
               coalesce(max(seen), 0) AS n_detections, coalesce(max(hits), 0) AS n_true_positive,
               coalesce(max(hits / seen) FILTER (100 * hits >= recall_percent * n_truth), 0)
                   AS precision,
               max(confidence) FILTER (100 * hits >= recall_percent * n_truth) AS confidence
        FROM levels LEFT JOIN points USING (model_id, class_id, iou_percent) GROUP BY 1, 2, 3, 4, 5)
"""


@releases_scratch
def match_detections(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Mark every detection as a true or a false positive.

    Each detection is matched to the highest-IoU ground-truth box of the same image and class. Only
    the highest-confidence match for each box counts as a true positive.
    Settings: ``min_iou``.
    """
    detections, ground_truth = _detections_and_ground_truth(spark, data_dir)
    matches = matching.match_detections(
        matching.prepare_for_ranking(detections), ground_truth, **settings
    )
    return matches.select(
        "detection_id", "model_id", *matching.SCENE_KEYS, "iou", "is_true_positive"
    )


MATCH_DETECTIONS_SQL = f"""
    WITH {_VERDICTS_SQL}
    SELECT detection_id, model_id, image_id, class_id, coalesce(iou, 0) AS iou,
           is_true AS is_true_positive
    FROM verdicts WHERE iou_percent = 50
"""


@releases_scratch
def match_detections_one_to_one(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Match detections to ground-truth boxes one to one.

    A detection whose best box is already matched falls back to the next best. This is fairer than
    ``match_detections`` where objects overlap, as in a queue of cars.
    Settings: ``min_iou``.
    """
    detections, ground_truth = _detections_and_ground_truth(spark, data_dir)
    matches = assignment.match_one_to_one(
        matching.prepare_for_ranking(detections), ground_truth, **settings
    )
    return matches.select(
        "detection_id", "model_id", "image_id", "is_matched", "iou", *COORDINATES
    )


@releases_scratch
def class_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per model and class at ten IoU thresholds.

    A steep drop from 50 to 95 percent IoU means that objects are detected but poorly localized.
    """
    curves = evaluation.precision_recall_curves(
        *_detections_and_ground_truth(spark, data_dir)
    )
    return evaluation.average_precision(curves)


CLASS_AVERAGE_PRECISION_SQL = f"""
    WITH {_VERDICTS_SQL}
    SELECT model_id, class_id, iou_percent, n_truth, n_detections, n_true_positive,
           avg(precision) AS ap
    FROM interpolated GROUP BY ALL
"""


@releases_scratch
def mean_average_precision(spark: SparkSession, data_dir: str, **gate) -> DataFrame:
    """Score each model by mAP50 and mAP50-95, and apply the promotion gate.

    All classes with ground-truth boxes are weighted equally, even those a model never predicts.
    Settings: ``threshold``.
    """
    scores = evaluation.mean_average_precision(
        *_detections_and_ground_truth(spark, data_dir)
    )
    return scores.withColumn("passes_gate", passes_gate(**gate))


MEAN_AVERAGE_PRECISION_SQL = f"""
    SELECT model_id, coalesce(avg(ap) FILTER (iou_percent = 50), 0) AS map50,
           coalesce(avg(ap), 0) AS map50_95, map50 >= 0.7 AS passes_gate
    FROM (SELECT DISTINCT model_id FROM model_detections)
    LEFT JOIN ({CLASS_AVERAGE_PRECISION_SQL}) USING (model_id) GROUP BY model_id
"""


@releases_scratch
def precision_recall_curve(
    spark: SparkSession, data_dir: str, iou_percent: int = 50
) -> DataFrame:
    """Compute the interpolated precision and confidence threshold at each recall level.

    A recall level that a model never reaches has precision 0 and null confidence.
    """
    detections, ground_truth = _detections_and_ground_truth(spark, data_dir)
    curves = evaluation.precision_recall_curves(detections, ground_truth, [iou_percent])
    return curves.select(
        "model_id", "class_id", "recall_percent", "precision", "confidence"
    )


PRECISION_RECALL_CURVE_SQL = f"""
    WITH {_VERDICTS_SQL}
    SELECT model_id, class_id, recall_percent, precision, confidence
    FROM interpolated WHERE iou_percent = 50
"""


@releases_scratch
def confidence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each confidence threshold.

    The threshold that maximizes a class's F1 is a good choice for serving.
    """
    return evaluation.confidence_curves(*_detections_and_ground_truth(spark, data_dir))


CONFIDENCE_CURVES_SQL = f"""
    WITH {_VERDICTS_SQL}
    SELECT model_id, class_id, threshold_percent,
           count(*) FILTER (confidence >= threshold_percent / 100) AS n_kept,
           count(*) FILTER (confidence >= threshold_percent / 100 AND is_true) AS n_true_positive,
           n_true_positive / nullif(n_kept, 0) AS precision, n_true_positive / n_truth AS recall,
           2 * n_true_positive / (n_kept + n_truth) AS f1
    FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM curves)
    LEFT JOIN (FROM verdicts WHERE iou_percent = 50) USING (model_id, class_id)
    GROUP BY model_id, class_id, threshold_percent, n_truth
"""


@releases_scratch
def confusion_matrix(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each model's confusion matrix, with a background class for unmatched boxes.

    Matching is class-agnostic, which distinguishes misclassifications from missed detections.
    Settings: ``min_confidence``.
    """
    return evaluation.confusion_matrix(
        *_detections_and_ground_truth(spark, data_dir), **settings
    )


CONFUSION_MATRIX_SQL = f"""
    WITH {_PAIRS_SQL},
    confident AS (FROM ranked WHERE class_id BETWEEN 0 AND 3 AND confidence >= 0.5),
    claims AS (
        FROM pairs SEMI JOIN confident USING (detection_id)
        QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY iou DESC, box) = 1),
    paired AS (
        FROM claims WHERE iou >= 0.5 - 1e-9 QUALIFY 1 = row_number() OVER (
            PARTITION BY model_id, image_id, box ORDER BY confidence DESC, detection_id)),
    models AS (SELECT DISTINCT model_id FROM model_detections),
    outcomes AS (
        SELECT c.model_id, coalesce(true_class, 4) AS actual, c.class_id AS predicted, 1 AS one
        FROM confident c LEFT JOIN paired USING (detection_id)
        UNION ALL
        SELECT model_id, true_class, 4, 1
        FROM (SELECT *, unnest((SELECT list(model_id) FROM models)) AS model_id FROM truth)
        ANTI JOIN paired USING (model_id, image_id, true_class, x_min, x_max, y_min, y_max)),
    grid AS (
        SELECT *, unnest(range(5)) AS predicted, {CLASS_NAMES} || ['background'] AS names
        FROM (SELECT *, unnest(range(5)) AS actual FROM models))
    SELECT model_id, names[actual + 1] AS true_class, names[predicted + 1] AS predicted_class,
           count(one) AS n,
           count(one) / nullif(sum(count(one)) OVER (PARTITION BY model_id, actual), 0) AS share
    FROM grid LEFT JOIN outcomes USING (model_id, actual, predicted)
    GROUP BY model_id, actual, predicted, names
"""


@releases_scratch
def approx_average_precision(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate AP50 per model and class within a ``tolerance``, without ranking detections.

    The counts are exact, and the error bound is deterministic rather than probabilistic.
    Settings: ``tolerance``, ``bins``.
    """
    return evaluation.approx_average_precision(
        *_detections_and_ground_truth(spark, data_dir), **settings
    )
