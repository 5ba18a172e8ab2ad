"""Precision, recall, average precision and confusion matrices for detection models.

The definitions follow PASCAL VOC (Everingham et al., 2010) and COCO (Lin et al., 2014).
``detections`` is raw model output in pixels and ``ground_truth`` comes from ``ground_truth_boxes``.
There is one *curve* per model and class with ground truth boxes. Window functions in this module
run over a curve's fixed levels or bins, never over its detections.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.functions.classes import (
    CLASS_INDEX,
    MIN_CONFIDENCE,
    class_name_of,
    explode_class_ids,
    lookup,
)
from boxwright.operators.matching import (
    MATCH_IOU_THRESHOLD,
    RANK_COLUMNS,
    best_candidate_matches,
    top_match_per_box,
    has_confidence,
    prepare_for_ranking,
)
from boxwright.operators.overlap import effective_iou_threshold
from boxwright.operators.ranking import running_totals
from boxwright.runtime import run_concurrently, materialize, single_row_dataframe

IOU_PERCENTS = tuple(range(50, 100, 5))
BACKGROUND = "background"

_CURVE_KEYS = ["model_id", "class_id"]
_TOTAL_COLUMNS = ["n_truth", "n_detections"]


class _MatchResult(NamedTuple):
    """Detection matching results shared by all curve computations."""

    ranked: DataFrame  # rankable detections of the classes that have ground truth boxes
    claims: DataFrame  # best-matching ground truth box per detection
    curves: (
        DataFrame  # one row of totals per curve, including curves with no detections
    )
    n_truth: Column  # number of ground truth boxes for the row's class


def _count_ground_truth(ground_truth: DataFrame) -> dict[int, int]:
    """Return the box count per class id. Collects at most one row per class index entry."""
    return dict(ground_truth.groupBy("class_id").count().collect())


def _match(
    detections: DataFrame, ground_truth: DataFrame, min_iou: float = MATCH_IOU_THRESHOLD
) -> _MatchResult:
    ranked = prepare_for_ranking(detections)
    counts, candidates = run_concurrently(
        ground_truth.sparkSession,
        lambda: _count_ground_truth(ground_truth),
        lambda: best_candidate_matches(ranked, ground_truth, min_iou),
    )
    ranked_class = F.when(has_confidence(), F.col("class_id"))
    totals = [
        F.struct(F.lit(class_id), F.lit(n_truth), F.count_if(ranked_class == class_id))
        for class_id, n_truth in counts.items()
    ]
    totals_type = "ARRAY<STRUCT<class_id: INT, n_truth: BIGINT, n_detections: BIGINT>>"
    models = detections.groupBy("model_id").agg(
        F.array(*totals).cast(totals_type).alias("classes")
    )
    return _MatchResult(
        ranked=ranked.filter(F.col("class_id").isin(list(counts))),
        claims=candidates,
        curves=models.select("model_id", F.inline("classes")),
        n_truth=lookup(counts, "class_id").cast("bigint"),
    )


def _explode_percents() -> Column:
    return F.expr("explode(sequence(0, 100))")


def _recall_percent() -> Column:
    """Return the highest recall level reached, using integer division to avoid rounding errors."""
    return F.expr("INT(100 * n_true_positive DIV n_truth)")


def _detection_and_tp_indicators(ranked: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return a ``seen`` indicator row per detection and a ``hit`` indicator row per true positive.

    Summing the two columns avoids joining the true positives back to all detections.
    """
    shared_cols = [*_CURVE_KEYS, "-doubt AS confidence"]
    return ranked.selectExpr(*shared_cols, "1 AS seen", "0 AS hit").unionByName(
        top_match_per_box(candidates).selectExpr(*shared_cols, "0 AS seen", "1 AS hit")
    )


def _interpolate(
    points: DataFrame, curves: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Interpolate each curve at 101 recall levels, taking the maximum at or above each level."""
    key_cols = curves.drop(*_TOTAL_COLUMNS).columns
    levels = curves.withColumn("recall_percent", _explode_percents())
    recall_window = Window.partitionBy(*key_cols).orderBy(F.desc("recall_percent"))
    return (
        points.select(*key_cols, "recall_percent", *value_cols)
        .unionByName(levels, allowMissingColumns=True)
        .groupBy(*key_cols, "recall_percent")
        .agg(*[F.max(name).alias(name) for name in [*_TOTAL_COLUMNS, *value_cols]])
        .withColumns({name: F.max(name).over(recall_window) for name in value_cols})
    )


def _true_positives(candidates: DataFrame, iou_percents: Sequence[int]) -> DataFrame:
    """Return the true positives at any IoU threshold, with a 0/1 flag per threshold in ``hits``."""
    rank = F.struct(*RANK_COLUMNS)
    best_ranks = [
        F.min(F.when(F.col("iou") >= effective_iou_threshold(p / 100), rank))
        for p in iou_percents
    ]
    tp_flags = [
        F.expr(f"INT(firsts[{position}] <=> rank)")
        for position in range(len(best_ranks))
    ]
    return (
        candidates.groupBy(*_CURVE_KEYS, "image_id", "box")
        .agg(F.array(*best_ranks).alias("firsts"))
        .withColumn("rank", F.explode(F.array_distinct("firsts")))
        .filter("rank IS NOT NULL")
        .select(*_CURVE_KEYS, "rank.*", F.array(*tp_flags).alias("hits"))
    )


def precision_recall_curves(
    detections: DataFrame,
    ground_truth: DataFrame,
    iou_percents: Sequence[int] = IOU_PERCENTS,
) -> DataFrame:
    """Return the interpolated curve per model, class and IoU threshold, at 101 recall levels.

    ``precision`` is the maximum at or above each recall level, and ``confidence`` is the highest
    threshold that reaches the level. At level 0, ``n_true_positive`` is the curve's total. Matching
    and ranking run once for all IoU thresholds.
    """
    matched = _match(detections, ground_truth, min(iou_percents) / 100)
    # Each true positive row sorts directly after its detection row, which avoids a join.
    detection_rows = matched.ranked.selectExpr(
        *_CURVE_KEYS, *RANK_COLUMNS, "false AS is_verdict"
    )
    tp_rows = _true_positives(matched.claims, iou_percents).withColumn(
        "is_verdict", F.lit(True)
    )
    tp_flags = {
        f"hits_{p}": F.get("hits", position) for position, p in enumerate(iou_percents)
    }
    cumulative_counts = running_totals(
        detection_rows.unionByName(tp_rows, allowMissingColumns=True),
        _CURVE_KEYS,
        [*RANK_COLUMNS, "is_verdict"],
        {"n_seen": F.expr("INT(NOT is_verdict)"), **tp_flags},
    )
    # Precision peaks at true positives; the first detection adds the curve's maximum confidence.
    points = (
        cumulative_counts.filter("is_verdict OR n_seen = 1")
        .select(*_CURVE_KEYS, "doubt", "n_seen", F.posexplode(F.array(*tp_flags)))
        .withColumnRenamed("col", "n_true_positive")
        .withColumn("n_truth", matched.n_truth)
        .withColumns(
            {
                "iou_percent": F.get(F.lit(list(iou_percents)), "pos"),
                "recall_percent": _recall_percent(),
                "precision": F.col("n_true_positive") / F.col("n_seen"),
                "confidence": -F.col("doubt"),
            }
        )
    )
    curves = matched.curves.withColumn(
        "iou_percent", F.explode(F.lit(list(iou_percents)))
    )
    interpolated = _interpolate(
        points, curves, ["precision", "confidence", "n_true_positive"]
    )
    return interpolated.fillna(0, ["precision", "n_true_positive"])


def average_precision(curves: DataFrame) -> DataFrame:
    """Aggregate each curve from ``precision_recall_curves`` to its totals and average precision."""
    return curves.groupBy(*_CURVE_KEYS, "iou_percent", *_TOTAL_COLUMNS).agg(
        F.max("n_true_positive").alias("n_true_positive"),
        F.avg("precision").alias("ap"),
    )


def mean_average_precision(detections: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return ``map50`` and ``map50_95`` per model; both are 0 if there is no ground truth."""
    curves = precision_recall_curves(detections, ground_truth)
    # All curves have the same number of levels, so averaging levels equals averaging per-curve AP.
    return (
        curves.select("model_id", "iou_percent", "precision")
        .unionByName(detections.select("model_id"), allowMissingColumns=True)
        .groupBy("model_id")
        .agg(
            F.expr(
                "coalesce(avg(precision) FILTER (WHERE iou_percent = 50), 0) AS map50"
            ),
            F.expr("coalesce(avg(precision), 0) AS map50_95"),
        )
    )


def approx_average_precision(
    detections: DataFrame,
    ground_truth: DataFrame,
    tolerance: float = 0.02,
    bins: int = 4096,
) -> DataFrame:
    """Estimate AP50 within ``tolerance`` from a confidence histogram, without ranking.

    Ordering each bin's true positives first or last gives an upper and a lower bound. If tied
    confidences leave a curve's bounds too far apart, it falls back to the exact computation.
    """
    matched = _match(detections, ground_truth)
    cumulative_window = Window.partitionBy(*_CURVE_KEYS).orderBy(F.desc("bin"))
    points = (
        _detection_and_tp_indicators(matched.ranked, matched.claims)
        .groupBy(
            *_CURVE_KEYS,
            F.width_bucket("confidence", F.lit(0), F.lit(1), bins).alias("bin"),
        )
        .agg(F.sum("seen").alias("seen"), F.sum("hit").alias("hit"))
        .withColumns(
            {
                "n_seen": F.sum("seen").over(cumulative_window),
                "n_true_positive": F.sum("hit").over(cumulative_window),
                "n_truth": matched.n_truth,
            }
        )
        .withColumns(
            {
                "recall_percent": _recall_percent(),
                "low": F.expr("n_true_positive / n_seen"),
                "high": F.expr("try_divide(n_true_positive, n_seen - seen + hit)"),
            }
        )
    )
    bounds = materialize(
        _interpolate(points, matched.curves, ["low", "high"])
        .fillna(0)
        .groupBy(*_CURVE_KEYS, *_TOTAL_COLUMNS)
        .agg(
            F.expr("avg(low + high) / 2 AS approx_ap"),
            (F.expr("avg(high - low) / 2") < tolerance).alias("is_close"),
        )
    )
    estimates = bounds.filter("is_close").drop("is_close")
    out_of_tolerance = bounds.filter("NOT is_close")
    if out_of_tolerance.isEmpty():
        return estimates
    curves = precision_recall_curves(
        detections.join(out_of_tolerance, _CURVE_KEYS, "left_semi"), ground_truth, [50]
    )
    exact = average_precision(curves).withColumnRenamed("ap", "approx_ap")
    return estimates.unionByName(
        exact.join(out_of_tolerance, _CURVE_KEYS, "left_semi").select(estimates.columns)
    )


def confidence_curves(detections: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return precision, recall and F1 at IoU 0.5 for confidence thresholds of 0 to 100 percent."""
    matched = _match(detections, ground_truth)
    # Find the highest threshold met. Floating-point error makes floor(100 * confidence) wrong for
    # values such as 0.29.
    nearest_percent = F.expr("INT(least(confidence, 1) * 100 + 0.5)")
    max_threshold = nearest_percent - (
        F.col("confidence") < nearest_percent / 100
    ).cast("int")
    thresholds = matched.curves.withColumn("threshold_percent", _explode_percents())
    cumulative_window = Window.partitionBy(*_CURVE_KEYS).orderBy(
        F.desc("threshold_percent")
    )
    return (
        _detection_and_tp_indicators(matched.ranked, matched.claims)
        .filter("confidence >= 0")
        .withColumn("threshold_percent", max_threshold)
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy(*_CURVE_KEYS, "threshold_percent")
        .agg(F.sum("seen").alias("seen"), F.sum("hit").alias("hit"))
        .withColumns(
            {
                "n_kept": F.sum(F.zeroifnull("seen")).over(cumulative_window),
                "n_true_positive": F.sum(F.zeroifnull("hit")).over(cumulative_window),
                "n_truth": matched.n_truth,
            }
        )
        .selectExpr(
            *_CURVE_KEYS,
            "threshold_percent",
            "n_kept",
            "n_true_positive",
            "try_divide(n_true_positive, n_kept) AS precision",
            "n_true_positive / n_truth AS recall",
            "2 * n_true_positive / (n_kept + n_truth) AS f1",
        )
    )


def confusion_matrix(
    detections: DataFrame,
    ground_truth: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    names: Sequence[str] = CLASS_INDEX,
) -> DataFrame:
    """Return the confusion matrix per model, using class-agnostic box matching.

    False negatives and false positives are counted under ``background``. ``share`` is the count
    normalized by true class.
    """
    labels = [*names, BACKGROUND]
    background_id = len(names)
    confident = prepare_for_ranking(detections).filter(
        F.col("class_id").between(0, background_id - 1)
        & (F.col("confidence") >= min_confidence)
    )
    counts, candidates = run_concurrently(
        ground_truth.sparkSession,
        lambda: _count_ground_truth(ground_truth),
        lambda: best_candidate_matches(confident, ground_truth, scene=["image_id"]),
    )
    # Count every ground truth box as a false negative and every detection as a false positive,
    # then subtract one of each per matched pair.
    false_negatives = F.when(
        F.col("predicted") == background_id, lookup(counts, "actual").cast("bigint")
    )
    grid = (
        detections.select("model_id")
        .distinct()
        .withColumn("actual", explode_class_ids(labels))
        .withColumn("predicted", explode_class_ids(labels))
        .withColumn("n", F.zeroifnull(false_negatives))
    )
    false_positives = confident.selectExpr(
        "model_id", f"{background_id} AS actual", "class_id AS predicted", "1 AS n"
    )
    corrections = top_match_per_box(candidates, scene=["image_id"]).selectExpr(
        "model_id",
        f"""stack(3, box.class_id, class_id, 1,
                     box.class_id, {background_id}, -1,
                     {background_id}, class_id, -1) AS (actual, predicted, n)""",
    )
    cells = (
        grid.unionByName(false_positives)
        .unionByName(corrections)
        .groupBy("model_id", "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    return cells.select(
        "model_id",
        class_name_of("actual", labels).alias("true_class"),
        class_name_of("predicted", labels).alias("predicted_class"),
        "n",
        F.try_divide(
            "n", F.sum("n").over(Window.partitionBy("model_id", "actual"))
        ).alias("share"),
    )


def precision_and_recall(
    detections: DataFrame, ground_truth: DataFrame, names: Sequence[str] = CLASS_INDEX
) -> DataFrame:
    """Return one model's counts, precision and recall at IoU 0.5 per class, even absent ones."""
    ranked = prepare_for_ranking(detections)
    classes = single_row_dataframe(ground_truth.sparkSession).withColumn(
        "class_id", explode_class_ids(names)
    )
    return (
        _detection_and_tp_indicators(
            ranked, best_candidate_matches(ranked, ground_truth)
        )
        .unionByName(ground_truth.select("class_id", "box"), allowMissingColumns=True)
        .unionByName(classes, allowMissingColumns=True)
        .groupBy("class_id")
        .agg(
            F.expr("count(box) AS n_truth"),
            F.expr("count_if(seen = 1) AS n_detections"),
            F.expr("count_if(hit = 1) AS n_found"),
        )
        .selectExpr(
            "*",
            "try_divide(n_found, n_detections) AS precision",
            "try_divide(n_found, n_truth) AS recall",
        )
    )
