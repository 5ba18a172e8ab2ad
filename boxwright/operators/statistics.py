"""Dataset statistics: counts, class weights and bounding box geometry.

The unpartitioned windows in this module run over one row per class, never over individual boxes.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.boxes import edges_to_centre, has_coordinates
from boxwright.functions.classes import TARGET_CLASSES
from boxwright.schemas import MEASURES

GEOMETRY_BINS = 50
SIZE_PERCENTILES = (5, 25, 50, 75, 95)


def count_boxes(boxes: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n_boxes``."""
    return boxes.groupBy(*keys).agg(F.expr("count(*) AS n_boxes"))


def class_distribution(boxes: DataFrame) -> DataFrame:
    """Count the boxes and distinct images per ``label_name``."""
    return boxes.groupBy("label_name").agg(
        F.expr("count(*) AS n_boxes"), F.expr("count(DISTINCT image_id) AS n_images")
    )


def rank_classes(counts: DataFrame) -> DataFrame:
    """Add ``rank_no`` to per-class counts, by descending box count with ties broken by name."""
    rank = F.expr("row_number() OVER (ORDER BY n_boxes DESC, label_name)")
    return counts.withColumn("rank_no", rank)


def top_classes(boxes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` label names with the most boxes."""
    ranked = rank_classes(count_boxes(boxes, "label_name"))
    return ranked.filter(f"rank_no <= {limit}").select(
        "rank_no", "label_name", "n_boxes"
    )


def with_class_weights(counts: DataFrame) -> DataFrame:
    """Add an inverse-frequency ``weight`` to per-class counts to balance classes in training."""
    weight = F.expr("sum(n_boxes) OVER () / (count(*) OVER () * n_boxes)")
    return counts.withColumn("weight", weight)


def images_per_class(
    class_sets: DataFrame, targets: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Count total, exclusive and shared images per target class; absent classes get zeros."""

    def build_counts_struct(target: str):
        has_class = F.array_contains("class_names", target)
        return F.struct(
            F.lit(target).alias("class_name"),
            F.count_if(has_class).alias("n_images"),
            F.count_if(has_class & F.col("is_exclusive")).alias("n_exclusive"),
        )

    per_target = [
        build_counts_struct(target)
        for target in dict.fromkeys(name.lower() for name in targets)
    ]
    counts = class_sets.agg(F.array(*per_target).alias("figures")).selectExpr(
        "inline(figures)"
    )
    return counts.selectExpr("*", "n_images - n_exclusive AS n_shared")


def images_with_min_boxes(boxes: DataFrame, min_boxes: int = 2) -> DataFrame:
    """Return the (image, class) pairs with at least ``min_boxes`` boxes, counting duplicates."""
    return count_boxes(boxes, "image_id", "class_name").filter(
        f"n_boxes >= {min_boxes}"
    )


def dataset_stats(labels: DataFrame) -> DataFrame:
    """Summarise labels in one row: image count, annotation count and boxes per label name."""
    counts = labels.groupingSets(
        [["image_id"], ["label_name"]], "image_id", "label_name"
    ).agg(F.expr("count(*) AS n"), F.expr("grouping(image_id) = 0 AS is_image"))
    return counts.selectExpr(
        "count_if(is_image) AS total_images",
        "coalesce(sum(n) FILTER (WHERE is_image), 0) AS total_annotations",
        """map_from_entries(sort_array(
               collect_list(struct(label_name, n)) FILTER (WHERE label_name IS NOT NULL)
           )) AS class_distribution""",
    )


def approx_images_per_class(boxes: DataFrame) -> DataFrame:
    """Count boxes and estimate distinct images per ``label_id``, with a standard error under 1%.

    Each task shuffles one HyperLogLog sketch per class instead of every distinct image id.
    """
    # Hash the ids first because the sketch ignores empty strings.
    estimate_expr = (
        "hll_sketch_estimate(hll_sketch_agg(xxhash64(image_id), 14)) AS approx_images"
    )
    return boxes.groupBy("label_id").agg(
        F.expr("count(*) AS n_boxes"), F.expr(estimate_expr)
    )


def _with_box_measures(boxes: DataFrame) -> DataFrame:
    return boxes.filter(has_coordinates()).withColumns(edges_to_centre())


def _unpivot_measures_expr(measures: Sequence[str], value_col: str = "value") -> str:
    stack_args = ", ".join(f"'{name}', {name}" for name in measures)
    return f"stack({len(measures)}, {stack_args}) AS (measure, {value_col})"


def approx_size_quantiles(
    boxes: DataFrame, percentiles: Sequence[int] = SIZE_PERCENTILES
) -> DataFrame:
    """Estimate width and height quantiles per ``label_id``, with a rank error of about 0.3%.

    Each task shuffles one KLL sketch (Karnin, Lang and Liberty, 2016) per class and measure. The
    sketch is randomised, so results may differ between runs within that error.
    """
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantile_cols = [
        F.kll_sketch_get_quantile_double(
            F.kll_sketch_agg_double(name, 1024), probabilities
        ).alias(name)
        for name in ("width", "height")
    ]
    return (
        _with_box_measures(boxes)
        .groupBy("label_id")
        .agg(F.expr("count(*) AS n_boxes"), *quantile_cols)
        .selectExpr(
            "label_id",
            "n_boxes",
            _unpivot_measures_expr(("width", "height"), "quantiles"),
        )
        .selectExpr("*", "posexplode(quantiles) AS (position, approx_value)")
        .withColumn("percent", F.get(F.lit(list(percentiles)), "position"))
        .select("label_id", "measure", "percent", "n_boxes", "approx_value")
    )


def _bin_expr(value_col: str, bins: int) -> str:
    return f"INT(least(greatest({value_col} * {bins}, 0), {bins - 1}))"


def geometry_histograms(boxes: DataFrame, bins: int = GEOMETRY_BINS) -> DataFrame:
    """Count boxes per class, measure and bin over [0, 1]; outliers are clamped to the edge bins."""
    unpivoted = _with_box_measures(boxes).selectExpr(
        "class_name", _unpivot_measures_expr(MEASURES)
    )
    binned = unpivoted.withColumn("bin", F.expr(_bin_expr("value", bins)))
    return count_boxes(binned, "class_name", "measure", "bin")


def geometry_correlogram(boxes: DataFrame, bins: int = GEOMETRY_BINS) -> DataFrame:
    """Compute a 2D histogram of boxes for each class and pair of measures."""
    stack_rows = [
        f"'{a}', '{b}', {_bin_expr(a, bins)}, {_bin_expr(b, bins)}"
        for a, b in combinations(MEASURES, 2)
    ]
    binned = _with_box_measures(boxes).selectExpr(
        "class_name",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (measure_a, measure_b, bin_a, bin_b)",
    )
    return count_boxes(binned, *binned.columns)


def geometry_correlations(boxes: DataFrame) -> DataFrame:
    """Return the Pearson correlation per class and pair of measures; null if either is constant."""

    def build_correlation_expr(a: str, b: str) -> str:
        # Computed manually because ``corr`` raises on a constant column in ANSI mode.
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        return f"""struct('{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_boxes,
                          IF({both_vary}, {pearson}, NULL) AS correlation)"""

    pair_exprs = ", ".join(
        build_correlation_expr(a, b) for a, b in combinations(MEASURES, 2)
    )
    summary = (
        _with_box_measures(boxes)
        .groupBy("class_name")
        .agg(F.expr(f"array({pair_exprs}) AS pairs"))
    )
    return summary.selectExpr("class_name", "inline(pairs)")
