"""Training run metrics, artifacts, model versioning and selection of the run to serve."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.functions.classes import meets_threshold
from boxwright.operators.ranking import add_row_numbers
from boxwright.operators.skew import prepare_for_skew_join, first_by
from boxwright.sources.runs import (
    DEFAULT_WEIGHTS_PATH,
    RESULT_COLUMNS,
    RUN_KEY,
    TRACKED_RUN_KEY,
    scan_final_results,
    scan_run_settings,
)

PROMOTION_THRESHOLD = 0.7

# Registry metadata: tags for every model version and the description for every model.
VERSION_TAGS = {"model_type": "YOLOv11", "task": "vehicle_detection"}
MODEL_DESCRIPTION = "YOLOv11 model for vehicle detection"

# Parameters, metric names and plots logged for each run.
LOGGED_PARAMS = ("epochs", "imgsz", "batch", "optimizer", "lr0")
TAGGED_PARAMS = ("imgsz", "epochs", "optimizer")
METRIC_NAMES = {
    "map50": "mAP50",
    "map50_95": "mAP50-95",
    "train_box_loss": "train_box_loss",
    "val_box_loss": "val_box_loss",
}
TRAINING_PLOTS = (
    "results.png",
    "confusion_matrix.png",
    "confusion_matrix_normalized.png",
    "F1_curve.png",
    "P_curve.png",
    "R_curve.png",
    "PR_curve.png",
    "labels.jpg",
    "labels_correlogram.jpg",
)


def passes_gate(threshold: float = PROMOTION_THRESHOLD) -> Column:
    """Return a predicate for whether ``map50`` meets the threshold for promotion to production."""
    return meets_threshold("map50", threshold)


def final_metrics(runs: DataFrame) -> DataFrame:
    """Return every run folder with its final metrics, or a ``status`` saying why it has none."""
    run_keys = runs.select(*RUN_KEY).distinct()
    return run_keys.join(scan_final_results(runs), RUN_KEY, "left").fillna(
        "missing", ["status"]
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Add the ``experiment``, ``run_name`` and ``params`` map to ``final_metrics``."""
    return final_metrics(runs).join(
        scan_run_settings(runs, LOGGED_PARAMS), RUN_KEY, "left"
    )


def unpivot_metrics(summaries: DataFrame) -> DataFrame:
    """Return one row per run and final metric."""
    stack_args = ", ".join(
        f"'{METRIC_NAMES[column]}', {column}" for column in RESULT_COLUMNS
    )
    stack_expr = f"stack({len(RESULT_COLUMNS)}, {stack_args}) AS (name, metric_value)"
    return summaries.selectExpr(*RUN_KEY, stack_expr)


def artifact_catalog(runs: DataFrame) -> DataFrame:
    """Return the run files to log as artifacts, with their ``kind`` and ``artifact_path``."""
    kind_expr = f"""
        CASE WHEN name = 'results.csv' THEN 'results'
             WHEN name = 'weights/best.pt' THEN 'weights'
             WHEN contains(name, '/') THEN NULL
             WHEN name IN {TRAINING_PLOTS} THEN 'training_plots'
             WHEN startswith(name, 'val_batch') AND endswith(name, '.jpg') THEN 'val_examples' END
    """
    path_expr = """
        IF(kind IN ('results', 'weights'), substring_index(name, '/', -1), concat(kind, '/', name))
    """
    artifacts = runs.withColumn("kind", F.expr(kind_expr)).filter("kind IS NOT NULL")
    with_paths = artifacts.withColumn("artifact_path", F.expr(path_expr))
    content_cols = {"file_text"} & set(runs.columns)
    return with_paths.select(
        "file_path", *RUN_KEY, "kind", "artifact_path", *content_cols
    )


def get_latest_version(
    registry: DataFrame, artifacts: DataFrame, model_name: str
) -> DataFrame:
    """Return a model's highest ``version`` that has weights, if any, with the weights artifact."""
    weights = artifacts.filter(
        (F.col("model_name") == model_name) & (F.col("kind") == "weights")
    )
    servable = registry.select(*RUN_KEY, "version").join(
        weights.drop("file_text"), RUN_KEY
    )
    return servable.orderBy(F.desc("version"), "run_id").limit(1)


def version_tags(static_tags: Mapping[str, str] = VERSION_TAGS) -> Column:
    """Return a map of the static tags and the row's ``params`` listed in ``TAGGED_PARAMS``."""
    param_tags = F.expr(
        f"map_filter(coalesce(params, map()), (key, value) -> key IN {TAGGED_PARAMS})"
    )
    return F.map_concat(
        F.create_map(*[F.lit(x) for entry in static_tags.items() for x in entry]),
        param_tags,
    )


def assign_next_versions(
    new_runs: DataFrame, registry: DataFrame, threshold: float = PROMOTION_THRESHOLD
) -> DataFrame:
    """Assign each new run summary the next ``version`` of its model and a ``stage``.

    Runs are versioned in completion order. Promotion depends only on the run's own score: earlier
    versions are neither compared nor demoted.
    """
    numbered = add_row_numbers(
        new_runs, ["model_name"], ["modified_at", "run_id"], "place"
    )
    max_versions = registry.groupBy("model_name").agg(F.expr("max(version) AS highest"))
    return (
        numbered.join(prepare_for_skew_join(max_versions), "model_name", "left")
        .withColumns(
            {
                "version": F.expr("coalesce(highest, 0) + place"),
                "stage": F.when(passes_gate(threshold), "Production").otherwise("None"),
            }
        )
        .drop("place", "highest")
    )


def metric_history(logs: DataFrame) -> DataFrame:
    """Explode each valid metric log into one row per value, numbered from 1; NaN becomes null."""
    exploded = logs.selectExpr(
        *TRACKED_RUN_KEY,
        "size(history) AS n",
        "posexplode(IF(problem IS NULL, history, NULL))",
    )
    return exploded.selectExpr(
        *TRACKED_RUN_KEY,
        "pos + 1 AS row_no",
        "nanvl(col, NULL) AS map50",
        "pos + 1 = n AS is_final",
    )


def aggregate_run_scores_and_weights(run_records: DataFrame) -> DataFrame:
    """Return each tracked run's latest score and its weights path. Supports streaming input."""
    return run_records.groupBy(*TRACKED_RUN_KEY).agg(
        F.expr("max_by(map50, logged_at) AS map50"),
        F.expr("max(weights_path) AS weights_path"),
    )


def _filter_servable(runs: DataFrame) -> DataFrame:
    servable = runs.filter("map50 IS NOT NULL AND weights_path IS NOT NULL")
    return servable.withColumn("deficit", F.expr("-map50"))


def best_run(runs: DataFrame, fallback_path: str = DEFAULT_WEIGHTS_PATH) -> DataFrame:
    """Return one row: the top-scoring aggregated run that has weights, or the fallback path."""
    summary = _filter_servable(runs).selectExpr(
        "min(struct(deficit, experiment_id, run_id, map50, weights_path)) AS best",
        "count(*) AS n_qualified",
    )
    best = summary.select("best.*", "n_qualified").drop("deficit")
    return best.fillna(fallback_path, ["weights_path"])


def best_run_per_experiment(runs: DataFrame) -> DataFrame:
    """Return the top-scoring servable run per experiment from the aggregated runs."""
    best = first_by(_filter_servable(runs), ["experiment_id"], ["deficit", "run_id"])
    return best.selectExpr(
        *TRACKED_RUN_KEY, "map50", "weights_path", "n_rows AS n_qualified"
    )
