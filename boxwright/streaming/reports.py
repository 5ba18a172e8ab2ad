"""Reports republished after each micro-batch. ``AppendOnlyStore.latest`` reads the current one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwright.counting import materialize_with_count
from boxwright.functions.classes import TARGET_CLASSES, class_name_of
from boxwright.operators.runs import (
    best_run_per_experiment,
    aggregate_run_scores_and_weights,
)
from boxwright.operators.skew import last_by
from boxwright.operators.statistics import with_class_weights
from boxwright.sinks.buckets import NARROW_ROWS_PER_BUCKET, BucketSpec
from boxwright.sinks.stores import BucketedStore, AppendOnlyStore
from boxwright.sources.runs import TRACKED_RUN_KEY, scan_metrics_and_weights
from boxwright.streaming.batches import start_stream

_COUNT_COLUMNS = ("n_boxes", "n_images", "n_exclusive")
_RUN_HISTORY_SCHEMA = (
    "experiment_id STRING, run_id STRING, map50 DOUBLE, weights_path STRING"
)


def open_class_balance_report(spark: SparkSession, folder: str) -> AppendOnlyStore:
    """Open the report written by ``stream_class_balance``."""
    schema = "class_name STRING, n_boxes BIGINT, n_images BIGINT, n_exclusive BIGINT, weight DOUBLE"
    return AppendOnlyStore(spark, f"{folder}/class_balance", schema)


def stream_class_balance(
    boxes: DataFrame,
    folder: str,
    target_classes: Sequence[str] = TARGET_CLASSES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the box, image and exclusive-image counts and the weight of each target class.

    The streaming state holds each image's box count per class. It has no watermark because a late
    box can make an image non-exclusive. Each batch contains the new boxes and their images' updated
    counts, and applies the delta to the previous report, so its cost does not grow with history.
    """
    report = open_class_balance_report(boxes.sparkSession, folder)
    class_names = sorted({target.lower() for target in target_classes})
    counts = F.array(*[F.count_if(F.col("class_name") == name) for name in class_names])
    new_boxes = boxes.select("image_id", "class_name")
    state = new_boxes.groupBy("image_id").agg(counts.alias("after"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updated_counts = F.array(
            *[F.max(F.get("after", i)) for i in range(len(class_names))]
        )
        images = batch.groupBy("image_id").agg(
            counts.alias("arrived"), updated_counts.alias("after")
        )
        totals = (
            _compute_class_deltas(images, class_names)
            .unionByName(report.latest(before=batch_id).drop("weight"))
            .groupBy("class_name")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        report.put(with_class_weights(totals.filter("n_boxes > 0")), batch_id)

    state_and_boxes = state.unionByName(new_boxes, allowMissingColumns=True)
    return start_stream(state_and_boxes, process_batch, folder, interval, mode="update")


def _compute_class_deltas(images: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Return deltas per image and class from batch (``arrived``) and total (``after``) counts."""
    per_class = images.selectExpr(
        "aggregate(after, 0L, (total, n) -> total + n) AS all_after",
        "aggregate(arrived, 0L, (total, n) -> total + n) AS all_arrived",
        "posexplode(arrays_zip(arrived, after)) AS (position, own)",
    )
    was_present = F.expr("own.after > own.arrived")
    was_exclusive = was_present & F.expr(
        "own.after - own.arrived = all_after - all_arrived"
    )
    is_present = F.expr("own.after > 0")
    is_exclusive = is_present & F.expr("own.after = all_after")
    return per_class.select(
        class_name_of("position", class_names).alias("class_name"),
        F.col("own.arrived").alias("n_boxes"),
        (is_present.cast("int") - was_present.cast("int")).alias("n_images"),
        (is_exclusive.cast("int") - was_exclusive.cast("int")).alias("n_exclusive"),
    )


def open_best_model_report(spark: SparkSession, folder: str) -> AppendOnlyStore:
    """Open the report written by ``stream_best_model``."""
    schema = """
        experiment_id STRING, run_id STRING, map50 DOUBLE, weights_path STRING, n_qualified BIGINT
    """
    return AppendOnlyStore(spark, f"{folder}/best_models", schema)


def stream_best_model(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the best servable run of each experiment as metric logs and weights arrive.

    The streaming state holds one small row per run, with no watermark because either file may
    arrive arbitrarily late. Each batch contains only the changed runs. A newer log can lower a
    run's score, so the affected experiments are re-ranked while the others keep their rows.
    """
    report = open_best_model_report(files.sparkSession, folder)
    bucket_spec = BucketSpec(["experiment_id"], NARROW_ROWS_PER_BUCKET)
    history = BucketedStore(
        files.sparkSession, f"{folder}/run_history", _RUN_HISTORY_SCHEMA, bucket_spec
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed, n_changed = materialize_with_count(batch)
        history.put(changed, batch_id, n_changed)
        history.gather_small_loads()
        latest_runs = last_by(
            history.matching(changed), TRACKED_RUN_KEY, ["added_in"]
        ).drop("n_rows")
        unchanged = report.latest(before=batch_id).join(
            changed, "experiment_id", "left_anti"
        )
        report.put(
            best_run_per_experiment(latest_runs).unionByName(unchanged), batch_id
        )

    runs = aggregate_run_scores_and_weights(scan_metrics_and_weights(files))
    return start_stream(runs, process_batch, folder, interval, mode="update")
