"""Jobs that run object detection on uploads, image folders and video frames."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.classes import MIN_CONFIDENCE, TARGET_CLASSES
from boxwright.imaging.batching import TensorModelLoader, as_tensor_model
from boxwright.imaging.detector import ModelLoader, built_in_detector
from boxwright.operators import detection
from boxwright.operators.runs import artifact_catalog, get_latest_version
from boxwright.operators.videos import key_frames
from boxwright.plans import serving
from boxwright.plans.tracking import RunLog, log_training_runs
from boxwright.queries.inputs import Inputs, WeightsOpener
from boxwright.queries.sql_parts import CLASS_NAMES, HAS_CONFIDENCE
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.schemas import CORNERS
from boxwright.sources.files import scan_crawled_images, scan_images_by_id
from boxwright.sources.runs import DEFAULT_WEIGHTS_PATH, scan_registry
from boxwright.sources.tables import read_repartitioned, read_table


@releases_scratch
def serve_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | ModelLoader = DEFAULT_WEIGHTS_PATH,
    tracking: str | None = None,
) -> DataFrame:
    """Return each upload's stored boxes, or run inference and log the detections if it has none.

    Stored boxes are returned unfiltered, without running the model. Detections are filtered by the
    upload's confidence threshold and selected classes. Returns one row per box with its ``origin``.
    """
    return serving.serve_uploads(
        read_repartitioned(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "vehicle_labels"),
        Inputs(spark, data_dir).model(model, tracking),
        output or new_shared_path(spark, "serve_uploads"),
    )


@releases_scratch
def log_and_serve_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_folders: str | None = None,
    tracking: str | None = None,
    open_weights: WeightsOpener = built_in_detector,
) -> DataFrame:
    """Log the completed runs, then serve uploads with the weights of the best logged run.

    Previously logged runs are also eligible, regardless of stage. The run log is stored at
    ``tracking``, by default under ``output``. ``open_weights`` builds a model loader from the
    serialised weights. Returns the detections with the run that produced them.
    """
    output = output or new_shared_path(spark, "log_and_serve_best_model")
    inputs = Inputs(spark, data_dir)
    tracking = tracking or f"{output}/tracking"
    run_files = inputs.run_files(run_folders)
    log_training_runs(run_files, None, RunLog(spark, tracking), run_folders=run_folders)
    best_run = inputs.best_run(tracking).first()
    load_model = inputs.model_of(best_run, tracking, open_weights)
    responses = serve_uploads(spark, data_dir, f"{output}/served", load_model)
    return responses.filter("origin = 'model'").select(
        "upload_id",
        "label_name",
        "confidence",
        *CORNERS,
        F.lit(best_run.experiment_id).cast("string").alias("model_name"),
        F.lit(best_run.run_id).cast("string").alias("run_id"),
        F.lit(best_run.map50).cast("double").alias("map50"),
    )


@releases_scratch
def predict_validation_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | ModelLoader = DEFAULT_WEIGHTS_PATH,
    folder: str = "dataset/images/val",
) -> DataFrame:
    """Run inference on the validation images and save annotated copies.

    No confidence threshold is applied. An image with no detections yields one row with null
    detection columns.
    """
    return serving.predict_and_annotate(
        scan_images_by_id(read_repartitioned(spark, data_dir, "image_files"), folder),
        Inputs(spark, data_dir).model(model),
        output or new_shared_path(spark, "predict_validation_images"),
    )


@releases_scratch
def score_with_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "crawl",
    **settings,
) -> DataFrame:
    """Score the crawled images with the weights of the best tracked run.

    Returns the detections that meet the confidence threshold, with the ``weights_path`` used.
    Settings: ``min_confidence``.
    """
    weights_path = Inputs(spark, data_dir).best_run().first().weights_path
    detections = serving.score_images(
        scan_crawled_images(read_repartitioned(spark, data_dir, "image_files"), folder),
        Inputs(spark, data_dir).model(weights_path),
        output or new_shared_path(spark, "score_with_best_model"),
        **settings,
    )
    return detections.withColumn("weights_path", F.lit(weights_path))


def _built_in_network(weights: bytes) -> TensorModelLoader:
    return as_tensor_model(built_in_detector(weights))


@releases_scratch
def score_store_in_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    tracking: str | None = None,
    model_name: str = "road_detector",
    open_network: Callable[[bytes], TensorModelLoader] = _built_in_network,
    **settings,
) -> DataFrame:
    """Run batch inference on the whole image store with a model's latest registered weights.

    The registry is read from the run log at ``tracking`` if given, otherwise from ``text_files``.
    If no version has weights, the default weights are used. ``open_network`` receives the
    serialised weights, and each worker loads the model once. Returns the detections that meet the
    confidence threshold, in normalised coordinates.
    Settings: ``batch_size``, ``size``, ``min_confidence``.
    """
    inputs = Inputs(spark, data_dir)
    if log := tracking and RunLog(spark, tracking):
        registry = log.versions.read()
        artifacts = log.weights()
    else:
        registry = scan_registry(read_table(spark, data_dir, "text_files"))
        artifacts = artifact_catalog(inputs.run_files()).filter("file_text IS NOT NULL")
    latest = get_latest_version(registry, artifacts, model_name).select(
        "version", "file_path"
    )
    version, path = latest.first() or (None, DEFAULT_WEIGHTS_PATH)
    weights = (
        log.read_weights(path) if log and version else inputs.weights(path).encode()
    )
    output = output or new_shared_path(spark, "score_store_in_batches")
    images = inputs.stored_images(store)
    load_model = open_network(weights)
    detections = serving.score_store(
        images, load_model, model_name, version, output, **settings
    )
    return detections.drop("model_name")


@releases_scratch
def detect_in_video_frames(
    spark: SparkSession,
    data_dir: str,
    model: str | ModelLoader = DEFAULT_WEIGHTS_PATH,
    min_confidence: float = MIN_CONFIDENCE,
    chosen: Sequence[str] = TARGET_CLASSES,
) -> DataFrame:
    """Detect vehicles in the key frames of every video.

    Frames are scored in the same partition as their video, and no output is written.
    """
    frames = key_frames(read_repartitioned(spark, data_dir, "videos")).filter(
        "image_data IS NOT NULL"
    )
    load_model = Inputs(spark, data_dir).model(model)
    detections = detection.detect_objects(frames, load_model).selectExpr(
        "video_id", "frame_no", "frame_index", "inline(detections)"
    )
    return detection.filter_detections(detections, min_confidence, chosen).drop(
        "class_id"
    )


@releases_scratch
def filter_detections(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = MIN_CONFIDENCE,
    chosen: Sequence[str] = ("car", "bus", "taxi"),
) -> DataFrame:
    """Filter raw detections by confidence and class, returning labelled integer pixel boxes.

    An empty ``chosen`` keeps every class in the class index. Overlapping boxes are not merged.
    """
    detections = detection.postprocess_detections(
        read_table(spark, data_dir, "model_detections")
    )
    filtered = detection.filter_detections(detections, min_confidence, chosen)
    return filtered.select(
        "detection_id", "model_id", "image_id", "label_name", "confidence", *CORNERS
    )


FILTER_DETECTIONS_SQL = f"""
    SELECT detection_id, model_id, image_id, {CLASS_NAMES}[class_id + 1] AS label_name, confidence,
           trunc(x1)::INT AS x1, trunc(y1)::INT AS y1, trunc(x2)::INT AS x2, trunc(y2)::INT AS y2
    FROM model_detections
    WHERE class_id IN (0, 1, 3) AND confidence >= 0.5 AND {HAS_CONFIDENCE}
"""
