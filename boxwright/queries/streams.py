"""Streaming jobs that process all available input and return the resulting state.

When rerun with the same ``output``, each job resumes and processes only newly added files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boxwright.functions.classes import TARGET_CLASSES
from boxwright.imaging.detector import ModelLoader
from boxwright.operators.classes import filter_by_class, resolve_classes
from boxwright.operators.fetching import Fetcher
from boxwright.queries.inputs import Inputs
from boxwright.queries.runs import SERVABLE_RUNS_SQL
from boxwright.queries.sql_parts import TARGET_BOXES
from boxwright.runtime import new_shared_path, releases_scratch
from boxwright.schemas import COORDINATES
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sources.files import scan_downloaded_images
from boxwright.sources.runs import DEFAULT_WEIGHTS_PATH
from boxwright.sources.tables import read_table, stream_table
from boxwright.streaming import reports, stores, uploads


@releases_scratch
def stream_upload_feedback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | ModelLoader = DEFAULT_WEIGHTS_PATH,
) -> DataFrame:
    """Score uploads as they arrive and return the feedback log.

    Applies the same rules as ``serve_uploads``. Each upload is logged exactly once, even with
    duplicate or late delivery.
    """
    output = output or new_shared_path(spark, "stream_upload_feedback")
    uploads.stream_upload_feedback(
        stream_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "vehicle_labels"),
        Inputs(spark, data_dir).model(model),
        output,
    ).awaitTermination()
    columns = [
        "upload_id",
        "image_id",
        "source",
        "label_name",
        "confidence",
        *COORDINATES,
    ]
    return FeedbackLog(spark, output).read("upload_id").select(columns)


@releases_scratch
def stream_image_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str = "data",
    **settings,
) -> DataFrame:
    """Upsert files into the image store as they arrive, keeping the latest readable one per image.

    Bytes are stored unmodified. Returns each image with its source file path, which is null if the
    initial image has not been replaced. Files with no available decoder are quarantined until a
    later run provides one.
    Settings: ``decoders``.
    """
    output = output or new_shared_path(spark, "stream_image_store")
    initial_images = Inputs(spark, data_dir).initial("stored_images")
    store = stores.open_live_image_store(spark, output, initial_images)
    images = scan_downloaded_images(
        stream_table(spark, data_dir, "image_files"), folder
    )
    stores.stream_image_store(images, store, output, **settings).awaitTermination()
    return store.read().select("image_id", "file_path", "data_md5")


@releases_scratch
def stream_search_downloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: Fetcher | str = "recorded",
    **settings,
) -> DataFrame:
    """Download image search results as they arrive, deduplicating by URL.

    Only the top results of each search are fetched, and only readable images are stored. Returns
    the store without the image bytes. Images with no available decoder are quarantined until a
    later run provides one.
    Settings: ``limit``, ``decoders``.
    """
    output = output or new_shared_path(spark, "stream_search_downloads")
    stores.stream_search_downloads(
        stream_table(spark, data_dir, "search_responses"),
        Inputs(spark, data_dir).fetcher(fetch),
        output,
        **settings,
    ).awaitTermination()
    return stores.open_download_store(spark, output).read().drop("image_data")


@releases_scratch
def stream_class_balance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    targets: Sequence[str] = TARGET_CLASSES,
) -> DataFrame:
    """Update the counts and weights of the target classes as annotations arrive.

    Useful for monitoring annotation progress per class. Returns the latest report.
    """
    output = output or new_shared_path(spark, "stream_class_balance")
    target_classes = resolve_classes(
        read_table(spark, data_dir, "class_descriptions"), targets
    )
    boxes = filter_by_class(
        stream_table(spark, data_dir, "box_annotations"), target_classes
    )
    reports.stream_class_balance(boxes, output, targets).awaitTermination()
    return reports.open_class_balance_report(spark, output).latest()


STREAM_CLASS_BALANCE_SQL = f"""
    WITH {TARGET_BOXES}
    SELECT class_name, count(*) AS n_boxes, count(DISTINCT image_id) AS n_images,
           count(DISTINCT image_id) FILTER (n_classes = 1) AS n_exclusive,
           sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM (SELECT *, count(DISTINCT class_name) OVER (PARTITION BY image_id) AS n_classes
          FROM target_boxes)
    GROUP BY class_name
"""


@releases_scratch
def stream_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the best servable run of each experiment as logs and weights arrive.

    Applies the same rules as ``select_best_model``. A run becomes eligible once both files have
    arrived, in either order.
    """
    output = output or new_shared_path(spark, "stream_best_model")
    files = stream_table(spark, data_dir, "text_files")
    reports.stream_best_model(files, output).awaitTermination()
    return reports.open_best_model_report(spark, output).latest()


STREAM_BEST_MODEL_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY experiment_id) AS n_qualified FROM ({SERVABLE_RUNS_SQL})
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY map50 DESC, run_id) = 1
"""
