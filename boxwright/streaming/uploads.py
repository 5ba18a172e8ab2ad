"""Streaming inference on uploads that arrive as table rows or as image files in a folder.

Only ids and names go through streaming state and joins. Image bytes are read as late as possible,
by the task that scores them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwright.functions.boxes import has_coordinates
from boxwright.functions.classes import MIN_CONFIDENCE
from boxwright.functions.paths import base_name, stem
from boxwright.imaging.codec import Decoders
from boxwright.imaging.detector import ModelLoader
from boxwright.operators import uploads as upload_ops
from boxwright.operators.drawing import attach_annotations
from boxwright.operators.pictures import filter_readable
from boxwright.runtime import run_concurrently, materialize, rebalance_scan
from boxwright.sinks.buckets import RepeatedLookup
from boxwright.sinks.feedback import FeedbackLog
from boxwright.sinks.stores import AppendOnlyStore
from boxwright.sinks.tables import write_report
from boxwright.sources.files import folder_object_store, is_skipped_by_spark
from boxwright.sources.headed_csv import source_path
from boxwright.sources.listing import list_folder
from boxwright.storage import FileTarget, claim_folder, to_absolute_path, escape_glob
from boxwright.streaming.arrivals import BYTES_PER_BATCH, FileArrivalLog
from boxwright.streaming.batches import has_batch, start_stream, write_batch
from boxwright.workers import WorkerCachedLoader

_RESPONSE_LOG_SCHEMA = """
    upload_id BIGINT, image_id STRING, origin STRING, n_boxes BIGINT, n_logged BIGINT,
    masked_md5 STRING, file_path STRING
"""


def stream_upload_feedback(
    uploads: DataFrame,
    labels: DataFrame,
    load_model: ModelLoader,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each upload's boxes to ``answers`` and log the model's detections, exactly once.

    ``uploads`` must be a stream read directly from Parquet files. The deduplication state keeps
    every upload id, with no watermark, so a redelivered upload is never rescored, however late it
    arrives. ``labels`` is snapshotted when the stream starts.
    """
    spark, load_model = uploads.sparkSession, WorkerCachedLoader(load_model)
    feedback_log = FeedbackLog(spark, folder)
    location_cols = ["source_path", "row_index"]
    box_lookup = RepeatedLookup(labels.filter(has_coordinates()), ["image_id"])

    def with_row_location(rows: DataFrame) -> DataFrame:
        return rows.select(
            "*", source_path().alias("source_path"), "_metadata.row_index"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_uploads = materialize(batch_df)
        paths = [
            escape_glob(path)
            for (path,) in new_uploads.select(location_cols[0]).distinct().collect()
        ]
        if not paths:
            return
        boxes = box_lookup.matching(new_uploads)
        known_images = boxes.select(
            "image_id", F.lit(True).alias("is_known")
        ).distinct()
        flags = materialize(
            new_uploads.join(known_images, "image_id", "left").select(
                *location_cols, "is_known"
            )
        )
        source_df = rebalance_scan(
            with_row_location(spark.read.schema(uploads.schema).parquet(*paths))
        )
        requests = upload_ops.uploads_to_requests(
            source_df.join(flags, location_cols).drop(*location_cols)
        )
        scored = materialize(upload_ops.score_uploads(requests, load_model))
        tables = {
            f"{folder}/answers": upload_ops.boxes_or_predictions(scored, boxes),
            f"{folder}/reports/refused_uploads": upload_ops.refused_uploads(scored),
        }
        is_replay = has_batch(f"{folder}/answers", batch_id)
        run_concurrently(
            spark,
            *[
                partial(_write_batch_if_absent, *table, batch_id)
                for table in tables.items()
            ],
        )
        _log_feedback(feedback_log, scored, is_replay)

    upload_keys = with_row_location(uploads).select(
        "upload_id", stem("file_name").alias("image_id"), *location_cols
    )
    return start_stream(
        upload_keys.dropDuplicates(["upload_id"]), process_batch, folder, interval
    )


@dataclass
class _UploadFolder:
    """An upload folder with the settings and resources needed to identify and score its files."""

    folder: str
    labels: DataFrame
    load_model: ModelLoader
    output: str
    min_confidence: float = MIN_CONFIDENCE
    identity: Mapping[str, Column] = field(default_factory=dict)
    decoders: Decoders | None = None

    def __post_init__(self):
        self._model = WorkerCachedLoader(self.load_model)
        self._boxes = RepeatedLookup(
            self.labels.filter(has_coordinates()), ["image_id"]
        )

    def named(self, files: DataFrame) -> DataFrame:
        default_identity = {
            "upload_id": F.xxhash64("file_path"),
            "file_name": base_name("file_path"),
        }
        uploads = files.select("file_path").withColumns(
            {**default_identity, **self.identity}
        )
        return uploads.withColumn("image_id", stem("file_name"))

    def score(self, uploads: DataFrame) -> DataFrame:
        request_cols = {
            "is_known": F.col("n_boxes") > 0,
            "min_confidence": F.lit(self.min_confidence),
            "selected_objects": F.lit(None).cast("array<string>"),
        }
        boxes = self._boxes.matching(uploads)
        annotated = attach_annotations(
            uploads, boxes, "upload_id", read=self._with_pictures
        )
        requests = self._with_pictures(annotated.withColumns(request_cols))
        image_target = FileTarget(
            self.output, F.format_string("annotated/%d.png", "upload_id")
        )
        return materialize(
            upload_ops.score_uploads(requests, self._model, image_target, self.decoders)
        )

    def _with_pictures(self, files: DataFrame) -> DataFrame:
        fetched = folder_object_store(self.folder, keep_missing=True)(files)
        image_data = F.when(upload_ops.is_accepted(), F.col("file_data"))
        return fetched.withColumn("image_data", image_data).drop("file_data", "error")


def serve_upload_folder(
    folder: str,
    labels: DataFrame,
    load_model: ModelLoader,
    output: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    interval: str | None = None,
    listed: DataFrame | None = None,
    **settings,
) -> StreamingQuery:
    """Process each image file that arrives in a folder or its subfolders, exactly once.

    Each file is annotated with the stored boxes matching its stem, falling back to the model's
    detections, which are logged as feedback. The result is saved as ``annotated/<upload_id>.png``
    and recorded in the response log (see ``read_response_log``). Unsupported or unreadable files
    are reported instead.

    The stream reads each path only once, so write files under a hidden name (starting with ``.``
    or ``_``) and then rename them, or retry with ``backfill_missed_uploads``. ``identity`` can
    derive the unique ``upload_id`` and the ``file_name`` from the folder-relative ``file_path``;
    they default to its hash and base name. Pass a fresh listing of the folder as ``listed`` to
    skip the stream's initial listing.
    Settings: ``min_confidence``, ``identity``, ``decoders``.
    """
    spark = labels.sparkSession
    upload_folder = _UploadFolder(folder, labels, load_model, output, **settings)
    claim_folder(output, "serve_upload_folder", folder=to_absolute_path(folder))
    feedback_log, (response_store, _) = FeedbackLog(
        spark, output
    ), _open_response_stores(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = upload_folder.score(materialize(upload_folder.named(batch_df)))
        rejected = upload_ops.refused_uploads(scored)
        is_replay = batch_id < response_store.next_load()
        _write_batch_if_absent(f"{output}/reports/refused_uploads", rejected, batch_id)
        if not is_replay:
            response_store.put(_answers(scored), batch_id)
        _log_feedback(feedback_log, scored, is_replay)

    arrival_log = FileArrivalLog(
        folder, output, read_response_log(spark, output), bytes_per_batch
    )
    arrival_log.look(listed)
    return arrival_log.start(process_batch, interval)


def read_response_log(spark: SparkSession, output: str) -> DataFrame:
    """Return a folder's response log, with one row per processed file."""
    stream_store, backfill_store = _open_response_stores(spark, output)
    return stream_store.read().unionByName(backfill_store.read())


def process_available_uploads(
    folder: str, labels: DataFrame, load_model: ModelLoader, output: str, **settings
) -> DataFrame:
    """Run ``serve_upload_folder`` on the files currently available and return the response log.

    Also reports unprocessed empty and hidden files, which the stream skips.
    """
    listed = list_folder(labels.sparkSession, folder)
    query = serve_upload_folder(
        folder, labels, load_model, output, listed=listed, **settings
    )
    query.awaitTermination()
    return _report_skipped_files(listed, output)


def backfill_missed_uploads(
    folder: str,
    labels: DataFrame,
    load_model: ModelLoader,
    output: str,
    with_hidden: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
    **settings,
) -> DataFrame:
    """Like ``process_available_uploads``, but also retry every image file that has no response.

    The stream may have read a file while it was still being written, or before its decoder was
    available. ``with_hidden`` includes files the stream always skips, such as a camera's
    ``_DSC0001.JPG``. Processed files are not reopened, and files that are still unreadable are
    listed in the ``unanswered_files`` report.
    """
    spark = labels.sparkSession
    upload_folder = _UploadFolder(folder, labels, load_model, output, **settings)
    # Share this listing with the stream so it consumes all these files and cannot reprocess them.
    listed = list_folder(spark, folder)
    serve_upload_folder(
        folder, labels, load_model, output, bytes_per_batch, listed=listed, **settings
    ).awaitTermination()

    candidates = upload_folder.named(
        listed.filter("n_bytes > 0" if with_hidden else ~is_skipped_by_spark())
    )
    unprocessed = candidates.join(
        read_response_log(spark, output), "upload_id", "left_anti"
    )
    scored = upload_folder.score(
        materialize(unprocessed.filter(upload_ops.is_accepted()))
    )
    # Write the responses last, because a file that has a response is never retried.
    FeedbackLog(spark, output).append(upload_ops.predicted_boxes(scored), "upload_id")
    write_report(upload_ops.refused_uploads(scored), output, "unanswered_files")
    _, backfill_store = _open_response_stores(spark, output)
    backfill_store.append(_answers(scored))
    return _report_skipped_files(listed, output)


def _open_response_stores(spark: SparkSession, output: str) -> list[AppendOnlyStore]:
    names = "answers", "late_answers"
    return [
        AppendOnlyStore(spark, f"{output}/{name}", _RESPONSE_LOG_SCHEMA)
        for name in names
    ]


def _answers(scored: DataFrame) -> DataFrame:
    summary_cols = {
        "origin": F.expr("IF(is_known, 'stored', 'model')"),
        "n_boxes": F.expr("n_boxes + size(detections)"),
        "n_logged": F.size("detections"),
    }
    return filter_readable(scored).withColumns(summary_cols)


def _report_skipped_files(listed: DataFrame, output: str) -> DataFrame:
    responses = read_response_log(listed.sparkSession, output)
    skipped = listed.filter(is_skipped_by_spark()).join(
        responses, "file_path", "left_anti"
    )
    report = skipped.selectExpr(
        "file_path", "IF(n_bytes = 0, 'no content', 'hidden') AS error"
    )
    write_report(report, output, "unseen_files")
    return responses


def _write_batch_if_absent(path: str, rows: DataFrame, batch_id: int) -> None:
    if not has_batch(path, batch_id):
        write_batch(rows, path, batch_id)


def _log_feedback(
    feedback_log: FeedbackLog, scored: DataFrame, is_replay: bool
) -> None:
    """Append the model's detections to the feedback log.

    Call this after writing the responses, so that only a replayed batch can already be logged.
    """
    append = feedback_log.append if is_replay else feedback_log.append_new
    append(upload_ops.predicted_boxes(scored), "upload_id")
