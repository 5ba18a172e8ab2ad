"""Jobs that read raw files directly from a directory, without importing them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.imaging.detector import ModelLoader
from boxwright.operators.runs import artifact_catalog
from boxwright.plans.crawl import CrawlStore, replay_dead_letter_media
from boxwright.plans.loading import DatasetStore, replay_dead_letters, unload_images
from boxwright.queries.inputs import open_weights_file
from boxwright.runtime import empty_dataframe, releases_scratch
from boxwright.schemas import TABLE_SCHEMAS
from boxwright.sinks.artifacts import ArtifactStore
from boxwright.sinks.tables import write_with_quarantine
from boxwright.sources.annotations import read_annotation_shards, read_labels_csv
from boxwright.sources.files import scan_media_files
from boxwright.sources.listing import list_folder
from boxwright.sources.manifests import parse_manifest_ids, read_manifest
from boxwright.sources.runs import list_run_files, run_file_relative_path
from boxwright.streaming.uploads import (
    backfill_missed_uploads,
    process_available_uploads,
)


@releases_scratch
def scan_annotation_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Parse a directory of ``.csv`` annotation shards into a table, quarantining invalid rows.

    Each shard has its own header and can be any size. IDs remain strings and malformed numbers
    become null. Returns all rows with an ``is_complete`` flag.
    """
    annotations_df = read_annotation_shards(spark, folder)
    return write_with_quarantine(
        annotations_df, f"{output}/annotations", F.col("is_complete")
    )


@releases_scratch
def scan_media_folder(
    spark: SparkSession,
    folder: str,
    downloads: str = "data",
    crawls: str = "crawl",
    **settings,
) -> DataFrame:
    """List the files each stage would read from the download and crawl subdirectories.

    No files are opened, and large directories are listed in parallel across tasks.
    Settings: ``names_per_task``, ``lister``.
    """
    files_df = list_folder(spark, folder, [downloads, crawls], **settings)
    return scan_media_files(files_df, downloads, crawls)


@releases_scratch
def archive_run_artifacts(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Copy the weights, results and plots of each ``<model_name>/<run_id>`` to an artifact store.

    Files are copied unchanged and deduplicated by content. Returns every stored artifact with its
    size and MD5 as read back, plus ``n_sharing``, the number of artifacts with the same content.
    """
    store = ArtifactStore(spark, output)
    artifacts_df = artifact_catalog(list_run_files(spark, folder))
    store.archive(artifacts_df, folder, run_file_relative_path())
    return store.verify()


@releases_scratch
def serve_upload_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    model: str | ModelLoader,
    labels: str | DataFrame | None = None,
    **settings,
) -> DataFrame:
    """Score and annotate the image files added to a directory since the last call.

    ``model`` is a weights file and ``labels`` is a label CSV; images that already have labels skip
    inference. Returns the response log, with one row per file.
    Settings: ``min_confidence``, ``bytes_per_batch``, ``identity``, ``decoders``.
    """
    return process_available_uploads(
        folder, *_resolve_serving_inputs(spark, labels, model), output, **settings
    )


@releases_scratch
def answer_missed_uploads(
    spark: SparkSession,
    folder: str,
    output: str,
    model: str | ModelLoader,
    labels: str | DataFrame | None = None,
    **settings,
) -> DataFrame:
    """Like ``serve_upload_folder``, but also backfill every image file that has no response.

    Recovers files that were read while partially written or before their decoder was installed.
    No file gets a duplicate response or log entry.
    Settings: same as that job, plus ``with_hidden`` to include names starting with ``.`` or ``_``.
    """
    return backfill_missed_uploads(
        folder, *_resolve_serving_inputs(spark, labels, model), output, **settings
    )


def _resolve_serving_inputs(
    spark: SparkSession, labels: str | DataFrame | None, model: str | ModelLoader
) -> tuple[DataFrame, ModelLoader]:
    if not isinstance(labels, DataFrame):
        empty_labels_df = empty_dataframe(spark, TABLE_SCHEMAS["vehicle_labels"])
        labels = read_labels_csv(spark, labels) if labels else empty_labels_df
    return labels, model if callable(model) else open_weights_file(model)


@releases_scratch
def compact_store(spark: SparkSession, folder: str, output: str, **layout) -> DataFrame:
    """Compact each store in a directory into one load in ``output``, dropping superseded images.

    A lookup opens one file per load, so run this once many loads have accumulated, and write later
    loads to ``output``. Returns each table's load and row counts before, and its row count after.
    Settings: ``rows_per_bucket``.
    """
    return DatasetStore(spark, folder, **layout).compact(output)


@releases_scratch
def unload_listed_images(
    spark: SparkSession, folder: str, output: str, manifest: str | DataFrame
) -> DataFrame:
    """Export the stored images listed in a manifest as files, and their labels as a single CSV.

    Only the buckets containing those images are read, so small exports from a large store are
    fast. IDs missing from the store are reported. Returns the label file as read back.
    """
    if not isinstance(manifest, DataFrame):
        manifest = parse_manifest_ids(read_manifest(spark, manifest))
    return unload_images(DatasetStore(spark, folder), manifest, output)


@releases_scratch
def replay_parked_pictures(
    spark: SparkSession, folder: str, labels: str | None = None, **settings
) -> DataFrame:
    """Replay the dead-lettered files of a directory's stores once their decoder is installed.

    Boxes for recovered images come from the ``labels`` CSV. Returns all files ever dead-lettered.
    Settings: ``decoders``, and the ``size`` and ``encoder`` of the original load.
    """
    labels_df = read_labels_csv(spark, labels) if labels else None
    return replay_dead_letters(
        DatasetStore(spark, folder), labels=labels_df, **settings
    )


@releases_scratch
def replay_parked_downloads(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Backfill a crawl store from its dead-lettered downloads that can now be decoded.

    Nothing is downloaded again. Returns all images ever dead-lettered.
    Settings: ``decoders``, and the ``size`` and ``encoder`` of the original crawl.
    """
    return replay_dead_letter_media(CrawlStore(spark, folder), **settings)
