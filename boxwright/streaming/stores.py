"""Streaming jobs that update image stores as files and search responses arrive.

Images with no available decoder go to a dead-letter queue. The queue is replayed whenever a stream
starts, so they are stored as soon as the stream is restarted with the required decoder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwright.counting import RunCounters, materialize_with_count
from boxwright.imaging.codec import Decoders
from boxwright.operators.fetching import MAX_DOWNLOADS_PER_SEARCH, Fetcher
from boxwright.operators.pictures import (
    validate_images,
    fingerprint_pictures,
    filter_readable,
    unreadable,
)
from boxwright.operators.skew import deduplicate_by_key, last_by, bloom_prefilter
from boxwright.runtime import run_concurrently, materialize, rebalance_scan
from boxwright.sinks.buckets import BucketSpec
from boxwright.sinks.parking import DEAD_LETTER_COUNT_EXPR, DeadLetterQueue
from boxwright.sinks.stores import ImageStore, BucketedStore
from boxwright.sources.searches import search_result_urls
from boxwright.streaming.batches import start_stream, write_batch

_FILE_VERSION_COLUMNS = ["modified_at", "file_path"]
_FILE_METADATA_SCHEMA = "file_path STRING, modified_at TIMESTAMP_NTZ"


def open_live_image_store(
    spark: SparkSession, folder: str, initial: DataFrame | None = None
) -> ImageStore:
    """Open an image store that tracks the source file of each image."""
    return ImageStore(spark, f"{folder}/images", initial, _FILE_METADATA_SCHEMA)


def stream_image_store(
    pictures: DataFrame,
    store: ImageStore,
    folder: str,
    interval: str | None = None,
    decoders: Decoders | None = None,
) -> StreamingQuery:
    """Upsert incoming image files, unmodified, into a store from ``open_live_image_store``.

    A readable file replaces the stored image based on modification time, not arrival order, so
    late files and replayed batches cannot revert an update.
    """
    spark = pictures.sparkSession
    dlq = DeadLetterQueue(
        spark,
        folder,
        f"image_id STRING, {_FILE_METADATA_SCHEMA}",
        _FILE_VERSION_COLUMNS,
    )

    def upsert_latest(readable: DataFrame, files: DataFrame) -> None:
        stored = store.describe(readable).select(
            "image_id", F.struct(*_FILE_VERSION_COLUMNS).alias("held")
        )
        latest, n_latest = materialize_with_count(
            last_by(
                readable.select("image_id", *_FILE_VERSION_COLUMNS),
                ["image_id"],
                _FILE_VERSION_COLUMNS,
            )
            .join(stored, "image_id", "left")
            .filter(
                F.isnull("held") | (F.struct(*_FILE_VERSION_COLUMNS) > F.col("held"))
            )
        )
        updates = deduplicate_by_key(
            files.join(latest, _FILE_VERSION_COLUMNS, "left_semi"), "image_id"
        )
        store.upsert(updates, n_latest)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.gather_small_loads()
        validated, counters = (
            validate_images(rebalance_scan(batch), decoders=decoders),
            RunCounters(),
        )
        validated = materialize(
            counters.watch(validated, parked=DEAD_LETTER_COUNT_EXPR)
        )
        failures = unreadable(validated, *_FILE_VERSION_COLUMNS)
        run_concurrently(
            spark,
            lambda: upsert_latest(filter_readable(validated), batch),
            lambda: write_batch(
                failures, f"{folder}/reports/unreadable_files", batch_id
            ),
        )
        if counters["parked"]:
            failed_files = bloom_prefilter(batch, failures, "file_path").join(
                failures, _FILE_VERSION_COLUMNS
            )
            dlq.park(deduplicate_by_key(materialize(dlq.among(failed_files)), "ticket"))

    decode = partial(fingerprint_pictures, keep_data=True, decoders=decoders)
    dlq.replay(decode, lambda recovered: upsert_latest(recovered, recovered))
    return start_stream(pictures, process_batch, folder, interval)


def open_download_store(spark: SparkSession, folder: str) -> BucketedStore:
    """Open the store of downloaded images, keyed by URL."""
    schema = "url STRING, width INT, height INT, data_md5 STRING, image_data BINARY"
    return BucketedStore(spark, f"{folder}/images", schema, BucketSpec(["url"]))


def stream_search_downloads(
    searches: DataFrame,
    fetch: Fetcher,
    folder: str,
    limit: int = MAX_DOWNLOADS_PER_SEARCH,
    interval: str | None = None,
    decoders: Decoders | None = None,
) -> StreamingQuery:
    """Download the first ``limit`` hits of each search and store the readable images.

    Read the results with ``open_download_store``. Stored URLs are not fetched again; a failed URL
    is retried the next time it appears.
    """
    spark = searches.sparkSession
    store = open_download_store(spark, folder)
    dlq = DeadLetterQueue(spark, folder, "url STRING", ["url"])

    def insert_recovered(recovered: DataFrame) -> None:
        store.append(deduplicate_by_key(materialize(store.unknown(recovered)), "url"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        urls = (
            search_result_urls(batch)
            .filter(f"hit_no <= {limit}")
            .select("url")
            .distinct()
        )
        store.gather_small_loads()
        responses = fetch(store.unknown(materialize(urls)))
        downloads = responses.withColumnRenamed("payload", "image_data")
        validated, counters = (
            validate_images(downloads, keep_data=True, decoders=decoders),
            RunCounters(),
        )
        validated = materialize(
            counters.watch(validated, parked=DEAD_LETTER_COUNT_EXPR)
        )
        failures = validated.filter("error IS NOT NULL").selectExpr(
            "url", "IF(outcome = 'ok', error, outcome) AS problem"
        )
        run_concurrently(
            spark,
            lambda: store.append(
                filter_readable(validated).selectExpr(
                    "*", "md5(image_data) AS data_md5"
                )
            ),
            lambda: write_batch(failures, f"{folder}/reports/failures", batch_id),
        )
        if counters["parked"]:
            dlq.park(dlq.among(validated))

    decode = partial(fingerprint_pictures, keep_data=True, decoders=decoders)
    dlq.replay(decode, insert_recovered)
    return start_stream(searches, process_batch, folder, interval)
