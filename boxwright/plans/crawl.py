"""Crawl pipelines that turn saved searches into downloaded images and video frames.

Each distinct URL and video is fetched and decoded once, however many searches reference it. Quotas
and deduplication are resolved on the search hits alone, and image bytes are joined in last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.counting import RunCounters, materialize_with_count
from boxwright.functions.paths import (
    download_name,
    file_name,
    frame_name,
    join_path,
    video_name,
)
from boxwright.imaging.codec import Decoders, encode_png
from boxwright.operators.fetching import (
    MAX_DOWNLOADS_PER_SEARCH,
    Fetcher,
    RequestFn,
    make_attempt_fn,
    fetch_until_quota,
    assign_download_file_names,
    recorded_attempt,
    with_fetch_outcome,
)
from boxwright.operators.pacing import RateLimit, fetch_rate_limited
from boxwright.operators.pictures import (
    CRAWL_SIZE,
    Encoder,
    validate_images,
    fingerprint_pictures,
    filter_readable,
    resize_pictures,
)
from boxwright.operators.skew import (
    ROWS_PER_LANE,
    prepare_for_skew_join,
    first_by,
    bloom_prefilter,
    salted_join,
)
from boxwright.operators.videos import (
    FRAMES_PER_VIDEO,
    VIDEOS_PER_SEARCH,
    VideoReader,
    extract_key_frames_from_files,
)
from boxwright.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    releases_scratch,
    target_task_count,
)
from boxwright.sinks.buckets import BucketSpec
from boxwright.sinks.files import write_files_lazily
from boxwright.sinks.parking import DEAD_LETTER_COUNT_EXPR, DeadLetterQueue
from boxwright.sinks.stores import BucketedStore, AppendOnlyStore
from boxwright.sinks.tables import write_report, write_table
from boxwright.sources.files import read_files, list_video_files
from boxwright.sources.searches import (
    parse_searches,
    explode_search_hits,
    search_result_urls,
)
from boxwright.storage import FileTarget, claim_folder

TEST_VIDEOS_PER_SEARCH = 5
CRAWL_KEY = ["query_text", "image_id"]
CRAWLED_MEDIA_SCHEMA = """
    query_text STRING, image_id STRING, search_id BIGINT, origin STRING, width INT, height INT,
    image_data BINARY
"""
VIDEO_FRAMES_SCHEMA = """
    image_id STRING, file_name STRING, frame_no INT, frame_index BIGINT, frame_md5 STRING,
    width INT, height INT, image_data BINARY
"""
REQUEST_LOG_SCHEMA = """
    url STRING, host STRING, turn BIGINT, start_ms BIGINT, end_ms BIGINT, outcome STRING,
    n_bytes BIGINT, payload BINARY
"""

_SEARCH_ORDER = ["searched_at", "search_id"]
_SOURCE_KEY = ["media", "origin"]
# A downloaded image is treated as frame 0 of its URL.
_IMAGE_KEY = [*_SOURCE_KEY, "frame_no"]
# Counter predicates over downloads and frames. Each row is weighted by its number of search hits.
_MEDIA_COUNTERS = {
    "hits": "media = 'images'",
    "failed": "media = 'images' AND outcome != 'ok'",
    "unreadable": "media = 'images' AND outcome = 'ok' AND error IS NOT NULL",
    "videos": "media = 'videos' AND coalesce(frame_no, 1) = 1",
    "skipped": "media = 'videos' AND outcome != 'ok'",
    "frames": "media = 'videos' AND error IS NULL",
}
_PENDING_KEYS_SCHEMA = """
    ticket STRING, query_text STRING, image_id STRING, searched_at TIMESTAMP_NTZ, search_id BIGINT
"""


class CrawlStore:
    """A folder holding the crawled ``images`` table and its dead-letter queue, ``letters``.

    A dead-lettered image's bytes are stored once, and ``claims`` records its candidate keys.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_schema = "media STRING, origin STRING, frame_no INT"
        self.images = BucketedStore(
            spark, f"{folder}/images", CRAWLED_MEDIA_SCHEMA, BucketSpec(CRAWL_KEY)
        )
        self.letters = DeadLetterQueue(spark, folder, key_schema, _IMAGE_KEY)
        self.claims = AppendOnlyStore(spark, f"{folder}/claims", _PENDING_KEYS_SCHEMA)

    def park(self, media: DataFrame, hits: DataFrame) -> None:
        """Send validated media that have no decoder to the dead-letter queue.

        ``claims`` is written first, so no dead letter is ever queued without its candidate keys.
        """
        dead_letters = self.letters.among(media)
        key = [*CRAWL_KEY, "ticket"]
        candidates = _candidate_images(hits, dead_letters.select(*_IMAGE_KEY, "ticket"))
        self.claims.insert_new(
            materialize(first_by(candidates, key, _SEARCH_ORDER)), key
        )
        self.letters.park(dead_letters)


def _candidate_images(hits: DataFrame, images: DataFrame) -> DataFrame:
    """Join hits to their images and derive ``image_id`` from the hit and frame numbers."""
    image_id = F.when(F.expr("media = 'images'"), download_name("hit_no")).otherwise(
        frame_name(video_name("hit_no"), "frame_no")
    )
    return hits.join(images, _SOURCE_KEY).withColumn("image_id", image_id)


def _image_hits(hits: DataFrame) -> DataFrame:
    return hits.filter("media = 'images'").withColumnRenamed("origin", "url")


def _responses_to_downloads(responses: DataFrame, *extra_columns: str) -> DataFrame:
    key_exprs = "'images' AS media", "url AS origin", "0 AS frame_no"
    return responses.selectExpr(
        *key_exprs, "outcome", "payload AS image_data", *extra_columns
    )


def _count_hits_per_source(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_SOURCE_KEY).agg(F.count("*").alias("n_hits"))


def _frames_for_hits(hits: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the key frames of the videos in ``hits``, prefiltering to avoid shuffling the rest."""
    videos = _count_hits_per_source(hits.filter("media = 'videos'"))
    filtered_frames = bloom_prefilter(
        frames.withColumnRenamed("video_id", "origin"), videos, "origin"
    )
    repartitioned = videos.repartition(target_task_count(hits.sparkSession), "origin")
    return repartitioned.join(filtered_frames, "origin", "left").fillna(
        "unknown_video", ["outcome"]
    )


def _fetch_media(hits: DataFrame, fetch: Fetcher, frames: DataFrame) -> DataFrame:
    """Return every download and key frame referenced by ``hits``, with its ``outcome``."""
    downloads = _responses_to_downloads(
        fetch(_image_hits(_count_hits_per_source(hits)).select("url", "n_hits")),
        "n_hits",
    )
    return _frames_for_hits(hits, frames).unionByName(
        downloads, allowMissingColumns=True
    )


def _hits_to_fetch(
    parsed_searches: DataFrame, n_downloads: int, n_videos: int
) -> DataFrame:
    return explode_search_hits(parsed_searches).filter(
        f"hit_no <= IF(media = 'images', {n_downloads}, {n_videos})"
    )


def _report_failures(media: DataFrame, output: str) -> None:
    failed = media.filter("outcome != 'ok' OR error IS NOT NULL")
    problem_expr = "IF(outcome = 'ok', error, outcome) AS problem"
    write_report(failed.selectExpr(*_IMAGE_KEY, problem_expr), output, "failures")


def _with_reference_counts(
    references: DataFrame, media: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add each image's reference count, ``n_uses``, to both sides and drop unreferenced images."""
    ref_counts = materialize(
        references.groupBy(*_IMAGE_KEY).agg(F.count("*").alias("n_uses"))
    )
    return references.join(ref_counts, _IMAGE_KEY), media.select(
        *_IMAGE_KEY, "image_data"
    ).join(ref_counts, _IMAGE_KEY)


def _save_images(
    named_hits: DataFrame, media: DataFrame, output: str, path: Column
) -> DataFrame:
    files = salted_join(
        *_with_reference_counts(named_hits, media), _IMAGE_KEY, "n_uses"
    )
    files = files.withColumn("image_data", F.expr("coalesce(image_data, X'')"))
    return write_table(
        write_files_lazily(files, FileTarget(output, path), "image_data"),
        f"{output}/saved",
    )


def fetch_urls(searches: DataFrame, fetch: Fetcher, output: str) -> DataFrame:
    """Fetch each distinct URL in the image searches and write the ``responses`` table."""
    urls = search_result_urls(searches).groupBy("url").agg(F.count("*").alias("n_hits"))
    return write_table(fetch(urls), f"{output}/responses").selectExpr(
        "url",
        "n_hits",
        "outcome",
        "BIGINT(length(payload)) AS n_bytes",
        "md5(payload) AS payload_md5",
    )


def crawl_with_host_pace(
    searches: DataFrame,
    response_source: RequestFn | DataFrame,
    output: str,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch each distinct image search URL, rate limited and in discovery order per host.

    ``response_source`` is either a request function or a table of recorded responses, each of which
    advances its host's clock by the recorded duration. Payloads and timings are appended to the
    ``requests`` table after each round, and a rerun fetches only the URLs missing from it.
    Returns that table without the payloads.
    """
    request_log = AppendOnlyStore(
        searches.sparkSession, f"{output}/requests", REQUEST_LOG_SCHEMA
    )
    order_by = [*_SEARCH_ORDER, "hit_no"]
    is_recorded = isinstance(response_source, DataFrame)
    hits = _image_hits(
        explode_search_hits(parse_searches(searches.filter("media = 'images'")))
    )
    urls = first_by(hits.select("url", *order_by), ["url"], order_by).join(
        request_log.read(), "url", "left_anti"
    )
    if is_recorded:
        urls = urls.join(response_source.drop("payload"), "url", "left")

    def log_responses(responses: DataFrame) -> DataFrame:
        if is_recorded:
            responses = materialize(responses.drop("payload"))
            payloads = bloom_prefilter(
                response_source.select("url", "payload"), responses, "url"
            )
            responses = responses.join(payloads, "url", "left")
        log_entries = with_fetch_outcome(responses).withColumn(
            "n_bytes", F.length("payload")
        )
        return request_log.put(log_entries, request_log.next_load())

    attempt_fn = recorded_attempt if is_recorded else make_attempt_fn(response_source)
    fetch_rate_limited(
        materialize(urls),
        attempt_fn,
        rate_limit,
        order_by,
        request_log.read(),
        log_responses,
    )
    return request_log.read().drop("payload")


def download_search_images(
    searches: DataFrame,
    fetch: Fetcher,
    output: str,
    limit: int = MAX_DOWNLOADS_PER_SEARCH,
    count_failures: bool = False,
) -> DataFrame:
    """Save each image search's first ``limit`` successful downloads to ``searches/<id>/``.

    Downloads are not validated. With ``count_failures``, only the first ``limit`` hits are
    attempted, and failures leave gaps in the numbering.
    """
    spark = searches.sparkSession
    claim_folder(
        output, "download_search_images", limit=limit, count_failures=count_failures
    )
    hits = explode_search_hits(parse_searches(searches.filter("media = 'images'")))
    if count_failures:
        hits = hits.filter(f"hit_no <= {limit}")
    hits = materialize(hits.select("search_id", "hit_no", *_SOURCE_KEY))
    responses = fetch_until_quota(_image_hits(hits), fetch, limit)
    media = _responses_to_downloads(responses).selectExpr(
        "*", "BIGINT(length(image_data)) AS n_bytes"
    )
    named_hits = assign_download_file_names(
        hits.join(media.drop("image_data"), _SOURCE_KEY), limit, count_failures
    )
    failed = media.filter("outcome != 'ok'").selectExpr("origin AS url", "outcome")
    path = join_path("searches", "search_id", "file_name")
    saved, _ = run_concurrently(
        spark,
        lambda: _save_images(named_hits, media, output, path),
        lambda: write_report(failed, output, "failures"),
    )
    return saved.selectExpr(
        "search_id", "file_name", "hit_no", "origin AS url", "n_bytes"
    )


def crawl_test_media(
    searches: DataFrame,
    fetch: Fetcher,
    frames: DataFrame,
    output: str,
    n_downloads: int = MAX_DOWNLOADS_PER_SEARCH,
    n_videos: int = TEST_VIDEOS_PER_SEARCH,
) -> DataFrame:
    """Save unlabelled test images to ``downloads/<search>/`` and ``frames/<search>/``.

    ``frames`` comes from ``key_frames``. Nothing is resized, and only frames are validated.
    """
    spark = searches.sparkSession
    claim_folder(output, "crawl_test_media", n_downloads=n_downloads, n_videos=n_videos)
    hits = explode_search_hits(parse_searches(searches)).filter(
        f"media = 'images' OR hit_no <= {n_videos}"
    )
    hits = materialize(hits.select("search_id", "hit_no", *_SOURCE_KEY))
    responses, validated_frames = run_concurrently(
        spark,
        lambda: fetch_until_quota(_image_hits(hits), fetch, n_downloads),
        lambda: materialize(
            validate_images(_frames_for_hits(hits, frames), keep_data=True)
        ),
    )
    media = validated_frames.unionByName(
        _responses_to_downloads(responses), allowMissingColumns=True
    )

    def join_outcomes(condition: str) -> DataFrame:
        outcomes = media.filter(condition).select(*_IMAGE_KEY, "frame_index", "outcome")
        return hits.join(outcomes, _SOURCE_KEY)

    frame_file_name = frame_name(video_name("hit_no", with_extension=False), "frame_no")
    named_hits = assign_download_file_names(
        join_outcomes("media = 'images'"), n_downloads
    ).unionByName(
        join_outcomes("media = 'videos' AND error IS NULL").withColumn(
            "file_name", frame_file_name
        )
    )
    path = F.expr(
        "concat_ws('/', IF(frame_no = 0, 'downloads', 'frames'), search_id, file_name)"
    )
    saved, _ = run_concurrently(
        spark,
        lambda: _save_images(named_hits, media, output, path),
        lambda: _report_failures(media, output),
    )
    return saved.select("search_id", "file_name", "origin", "frame_index")


def crawl_and_store_media(
    searches: DataFrame,
    fetch: Fetcher,
    frames: DataFrame,
    folder: str,
    n_downloads: int = MAX_DOWNLOADS_PER_SEARCH,
    n_videos: int = VIDEOS_PER_SEARCH,
    size: tuple[int, int] = CRAWL_SIZE,
    encoder: Encoder = encode_png,
    decoders: Decoders | None = None,
) -> DataFrame:
    """Resize the searches' readable downloads and ``key_frames`` and insert them into a store.

    Images are keyed by query and positional file name. Deduplication keeps the earliest search and
    existing keys are never overwritten, so only new rows are resized. Images with no decoder are
    dead-lettered for ``replay_dead_letter_media``. Rows kept and dropped at each stage are counted
    during processing for the run report. Returns the store's rows without the image bytes.
    """
    spark = searches.sparkSession
    counters = RunCounters()
    store = CrawlStore(spark, folder)
    hits = materialize(_hits_to_fetch(parse_searches(searches), n_downloads, n_videos))
    validated = validate_images(
        _fetch_media(hits, fetch, frames), keep_data=True, decoders=decoders
    )
    counter_exprs = {
        name: f"sum(IF({condition}, n_hits, 0))"
        for name, condition in _MEDIA_COUNTERS.items()
    }
    media = materialize(
        counters.watch(validated, parked=DEAD_LETTER_COUNT_EXPR, **counter_exprs)
    )

    def insert_new_images() -> None:
        candidates = _candidate_images(hits, filter_readable(media).select(*_IMAGE_KEY))
        existing = store.images.matching(candidates).selectExpr(
            *CRAWL_KEY, "search_id AS holder"
        )
        deduplicated = first_by(candidates, CRAWL_KEY, _SEARCH_ORDER).join(
            existing, CRAWL_KEY, "left"
        )
        # A candidate inserted by an earlier attempt still counts as stored.
        stored_expr = "count_if(coalesce(holder, search_id) = search_id)"
        other_exprs = {
            "ignored": f"sum(n_rows) - {stored_expr}",
            "new": "count_if(holder IS NULL)",
        }
        deduplicated = materialize(
            counters.watch(deduplicated, stored=stored_expr, **other_exprs)
        )
        images = _repartition_with_references(
            media, deduplicated.filter("holder IS NULL"), [*CRAWL_KEY, "search_id"]
        )
        resized = resize_pictures(images, size, encoder, decoders)
        store.images.append(resized.select("*", F.inline("takers")), counters["new"])

    run_concurrently(spark, insert_new_images, lambda: _report_failures(media, folder))
    if counters["parked"]:
        store.park(media, hits)
    counters.write(folder, "crawl", *_MEDIA_COUNTERS, "stored", "ignored")
    return store.images.read().drop("image_data")


def replay_dead_letter_media(
    store: CrawlStore,
    decoders: Decoders | None = None,
    size: tuple[int, int] = CRAWL_SIZE,
    encoder: Encoder = encode_png,
) -> DataFrame:
    """Retry decoding dead-lettered media without refetching it; see ``DeadLetterQueue.replay``.

    Like a later crawl, this only inserts missing keys. Each is assigned to the earliest search
    that has a recovered image for it.
    """

    def insert_recovered(recovered: DataFrame) -> None:
        candidates = store.claims.read().join(recovered, "ticket", "left_semi")
        deduplicated = materialize(
            first_by(candidates, CRAWL_KEY, [*_SEARCH_ORDER, "ticket"])
        )
        new_rows, n_new = materialize_with_count(store.images.unknown(deduplicated))
        if n_new:
            ref_counts = materialize(
                new_rows.groupBy("ticket").agg(F.count("*").alias("n_uses"))
            )
            join_sides = new_rows.join(ref_counts, "ticket"), recovered.join(
                ref_counts, "ticket"
            )
            store.images.append(salted_join(*join_sides, ["ticket"], "n_uses"), n_new)

    return store.letters.replay(
        lambda media: resize_pictures(media, size, encoder, decoders), insert_recovered
    )


def _repartition_with_references(
    media: DataFrame, references: DataFrame, columns: list[str]
) -> DataFrame:
    """Repartition referenced images evenly in one shuffle, listing their references in ``takers``.

    Hot keys are salted: a heavily referenced image is replicated, and its references are split
    across the replicas.
    """
    salt_counts = references.groupBy(*_IMAGE_KEY).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("n_lanes")
    )
    hot_keys = broadcast_if_small(salt_counts.filter("n_lanes > 1"))
    n_salts = F.expr("coalesce(n_lanes, 1)")
    salt = F.pmod(F.xxhash64(*columns), n_salts).alias("lane")
    salted_groups = references.join(hot_keys, _IMAGE_KEY, "left").groupBy(
        *_IMAGE_KEY, salt
    )
    images = bloom_prefilter(
        media.select(*_IMAGE_KEY, "image_data"), references, *_IMAGE_KEY
    )
    replicas = images.join(hot_keys, _IMAGE_KEY, "left").select(
        *images.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane")
    )
    # Small images cost as much to resize as large ones, so data size must not set the task count.
    n_tasks = target_task_count(media.sparkSession)
    join_key = [*_IMAGE_KEY, "lane"]
    ref_lists = salted_groups.agg(
        F.collect_list(F.struct(*columns)).alias("takers")
    ).hint("merge")
    return replicas.repartition(n_tasks, *join_key).join(
        ref_lists.repartition(n_tasks, *join_key), join_key
    )


def crawl_stage_counts(
    searches: DataFrame,
    fetch: Fetcher,
    frames: DataFrame,
    n_downloads: int = MAX_DOWNLOADS_PER_SEARCH,
    n_videos: int = VIDEOS_PER_SEARCH,
) -> DataFrame:
    """Count hits, attempts, successful fetches and readable images per search."""
    parsed_searches = materialize(
        parse_searches(searches).select("search_id", "media", "hits")
    )
    attempts = _hits_to_fetch(parsed_searches, n_downloads, n_videos)
    image_counts = (
        validate_images(
            _fetch_media(attempts, fetch, frames).filter(
                "outcome IN ('ok', 'too_short')"
            )
        )
        .groupBy(*_SOURCE_KEY)
        .agg(F.expr("count_if(error IS NULL) AS n_pictures"))
    )
    totals = (
        attempts.join(prepare_for_skew_join(image_counts), _SOURCE_KEY, "left")
        .groupBy("search_id")
        .agg(
            F.expr("count(*) AS n_attempted"),
            F.expr("count(n_pictures) AS n_fetched"),
            F.expr("sum(n_pictures) AS n_pictures"),
        )
    )
    hit_counts = parsed_searches.selectExpr(
        "search_id", "media", "BIGINT(size(hits)) AS n_hits"
    )
    return hit_counts.join(totals, "search_id", "left").fillna(0)


def _save_frames(frames: DataFrame, name_col: Column, output: str) -> DataFrame:
    """Write the readable frames to ``frames/`` and return them, reporting all failed rows."""
    named_frames = frames.withColumn("file_name", name_col)
    target = FileTarget(output, join_path("frames", "file_name"))
    saved = write_table(
        fingerprint_pictures(named_frames, save=target), f"{output}/saved"
    )
    failures = saved.filter("error IS NOT NULL").selectExpr(
        "video_id", "frame_no", "IF(outcome = 'ok', error, outcome) AS problem"
    )
    write_report(failures, output, "failures")
    return filter_readable(saved)


def extract_key_frames(
    frames: DataFrame, output: str, count: int = FRAMES_PER_VIDEO
) -> DataFrame:
    """Save ``count`` key frames per video to ``frames/``. Unreadable ones leave numbering gaps."""
    claim_folder(output, "extract_key_frames", count=count)
    return _save_frames(frames, frame_name("video_id", "frame_no"), output).select(
        "video_id",
        "frame_no",
        "frame_index",
        "file_name",
        "width",
        "height",
        "pixel_md5",
    )


@releases_scratch
def ingest_video_folder(
    spark: SparkSession,
    folder: str,
    open_video: VideoReader,
    frame_folder: str,
    store_folder: str,
    count: int = FRAMES_PER_VIDEO,
    size: tuple[int, int] = CRAWL_SIZE,
    encoder: Encoder = encode_png,
) -> DataFrame:
    """Save key frames from a folder's ``.mp4`` files and insert resized copies into a store.

    Frames are keyed by file name, and existing keys are neither overwritten nor resized again.
    Files that cannot be opened, short videos and unreadable frames are reported in
    ``frame_folder``. Returns the store's rows without the image bytes.
    """
    claim_folder(frame_folder, "ingest_video_folder", count=count)
    store = BucketedStore(
        spark, f"{store_folder}/images", VIDEO_FRAMES_SCHEMA, BucketSpec(["image_id"])
    )
    frames = extract_key_frames_from_files(
        list_video_files(spark, folder), folder, open_video, count
    )
    video_file_name = file_name("video_id", "mp4")
    saved = _save_frames(
        frames, frame_name(video_file_name, "frame_no"), frame_folder
    ).select(
        F.col("file_name").alias("image_id"),
        join_path("frames", "file_name").alias("file_path"),
        video_file_name.alias("file_name"),
        "frame_no",
        "frame_index",
        F.col("pixel_md5").alias("frame_md5"),
    )
    new_frames, n_new = materialize_with_count(store.unknown(saved))
    new_images = read_files(frame_folder, new_frames).withColumnRenamed(
        "file_data", "image_data"
    )
    store.append(resize_pictures(new_images, size, encoder), n_new)
    return store.read().drop("image_data")
