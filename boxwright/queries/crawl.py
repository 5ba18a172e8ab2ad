"""Crawl queries for saved searches. Recorded responses are used unless ``fetch`` is ``live``."""

from pyspark.sql import DataFrame, SparkSession

from boxwright.operators import videos
from boxwright.operators.fetching import Fetcher, RequestFn, http_get
from boxwright.operators.pacing import RateLimit, FakeClock
from boxwright.plans import crawl
from boxwright.queries.inputs import Inputs
from boxwright.queries.sql_parts import WHITE_SPACE, split_lines
from boxwright.runtime import materialize, new_shared_path, releases_scratch
from boxwright.sinks.tables import write_report
from boxwright.sources.files import list_video_files
from boxwright.sources.searches import parse_searches, explode_search_hits
from boxwright.sources.tables import read_repartitioned, read_table


def _searches_and_fetcher(
    spark: SparkSession, data_dir: str, fetch: Fetcher | str
) -> tuple[DataFrame, Fetcher]:
    return read_table(spark, data_dir, "search_responses"), Inputs(
        spark, data_dir
    ).fetcher(fetch)


def _key_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return videos.key_frames(read_table(spark, data_dir, "videos"))


@releases_scratch
def search_result_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the result URLs of each image search in order, and report malformed responses.

    ``hit_no`` is the 1-based position among a search's entries that have a URL. URLs are not
    deduplicated.
    """
    searches = read_table(spark, data_dir, "search_responses").filter(
        "media = 'images'"
    )
    parsed = materialize(parse_searches(searches))
    parse_errors = parsed.filter("problem IS NOT NULL").select("search_id", "problem")
    write_report(
        parse_errors,
        output or new_shared_path(spark, "search_result_urls"),
        "damaged_responses",
    )
    return explode_search_hits(parsed).selectExpr(
        "search_id", "hit_no", "query_text", "origin AS url"
    )


SEARCH_RESULT_URLS_SQL = """
    WITH entries AS (
        SELECT search_id, query_text, list_filter(
            json_extract_string(IF(json_valid(response_text), response_text, NULL),
                                '$.images_results[*].original'),
            lambda url: url IS NOT NULL) AS urls
        FROM search_responses WHERE media = 'images')
    SELECT search_id, generate_subscripts(urls, 1)::INT AS hit_no, query_text, unnest(urls) AS url
    FROM entries
"""

_REQUESTS_SQL = f"""
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_connection'
                   WHEN elapsed_ms > 10000 THEN 'timeout'
                   WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome
    FROM ({SEARCH_RESULT_URLS_SQL}) LEFT JOIN web_responses USING (url)
"""


@releases_scratch
def fetch_urls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: Fetcher | str = "recorded",
) -> DataFrame:
    """Fetch each distinct image search URL once, saving payloads and errors.

    Returns each URL's ``outcome``: ok, http_error, timeout or no_connection.
    """
    output = output or new_shared_path(spark, "fetch_urls")
    return crawl.fetch_urls(*_searches_and_fetcher(spark, data_dir, fetch), output)


FETCH_URLS_SQL = f"""
    SELECT url, count(*) AS n_hits, outcome,
           IF(outcome = 'ok', octet_length(payload), NULL) AS n_bytes,
           IF(outcome = 'ok', md5(payload), NULL) AS payload_md5
    FROM ({_REQUESTS_SQL}) GROUP BY ALL
"""


@releases_scratch
def crawl_with_host_pace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request: RequestFn | str = "recorded",
    **pace,
) -> DataFrame:
    """Download every result URL with per-host rate limiting, and log the request timings.

    Requests to one host run sequentially with a delay after each, without blocking other hosts.
    With ``recorded`` responses each host uses a fake clock, so nothing sleeps and the log shows how
    long a live crawl would take.
    Settings: ``timeout``, ``pause``, ``clock``, ``hosts_per_task``, ``turns_per_round``.
    """
    if request == "recorded":
        response_source = read_table(spark, data_dir, "web_responses")
        pace = {"clock": FakeClock} | pace
    elif request == "live" or callable(request):
        response_source = request if callable(request) else http_get
    else:
        raise ValueError(
            f"request must be 'recorded', 'live' or a function, not {request!r}"
        )
    output = output or new_shared_path(spark, "crawl_with_host_pace")
    searches = read_table(spark, data_dir, "search_responses")
    return crawl.crawl_with_host_pace(
        searches, response_source, output, RateLimit(**pace)
    )


CRAWL_WITH_HOST_PACE_SQL = f"""
    WITH requests AS (
        SELECT url, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host, outcome,
               IF(outcome = 'ok', octet_length(payload), NULL) AS n_bytes,
               least(greatest(coalesce(elapsed_ms, 0), 0), 10000) AS lasts,
               min((searched_at, search_id, hit_no)) AS found
        FROM ({_REQUESTS_SQL}) JOIN search_responses USING (search_id) GROUP BY ALL)
    SELECT url, host, row_number() OVER queue AS turn,
           (sum(lasts + 200) OVER queue)::BIGINT - 200 - lasts AS start_ms,
           (sum(lasts + 200) OVER queue)::BIGINT - 200 AS end_ms, outcome, n_bytes
    FROM requests WINDOW queue AS (PARTITION BY host ORDER BY found)
"""


@releases_scratch
def download_search_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: Fetcher | str = "recorded",
    **settings,
) -> DataFrame:
    """Download each image search's hits until ``limit`` downloads have succeeded.

    Files are numbered consecutively per search and are not validated. Returns one row per file.
    Settings: ``limit``.
    """
    output = output or new_shared_path(spark, "download_search_images")
    searches, fetcher = _searches_and_fetcher(spark, data_dir, fetch)
    return crawl.download_search_images(searches, fetcher, output, **settings)


DOWNLOAD_SEARCH_IMAGES_SQL = f"""
    SELECT search_id, 'image_' || k || '.png' AS file_name, hit_no, url,
           octet_length(payload) AS n_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY hit_no) AS k
          FROM ({_REQUESTS_SQL}) WHERE outcome = 'ok')
    WHERE k <= 50
"""


@releases_scratch
def download_first_hits(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Attempt to download only the first ``limit`` hits of each image search.

    The limit applies to requests rather than files, so a failure leaves a gap in the numbering.
    Settings: ``limit``, ``fetch``.
    """
    return download_search_images(
        spark, data_dir, output, count_failures=True, **settings
    )


DOWNLOAD_FIRST_HITS_SQL = f"""
    SELECT search_id, 'image_' || hit_no || '.png' AS file_name, hit_no, url,
           octet_length(payload) AS n_bytes
    FROM ({_REQUESTS_SQL}) WHERE outcome = 'ok' AND hit_no <= 50
"""


@releases_scratch
def first_n_videos(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the first hits of each video search for download, with an availability flag.

    Unavailable videos still count towards the limit.
    Settings: ``limit``, ``watch_url``.
    """
    searches = read_table(spark, data_dir, "search_responses").filter(
        "media = 'videos'"
    )
    video_hits = videos.first_n_videos(
        explode_search_hits(parse_searches(searches)), **settings
    )
    available_videos = read_table(spark, data_dir, "videos").selectExpr(
        "video_id", "true AS is_known"
    )
    return video_hits.join(available_videos, "video_id", "left").selectExpr(
        *video_hits.columns, "is_known IS NOT NULL AS is_available"
    )


FIRST_N_VIDEOS_SQL = f"""
    WITH hits AS (
        SELECT search_id, generate_subscripts(ids, 1)::INT AS hit_no,
               trim(unnest(ids), {WHITE_SPACE}) AS video_id
        FROM (SELECT search_id, list_filter(
                  {split_lines("response_text")},
                  lambda line: regexp_matches(line, '[^[:space:]]')) AS ids
              FROM search_responses WHERE media = 'videos'))
    SELECT *, 'https://video.example/watch?v=' || video_id AS watch_url,
           'source' || hit_no || '.mp4' AS file_name,
           video_id IN (SELECT video_id FROM videos) AS is_available
    FROM hits WHERE hit_no <= 2
"""


@releases_scratch
def frame_plan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the frame indices to extract from each video, without reading any frames.

    Settings: ``count``.
    """
    return videos.plan_key_frames(read_table(spark, data_dir, "videos"), **settings)


FRAME_PLAN_SQL = """
    SELECT video_id, frame_no, total_frames // 7 * frame_no AS frame_index
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS frame_no FROM videos WHERE total_frames >= 6)
"""


@releases_scratch
def extract_key_frames(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    open_video: videos.VideoReader | None = None,
    count: int = videos.FRAMES_PER_VIDEO,
) -> DataFrame:
    """Save ``count`` evenly spaced frames of every video.

    Videos come from the ``videos`` table, or from the ``.mp4`` files in ``folder``, read with
    ``open_video``. Spacing is based on the frame count in the video's metadata. Videos that are too
    short and frames that are missing or unreadable are reported.
    """
    if (folder is None) != (open_video is None):
        raise ValueError(
            "give both a folder of videos and the reader for them, or neither"
        )
    if folder is None:
        frames = videos.key_frames(read_repartitioned(spark, data_dir, "videos"), count)
    else:
        frames = videos.extract_key_frames_from_files(
            list_video_files(spark, folder), folder, open_video, count
        )
    output = output or new_shared_path(spark, "extract_key_frames")
    return crawl.extract_key_frames(frames, output, count)


@releases_scratch
def crawl_test_media(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: Fetcher | str = "recorded",
    **settings,
) -> DataFrame:
    """Write unlabelled downloads and video frames to one folder per search.

    The files are meant for testing a model on unseen data and are not resized. Returns each file
    with its source URL or video.
    Settings: ``n_downloads``, ``n_videos``.
    """
    return crawl.crawl_test_media(
        *_searches_and_fetcher(spark, data_dir, fetch),
        _key_frames(spark, data_dir),
        output or new_shared_path(spark, "crawl_test_media"),
        **settings,
    )


@releases_scratch
def crawl_and_store_media(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetch: Fetcher | str = "recorded",
    **settings,
) -> DataFrame:
    """Resize each search's readable downloads and frames and insert them into the crawl store.

    Rows are keyed by query and positional file name, so rerunning a search only inserts missing
    keys. Images with no available decoder are quarantined for ``replay_parked_downloads``.
    Settings: ``n_downloads``, ``n_videos``, ``size``, ``encoder``, ``decoders``.
    """
    return crawl.crawl_and_store_media(
        *_searches_and_fetcher(spark, data_dir, fetch),
        _key_frames(spark, data_dir),
        output or new_shared_path(spark, "crawl_and_store_media"),
        **settings,
    )


@releases_scratch
def crawl_stage_counts(
    spark: SparkSession, data_dir: str, fetch: Fetcher | str = "recorded", **settings
) -> DataFrame:
    """Count the hits, attempts, successful fetches and usable images per search.

    Use this to find the crawl stage at which records are dropped.
    Settings: ``n_downloads``, ``n_videos``.
    """
    searches, fetcher = _searches_and_fetcher(spark, data_dir, fetch)
    return crawl.crawl_stage_counts(
        searches, fetcher, _key_frames(spark, data_dir), **settings
    )
