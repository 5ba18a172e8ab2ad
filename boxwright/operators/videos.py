"""Video selection from search results and extraction of evenly spaced frames."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from typing import BinaryIO, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.paths import video_name
from boxwright.rowwise import map_rows
from boxwright.runtime import target_task_count
from boxwright.storage import InputFolder

FRAMES_PER_VIDEO = 6
VIDEOS_PER_SEARCH = 2
WATCH_URL = "https://video.example/watch?v=%s"


class Video(Protocol):
    """An open video file, as returned by a caller-supplied reader."""

    frame_count: int | None

    def frame(self, index: int) -> bytes | None:
        """Return the frame at a 0-based index as image bytes, or None if it is missing."""


# Opens a video inside a task from a seekable binary file on any storage backend. Only the byte
# ranges it reads are fetched. Raises OSError or ValueError if the video cannot be opened.
VideoReader = Callable[[BinaryIO], AbstractContextManager[Video]]


def first_n_videos(
    hits: DataFrame, limit: int = VIDEOS_PER_SEARCH, watch_url: str = WATCH_URL
) -> DataFrame:
    """Build a download list from the first ``limit`` hits of each video search."""
    return hits.filter(f"media = 'videos' AND hit_no <= {limit}").select(
        "search_id",
        "hit_no",
        F.expr("origin AS video_id"),
        F.format_string(watch_url, "origin").alias("watch_url"),
        video_name("hit_no").alias("file_name"),
    )


def _validate_frame_count(count: int) -> None:
    if count < 1:
        raise ValueError(f"at least one frame per video is needed, not {count}")


def _frame_indices_expr(count: int) -> str:
    _validate_frame_count(count)
    indices_expr = (
        f"transform(sequence(1, {count}), i -> total_frames DIV {count + 1} * i)"
    )
    return f"IF(total_frames >= {count}, {indices_expr}, NULL)"


def plan_key_frames(videos: DataFrame, count: int = FRAMES_PER_VIDEO) -> DataFrame:
    """Return the frame indices to extract, based on each video's reported ``total_frames``.

    Videos with fewer than ``count`` frames produce no rows.
    """
    exploded = videos.selectExpr(
        "video_id", f"posexplode({_frame_indices_expr(count)})"
    )
    return exploded.selectExpr("video_id", "pos + 1 AS frame_no", "col AS frame_index")


def key_frames(videos: DataFrame, count: int = FRAMES_PER_VIDEO) -> DataFrame:
    """Return ``frame_no``, ``frame_index`` and ``image_data`` of each video's planned ``frames``.

    A missing frame has null ``image_data``. A video that yields no frames produces one row of nulls
    with the reason in ``outcome``. Frames are selected in the task that reads the video, so whole
    videos are never shuffled.
    """
    with_indices = videos.withColumn("indices", F.expr(_frame_indices_expr(count)))
    frames_expr = (
        "transform(indices, index -> get(frames, try_cast(index AS INT))) AS pictures"
    )
    outcome_expr = "IF(indices IS NULL, 'too_short', 'ok') AS outcome"
    return _explode_frames(
        with_indices.selectExpr("video_id", "indices", frames_expr, outcome_expr)
    )


def extract_key_frames_from_files(
    files: DataFrame,
    folder: str,
    open_video: VideoReader,
    count: int = FRAMES_PER_VIDEO,
) -> DataFrame:
    """Like ``key_frames``, but read each ``file_path`` under ``folder`` and add ``bytes_read``.

    Each file is opened once, and only its frame count and the selected frames are read.
    """
    _validate_frame_count(count)
    source = InputFolder(folder)

    def extract_frames(video: Video) -> dict:
        if (video.frame_count or 0) < count:
            return {"outcome": "too_short"}
        indices = [video.frame_count // (count + 1) * n for n in range(1, count + 1)]
        frames = {index: video.frame(index) for index in sorted(set(indices))}
        return {
            "outcome": "ok",
            "indices": indices,
            "pictures": [frames[n] for n in indices],
        }

    def read_video(path: str) -> dict:
        try:
            with source.open(path) as file, open_video(file) as video:
                return extract_frames(video) | {"bytes_read": file.bytes_read}
        except (OSError, ValueError) as error:
            return {"outcome": f"cannot be opened: {error}"}

    repartitioned = files.select("video_id", "file_path").repartition(
        target_task_count(files.sparkSession)
    )
    output_schema = "outcome STRING, bytes_read BIGINT, indices ARRAY<BIGINT>, pictures ARRAY<BINARY>"
    extracted = map_rows(
        repartitioned,
        lambda: nullcontext(read_video),
        ["file_path"],
        output_schema,
        ["file_path"],
    )
    return _explode_frames(extracted)


def _explode_frames(extracted: DataFrame) -> DataFrame:
    passthrough_cols = extracted.drop("video_id", "indices", "pictures").columns
    frames = extracted.selectExpr(
        "video_id", *passthrough_cols, "indices", "posexplode_outer(pictures)"
    )
    position_exprs = "pos + 1 AS frame_no", "indices[pos] AS frame_index"
    return frames.selectExpr(
        "video_id", *position_exprs, "col AS image_data", *passthrough_cols
    )
