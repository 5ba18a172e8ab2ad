"""Column expressions for parsing file paths and building image and label file names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: Column | str) -> Column:
    """Return the base name without its last extension. Leading dots do not start an extension."""
    return F.regexp_replace(base_name(path), r"(?s)^(\.*[^.].*)\.[^.]*\z", "$1")


def has_extension(path: Column | str, extensions: Iterable[str]) -> Column:
    """Return whether a path ends with one of the extensions, ignoring case."""
    alternatives = "|".join(map(re.escape, extensions))
    return F.regexp_like(path, F.lit(rf"(?i)\.(?:{alternatives})\z"))


def file_name(image_id: Column | str, extension: str) -> Column:
    """Return ``<id>.<extension>``. Fails if the ID contains a slash, to prevent path traversal."""
    error_message = F.concat(F.lit("not usable as a file name: "), image_id)
    return F.when(
        F.contains(image_id, F.lit("/")), F.raise_error(error_message)
    ).otherwise(F.concat(image_id, F.lit(f".{extension}")))


def join_path(folder: str, *parts: Column | str) -> Column:
    """Join the ``parts`` columns onto a literal base directory."""
    return F.concat_ws("/", F.lit(folder), *parts)


def object_key(split: Column | str, image_id: Column | str) -> Column:
    """Return the object store key for an image."""
    return F.format_string("%s/%s.jpg", split, image_id)


def download_name(number: Column | str) -> Column:
    """Return the file name for a downloaded search result, given its sequence number."""
    return F.format_string("image_%d.png", number)


def video_name(number: Column | str, with_extension: bool = True) -> Column:
    """Return the file name for a video search result, given its sequence number."""
    return F.format_string("source%d.mp4" if with_extension else "source%d", number)


def frame_name(video: Column | str, frame_no: Column | str) -> Column:
    """Return the file name for a frame, given its video name and frame number."""
    return F.format_string("%s_frame_%d.jpg", video, frame_no)
