"""File tables: one row per file, with ``file_path`` and ``file_data`` or ``file_text``.

Jobs read files through these tables because billions of small files are far cheaper to scan once
they are packed into Parquet. ``scan_folder`` builds a file table from a storage folder.
"""

import re
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.paths import IMAGE_EXTENSIONS, base_name, has_extension, stem
from boxwright.operators.skew import bloom_prefilter
from boxwright.rowwise import map_rows
from boxwright.runtime import target_task_count
from boxwright.sources.listing import list_folder
from boxwright.storage import locate

# Takes rows with a ``file_path`` and returns those whose file exists, with either its
# ``file_data`` or the read ``error``.
ObjectStore = Callable[[DataFrame], DataFrame]

_WILDCARD = re.compile(r"(<\w+>|\*\*|\*)")


def _template_to_regex(template: str) -> str:
    def translate(part: str) -> str:
        if not _WILDCARD.fullmatch(part):
            return re.escape(part)
        return {"**": ".*", "*": "[^/]*"}.get(part, "([^/]*)")

    return "(?s)^" + "".join(map(translate, _WILDCARD.split(template))) + r"\z"


def path_matches(template: str) -> Column:
    """Match ``file_path``: ``*`` and ``<name>`` match within one path segment, ``**`` across many."""
    has_prefix = F.startswith("file_path", F.lit(_WILDCARD.split(template)[0]))
    # Test the literal prefix separately so that Parquet can use it to skip row groups.
    return has_prefix & F.regexp_like("file_path", F.lit(_template_to_regex(template)))


def match_files(files: DataFrame, template: str) -> DataFrame:
    """Return the files that match a path template, adding a column for each ``<name>`` in it."""
    regex = _template_to_regex(template)
    extracted_cols = {
        name: F.regexp_extract("file_path", regex, group)
        for group, name in enumerate(re.findall(r"<(\w+)>", template), 1)
    }
    return files.filter(path_matches(template)).withColumns(extracted_cols)


def match_images(files: DataFrame, template: str) -> DataFrame:
    """Like ``match_files``, with ``file_data`` renamed to ``image_data`` for image operators."""
    return match_files(files, template).withColumnRenamed("file_data", "image_data")


def scan_downloaded_images(files: DataFrame, folder: str = "data") -> DataFrame:
    """Return ``.jpg`` files (case-insensitive) directly in a folder. The stem is the image id."""
    images = match_images(files, f"{folder}/*").filter(
        has_extension("file_path", ["jpg"])
    )
    return images.withColumn("image_id", stem("file_path"))


def scan_images_by_id(files: DataFrame, folder: str = "data") -> DataFrame:
    """Return ``<folder>/<image_id>.jpg`` files. Matching the exact extension keeps ids unique."""
    return match_images(files, f"{folder}/<image_id>.jpg").select(
        "image_id", "image_data"
    )


def scan_crawled_images(files: DataFrame, folder: str = "crawl") -> DataFrame:
    """Return the image files at any depth under a folder."""
    images = match_images(files, f"{folder}/**")
    return images.filter(has_extension("file_path", IMAGE_EXTENSIONS))


def scan_media_files(
    files: DataFrame, download_dir: str = "data", crawl_dir: str = "crawl"
) -> DataFrame:
    """List the stages that would read each file in a file table or listing, in a single pass."""
    stage_filters = {
        "load": path_matches(f"{download_dir}/*") & has_extension("file_path", ["jpg"]),
        "split": path_matches(f"{download_dir}/*.jpg"),
        "crawl_pictures": path_matches(f"{crawl_dir}/**")
        & has_extension("file_path", IMAGE_EXTENSIONS),
        "crawl_videos": path_matches(f"{crawl_dir}/*/videos/*.mp4"),
    }
    matched_stages = F.array(
        *[F.when(condition, name) for name, condition in stage_filters.items()]
    )
    size_expr = (
        "n_bytes"
        if "n_bytes" in files.columns
        else "BIGINT(length(file_data)) AS n_bytes"
    )
    return files.filter(reduce(lambda a, b: a | b, stage_filters.values())).select(
        F.explode(F.array_compact(matched_stages)).alias("listing"),
        "file_path",
        base_name("file_path").alias("file_name"),
        stem("file_path").alias("stem"),
        F.expr(size_expr),
    )


def table_object_store(files: DataFrame) -> ObjectStore:
    """Use a file table as the object store, prefiltering to avoid shuffling unrequested files."""

    def fetch(requests: DataFrame) -> DataFrame:
        contents = files.selectExpr("file_path", "file_data", "STRING(NULL) AS error")
        return bloom_prefilter(contents, requests, "file_path").join(
            requests, "file_path"
        )

    return fetch


def folder_object_store(folder: str, keep_missing: bool = False) -> ObjectStore:
    """Use a folder or bucket as the object store. Objects are read by key, without a listing.

    With ``keep_missing``, rows for missing objects are kept with null ``file_data`` and ``error``.
    """
    filesystem, root = locate(folder)

    def read_object(path: str) -> dict:
        if ".." in path.split("/"):
            return {}
        try:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                return {"file_data": file.read()}
        except (FileNotFoundError, NotADirectoryError):
            return {}
        except PermissionError as error:
            return {"error": f"permission denied: {error}"}

    def fetch(requests: DataFrame) -> DataFrame:
        partitioned_df = requests.repartition(target_task_count(requests.sparkSession))
        output_schema = "file_data BINARY, error STRING"
        fetched_df = map_rows(
            partitioned_df,
            lambda: nullcontext(read_object),
            ["file_path"],
            output_schema,
        )
        return fetched_df.filter(
            f"{keep_missing} OR file_data IS NOT NULL OR error IS NOT NULL"
        )

    return fetch


def read_files(folder: str, requests: DataFrame) -> DataFrame:
    """Add ``file_data`` for the requested files that exist. Permission errors fail the job."""
    data = F.when(F.isnull("error"), F.col("file_data")).otherwise(
        F.raise_error(F.col("error"))
    )
    return (
        folder_object_store(folder)(requests)
        .withColumn("file_data", data)
        .drop("error")
    )


def scan_folder(
    spark: SparkSession, folder: str, subfolders: Sequence[str] = ("",)
) -> DataFrame:
    """Build a file table from all files under a folder, or under the given subfolders."""
    files = read_files(folder, list_folder(spark, folder, subfolders))
    return files.select("file_path", "file_data", "modified_at")


def list_video_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.mp4`` files directly in a folder. The stem is the video id."""
    files = list_folder(spark, folder, recursive=False)
    return match_files(files, "<video_id>.mp4").select("video_id", "file_path")


def is_skipped_by_spark() -> Column:
    """Return whether Spark's file sources skip a listed file because it is empty or hidden."""
    return (F.col("n_bytes") == 0) | F.col("file_path").rlike(
        r"(^|/)(\.|_[^/=]*(/|\z))"
    )


def decode_text_files(files: DataFrame) -> DataFrame:
    """Decode ``file_data`` into ``file_text``, replacing invalid UTF-8 sequences."""
    text = F.expr("make_valid_utf8(CAST(file_data AS STRING))")
    return files.withColumn("file_data", text).withColumnRenamed(
        "file_data", "file_text"
    )
