"""Exact, deterministic sampling: class-balanced samples, subsets and the train/validation split.

Every sample orders images by the MD5 of the seed and their id. Unlike ``rand`` or ``randomSplit``,
this gives exact sizes, is independent of partitioning and task retries, and is reproducible in any
engine.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.operators.ranking import top_n_per_group

CURATION_SEED = 1610
IMAGES_PER_CLASS = 1000
SPLIT_SEED = 42
TRAIN_SHARE = 0.9

_KEY_DIGITS = 32
_DIGITS_PER_PASS = 3
_SORTABLE_KEYS = 10_000


def sampling_key(seed: int, *columns: str) -> Column:
    """Return the hexadecimal MD5 of ``<seed>:<value>:...``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *columns))


def sample_balanced(
    members: DataFrame, quota: int = IMAGES_PER_CLASS, seed: int = CURATION_SEED
) -> DataFrame:
    """Sample up to ``quota`` images per class from ``distinct_class_images``.

    Rows are numbered by ``pick_no``, and images that contain only that class come first. Classes
    are sampled independently, so one image can count towards multiple quotas.
    """
    keyed = members.withColumns(
        {
            "_shared": F.expr("NOT is_exclusive"),
            "_key": sampling_key(seed, "class_name", "image_id"),
        }
    )
    order_by = ["_shared", "_key", "image_id"]
    return top_n_per_group(keyed, ["class_name"], order_by, quota, "pick_no").drop(
        "_shared", "_key"
    )


def distinct_sampled_images(samples: DataFrame) -> DataFrame:
    """Return the distinct ids of the sampled images."""
    return samples.select("image_id").distinct()


def exclude_images(images: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the images whose id is not in ``excluded``."""
    return images.join(excluded.select("image_id"), "image_id", "left_anti")


def sample_n(images: DataFrame, size: int, seed: int = CURATION_SEED) -> DataFrame:
    """Sample exactly ``size`` of the distinct images, or all of them if there are fewer."""
    if size <= _SORTABLE_KEYS:
        return images.orderBy(sampling_key(seed, "image_id"), "image_id").limit(size)
    return images.filter(
        _find_cutoff(images, seed, lambda total: min(size, total)).includes()
    )


@dataclass(frozen=True)
class SampleCutoff:
    """The inclusive upper bound of the first ``size`` of ``total`` images in sampling order.

    Membership is a predicate on the image id alone, so labels and images can be split without a
    join or shuffle.
    """

    seed: int
    total: int
    size: int
    last_key: str = ""
    last_id: str = ""

    def includes(self) -> Column:
        sort_key = F.array(sampling_key(self.seed, "image_id"), F.col("image_id"))
        return sort_key <= F.lit([self.last_key, self.last_id])

    def split(self) -> Column:
        return F.when(self.includes(), "train").otherwise("val")


def find_training_cutoff(
    images: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE
) -> SampleCutoff:
    """Find the cutoff that assigns exactly ``floor(share * n)`` of ``n`` distinct images to train.

    ``images`` is scanned several times, so pass a materialized table.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the training share must lie between 0 and 1, not {share}")
    return _find_cutoff(
        images, seed, lambda total: math.floor(Fraction(str(share)) * total)
    )


def train_val_split(
    images: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``val``) to a table of distinct images."""
    return images.withColumn("split", find_training_cutoff(images, seed, share).split())


def _find_cutoff(
    images: DataFrame, seed: int, size_fn: Callable[[int], int]
) -> SampleCutoff:
    """Find the image at a given rank without a global sort.

    A histogram of key prefixes, with at most 4,096 buckets, identifies the bucket containing the
    rank. That bucket is subdivided until it is small enough to sort.
    """
    keys = images.select(sampling_key(seed, "image_id").alias("key"), "image_id")

    def filter_by_prefix(prefix: str) -> DataFrame:
        return keys.filter(F.col("key").startswith(prefix))

    def compute_histogram(prefix: str) -> list[tuple[str, int]]:
        next_prefix = F.substring("key", 1, len(prefix) + _DIGITS_PER_PASS)
        return sorted(filter_by_prefix(prefix).groupBy(next_prefix).count().collect())

    counts = compute_histogram("")
    total = sum(count for _, count in counts)
    size = size_fn(total)
    if size == 0:
        return SampleCutoff(seed, total, 0)
    prefix, count, rank = _find_bucket_for_rank(counts, size)
    while count > _SORTABLE_KEYS and len(prefix) < _KEY_DIGITS:
        prefix, count, rank = _find_bucket_for_rank(compute_histogram(prefix), rank)
    cutoff_row = (
        filter_by_prefix(prefix).orderBy("key", "image_id").offset(rank - 1).first()
    )
    return SampleCutoff(seed, total, size, cutoff_row.key, cutoff_row.image_id)


def _find_bucket_for_rank(
    counts: list[tuple[str, int]], rank: int
) -> tuple[str, int, int]:
    """Return the bucket containing a 1-based rank, its count, and the rank within that bucket."""
    for prefix, count in counts:
        if rank <= count:
            return prefix, count, rank
        rank -= count
    raise RuntimeError("the images changed while they were being drawn")
