"""Skew-tolerant operators for data in which one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.runtime import broadcast_if_small, materialize, target_task_count

ROWS_PER_LANE = 2048
_COPIES_PER_ROW = 10_000
_FILTER_WORDS = 1 << 21


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int, weight_col: str | None = None
) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows and their ``n_rows``; None if there are none.

    If ``weight_col`` is given, its sum is used instead of the row count.
    """
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    skewed_keys = (
        rows.groupBy(*keys)
        .agg(row_count.alias("n_rows"))
        .filter(F.col("n_rows") > limit)
    )
    skewed_keys = broadcast_if_small(skewed_keys)
    return None if skewed_keys.isEmpty() else skewed_keys


def split_by_keys(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is in ``groups`` and those whose key is not."""
    return rows.join(groups, list(keys), "left_semi"), rows.join(
        groups, list(keys), "left_anti"
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to a potentially skewed DataFrame.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle. An aggregate on the join key would reuse its partitioning and disable skew handling.
    """
    return aggregated.hint("rebalance")


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """Drop most rows whose key is not in ``wanted``, so a later join need not shuffle them.

    The wanted keys are broadcast as a Bloom filter of at most two million words, regardless of the
    key count. With ten million keys, the false positive rate is about 1%.
    """
    word_index = F.pmod(F.xxhash64(*key), F.lit(_FILTER_WORDS))
    hash_expr = f"xxhash64({', '.join(key)})"
    bit_exprs = [
        f"shiftleft(1L, INT(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    ]
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``wanted``. Intended for rows that are expensive to shuffle.

    ``bloom_prefilter`` yields few false positives when either few or nearly all keys are wanted.
    In that case the false positives are broadcast too, and no full rows are shuffled.
    """
    candidates = bloom_prefilter(rows, wanted, key)
    false_positives = broadcast_if_small(
        candidates.select(key).join(wanted, key, "left_anti")
    )
    return candidates.join(false_positives, key, "left_anti")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. To limit shuffle cost, only duplicate rows are shuffled."""
    duplicate_keys = find_skewed_keys(rows, [key], 1)
    if duplicate_keys is None:
        return rows
    duplicates, unique_rows = split_by_keys(rows, duplicate_keys, [key])
    numbered = duplicates.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return unique_rows.unionByName(numbered.filter("_copy = 1").drop("_copy"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    lane: int = ROWS_PER_LANE,
) -> DataFrame:
    """Join rows to a lookup table with unique keys, salting hot keys to spread them across tasks.

    Both sides must have the key's row count in the column named by ``size``; ``lane`` is the target
    number of rows per salt bucket. Use this when the cost is downstream of the join, such as
    writing a file per row, which AQE cannot account for.
    """
    n_salts = F.ceil(F.col(size) / lane)
    salted = rows.withColumn("_lane", F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_key = [*keys, "_lane"]
    repartitioned = salted.repartition(
        target_task_count(rows.sparkSession), *salted_key
    )
    return repartitioned.join(replicated.drop(size).hint("merge"), salted_key).drop(
        "_lane"
    )


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, adding the key's row count as ``n_rows``."""
    return _pick_row_per_key(F.min_by, rows, keys, order_by)


def last_by(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order_by``, adding the key's row count as ``n_rows``."""
    return _pick_row_per_key(F.max_by, rows, keys, order_by)


def _pick_row_per_key(
    agg_fn: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # Unlike a window, an aggregate reduces hot keys map-side, before the shuffle.
    selected_row = agg_fn(F.struct(*rows.drop(*keys).columns), F.struct(*order_by))
    aggregated = rows.groupBy(*keys).agg(
        selected_row.alias("winner"), F.count("*").alias("n_rows")
    )
    return aggregated.select(*keys, "winner.*", "n_rows")


def keep_latest_version(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Keep each key's row with the highest ``version``, for rows that are expensive to shuffle.

    Only keys and versions are shuffled. Usually few keys have multiple rows, in which case Spark
    broadcasts them and filters the full rows without a shuffle.
    """
    latest_versions = rows.groupBy(F.col(key).alias("_key")).agg(
        F.max(version).alias("_latest"), F.count("*").alias("_n_rows")
    )
    duplicate_keys = materialize(latest_versions.filter("_n_rows > 1"))
    is_superseded = (F.col(key) == F.col("_key")) & (F.col(version) < F.col("_latest"))
    return rows.join(duplicate_keys, is_superseded, "left_anti")


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in column ``times``, spreading large counts across tasks."""
    remaining_counts = F.sequence(times, F.lit(1), F.lit(-_COPIES_PER_ROW))
    chunks = rows.filter(F.col(times) > 0).withColumn(
        times, F.explode(remaining_counts)
    )
    copy_indices = F.sequence(F.lit(1), F.least(times, F.lit(_COPIES_PER_ROW)))
    n_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(n_partitions)
        .withColumn(times, F.explode(copy_indices))
        .drop(times)
    )
