"""Row numbers and running totals within groups that are too large for one task.

Detection data has few distinct classes and models, so a window partitioned by them would process
the whole table in only a few tasks. ``order_by`` lists ascending sort columns that must not tie.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.runtime import broadcast_if_small, materialize, target_task_count

_LANES = 128


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive cumulative sum within each group for every ``name: value`` in ``totals``.

    The table is range-partitioned by the sort order. Each partition computes its local sums and
    adds the totals of the preceding partitions as an offset. Nulls count as 0.
    """
    totals = {name: F.zeroifnull(value) for name, value in totals.items()}
    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned = rows.repartitionByRange(
        target_task_count(rows.sparkSession), *keys, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*keys, "_range"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *[F.zeroifnull(F.sum(name).over(preceding)).alias(name) for name in totals]
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(F.struct(*range_keys).alias("_part"), prior_totals.alias("_before"))
    )
    cumulative = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(value).over(cumulative) for name, value in totals.items()}
    # Use a struct as the join key to make the join null-safe.
    local_totals = partitioned.withColumns({**sums, "_part": F.struct(*range_keys)})
    global_sums = [F.expr(f"{name} + _before.{name} AS {name}") for name in totals]
    return local_totals.join(broadcast_if_small(offsets), "_part").select(
        *rows.columns, *global_sums
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``."""
    return running_totals(rows, keys, order_by, {name: F.lit(1)})


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with a 1-based row number in column ``name``."""
    spark = rows.sparkSession
    # Up to this threshold, Spark pushes the limit down into each task before the shuffle.
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        numbered = add_row_numbers(rows, keys, order_by, name).filter(
            F.col(name) <= limit
        )
        return numbered.withColumn(name, F.col(name).cast("int"))

    def take_top_n(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(F.col(name) <= limit)

    if target_task_count(spark) > _LANES:
        # A salted intermediate stage keeps the final stage's input small at any task count.
        salted = rows.withColumn("_lane", F.spark_partition_id() % _LANES)
        rows = take_top_n(salted, [*keys, "_lane"]).drop("_lane", name)
    return take_top_n(rows, keys)
