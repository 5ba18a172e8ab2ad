"""Candidate groups of near-duplicate documents, and their partitioning into comparison tiles.

Each row assigns a ``doc`` and its connected ``component`` to a candidate group (``crowd``), and
``weight`` is the fraction of a block that the document fills. Members of the group's largest
component (``core``) are already connected and need no comparison with each other. Non-core members
must be compared with all other members, one pair of blocks (a ``tile``) at a time.

That cost is quadratic, so large groups are first split by exact prefix filtering on shingles
ordered by document frequency (Xiao, Wang, Lin and Yu, WWW 2008). The first shingle that two similar
sets share must lie within a short prefix of each. A document is therefore assigned to a subgroup
for each possible first shared shingle and, while that subgroup is still large, for each possible
next one.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.counting import materialize_with_count
from boxwright.llm.minhash import shingle_sets
from boxwright.llm.texts import map_chunks
from boxwright.operators.components import connected_components
from boxwright.operators.skew import prepare_for_skew_join, split_by_keys
from boxwright.runtime import broadcast_if_small, materialize

MEMBER_COLUMNS = ["crowd", "core", "doc", "component", "weight"]
# Up to this many non-core blocks, comparing all pairs is cheaper than filtering the group further.
_SMALL_GROUP_MAX_BLOCKS = 4
_MAX_ASSIGNMENTS_PER_DOC = 12


def is_outside_core() -> Column:
    """Return whether a member is outside its group's core component."""
    return F.col("component") != F.col("core")


def count_blocks(weight: Column) -> Column:
    """Count the blocks needed for the total weight. Decimals make the sum order-independent."""
    return F.ceil(F.coalesce(F.sum(weight.cast("decimal(8, 6)")), F.lit(0))).cast(
        "long"
    )


def with_core_component(members: DataFrame) -> DataFrame:
    """Keep groups with multiple components and add each group's largest component as ``core``."""
    largest = F.min(F.struct(-F.col("count"), "component"))["component"]
    components = members.groupBy("crowd", "component").count()
    cores = components.groupBy("crowd").agg(
        largest.alias("core"), F.count("*").alias("components")
    )
    multi_component = prepare_for_skew_join(
        cores.filter(F.col("components") > 1).drop("components")
    )
    return members.drop("core").join(multi_component, "crowd")


def count_tile_assignments(groups: DataFrame) -> int:
    """Return the number of rows that ``seats_for_all_pairs`` would produce."""
    return _compute_group_sizes(groups).agg(F.sum("seats")).first()[0] or 0


def merge_overlapping_groups(groups: DataFrame) -> DataFrame:
    """Merge the groups of any document with too many tile assignments to avoid duplicate pairs."""
    by_doc = groups.join(
        prepare_for_skew_join(_compute_group_sizes(groups)), "crowd"
    ).groupBy("doc")
    doc_costs = by_doc.agg(F.sum("outer").alias("seats"), F.min("crowd").alias("low"))
    joined = groups.join(
        doc_costs.filter(F.col("seats") > _MAX_ASSIGNMENTS_PER_DOC), "doc"
    ).filter("crowd != low")
    edges, n_edges = materialize_with_count(
        joined.selectExpr("crowd AS high", "low").distinct()
    )
    if not n_edges:
        return groups
    remapped = groups.join(
        connected_components(edges), F.col("crowd") == F.col("high"), "left"
    )
    members = remapped.selectExpr(
        "coalesce(low, crowd) AS crowd", "doc", "component", "weight"
    )
    return materialize(with_core_component(members.distinct()))


def split_groups_by_size(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the large groups and the small groups, measured by their non-core block count."""
    large_ids = (
        _compute_group_sizes(groups)
        .filter(F.col("outer") > _SMALL_GROUP_MAX_BLOCKS)
        .select("crowd")
    )
    return split_by_keys(groups, broadcast_if_small(large_ids), ["crowd"])


def split(
    groups: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Split groups while that reduces tile assignments. Every similar pair still shares a group."""
    shingle_classes = materialize(
        _build_shingle_classes(texts.join(groups, "doc", "left_semi"), shingle_words)
    )
    large, results = (
        groups.selectExpr(*MEMBER_COLUMNS, "0L AS passed", "0L AS matched"),
        [],
    )
    while not results or not large.isEmpty():
        subgroups = materialize(
            with_core_component(
                materialize(
                    _regroup_by_next_shingle_class(large, shingle_classes, threshold)
                )
            )
        )
        # A member in no subgroup has no candidate match, so drop it even if its group is not split.
        pruned = subgroups.selectExpr(
            "parent AS crowd", "doc", "component", "weight"
        ).distinct()
        pruned = materialize(with_core_component(pruned))
        costs = _compute_group_sizes(subgroups, "parent").groupBy(
            F.col("parent").alias("crowd")
        )
        to_split = _compute_group_sizes(pruned).join(
            costs.agg(F.sum("seats").alias("finer")), "crowd"
        )
        to_split = broadcast_if_small(to_split.filter("finer < seats").select("crowd"))
        large, small = split_groups_by_size(
            subgroups.join(to_split.toDF("parent"), "parent", "left_semi")
        )
        results += [pruned.join(to_split, "crowd", "left_anti"), small]
    return materialize(
        reduce(DataFrame.union, [df.select(MEMBER_COLUMNS) for df in results])
    )


def seats_for_all_pairs(groups: DataFrame) -> DataFrame:
    """Assign tiles so that each non-core member shares a ``tile`` with everyone in its group."""
    # Non-core members fill a group's first blocks. Pairs of core blocks need no comparison.
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    doc_hash = F.xxhash64("doc")
    block = F.when(is_outside_core(), F.pmod(doc_hash, n_outer)).otherwise(
        n_outer + F.pmod(doc_hash, n_inner)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_outside_core(), n_outer + n_inner).otherwise(n_outer) - 1
    )
    tile = F.xxhash64("crowd", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        groups.join(prepare_for_skew_join(_compute_group_sizes(groups)), "crowd")
        .withColumn("partner", F.explode(other_blocks))
        .filter(F.col("partner") != block)
        .select("doc", tile.alias("tile"), "component")
    )


def _compute_group_sizes(groups: DataFrame, *keys: str) -> DataFrame:
    """Count non-core (``outer``) blocks, core (``inner``) blocks and assignments (``seats``)."""
    sizes = groups.groupBy("crowd", *keys).agg(
        count_blocks(F.when(is_outside_core(), F.col("weight"))).alias("outer"),
        count_blocks(F.when(~is_outside_core(), F.col("weight"))).alias("inner"),
        F.count("*").alias("members"),
        F.count_if(is_outside_core()).alias("outsiders"),
    )
    n_assignments = F.col("members") * F.col("outer") + F.col("outsiders") * (
        F.col("inner") - 1
    )
    return sizes.withColumn("seats", n_assignments)


def _build_shingle_classes(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's shingle classes with ``start`` and ``end`` offsets, rarest first.

    A class (``atom``) contains all shingles that occur in the same set of documents, so a pair
    shares either all of them or none. An empty sentinel class ends every document, to cover pairs
    that share no further shingles.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        doc_shingles = list(shingle_sets(batch["text"], shingle_words))
        doc_ids = batch["doc"].to_numpy().repeat([*map(len, doc_shingles)])
        return {"shingle": np.concatenate(doc_shingles).view(np.int64), "doc": doc_ids}

    shingles = map_chunks(
        texts.select("doc", "text"), explode_shingles, "shingle bigint, doc bigint"
    )
    aggregates = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("doc")).alias(
        "atom"
    )
    shingle_stats = prepare_for_skew_join(
        shingles.groupBy("shingle").agg(*aggregates)
    ).hint("shuffle_hash")
    class_sizes = (
        shingles.join(shingle_stats, "shingle")
        .groupBy("doc", "holders", "atom")
        .count()
    )
    doc_window = Window.partitionBy("doc")
    end = F.sum("count").over(doc_window.orderBy("holders", "atom"))
    with_offsets = class_sizes.withColumns(
        {"end": end, "size": F.sum("count").over(doc_window)}
    )
    entry = "struct(atom, end - count AS start, end)"
    sentinel = "struct(0L atom, size start, size end)"
    inline_expr = f"inline(IF(end = size, array({entry}, {sentinel}), array({entry})))"
    return with_offsets.selectExpr("doc", "size", inline_expr)


def _regroup_by_next_shingle_class(
    groups: DataFrame, shingle_classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each member to a subgroup for every shingle class that could be its next shared one.

    ``passed`` counts the shingles scanned so far, of which ``matched`` are shared and ``missed``
    are not. The similarity upper bound assumes that all shingles not yet missed are shared, and
    that the other document has the subgroup's smallest size and fewest misses.
    """

    def can_reach_threshold(other_size: Column) -> Column:
        return (
            max_overlap * threshold.denominator
            >= (missed + other_size) * threshold.numerator
        )

    missed = F.col("missed")
    max_overlap = F.col("size") - F.col("missed")
    remaining = (
        groups.select(*MEMBER_COLUMNS, "passed", "matched")
        .join(shingle_classes, "doc")
        .filter("start >= passed")
    )
    candidates = remaining.selectExpr(
        "crowd AS parent",
        "xxhash64(crowd, atom) AS crowd",
        *["doc", "component", "weight", "size"],
        "end AS passed",
        "matched + end - start AS matched",
        "start - matched AS missed",
    ).filter(can_reach_threshold(max_overlap))
    minimums = F.min("size").alias("least_size"), F.min("missed").alias("least_missed")
    with_bounds = candidates.join(
        prepare_for_skew_join(candidates.groupBy("crowd").agg(*minimums)), "crowd"
    )
    other_size = F.greatest("least_size", max_overlap + F.col("least_missed"))
    return with_bounds.filter(can_reach_threshold(other_size)).select(
        candidates.columns
    )
