"""Distributed connected components that scale to graphs with high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.counting import materialize_with_count
from boxwright.operators.skew import prepare_for_skew_join
from boxwright.runtime import materialize, releases_scratch


@releases_scratch
def connected_components(links: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Contract ``high`` to ``low`` edges until each points to its component's root (minimum id).

    The result has one edge per non-root node. Each iteration makes a node's smallest neighbour its
    parent, reconnects its other lower neighbours to that parent, and then points the node at its
    grandparent (pointer jumping). Path lengths halve per iteration, and no adjacency list is ever
    collected. Graphs with at most ``links_per_task`` edges (16 MB by default) are contracted in
    memory in a single task instead.
    """
    links, n_links = materialize_with_count(links.select("high", "low"))
    if n_links <= links_per_task:
        return materialize(
            links.coalesce(1).mapInArrow(_contract_edges_in_memory, links.schema)
        )
    while not _is_star_forest(links):
        parents = prepare_for_skew_join(
            links.groupBy("high").agg(F.min("low").alias("parent"))
        )
        grandparents = parents.select(
            F.col("high").alias("parent"), F.col("parent").alias("above")
        )
        shortcut_links = parents.join(grandparents, "parent", "left").select(
            "high", F.coalesce("above", "parent").alias("low")
        )
        neighbour_links = (
            links.join(parents, "high")
            .filter(F.col("low") != F.col("parent"))
            .select(F.col("low").alias("high"), F.col("parent").alias("low"))
        )
        links = materialize(shortcut_links.union(neighbour_links).distinct())
    return links


def _contract_edges_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    ids, endpoints = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = ids[roots] != ids
    yield pa.record_batch([ids[is_non_root], ids[roots][is_non_root]], links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has no other edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unfinished = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unfinished.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
