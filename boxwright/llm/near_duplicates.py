"""Near-duplicate grouping: Circulant MinHash finds candidates, exact Jaccard similarity verifies.

The groups are the connected components of all verified pairs that share an LSH band, computed
without enumerating those pairs:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Remaining documents that share a bucket form candidate groups (the ``crowd`` column), keyed by
   the smallest id in any of their buckets. Each group is hash-partitioned twice into blocks of
   bounded size and verified per block. This connects even a huge duplicate group in linear time.
3. A bucket whose documents are now all in one component is resolved. The other buckets form new
   candidate groups, keyed by their largest component (the core).
4. If those need too many tile assignments, overlapping groups are merged, and large groups are
   repartitioned as long as each round connects most non-core documents. They are then split by
   exact filters.
5. The remaining non-core documents are compared with their whole group, one block pair at a time.

A tile is a block or a pair of blocks. It runs in one task and emits at most one edge per document.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.counting import materialize_with_count
from boxwright.llm.arrays import mix_hash
from boxwright.llm.crowds import (
    MEMBER_COLUMNS,
    count_blocks,
    split_groups_by_size,
    count_tile_assignments,
    is_outside_core,
    seats_for_all_pairs,
    split,
    merge_overlapping_groups,
    with_core_component,
)
from boxwright.llm.identity import select_keyed_texts, deduplicate_by_id
from boxwright.llm.minhash import (
    CirculantMinHash,
    pairwise_intersection_sizes,
    shingle_sets,
)
from boxwright.llm.texts import list_array, map_chunks
from boxwright.operators.components import connected_components
from boxwright.operators.skew import prepare_for_skew_join
from boxwright.runtime import empty_dataframe, materialize, releases_scratch

# Approximate maximum number of documents per block, regardless of their length.
_BLOCK_ROWS = 768
# Up to this many tile assignments per candidate, verifying them all is cheaper than pruning.
_CHEAP_SEATS = 2
_LINKS = "high bigint, low bigint"


@releases_scratch
def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each document's id with ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. A component is identified by its smallest id, and that document is kept. For a
    lower threshold, configure ``minhash`` with more or shorter bands.

    A null or blank text has no shingles and matches nothing. Rows that share an id are treated as
    one document with the smallest of their texts. A row with a null id is kept, with no component.
    Ids must be integers, other columns are ignored, and an empty input gives an empty result.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_keyed_texts(
        deduplicate_by_id(documents, id_column, text_column), id_column, text_column
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, minhash))
    valid_sketches = sketches.filter(
        F.col("doc").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = materialize(
        _with_first_doc_per_key(valid_sketches.select("doc", "digest"), "digest")
        .filter(F.col("doc") != F.col("first"))
        .select("doc", F.col("first").alias("original"))
    )
    doc_buckets = valid_sketches.join(
        exact_duplicates.hint("shuffle_hash"), "doc", "left_anti"
    ).select("doc", F.explode("buckets").alias("bucket"))
    members = materialize(_with_first_doc_per_key(doc_buckets, "bucket"))
    groups = members.groupBy("doc").agg(F.min("first").alias("crowd"))
    groups = sketches.select("doc", "n_shingles").join(
        groups.hint("shuffle_hash"), "doc"
    )
    block_fraction = F.least(
        F.octet_length("text") / block_bytes + 1 / _BLOCK_ROWS, F.lit(1)
    )
    candidates, n_candidates = materialize_with_count(
        texts.join(groups.hint("shuffle_hash"), "doc").withColumn(
            "weight", block_fraction
        )
    )

    def find_edges(assignments: DataFrame) -> DataFrame:
        tiles = candidates.select("doc", "text").join(
            assignments.hint("shuffle_hash"), "doc"
        )
        return _find_edges_in_tiles(tiles, shingle_words, min_similarity)

    roots = empty_dataframe(documents.sparkSession, _LINKS)
    large_groups = candidates.withColumn("component", F.col("doc"))
    n_non_core = math.inf
    for iteration in count():
        roots = connected_components(
            roots.union(find_edges(_assign_mixing_blocks(large_groups, iteration)))
        )
        groups = _build_unresolved_groups(members, candidates, roots)
        if count_tile_assignments(groups) <= _CHEAP_SEATS * n_candidates:
            break
        large_groups, groups = split_groups_by_size(merge_overlapping_groups(groups))
        prev_n_non_core = n_non_core
        n_non_core = large_groups.filter(is_outside_core()).count()
        if n_non_core >= prev_n_non_core / 2:
            groups = groups.unionByName(
                split(large_groups, candidates, shingle_words, min_similarity)
            )
        if not 0 < n_non_core < prev_n_non_core / 2:
            break
    roots = connected_components(roots.union(find_edges(seats_for_all_pairs(groups))))

    with_canonical_id = sketches.select("doc", "n_shingles").join(
        exact_duplicates, "doc", "left"
    )
    with_canonical_id = with_canonical_id.withColumn(
        "high", F.coalesce("original", "doc")
    )
    component = F.coalesce("low", "high")
    return with_canonical_id.join(roots, "high", "left").select(
        F.col("doc").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc")).alias("kept"),
    )


@releases_scratch
def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, one per id, with all their columns."""
    documents = deduplicate_by_id(documents, id_column, text_column)
    groups = group_near_duplicates(documents, id_column, text_column, **settings)
    duplicate_ids = materialize(groups.filter(~F.col("kept")).select(id_column)).hint(
        "shuffle_hash"
    )
    return documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids[id_column], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    """Return the size, a 128-bit digest and the LSH buckets of each document's shingle set."""

    def sketch_batch(rows: pa.RecordBatch) -> dict:
        sets = list(shingle_sets(rows["text"], shingle_words))
        offsets = np.arange(len(sets) + 1) * minhash.bands
        return {
            "doc": rows["doc"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                shingles.sum().tobytes() + mix_hash(shingles).sum().tobytes()
                for shingles in sets
            ],
            "buckets": list_array(minhash.buckets(sets).ravel(), offsets),
        }

    schema = "doc bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_chunks(texts, sketch_batch, schema)


def _with_first_doc_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows with a duplicate key, and add the key's smallest ``doc`` as ``first``."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc").alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = prepare_for_skew_join(
        key_stats.filter(F.col("rows") > 1).drop("rows")
    )
    return rows.join(duplicate_keys.hint("shuffle_hash"), key)


def _assign_mixing_blocks(groups: DataFrame, turn: int) -> DataFrame:
    """Hash each document to a block of its group, and to a second if the group has several."""
    group_sizes = groups.groupBy("crowd").agg(
        count_blocks(F.col("weight")).alias("blocks"), F.count("*").alias("rows")
    )
    salts = F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))
    block = F.pmod(F.xxhash64(F.lit(turn), "deal", "doc"), "blocks")
    return (
        groups.join(
            prepare_for_skew_join(group_sizes.filter(F.col("rows") > 1)), "crowd"
        )
        .withColumn("deal", F.explode(salts))
        .select("doc", F.xxhash64("crowd", "deal", block).alias("tile"), "component")
    )


def _build_unresolved_groups(
    members: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Group the documents of each multi-component bucket by that bucket's largest component."""
    doc_components = candidates.join(
        roots, F.col("doc") == F.col("high"), "left"
    ).select("doc", "weight", F.coalesce("low", "doc").alias("component"))
    buckets = members.join(
        doc_components.hint("shuffle_hash"), "doc"
    ).withColumnRenamed("bucket", "crowd")
    groups = with_core_component(buckets).withColumn("crowd", F.col("core"))
    return materialize(groups.select(MEMBER_COLUMNS).distinct())


def _find_edges_in_tiles(
    tiles: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Compute exact Jaccard similarity per tile, and return edges between matching components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        overlaps = pairwise_intersection_sizes(
            list(shingle_sets(tile["text"].combine_chunks(), shingle_words))
        )
        unions = np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps
        high = tile["component"].to_numpy()
        low = high[
            _label_connected_components(
                overlaps * min_similarity.denominator
                >= unions * min_similarity.numerator
            )
        ]
        return pa.table({"high": high[high != low], "low": low[high != low]})

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, _LINKS)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
