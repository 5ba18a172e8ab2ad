"""Exact BM25 search over a whole corpus for a table of queries, using integer arithmetic.

Given N documents with L terms in total, a term with document frequency df has the IDF weight
``w = floor(1000 ln((2 N + 2) / (2 df + 1)))``. A document of n terms has the length norm
``m = 100 - b + b n N div L``, with b in percent. A term with frequency tf in it has the impact
``w (10 ** 9 tf div (1000 tf + k1 m))``, with k1 in tenths. A score is the sum of the impacts of the
query's distinct terms, so it does not depend on the cluster or on summation order.

Queries are hash-partitioned into blocks of bounded size. A task gets one shard's posting lists for
one block and finds each query's local top-k with ``range_search``. Only those candidates are ranked
across shards.

Shards are searched in waves of increasing size. A query's k-th best score so far is its threshold
for the next wave: no document below it can enter the top-k, so most shards terminate early and emit
nothing.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.arrays import lengths_to_offsets
from boxwright.llm.lexical_index import build_index, extract_query_terms
from boxwright.llm.range_search import ImpactLists
from boxwright.llm.texts import flatten_bytes
from boxwright.runtime import group_task_count, materialize, releases_scratch

# Per-wave growth factor of the total shards searched, and minimum shard count of the first wave.
_WAVE_GROWTH = 8
_FIRST_WAVE = 4


@dataclass(frozen=True)
class RankingConfig:
    """The number of results per query, the BM25 parameters, and the query block size."""

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_terms: int = 1 << 16


@releases_scratch
def search(
    documents: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    ranking: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Index only the query terms, then search; see ``build_index`` and ``search_index``."""
    query_terms = materialize(
        extract_query_terms(queries, query_id_column, query_text_column)
    )
    index = build_index(documents, id_column, text_column, wanted=query_terms)
    return _rank_documents(index, query_terms, ranking).withColumnRenamed(
        "query", query_id_column
    )


@releases_scratch
def search_index(
    index: DataFrame,
    queries: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    ranking: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Return each query's id with the ``rank``, ``doc_id`` and ``score`` of its top documents.

    Only positive scores are returned, and ties are broken by ascending document id. Rows that share
    an id, including null, form one query with the union of their terms. A null or empty text has no
    terms and matches nothing. The result is empty if either input is. Other columns are ignored.
    """
    query_terms = materialize(extract_query_terms(queries, id_column, text_column))
    return _rank_documents(index, query_terms, ranking).withColumnRenamed(
        "query", id_column
    )


def _rank_documents(
    index: DataFrame, query_terms: DataFrame, ranking: RankingConfig
) -> DataFrame:
    if ranking.top < 1:
        raise ValueError("a query must get at least one document")
    shards = index.filter("term IS NULL")
    postings = index.filter("term IS NOT NULL")
    stats = shards.agg(
        F.count("*"), F.sum("n_documents"), F.sum("n_occurrences")
    ).fillna(0)
    n_shards, n_documents, n_terms = stats.first()
    n_blocks = max(1, math.ceil(query_terms.count() / ranking.block_terms))

    idf = F.ln(F.lit(2.0 * n_documents + 2) / (2 * F.sum("n_documents") + 1))
    weights = postings.groupBy("term").agg(F.floor(1000 * idf).alias("weight"))
    weights = materialize(
        weights.filter("weight > 0").join(query_terms, "term", "left_semi")
    )
    block = F.pmod(F.hash("query"), F.lit(n_blocks)).alias("block")
    shard_metadata = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    best = query_terms.selectExpr(
        "query", "0 AS rank", "0L AS doc_id", "0L AS score"
    ).limit(0)

    def search_shard(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, ranking, n_documents, n_terms)

    for wave_index, (in_wave, wave_size) in enumerate(_plan_shard_waves(n_shards)):
        best = materialize(best) if wave_index else best
        queries_by_term = _with_score_thresholds(
            query_terms, best, ranking.top
        ).groupBy("term", block)
        queries_by_term = queries_by_term.agg(
            F.collect_list(F.struct("query", "floor")).alias("askers")
        )
        matched_postings = postings.join(
            materialize(queries_by_term.join(weights, "term")), "term"
        )
        candidates = (
            matched_postings.unionByName(shard_metadata, allowMissingColumns=True)
            .filter(in_wave)
            # Posting lists are small but costly to search, so don't size partitions by data volume.
            .repartition(
                group_task_count(index.sparkSession, wave_size * n_blocks),
                "shard",
                "block",
            )
            .groupBy("shard", "block")
            .applyInArrow(search_shard, best.drop("rank").schema)
            .unionByName(best.drop("rank"))
        )
        ranked = candidates.select("query", rank.alias("rank"), "doc_id", "score")
        best = ranked.filter(F.col("rank") <= ranking.top)
    return best


def _plan_shard_waves(n_shards: int) -> list[tuple[Column, int]]:
    """Return each wave's shard filter predicate and approximate shard count."""
    bounds = [max(n_shards, 1)]
    while bounds[0] >= _FIRST_WAVE * _WAVE_GROWTH:
        bounds.insert(0, bounds[0] // _WAVE_GROWTH)
    bucket = F.pmod(F.xxhash64("shard"), F.lit(bounds[-1]))
    return [
        (bucket.between(low, high - 1), high - low)
        for low, high in pairwise([0, *bounds])
    ]


def _with_score_thresholds(
    query_terms: DataFrame, best: DataFrame, top_k: int
) -> DataFrame:
    """Add a ``floor`` column with the minimum score that can still enter each query's top-k."""
    thresholds = best.filter(F.col("rank") == top_k).selectExpr(
        "query AS listed", "score AS floor"
    )
    return query_terms.join(thresholds, F.expr("query <=> listed"), "left").fillna(
        1, ["floor"]
    )


def _search_shard(
    rows: pa.Table, ranking: RankingConfig, n_documents: int, n_terms: int
) -> pa.Table:
    """Return one shard's top-k documents for each query that matches the given posting lists."""
    [metadata] = rows.filter(pc.field("term").is_null()).to_pylist()
    doc_ids = np.frombuffer(metadata["documents"], np.int64)
    # Use Python integers, because the product can overflow 64 bits on a large corpus.
    lengths = np.frombuffer(metadata["counts"], np.int32).tolist()
    b = ranking.b_percent
    norms = np.array(
        [100 - b + b * length * n_documents // n_terms for length in lengths]
    )

    postings = rows.filter(pc.field("term").is_valid()).sort_by(
        [("n_documents", "descending")]
    )
    packed, byte_offsets = flatten_bytes(postings["documents"].combine_chunks())
    local_ids = packed.view(np.uint16)
    offsets = byte_offsets // 2
    tf = (
        flatten_bytes(postings["counts"].combine_chunks())[0]
        .view(np.int32)
        .astype(np.int64)
    )
    saturated_tf = 10**9 * tf // (1000 * tf + ranking.k1_tenths * norms[local_ids])
    impacts = postings["weight"].to_numpy().repeat(np.diff(offsets)) * saturated_tf

    queries_by_term = postings["askers"].combine_chunks()
    queries = queries_by_term.flatten().field("query").dictionary_encode("encode")
    query_codes = queries.indices.to_numpy()
    thresholds = np.empty(len(queries.dictionary), np.int64)
    thresholds[query_codes] = queries_by_term.flatten().field("floor").to_numpy()
    term_indices = queries_by_term.value_parent_indices().to_numpy()[
        np.argsort(query_codes, kind="stable")
    ]
    terms_by_query = np.split(
        term_indices, lengths_to_offsets(np.bincount(query_codes))
    )[1:-1]
    top_docs, scores = ImpactLists(local_ids, impacts, offsets).best(
        terms_by_query, ranking.top, thresholds
    )
    hits = np.nonzero(scores)
    columns = [queries.dictionary.take(hits[0]), doc_ids[top_docs[hits]], scores[hits]]
    return pa.table(columns, ["query", "doc_id", "score"])
