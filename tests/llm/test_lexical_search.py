"""Tests for range-max queries, best-first search and BM25 ranking against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxwright.llm import lexical_search
from boxwright.llm.arrays import lengths_to_offsets
from boxwright.llm.lexical_index import build_index
from boxwright.llm.lexical_search import RankingConfig, search, search_index
from boxwright.llm.range_search import ImpactLists, RangeMaxTable
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    prose,
)
from tests.support.compare import assert_same_rows
from tests.support.events import measured
from tests.support.made_up import frame

QUERIES_SCHEMA = "item_id BIGINT, text STRING"


def extract_terms(text):
    lowered = (text or "").translate(ASCII_LOWERCASE_TABLE)
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_bm25_search(rows, queries, top_k=10, k1=8, b=90):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_terms = [(doc_id, tf) for doc_id, tf in doc_terms if tf]
    n_docs = len(doc_terms)
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def impact(term, tf):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 100 - b + b * tf.total() * n_docs // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, terms in query_terms.items():
        neg_scores = [
            (-sum(impact(t, tf) for t in terms & tf.keys()), doc_id)
            for doc_id, tf in doc_terms
        ]
        for rank, (neg_score, doc_id) in enumerate(sorted(neg_scores)[:top_k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def build_impact_lists(matrix):
    term_ids, doc_ids = np.nonzero(matrix)
    return ImpactLists(
        doc_ids, matrix[term_ids, doc_ids], lengths_to_offsets((matrix > 0).sum(axis=1))
    )


@given(st.lists(st.lists(st.integers(1, 99), max_size=20), min_size=1, max_size=5))
def test_range_max_matches_brute_force(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets([len(x) for x in lists])
    spans = [
        (start, end)
        for list_start, list_end in zip(offsets, offsets[1:])
        for start in range(list_start, list_end + 1)
        for end in range(start, list_end + 1)
    ]
    actual = RangeMaxTable(values, offsets).within(*np.array(spans).T)
    assert actual.tolist() == [values[start:end].max(initial=0) for start, end in spans]


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([2, 4, 1000]))
def test_top_k_matches_full_scan_including_ties(seed, top_k, impact_levels):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((8, 300)) < rng.random((8, 1))
    matrix = rng.integers(0, impact_levels, (8, 300)) * has_posting
    queries = [rng.choice(8, size, replace=False) for size in (1, 2, 3, 8)]
    for term_ids, top_docs, scores in zip(
        queries, *build_impact_lists(matrix).best(queries, top_k)
    ):
        totals = matrix[term_ids].sum(axis=0)
        expected = [
            doc_id
            for doc_id in np.argsort(-totals, kind="stable")[:top_k]
            if totals[doc_id]
        ]
        assert top_docs[scores > 0].tolist() == expected
        assert scores[scores > 0].tolist() == totals[expected].tolist()


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 12))
def test_score_threshold_filters_only_lower_scores(seed, top_k):
    rng = np.random.default_rng(seed)
    impact_lists = build_impact_lists(
        rng.integers(0, 4, (8, 100)) * (rng.random((8, 100)) < 0.3)
    )
    queries = [rng.choice(8, size, replace=False) for size in (1, 2, 3, 8)]
    thresholds = rng.integers(1, 9, len(queries))
    unfiltered_docs, unfiltered_scores = impact_lists.best(queries, top_k)
    top_docs, scores = impact_lists.best(queries, top_k, thresholds)
    np.testing.assert_equal(
        scores, unfiltered_scores * (unfiltered_scores >= thresholds[:, None])
    )
    np.testing.assert_equal(top_docs[scores > 0], unfiltered_docs[scores > 0])


def test_pruning_skips_most_documents_even_with_duplicates():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 1000, (4, 60_000)) * (rng.random((4, 60_000)) < 0.3)
    matrix[:, 20_000:40_000] = 999
    impact_lists = build_impact_lists(matrix)
    top_docs, _ = impact_lists.best([np.arange(4)], 10)
    assert (
        top_docs.tolist() == [list(range(20_000, 20_010))]
        and impact_lists.n_scored < 1500
    )


def test_ranking_is_independent_of_shard_and_block_size(spark):
    rng, words = random.Random(0), prose(0, 300)

    def random_text(max_words):
        sampled = rng.choices(
            words, [1 / n for n in range(1, 301)], k=rng.randint(0, max_words)
        )
        return "".join(
            rng.choice([w, w.title()]) + rng.choice(" ,_\n-é") for w in sampled
        )

    rows = [
        (doc_id, random_text(80)) for doc_id in rng.sample(range(-(2**61), 2**61), 400)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(200)]
    queries = [(item_id, random_text(12)) for item_id in range(40)] + [
        (40, rows[0][1]),
        (41, " ".join(words)),
    ]
    docs_df = frame(rows, DOCUMENTS_SCHEMA).repartition(3)
    queries_df = frame(queries, QUERIES_SCHEMA)
    assert_same_rows(
        search(docs_df, queries_df).collect(), reference_bm25_search(rows, queries)
    )

    index_df = build_index(docs_df, shard_postings=2000)
    assert index_df.select("shard").distinct().count() > 3
    result_df = search_index(
        index_df, queries_df, ranking=RankingConfig(3, 12, 75, block_terms=200)
    )
    assert_same_rows(
        result_df.collect(), reference_bm25_search(rows, queries, 3, 12, 75)
    )


def test_multi_wave_search_preserves_ties_and_reduces_shuffle(spark, monkeypatch):
    rng, words = random.Random(1), prose(1, 12)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(900)]
    rows = [(doc_id, rng.choice(texts)) for doc_id in rng.sample(range(10**9), 3000)]
    queries = [
        (item_id or None, " ".join(rng.sample(words, 2))) for item_id in range(100)
    ]
    rows, queries = rows + [(-1, "rare")], queries + [(100, "rare")]
    index_df = build_index(
        frame(rows, DOCUMENTS_SCHEMA).repartition(3), shard_postings=250
    )
    n_shards = index_df.filter("term IS NULL").count()
    assert len(lexical_search._plan_shard_waves(n_shards)) == 2

    def search_and_measure_shuffle():
        with measured(spark) as trace:
            actual = search_index(index_df, frame(queries, QUERIES_SCHEMA)).collect()
        return actual, trace.bytes_shuffled

    multi_wave_rows, multi_wave_bytes = search_and_measure_shuffle()
    monkeypatch.setattr(lexical_search, "_FIRST_WAVE", n_shards)
    single_wave_rows, single_wave_bytes = search_and_measure_shuffle()
    assert_same_rows(multi_wave_rows, reference_bm25_search(rows, queries))
    assert_same_rows(single_wave_rows, multi_wave_rows)
    assert multi_wave_bytes < 0.8 * single_wave_bytes


def test_handles_partition_exceeding_shard_document_limit(spark):
    rows = [(doc_id, f"w{doc_id % 7} n{doc_id}") for doc_id in range(70_000)]
    queries = [(1, "w3"), (2, "n65535 n65536 n69999")]
    result_df = search(
        frame(rows, DOCUMENTS_SCHEMA).coalesce(1), frame(queries, QUERIES_SCHEMA)
    )
    assert_same_rows(result_df.collect(), reference_bm25_search(rows, queries))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "tie"), (4, "Tie"), (4, "tie break")]
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "A"),
        (None, "la"),
        (3, "nul"),
        (20, "unknown"),
    ]
    conflicting_columns = [
        f"0 AS {name}" for name in ("doc", "query", "term", "score", "rank")
    ]
    docs_df = frame(rows, DOCUMENTS_SCHEMA).selectExpr("*", *conflicting_columns)
    result_df = search(
        docs_df, frame(queries, QUERIES_SCHEMA).selectExpr("*", *conflicting_columns)
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(result_df.collect(), reference_bm25_search(rows, queries))


@pytest.mark.parametrize(
    "texts, asked", [("", "a"), ("a", ""), ("a", "b"), ([None], "a")]
)
def test_returns_no_rows_when_nothing_matches(spark, texts, asked):
    queries_df = frame([(text, text) for text in asked], "item_id STRING, text STRING")
    assert search(documents(texts), queries_df).collect() == []
