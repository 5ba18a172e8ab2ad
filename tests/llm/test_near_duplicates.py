"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from boxwright.llm import near_duplicates
from boxwright.llm.arrays import mix_hash
from boxwright.llm.crowds import seats_for_all_pairs
from boxwright.llm.minhash import CirculantMinHash, pairwise_intersection_sizes
from boxwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@pytest.mark.parametrize("shingle_words, block_bytes", [(2, 8_000), (5, 2 << 20)])
def test_groups_match_brute_force(spark, shingle_words, block_bytes):
    rng = random.Random(0)
    base_words = prose("base", 80)
    chain_words = prose("drift", 300)
    # A cluster straddling the similarity threshold, and a transitive chain whose ends do not overlap.
    cluster = [
        [word if rng.random() > rate else rng.choice("xyz") for word in base_words]
        for rate in [0.01, 0.03, 0.06] * 50
    ]
    chain = [chain_words[start : start + 60] for start in range(0, 240, 5)]
    texts = [" ".join(words) for words in cluster + chain + [base_words] * 30]
    texts += [
        *EDGE_CASE_TEXTS,
        "",
        "A",
        "É",
        "é",
        "two words",
        "TWO\twords",
        "\n".join(base_words).upper(),
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    groups_df = group_near_duplicates(
        frame(rows, DOCUMENTS_SCHEMA),
        shingle_words=shingle_words,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        groups_df.collect(), reference_near_duplicates(rows, shingle_words)
    )


@pytest.fixture
def seats(monkeypatch):
    """Record (bucket members, block assignments) counts for each call to the all-pairs step."""

    def all_pairs_spy(buckets_df):
        counts.append((buckets_df.count(), seats_for_all_pairs(buckets_df).count()))
        return seats_for_all_pairs(buckets_df)

    counts = []
    monkeypatch.setattr(near_duplicates, "seats_for_all_pairs", all_pairs_spy)
    return counts


def test_splits_large_bucket_on_common_phrases_without_losing_edges(spark, seats):
    rng = random.Random(0)
    phrases = [prose(f"phrase {n}", 6) for n in range(40)]
    texts = [
        prose("template", 60) + sum(rng.sample(phrases, 5), []) for _ in range(900)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    groups_df = group_near_duplicates(
        frame(rows, DOCUMENTS_SCHEMA), shingle_words=2, block_bytes=12_000
    )
    expected = reference_near_duplicates(rows, 2)
    assert_same_rows(groups_df.collect(), expected)
    # A full all-pairs comparison would need over 50 block assignments per document.
    assert 10 < sum(not is_kept for *_, is_kept in expected) < 800 and seats[0][
        1
    ] < 12 * len(rows)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, seats):
    texts = [" ".join(prose("template", 100) + prose(n, 20)) for n in range(400)]
    rows = list(enumerate([*texts, f"{texts[7]} and more"]))
    groups_df = group_near_duplicates(frame(rows, DOCUMENTS_SCHEMA), block_bytes=1_500)
    assert_same_rows(groups_df.collect(), reference_near_duplicates(rows, 5))
    assert seats[0][0] < 100


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = prose("at", 101)
    below_threshold = prose("below", 101)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:81],
            below_threshold,
            below_threshold[:80],
        )
    ]
    groups_df = group_near_duplicates(documents(texts), shingle_words=2)
    expected = [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]
    assert_same_rows(groups_df.collect(), expected)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "same text", 0, "a"),
        (None, "same text", 0, "b"),
        (1, "same text", None, None),
        (1, "same text", None, None),
        (2, "same text", 5, "c"),
        (3, "zebra", 6, "d"),
        (3, "aardvark", 7, "e"),
    ]
    df = frame(rows, f"{DOCUMENTS_SCHEMA}, doc BIGINT, component_id STRING")
    assert_same_rows(drop_near_duplicates(df).collect(), [*rows[:3], rows[6]])


def test_rejects_non_integer_ids_eagerly(spark):
    with pytest.raises(TypeError, match="must hold integers"):
        drop_near_duplicates(frame([("a", "text")], "doc_id STRING, text STRING"))


def test_signature_matches_circular_shift_definition():
    minhash = CirculantMinHash(bands=4)
    shingles = mix_hash(np.arange(700, dtype=np.uint64))
    initial_permutation, circulant_permutation = minhash.permutations
    slots = initial_permutation[shingles >> 44]
    expected = [
        np.roll(circulant_permutation, -shift)[slots].min() for shift in range(1, 25)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    shingles = mix_hash(np.arange(100_000, dtype=np.uint64)).reshape(-1, 100)
    left_sets = list(shingles[:, :90])
    right_sets = list(shingles[:, 10:])
    matches = [
        minhash.signature(a) == minhash.signature(b)
        for a, b in zip(left_sets, right_sets)
    ]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.005)
    assert (minhash.buckets(left_sets) == minhash.buckets(right_sets)).any(axis=1).all()


@pytest.mark.parametrize("count", [1, 3, 200])
def test_pairwise_intersection_sizes_are_exact(count):
    rng = np.random.default_rng(count)
    arrays = [np.unique(rng.zipf(1.3, 60)).astype(np.uint64) for _ in range(count)]
    sets = [set(array.tolist()) for array in arrays]
    assert pairwise_intersection_sizes(arrays).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]
