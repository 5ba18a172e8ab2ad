"""Tests that Order MinHash matches its definition and is sensitive to edits and reordering."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxwright.llm.arrays import combine_hashes
from boxwright.llm.fingerprints import OrderMinHash, add_fingerprints
from boxwright.llm.succession import compare_with_next
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame

TEXTS = ["", "é", "ab" * 40, *(" ".join(prose(n, n)) for n in (9, 25, 300))]


@pytest.mark.parametrize("text", TEXTS, ids=len)
@pytest.mark.parametrize(
    "sketch", [OrderMinHash(coordinates=16), OrderMinHash(1, 3, 4)]
)
def test_lazy_selection_matches_brute_force(sketch, text):
    hashes, positions = sketch.numbered_kmers(text)
    size, expected_hex = sketch.coordinates, ""
    assert sorted(positions) == list(range(len(hashes))) and len(set(hashes)) == len(
        hashes
    )
    for coordinate in range(size):
        candidates = [
            (
                (coordinate - value) * pow(value >> 16 | 1, -1, size) % size,
                value,
                position,
            )
            for value, position in zip(hashes.tolist(), positions.tolist())
        ]
        smallest = sorted(candidates)[: sketch.tuple_length]
        tuple_hash = np.zeros(1, np.uint64)
        for _, value, _ in sorted(smallest, key=lambda candidate: candidate[2]):
            tuple_hash = combine_hashes(tuple_hash, np.array([value], np.uint64))
        expected_hex += f"{int(tuple_hash[0]) % 2**32:08x}"
    assert sketch.of_text(text) == expected_hex


def test_kmer_occurrences_are_numbered_in_text_order():
    sketch = OrderMinHash(kmer_length=3)
    rng = random.Random(0)
    hash_by_occurrence = {}
    for length in (5, 40, 700):
        text = "".join(rng.choices("ab", k=length))
        hashes, positions = sketch.numbered_kmers(text)
        padded, kmer_counts = f"##{text}##", Counter()
        for position, value in sorted(zip(positions.tolist(), hashes.tolist())):
            kmer_counts[kmer := padded[position : position + 3]] += 1
            assert (
                hash_by_occurrence.setdefault((kmer, kmer_counts[kmer]), value) == value
            )


def test_similarity_decreases_with_edits_and_reordering(spark):
    rng = random.Random(0)
    sketch = OrderMinHash(coordinates=512)
    words = prose(0, 2000)
    text = " ".join(words)
    edited = [
        "".join("#" if rng.random() < rate else char for char in text)
        for rate in (0, 0.002, 0.01, 0.05, 1)
    ]
    swapped = " ".join(words[1000:] + words[:1000])
    pairs_df = documents([*edited, swapped]).withColumn("original", F.lit(text))
    similarity = sketch.likeness(
        sketch.fingerprint("text"), sketch.fingerprint("original")
    )
    *edit_scores, swap_score = [
        value for _, value in sorted(pairs_df.select("doc_id", similarity).collect())
    ]
    assert edit_scores == sorted(set(edit_scores), reverse=True) and (
        edit_scores[0],
        edit_scores[-1],
    ) == (1, 0)
    assert swap_score == pytest.approx(0.5, abs=0.08)


def test_only_equal_texts_have_equal_fingerprints(spark):
    df = frame([(text, 7) for text in EDGE_CASE_TEXTS], "text STRING, fingerprint INT")
    rows = add_fingerprints(df).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert all(
        row.fingerprint == OrderMinHash().of_text(row.text or "") for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )


def test_compare_with_next_orders_by_id_then_text(spark):
    rng = random.Random(0)
    fingerprint = OrderMinHash().of_text
    rows = [(rng.randrange(-20, 20), rng.choice([None, *TEXTS])) for _ in range(90)]
    ordered = [(None, "no id"), *sorted((doc_id, text or "") for doc_id, text in rows)]

    def similarity(*texts):
        first, second = (
            np.frombuffer(bytes.fromhex(fingerprint(text)), "u4") for text in texts
        )
        return float(np.mean(first == second))

    expected = [
        (
            doc_id,
            text,
            fingerprint(text),
            similarity(text, next_text),
            similarity(text, next_text + text),
        )
        for (doc_id, text), (_, next_text) in zip(ordered, [*ordered[1:], ordered[1]])
    ]
    df = frame([*rows, ordered[0]], DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 range", "2 fingerprint"
    )
    result_df = compare_with_next(
        df.repartition(3), joined=lambda current, other: F.concat(other, current)
    )
    columns = "doc_id", "text", "fingerprint", "near_next", "near_joined"
    assert_same_rows(result_df.select(*columns).collect(), expected)
