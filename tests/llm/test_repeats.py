"""Tests for seed-and-extend repeat removal against a brute-force sliding-window lookup."""

import random
from itertools import groupby

import pytest

from boxwright.llm.repeats import drop_repeats, remove_repeats
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose, split_words
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame


def reference_remove_repeats(rows, min_words):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        removed_mask = [False] * len(words)
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                removed_mask[start : start + min_words] = [True] * min_words
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        yield doc_id, kept_words, len(words), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in runs
        ]


@pytest.mark.parametrize("length", [3, 12, 20, 50])
def test_removal_matches_brute_force(spark, length):
    rng = random.Random(length)
    passage = prose("passage", 700)

    def generate_excerpt_words():
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(len(passage))
            yield from passage[
                start : start + rng.choice([length - 1, length, length + 1, 90])
            ]
            yield from prose(rng.random(), rng.randint(0, 3))

    # With a two-word vocabulary, anchors repeat often and most occurrences diverge from the first.
    texts = [" ".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(60)]
    texts += [
        rng.choice([" ", "\n", " \t"]).join(generate_excerpt_words()) for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "la " * 70, "x y z " * 60, *[" ".join(passage)] * 3]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    cleaned = remove_repeats(frame(rows, DOCUMENTS_SCHEMA), min_words=length).collect()
    actual = [
        (doc_id, split_words(text), *rest) for doc_id, text, *rest in sorted(cleaned)
    ]
    assert actual == list(reference_remove_repeats(rows, length))
    assert all(
        row.text == dict(rows)[row.doc_id] for row in cleaned if not row.n_removed
    )


def test_preserves_whitespace_and_handles_edge_case_ids_and_columns(spark):
    rows = [
        (1, "a b c", 5, "first"),
        (1, "a b c", 5, "first"),
        (2, " x\n\na  b\tc y\n", 13, None),
        (3, "z a b c\n", None, "tail"),
        (4, "a b c", 5, "copy"),
        (5, None, None, None),
        (None, "a b c d a b c", 13, "no id"),
    ]
    df = frame(rows, f"{DOCUMENTS_SCHEMA}, n_chars BIGINT, matches STRING")
    result_df = drop_repeats(
        df.withColumn("doc", df.doc_id), min_words=3, length_column="n_chars"
    )
    expected = [
        (1, "a b c", 5, "first", 1),
        (2, " x\n\ny\n", 6, None, 2),
        (3, "z\n", 2, "tail", 3),
        (5, None, None, None, 5),
        (None, "a b c d", 7, "no id", None),
    ]
    assert_same_rows(result_df.collect(), expected)
