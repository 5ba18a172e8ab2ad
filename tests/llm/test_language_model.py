"""Tests for the language model: exact counts, normalization and gains on held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pytest

from boxwright.llm.arrays import combine_hashes
from boxwright.llm.language_model import fit_language_model, score_texts
from boxwright.llm.maxent import (
    CELL_FEATURES,
    N_RARE_WORD_BUCKETS,
    BRANCHING_FACTOR,
    WORD_FEATURES,
    Tokens,
)
from boxwright.llm.queries import language_model_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_dir,
    read_sample_table,
    split_words,
)
from tests.support.compare import assert_same_rows
from tests.support.made_up import frame


def tokens_of(text):
    return [*split_words((text or "").translate(ASCII_LOWERCASE_TABLE)), None]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), base_score


def agreeing(seed):
    """Generate text in which the first word of each clause determines the third."""
    rng = random.Random(seed)
    subject_ids = rng.choices(range(8), k=30)
    return " ".join(f"who{n} filler{rng.randrange(40)} does{n}" for n in subject_ids)


TRAINING_TEXTS = [
    *map(agreeing, range(300)),
    " ".join(prose(0, 2000)),
    *EDGE_CASE_TEXTS[:-1],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(TRAINING_TEXTS).repartition(3), common_words=20)


def test_in_memory_and_joined_counts_are_exact(spark, model):
    assert 0 < len(model.maxent.tree.words) <= 20 < model.rare_counts.count()
    texts = [*TRAINING_TEXTS[295:], *EDGE_CASE_TEXTS, "never seen WHO1"]
    ids = [None, None, 1, 1, *range(2, len(texts) - 2)]
    df = frame(
        [(*row, "clash") for row in zip(ids, texts)], f"{DOCUMENTS_SCHEMA}, row STRING"
    )
    scored = score_texts(df, model).collect()
    expected = [
        (doc_id, *scores)
        for doc_id, scores in zip(ids, reference_unigram_scores(TRAINING_TEXTS, texts))
    ]
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def cued(seed):
    """Generate text where context selects one of two rare words with the same prefix and suffix."""
    rng = random.Random(seed)
    return " ".join(
        rng.sample(FREQUENT_WORDS, 150) + [["left alpha", "right alone"][seed % 2]]
    )


FREQUENT_WORDS = prose("frequent", 280)
CONTEXT_CUE_TEXTS = [
    *map(cued, range(400)),
    " ".join(prose("rare", 3000) * 2 + prose("once", 3000)),
]


@pytest.fixture(scope="module")
def deep_model(spark):
    return fit_language_model(
        documents(CONTEXT_CUE_TEXTS), shard_tokens=8000, common_words=3500
    )


def log_probabilities(model, counts, text):
    """Yield each token's log10 probability by evaluating every softmax on its class-tree path."""
    tree = model.maxent.tree
    weights = model.maxent.weights
    tokens = Tokens.of(pa.array([text]))
    half_size = len(weights) // 2
    leaves = tree.leaves(tokens)
    values_by_unit = {"word": tokens.hashes, "cell": tree.cells[leaves]}
    for position, (token, leaf) in enumerate(zip(tokens_of(text), leaves)):
        probability = (counts[token] + 1) / tree.masses[leaf]
        slot = int(tree.leaf_slots[leaf])
        while slot >= 0:
            class_id = slot // BRANCHING_FACTOR
            is_lower = slot // BRANCHING_FACTOR < tree.n_lower
            logits = tree.log_priors[class_id].astype(float)
            for feature_type, unit, distances in (
                WORD_FEATURES if is_lower else CELL_FEATURES
            ):
                context_hash = np.array([feature_type], np.uint64)
                for distance in distances:
                    context_value = (
                        values_by_unit[unit][position - distance]
                        if distance <= position
                        else -1
                    )
                    context_hash = combine_hashes(
                        context_hash, np.array([context_value])
                    )
                logits += weights[
                    (int(context_hash[0]) + class_id) % half_size + is_lower * half_size
                ]
            probability *= (
                math.exp(logits[slot % BRANCHING_FACTOR]) / np.exp(logits).sum()
            )
            slot = int(tree.class_slots[class_id])
        yield math.log10(probability)


def test_scores_match_reference_hierarchical_softmax(spark, deep_model):
    counts = Counter(token for text in CONTEXT_CUE_TEXTS for token in tokens_of(text))
    texts = [
        cued(999),
        " ".join(prose("rare", 40) + prose("once", 40) + prose("new", 9)),
        "",
        "A",
    ]
    scores = [
        row.score for row in sorted(score_texts(documents(texts), deep_model).collect())
    ]
    expected = [sum(log_probabilities(deep_model, counts, text)) for text in texts]
    assert scores == pytest.approx(expected, rel=1e-5)


def test_probabilities_sum_to_one_over_all_words(deep_model):
    tree = deep_model.maxent.tree
    counts = Counter(t for text in CONTEXT_CUE_TEXTS for t in tokens_of(text))
    oov_words = [
        f"{a}{b}?{c}" for a, b, c in product(ascii_lowercase + digits, repeat=3)
    ]
    words = [word or "" for word in counts]
    spelling_buckets = Tokens.of(pa.array(oov_words)).spellings[::2]
    words += dict(zip(spelling_buckets, oov_words)).values()
    assert len(words) == len(counts) + N_RARE_WORD_BUCKETS and tree.n_lower > 0

    tokens = Tokens.of(
        pa.array(
            [f"{FREQUENT_WORDS[0]} {FREQUENT_WORDS[1]} left {word}" for word in words]
        )
    )
    leaves = tree.leaves(tokens)
    target_indices = tokens.offsets[:-1] + 3
    in_leaf_probs = (
        np.array([counts[word or None] + 1 for word in words])
        / tree.masses[leaves[target_indices]]
    )
    probabilities = (
        np.exp(deep_model.maxent.log_probabilities(tokens, leaves)[target_indices])
        * in_leaf_probs
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_context_disambiguates_words_in_same_spelling_bucket(spark, deep_model):
    tree = deep_model.maxent.tree
    assert (
        len(set(tree.cells[tree.leaves(Tokens.of(pa.array(["alpha alone"])))][:2])) == 1
    )
    texts = ["left alpha", "left alone", "right alone", "right alpha"]
    scores = [
        row.score for row in sorted(score_texts(documents(texts), deep_model).collect())
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_model_is_independent_of_partitioning(spark, deep_model):
    repartitioned_df = documents(CONTEXT_CUE_TEXTS).repartition(16)
    refit_model = fit_language_model(
        repartitioned_df, shard_tokens=8000, common_words=3500
    )
    assert np.array_equal(refit_model.maxent.weights, deep_model.maxent.weights)


def test_skip_gram_features_learn_non_adjacent_agreement(spark, model):
    valid_text = agreeing("unseen")
    corrupted_text = " ".join(
        f"does{(int(w[4]) + 1) % 8}" if "does" in w else w for w in valid_text.split()
    )
    valid, corrupted = sorted(
        score_texts(documents([valid_text, corrupted_text]), model).collect()
    )
    assert valid.score > valid.base_score + 30 and valid.score > corrupted.score + 30


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    scored = (
        language_model_scores(spark, sample_dir())
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in scored.doc_id
    ]
    expected = list(
        reference_unigram_scores(scored.text[~scored.held_out], scored.text)
    )
    assert np.allclose(
        scored[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out = scored[scored.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
