"""Test SVM convergence and the held-out accuracy of the quality and language classifiers."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from boxwright.llm.arrays import hash_ngrams, hash_spans, mix_hash
from boxwright.llm.language import fit_language_identifier, identify_languages
from boxwright.llm.linear import SparseRows, sample_examples, fit_svm
from boxwright.llm.quality import fit_quality_model, log_count_ratios, score_quality
from boxwright.llm.queries import document_languages, quality_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_dir,
    read_sample_table,
    split_words,
)
from tests.support.made_up import frame


def sparse(matrix):
    rows, columns = matrix.nonzero()
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(offsets, columns, matrix[rows, columns], matrix.shape[1])


def test_dual_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 2))
    signs = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=80))

    def objective(weights):
        margins = signs * (weights[:, :2] @ points.T + weights[:, 2:])
        return (weights**2).sum(axis=1) / 2 + 0.1 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    fitted_weights = fit_svm(sparse(points), signs > 0, 0.1, np.arange(80))
    grid = np.stack(np.meshgrid(*[np.linspace(-1.5, 1.5, 41)] * 3), axis=-1).reshape(
        -1, 3
    )
    assert objective(fitted_weights[None])[0] <= 1.002 * objective(grid).min()


def test_log_count_ratios_match_hand_computed_values():
    indicators = sparse(
        np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 1, 1, 0], [0, 0, 1, 0]])
    )
    ratios = log_count_ratios(
        indicators, np.array([True, True, False, False]), smoothing=1
    )
    assert ratios == pytest.approx(np.log([3, 1, 1 / 3, 1]))


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [("many", f"{n:04}") for n in range(3000)] + [
        ("long", f"{n:0500}") for n in range(99)
    ]
    df = frame(
        [*rows, *[("few", "copy")] * 50, (None, "x")], "label STRING, text STRING"
    )
    sampled = sorted(sample_examples(df, 100, 10_000).collect())
    assert [label for label, _ in sampled] == ["few"] + ["long"] * 20 + ["many"] * 100
    assert sorted(sample_examples(df.repartition(5), 100, 10_000).collect()) == sampled


def test_long_texts_do_not_exhaust_sampling_budget(spark):
    rows = [("mixed", f"{n:0{size}}") for n in range(200) for size in (20, 9000)]
    sampled = sample_examples(
        frame(rows, "label STRING, text STRING"), 100, 10_000
    ).collect()
    assert len(sampled) >= 40 and sum(len(text) for _, text in sampled) <= 10_000


def compute_margin(weights, features):
    """Return a linear model's margin for a sparse feature vector after L2 normalisation."""
    norm = math.hypot(*features.values()) or 1
    return float(weights[list(features)] @ list(features.values()) / norm + weights[-1])


def extract_quality_features(text):
    """Return a text's hashed word 1- and 2-grams and word-shape 1- to 4-grams, by brute force."""
    words = [word.encode() for word in split_words(text)]
    hashes = []
    shapes = []
    for prev_word, word in zip([None, *words], words):
        span = np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
        hashes.append(hash_spans(*span)[0])
        edge_chars = bytes([word[0], word[-2:][0], word[-1]])
        for char_class, pattern in {
            b"a": rb"[a-z\x80-\xff]",
            b"A": b"[A-Z]",
            b"0": b"[0-9]",
        }.items():
            edge_chars = re.sub(pattern, char_class, edge_chars)
        shapes.append(
            int.from_bytes(bytes([word != prev_word]) + edge_chars) * 2
            + (len(word) > 3)
        )
    return {
        int(hash_ngrams(values[start : start + order], order)[0]) >> 45
        for values, max_order in [
            (np.array(hashes), 2),
            (mix_hash(np.array(shapes, np.uint64)), 4),
        ]
        for order in range(1, max_order + 1)
        for start in range(len(words) - order + 1)
    }


def test_quality_ratios_and_scores_match_reference(spark):
    texts = [
        (" " if n % 2 else "!!! 1 1 É").join(prose(n // 4, 6 + n)) for n in range(12)
    ]
    labels = frame([(n, n % 2) for n in range(12)], "doc_id BIGINT, quality INT")
    model = fit_quality_model(documents(texts), labels)
    neg_counts, pos_counts = (
        Counter(f for t in texts[n::2] for f in extract_quality_features(t))
        for n in (0, 1)
    )
    prior = 2 / (pos_counts.total() + neg_counts.total())

    def log_ratio(f):
        return math.log(
            (pos_counts[f] / pos_counts.total() + prior)
            / (neg_counts[f] / neg_counts.total() + prior)
        )

    texts += [*EDGE_CASE_TEXTS[:-1], f"{texts[0]} {texts[5]}"]
    for row in score_quality(documents(texts), model).collect():
        margin = compute_margin(
            model.weights, {f: log_ratio(f) for f in extract_quality_features(row.text)}
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)


def test_language_predictions_and_scores_match_reference(spark):
    docs = spark.read.parquet(f"{sample_dir()}/documents.parquet")
    model = fit_language_identifier(docs, rows_per_language=30)

    def predict_one_vs_one(classifier, features):
        margins = {label: [] for label in classifier.classes}
        for (first, second), weights in classifier.machines.items():
            margins[first].append(margin := compute_margin(weights, features))
            margins[second].append(-margin)
        probs = {
            label: 1 / (1 + sum(math.exp(-m) for m in values))
            for label, values in margins.items()
        }
        predicted = max(
            margins,
            key=lambda label: (sum(m > 0 for m in margins[label]), probs[label]),
        )
        return predicted, probs[predicted]

    texts = [
        f"A {text[:n]}"
        for n, text in enumerate(read_sample_table("documents").text[:150])
    ]
    for row in identify_languages(documents(texts), model).collect():
        padded = f"   {row.text.lower()}   ".encode()
        ngrams = (
            padded[start : start + size]
            for start in range(len(padded) - 3)
            for size in (2, 3, 4)
        )
        counts = Counter(
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
        )
        features = {column: math.sqrt(count) for column, count in counts.items()}
        family, family_prob = predict_one_vs_one(model.families, features)
        language, language_prob = predict_one_vs_one(
            model.languages[model.families.classes.index(family)], features
        )
        assert row[2:] == (
            family,
            language,
            pytest.approx(family_prob * language_prob, abs=1e-4),
        )


def test_quality_model_is_accurate_on_held_out_documents(spark):
    scores = quality_scores(spark, sample_dir()).toPandas()
    assert sorted(scores.doc_id) == sorted(read_sample_table("documents").doc_id)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(read_sample_table("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    labels = read_sample_table("labels")
    labels.loc[[zlib.crc32(b"%d" % n) % 3 == 1 for n in labels.doc_id], "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    masked_docs = read_sample_table("documents").assign(lang="xx", source="x")
    masked_docs.to_parquet(tmp_path / "documents.parquet")
    actual, baseline = (
        quality_scores(spark, folder) for folder in (str(tmp_path), sample_dir())
    )
    assert sorted(actual.collect()) == sorted(baseline.collect())


def test_quality_scoring_handles_edge_case_rows(spark):
    texts = [(" " if n % 2 else "!!! ").join(prose(n, 30)) for n in range(40)]
    labels = [(n, n % 2) for n in range(38)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (40, None),
        (41, 7),
    ]
    rows = [(n, text, "clash") for n, text in enumerate(texts + EDGE_CASE_TEXTS)]
    docs = frame(
        [*rows, rows[0], (None, None, None)], f"{DOCUMENTS_SCHEMA}, score STRING"
    )
    model = fit_quality_model(docs, frame(labels, "doc_id BIGINT, quality INT"))
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) + 2 and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id: row.predicted for row in scored}.items() >= {
        38: 0,
        39: 1,
    }.items()
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {r[1] or "" for r in rows}
    )


def test_single_class_training_data_gives_neutral_scores(spark):
    docs = documents(["some text", None])
    model = fit_quality_model(docs, frame([(0, 0)], "doc_id BIGINT, quality INT"))
    assert {row[2:] for row in score_quality(docs, model).collect()} == {(0.5, 1)}


def test_language_model_is_accurate_on_held_out_documents(spark):
    predictions = (
        document_languages(spark, sample_dir())
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
    assert predictions.score.between(0, 1).all() and set(predictions.family) == {
        "germanic",
        "romance",
    }


def test_distinguishes_similar_languages_within_a_family(spark):
    # Synthetic languages: three differ by a single syllable, and one belongs to no known family.
    syllables = {
        "da": "ka lo mi øb",
        "sv": "ka lo mi öp",
        "no": "ka lo mi ej",
        "xx": "да ры пу",
    }
    rng = random.Random(0)

    def generate_text(language):
        vocab = syllables[language].split()
        return " ".join("".join(rng.choices(vocab, k=2)) for _ in range(20))

    train_rows = [
        (generate_text(language), language) for language in list(syllables) * 30
    ]
    train_rows += [(None, "ghost"), ("123", "ghost"), (generate_text("da"), None)]
    model = fit_language_identifier(frame(train_rows, "text STRING, lang STRING"))
    test_rows = [
        (generate_text(language), language) for language in list(syllables) * 10
    ]
    test_df = frame(
        test_rows + [(text, None) for text in EDGE_CASE_TEXTS],
        "text STRING, lang STRING",
    )
    for row in identify_languages(
        test_df.withColumn("score", test_df.lang), model
    ).collect():
        if row.lang:
            assert row.family == ("other" if row.lang == "xx" else "germanic")
            assert row.lang_pred == row.lang
        elif any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in syllables and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_handles_zero_or_one_training_language(spark, label, expected):
    df = frame([("some text", label)], "text STRING, lang STRING")
    assert identify_languages(df, fit_language_identifier(df)).first()[-2:] == expected
