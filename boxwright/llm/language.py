"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM
for two related languages is trained only on their texts, so its weights concentrate on the few
spellings that distinguish them. In the second stage, a text is scored only by the SVMs of its
predicted family.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.linear import (
    SparseRows,
    sample_examples,
    fit_calibrated_svm,
    sigmoid,
)
from boxwright.llm.texts import (
    flatten_bytes,
    chunked_udf,
    iter_chunk_slices,
    struct_array,
    sanitize_text,
)
from boxwright.runtime import materialize, scratch_scope

UNDETERMINED = "und"
# Groups of related languages, by ISO 639-1 code. Unlisted labels share a catch-all family.
LANGUAGE_FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
_OTHER_FAMILY = "other"

_FEATURE_BITS = 16
_MAX_NGRAM_SIZE = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and SVM weights per class pair. A positive margin favours the first class."""

    classes: list[str]
    machines: dict[tuple[str, str], np.ndarray]

    def play(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class index and its probability for each row.

        The class with the most votes is chosen. Ties are broken by probability, then class order.
        """
        shape = len(features.offsets) - 1, len(self.classes)
        votes = np.zeros(shape)
        log_odds_against = np.full(shape, -np.inf)
        for first, second in combinations(range(len(self.classes)), 2):
            margins = features.margins(
                self.machines[self.classes[first], self.classes[second]]
            )
            for class_index, class_margins in ((first, margins), (second, -margins)):
                votes[:, class_index] += class_margins > 0
                log_odds_against[:, class_index] = np.logaddexp(
                    log_odds_against[:, class_index], -class_margins
                )
        probabilities = sigmoid(-log_odds_against)
        predictions = (votes + probabilities / 2).argmax(axis=1)
        return predictions, probabilities[np.arange(len(predictions)), predictions]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted family, language and probability for each text."""
        labels = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _features(texts)
            family_predictions, family_probabilities = self.families.play(features)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            for family_index, classifier in enumerate(self.languages):
                rows = np.flatnonzero(has_letter & (family_predictions == family_index))
                predictions, probabilities = classifier.play(features.take(rows))
                labels[0, rows] = self.families.classes[family_index]
                labels[1, rows] = np.array(classifier.classes, object)[predictions]
                scores[rows] = family_probabilities[rows] * probabilities
        return struct_array(family=labels[0], lang_pred=labels[1], score=scores)


@scratch_scope()
def fit_language_identifier(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    rows_per_language: int = 2000,
    bytes_per_language: int = 1 << 20,
    cost: float = 4.0,
    max_machines: int = 1024,
) -> LanguageIdentifier:
    """Train a language identifier on labelled documents, using only text features.

    Rows with no label or no letters are skipped, and duplicate texts count once. The SVMs are
    trained in parallel on at most ``rows_per_language`` full texts and ``bytes_per_language``
    bytes per language. Each SVM takes 256 kB and is shipped to every task, so label sets that need
    more than ``max_machines`` SVMs are rejected; group them with ``families`` to need fewer.
    """
    training_df = documents.select(
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("string").alias("label"),
    ).filter(F.col("text").rlike(r"\p{L}"))
    sample_df = materialize(
        sample_examples(training_df, rows_per_language, bytes_per_language)
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = {}
    for (language,) in sorted(
        sample_df.select("label").distinct().limit(max_machines + 2).collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, _OTHER_FAMILY), []
        ).append(language)

    # One mapping per classifier, from each class to the languages it covers.
    class_maps = [
        languages_by_family,
        *({name: [name] for name in names} for names in languages_by_family.values()),
    ]
    class_pairs = [
        (classes[a], classes[b])
        for classes in class_maps
        for a, b in combinations(classes, 2)
    ]
    if len(class_pairs) > max_machines:
        raise ValueError(f"the labels need more than {max_machines} machines")
    svms = iter(_fit_pairwise_svms(sample_df, class_pairs, cost))
    classifiers = [
        OneVsOneClassifier(list(classes), dict(zip(combinations(classes, 2), svms)))
        for classes in class_maps
    ]
    return LanguageIdentifier(classifiers[0], classifiers[1:])


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add ``family``, ``lang_pred`` and ``score`` (probability) columns, without a shuffle.

    Each row is classified independently on its full text, and duplicate rows are kept. Texts that
    are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Existing columns with these names are overwritten. Empty input yields empty output.
    """
    result_type = "struct<family: string, lang_pred: string, score: double>"
    result = chunked_udf(model.predict, result_type)(sanitize_text(text_column))
    return documents.withColumns(
        {name: result[name] for name in ("family", "lang_pred", "score")}
    )


def _fit_pairwise_svms(
    sample_df: DataFrame, class_pairs: list[tuple[list[str], list[str]]], cost: float
) -> list[np.ndarray]:
    """Fit one SVM per class pair, each within a task on the sampled texts of its two classes."""

    def fit_pair(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("text", "ascending"), ("is_first", "ascending")])
        texts = examples["text"].combine_chunks()
        features = SparseRows.stack(
            [_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        weights = fit_calibrated_svm(features, examples["is_first"].to_numpy(), cost)
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    assignments = [
        (language, pair_id, language in first)
        for pair_id, (first, second) in enumerate(class_pairs)
        for language in first + second
    ]
    assignments = sample_df.sparkSession.createDataFrame(
        assignments, "label string, duel int, is_first boolean"
    )
    examples_df = sample_df.join(F.broadcast(assignments), "label")
    weights_df = examples_df.groupBy("duel").applyInArrow(
        fit_pair, "duel int, weights binary"
    )
    return [
        np.frombuffer(row.weights, np.float32) for row in sorted(weights_df.collect())
    ]


def _features(texts: pa.Array) -> SparseRows:
    """Return normalized square-root counts of hashed 2- to 4-byte n-grams in lowercased texts."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    # Pad each text with spaces so a single word yields the same n-grams as it does in a sentence.
    data = np.insert(data, np.repeat(offsets, _MAX_NGRAM_SIZE - 1), ord(" "))
    row_keys = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    row_keys = np.repeat(row_keys, np.diff(offsets) + _MAX_NGRAM_SIZE - 1)
    ngrams = data[: len(row_keys)].astype(np.uint32)
    feature_keys = []
    for step in range(1, _MAX_NGRAM_SIZE):
        ngrams = ngrams << 8 | data[step : step + len(row_keys)]
        feature_keys.append(
            row_keys | (ngrams * _NGRAM_HASH_MULTIPLIER) >> (32 - _FEATURE_BITS)
        )
    counts = SparseRows.count(np.concatenate(feature_keys), len(texts), _FEATURE_BITS)
    return counts.with_unit_rows(np.sqrt(counts.values))
