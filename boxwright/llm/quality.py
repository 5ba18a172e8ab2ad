"""A quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each text is represented by binary features for its word unigrams, word bigrams and word-shape
n-grams. Each feature is scaled by its log-count ratio between positive and negative examples, and a
linear model is fitted with hinge loss (Wang and Manning, ACL 2012). Word shapes let signals such as
all caps, junk characters and repeated words generalize to words and languages unseen in training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.llm.arrays import hash_ngrams, mix_hash, run_start_mask
from boxwright.llm.linear import (
    SparseRows,
    sample_examples,
    fit_calibrated_svm,
    sigmoid,
)
from boxwright.llm.texts import Words, chunked_udf, iter_chunk_slices, sanitize_text
from boxwright.runtime import scratch_scope

_FEATURE_BITS = 19
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratio and the weight of each hashed feature; the last weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, computed on the full text."""
        return chunked_udf(self._probabilities, "double")(sanitize_text(text))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _scale_features(_extract_binary_features(texts), self.ratios).margins(
                    self.weights
                )
            )
        )


@scratch_scope()
def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rows_per_class: int = 5000,
    bytes_per_class: int = 8 << 20,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit a binary classifier for labels 0 and 1, using text features only.

    The model is fitted on a sample of at most ``rows_per_class`` distinct, untruncated texts and
    ``bytes_per_class`` bytes per label. Rows with a null id or any other label are excluded, and a
    text with both labels counts once for each. If either class has no examples, the model scores
    every text 0.5.
    """
    label = F.col(label_column).cast("int")
    sample = sample_examples(
        documents.select(
            F.col(id_column).alias("key"), sanitize_text(text_column).alias("text")
        ),
        rows_per_class,
        bytes_per_class,
        labels.filter(label.isin(0, 1)).select(
            F.col(id_column).alias("key"), label.alias("label")
        ),
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    texts = sample["text"].combine_chunks()
    is_positive = sample["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        weights = np.zeros((1 << _FEATURE_BITS) + 1, np.float32)
        return QualityModel(weights[:-1], weights)
    features = SparseRows.stack(
        [_extract_binary_features(texts[chunk]) for chunk in iter_chunk_slices(texts)]
    )
    ratios = log_count_ratios(features, is_positive, smoothing)
    return QualityModel(
        ratios, fit_calibrated_svm(_scale_features(features, ratios), is_positive, cost)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Each row is scored independently on its full text, without a shuffle, so duplicate rows are kept
    and identical texts get the same score. A null or empty text has no features and is scored by
    the bias alone. Existing columns with these names are replaced, and an empty input stays empty.
    """
    score = model.score(text_column)
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with the input schema unchanged."""
    return documents.filter(model.score(text_column) >= threshold)


def log_count_ratios(
    features: SparseRows, is_positive: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative examples.

    Both classes are smoothed with the same prior, so an unseen feature has a log ratio of 0.
    """
    is_positive_entry = np.repeat(is_positive, np.diff(features.offsets))
    positive_freq, negative_freq = (
        np.bincount(features.columns[mask], minlength=features.width)
        / max(mask.sum(), 1)
        for mask in (is_positive_entry, ~is_positive_entry)
    )
    prior = 2 * smoothing / max(len(is_positive_entry), 1)
    return np.log((positive_freq + prior) / (negative_freq + prior)).astype(np.float32)


def _scale_features(features: SparseRows, ratios: np.ndarray) -> SparseRows:
    return features.with_unit_rows(ratios[features.columns])


def _extract_binary_features(texts: pa.Array) -> SparseRows:
    words = Words.of(texts)
    row_bits = words.rows.astype(np.uint32) << _FEATURE_BITS
    packed_indices = []
    for hashes, orders in (
        (words.hashes, _WORD_ORDERS),
        (_hash_word_shapes(words), _SHAPE_ORDERS),
    ):
        for order in orders:
            columns = (hash_ngrams(hashes, order) >> (64 - _FEATURE_BITS)).astype(
                np.uint32
            )
            packed_indices.append((row_bits | columns)[words.remaining >= order])
    return SparseRows.count(np.concatenate(packed_indices), len(texts), _FEATURE_BITS)


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's first and last two byte classes, plus repeated-word and length flags."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")
    shapes = (run_start_mask(words.hashes) | (words.positions == 0)).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.starts, words.ends - 2),
        words.ends - 1,
    ):
        shapes = shapes << 8 | byte_classes[words.data[positions]]
    return mix_hash(shapes << 1 | (words.ends - words.starts > 3))
