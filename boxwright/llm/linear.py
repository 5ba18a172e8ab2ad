"""Shared utilities for the text classifiers: training samples, sparse features and a linear SVM."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.classes import lookup
from boxwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    run_start_mask,
)
from boxwright.runtime import materialize

_MAX_CLASSES = 1024
# A text counts as long if fewer than this many texts of its size fit in a class's byte budget.
_SMALL_CLASS_SIZE = 32
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
_CALIBRATION_FOLDS = 5


def sample_examples(
    texts: DataFrame,
    rows_per_class: int,
    bytes_per_class: int,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Deterministically sample ``label`` and full ``text`` within per-class row and byte limits.

    The label comes from ``labels``, joined on ``key``, if given, and otherwise from ``texts``.
    Texts are deduplicated per label, and null labels are dropped. Sampling runs on digests, so no
    text is shuffled, and only the digests of the bounded sample are broadcast. Long texts only get
    the budget left over by the others, so a few of them cannot crowd out the rest of a class.
    Raises ``ValueError`` if there are more than 1,024 distinct labels.
    """
    digest = F.xxhash64("text").alias("digest")
    metadata = texts.select("*", digest, F.octet_length("text").alias("size")).drop(
        "text"
    )
    candidates = materialize(
        (metadata if labels is None else metadata.join(labels.distinct(), "key"))
        .where(F.col("label").isNotNull() & (F.col("size") <= bytes_per_class))
        .select("label", "digest", "size")
        .distinct()
    )
    # Downsample each class to about twice its limits with a filter, then apply the exact limits.
    long_threshold = F.lit(bytes_per_class // _SMALL_CLASS_SIZE)
    capped_bytes = F.sum(F.least("size", long_threshold)) + 1
    fraction = F.least(rows_per_class / F.count("*"), bytes_per_class / capped_bytes)
    fractions = candidates.groupBy("label").agg(2 * fraction).take(_MAX_CLASSES + 1)
    if len(fractions) > _MAX_CLASSES:
        raise ValueError(f"there are more than {_MAX_CLASSES} different labels")
    downsampled = candidates.where(
        F.col("digest") / 2.0**64 + 0.5 <= lookup(dict(fractions), "label")
    )
    downsampled = downsampled.withColumn("turn", F.greatest("size", long_threshold))
    ordered = downsampled.toArrow().sort_by(
        [("turn", "ascending"), ("digest", "ascending")]
    )
    sizes = ordered.to_pandas().astype({"size": np.int64}).groupby("label")["size"]
    within_limits = (sizes.cumcount() < rows_per_class) & (
        sizes.cumsum() <= bytes_per_class
    )
    sample = texts.sparkSession.createDataFrame(
        ordered.filter(within_limits.to_numpy()), downsampled.schema
    )
    sample_keys = F.broadcast(sample.select("label", "digest"))
    return (
        texts.select(digest, "text")
        .join(sample_keys, "digest")
        .select("label", "text")
        .distinct()
    )


@dataclass
class SparseRows:
    """A CSR matrix: ``offsets[i:i + 2]`` delimits the ``columns`` and ``values`` of row i."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def count(cls, keys: np.ndarray, n_rows: int, column_bits: int) -> "SparseRows":
        """Build a count matrix from 32-bit ``keys`` packed as ``row << column_bits | column``."""
        keys = np.sort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        keys = keys[run_starts]
        offsets = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=np.uint32) << column_bits
        )
        return cls(offsets, keys & ((1 << column_bits) - 1), counts, 1 << column_bits)

    @classmethod
    def stack(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Vertically stack matrices of the same width."""
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(matrix.offsets) for matrix in matrices])
            ),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
            matrices[0].width,
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the given rows."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entries],
            self.values[entries],
            self.width,
        )

    def with_unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given values, L2-normalizing each nonzero row."""
        norms = np.sqrt(segment_sums(values * values, self.offsets, np.float32))
        norms[norms == 0] = 1
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's margin under a linear model whose last weight is the bias."""
        products = weights.take(self.columns) * self.values
        return (segment_sums(products, self.offsets, np.float32) + weights[-1]).astype(
            np.float64
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_svm(
    examples: SparseRows, is_positive: np.ndarray, cost: float, train_rows: np.ndarray
) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + cost * hinge loss`` over ``train_rows`` by dual coordinate descent.

    Each step solves exactly for one example's dual variable (Hsieh et al., ICML 2008). The bias is
    the weight of a constant last feature.
    """
    weights = np.zeros(examples.width + 1)
    alphas = np.zeros(len(is_positive))
    squared_norms = segment_sums(examples.values**2, examples.offsets) + 1
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(train_rows).tolist():
            entries = slice(examples.offsets[row], examples.offsets[row + 1])
            columns = examples.columns[entries]
            values = examples.values[entries]
            sign = 1.0 if is_positive[row] else -1.0
            gradient = sign * (weights.take(columns) @ values + weights[-1]) - 1
            new_alpha = min(max(alphas[row] - gradient / squared_norms[row], 0.0), cost)
            if step := new_alpha - alphas[row]:
                alphas[row] = new_alpha
                weights[columns] += sign * step * values
                weights[-1] += sign * step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights.astype(np.float32)


def fit_calibrated_svm(
    examples: SparseRows, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit an SVM and scale its weights so margins are log odds, preserving the decision boundary.

    The factor is chosen by Platt scaling on a fifth of the examples, held out from an initial fit.
    """
    rows = np.random.default_rng(0).permutation(len(is_positive))
    holdout_rows, train_rows = np.split(rows, [len(rows) // _CALIBRATION_FOLDS])
    margins = examples.margins(fit_svm(examples, is_positive, cost, train_rows))[
        holdout_rows
    ]
    scales = np.geomspace(1, 32, 41)
    log_odds = np.outer(scales, np.where(is_positive[holdout_rows], margins, -margins))
    label_smoothing = 1 / (len(holdout_rows) + 2)
    losses = (np.logaddexp(0, -log_odds) + label_smoothing * log_odds).sum(axis=1)
    return fit_svm(examples, is_positive, cost, rows) * np.float32(
        scales[losses.argmin()]
    )
