"""Training and inference for a hashed maximum-entropy language model, on batches of tokens.

The model uses a hierarchical softmax over a tree of classes. The upper levels select a *cell*, or
word cluster: each frequent word has a dedicated cell, and other words share cells by spelling
bucket. The lower levels select a word within the cell. A token's probability is the product of one
softmax per class on its path. Unknown words and words too rare to be held in memory share one leaf
per cell, splitting its probability in proportion to their add-one smoothed counts.

The logits of each softmax are the log unigram probabilities plus one row of a hashed weight table
per context feature. With all weights at zero, the model therefore reduces to the unigram model.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from boxwright.llm.arrays import (
    combine_hashes,
    mix_hash,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from boxwright.llm.texts import Words

# Each class (internal node) has up to 2 ** _MEMBER_BITS children.
_MEMBER_BITS = 3
BRANCHING_FACTOR = 1 << _MEMBER_BITS
N_RARE_WORD_BUCKETS = 768
N_DEDICATED_CELLS = 256
# A feature is (kind, unit, lags) and hashes the cells or words at those lags. Features of the same
# kind share weights. Cell prediction uses a bigram, a trigram and skip-grams; word prediction
# within a cell uses a bigram and a skip-gram.
CELL_FEATURES = (
    (0, "cell", (1,)),
    (1, "cell", (1, 2)),
    (2, "cell", (2,)),
    (2, "cell", (3,)),
)
WORD_FEATURES = ((3, "word", (1,)), (4, "cell", (2,)))

_EOS_HASH = np.uint64(1)
_BOS_ID = -1
# A weight row's per-token learning rate is _STEP / (_DAMPING + its visit count).
_STEP, _DAMPING = 6.0, 24.0


@dataclass
class Tokens:
    """Tokenized texts, with A-Z lowercased and an end token appended to each text."""

    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts, bucketing words by their first two bytes and final ASCII non-letter."""
        words = Words.of(pc.ascii_lower(texts))
        last_byte = words.data[words.ends - 1].astype(np.uint64)
        suffix = np.where(
            (last_byte >= 0x80) | (last_byte - ord("a") < 26), 0, last_byte
        )
        second_byte = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        spellings = (
            mix_hash((suffix << 8 | second_byte) << 8 | words.data[words.starts])
            % N_RARE_WORD_BUCKETS
        )
        text_ends = words.offsets[1:]
        return cls(
            np.insert(words.hashes, text_ends, _EOS_HASH).view(np.int64),
            np.insert(spellings.astype(np.int16), text_ends, 0),
            words.offsets + np.arange(len(words.offsets)),
        )


class ClassTree:
    """A Huffman-style class tree over the vocabulary, which gives frequent words short paths.

    The first ``N_RARE_WORD_BUCKETS`` leaves are the rare-word buckets, followed by the common
    words. A *slot* identifies an edge as ``class * BRANCHING_FACTOR + child_index``. Classes with
    an id below ``n_lower`` are inside cells.
    """

    def __init__(self, vocabulary: pd.DataFrame, spelling_masses: np.ndarray):
        """Build the tree from the ``word``, ``spelling`` and ``count`` of each common word.

        A spelling bucket's mass is the sum of count + 1 over all words in that bucket.
        """
        vocabulary = vocabulary.sort_values(["count", "word"], ascending=[False, True])
        word_masses = vocabulary["count"].to_numpy() + 1.0
        rare_masses = (
            spelling_masses
            + 1
            - np.bincount(vocabulary["spelling"], word_masses, N_RARE_WORD_BUCKETS)
        )
        self.words = vocabulary["word"].to_numpy()
        self.masses = np.append(rare_masses, word_masses)
        self.cells = np.append(
            np.arange(N_RARE_WORD_BUCKETS), vocabulary["spelling"]
        ).astype(np.int16)
        n_cells = min(len(self.cells), N_RARE_WORD_BUCKETS + N_DEDICATED_CELLS)
        self.cells[:n_cells] = np.arange(n_cells)

        # Leaves and classes share one node id space here, with the leaves first.
        masses, classes = self.masses.tolist(), []
        leaves_by_cell = np.split(
            self.cells.argsort(kind="stable"), np.bincount(self.cells).cumsum()[:-1]
        )
        cell_roots = [
            _merge_lightest_nodes(leaves.tolist(), masses, classes)
            for leaves in leaves_by_cell
        ]
        self.n_lower = len(classes)
        _merge_lightest_nodes(cell_roots, masses, classes)
        slots = np.full(len(masses) + 1, -1, np.int32)
        children = np.array(classes)
        slots[children] = np.arange(children.size).reshape(children.shape)
        self.leaf_slots, self.class_slots = np.split(slots[:-1], [len(self.masses)])
        self.cell_slots = slots[cell_roots]
        child_masses = np.array([*masses, 1e-30])[children]
        self.log_priors = np.log(
            child_masses / child_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def leaves(self, tokens: Tokens) -> np.ndarray:
        """Return each token's leaf id."""
        ranks = self._index.get_indexer(tokens.hashes)
        return np.where(ranks < 0, tokens.spellings, N_RARE_WORD_BUCKETS + ranks)

    def paths(
        self, leaves: np.ndarray, within_cell: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index and slot of each decision within or above the cells, by token."""
        if within_cell:
            offsets, slots = self._climb(self.leaf_slots.take(leaves), self.n_lower)
            return owners(offsets), slots
        cell_offsets, slots = self._cell_paths
        cells = self.cells.take(leaves)
        offsets = lengths_to_offsets(np.diff(cell_offsets).take(cells))
        token_indices = owners(offsets)
        shifts = cell_offsets.take(cells) - offsets[:-1]
        return token_indices, slots.take(
            shifts.take(token_indices) + np.arange(len(token_indices))
        )

    @cached_property
    def _cell_paths(self) -> tuple[np.ndarray, np.ndarray]:
        return self._climb(self.cell_slots, len(self.class_slots))

    def _climb(
        self, slots: np.ndarray, n_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and slots of the paths up from ``slots``, in the first ``n_classes``."""
        active = np.arange(len(slots))
        depths = np.zeros(len(slots), np.int64)
        levels = []
        while len(
            in_range := np.flatnonzero(
                slots.view(np.uint32) < BRANCHING_FACTOR * n_classes
            )
        ):
            active = active.take(in_range)
            slots = slots.take(in_range)
            levels.append((active, slots))
            depths[active], slots = len(levels), self.class_slots.take(
                slots >> _MEMBER_BITS
            )
        offsets = lengths_to_offsets(depths)
        path_slots = np.empty(offsets[-1], np.int64)
        for height, (path_indices, slots) in enumerate(levels):
            path_slots[offsets.take(path_indices) + height] = slots
        return offsets, path_slots


def _merge_lightest_nodes(
    nodes: list[int], masses: list[float], classes: list[list[int]]
) -> int:
    """Merge the lowest-mass nodes into new classes until one remains, and return that root."""
    heap = sorted((masses[node], node) for node in nodes)
    n_children = (len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2
    while len(heap) > 1:
        child_masses, children = zip(*[heapq.heappop(heap) for _ in range(n_children)])
        classes.append([*children, *[-1] * (BRANCHING_FACTOR - n_children)])
        masses.append(sum(child_masses))
        heapq.heappush(heap, (masses[-1], len(masses) - 1))
        n_children = BRANCHING_FACTOR
    return heap[0][1]


class SoftmaxDecisions(NamedTuple):
    """A batch of softmax decisions, each with its token, weight rows, class and target child."""

    tokens: np.ndarray
    features: list[np.ndarray]
    classes: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A class tree and a weight table, half for predicting cells and half for words within them."""

    tree: ClassTree
    weights: np.ndarray
    batch_size: int = 4096

    def log_probabilities(self, tokens: Tokens, leaves: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's leaf, given the preceding tokens."""
        log_probs = np.zeros(len(leaves))
        for batch in self._batches(tokens, leaves):
            exp_logits, normalizers = self._odds(batch)
            np.add.at(
                log_probs,
                batch.tokens,
                np.log(exp_logits.take(batch.chosen) / normalizers).astype(float),
            )
        return log_probs

    def learn(self, tokens: Tokens, visits: np.ndarray) -> None:
        """Take one gradient step per batch, updating weights and per-row ``visits`` in place."""
        # The complex view updates two weights per addition. The float32 view restores NumPy's
        # canonical dtype object, without which ``add.at`` is ten times slower after unpickling.
        weight_pairs = self.weights.view(np.complex64)
        visits = visits.view(np.float32)
        for batch in self._batches(tokens, self.tree.leaves(tokens)):
            exp_logits, normalizers = self._odds(batch)
            exp_logits.ravel()[batch.chosen] -= normalizers
            gradients = exp_logits.view(np.complex64).T.copy()
            ones = np.ones(len(normalizers), np.float32)
            for rows in batch.features:
                np.add.at(visits, rows, ones)
                step_sizes = -_STEP / ((_DAMPING + visits.take(rows)) * normalizers)
                for column, deltas in zip(weight_pairs.T, gradients * step_sizes):
                    np.add.at(column, rows, deltas)

    def _odds(self, batch: SoftmaxDecisions) -> tuple[np.ndarray, np.ndarray]:
        logits = self.tree.log_priors.take(batch.classes, axis=0)
        for rows in batch.features:
            logits += self.weights.take(rows, axis=0)
        exp_logits = np.exp(logits.clip(-60, 60, out=logits), out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _batches(
        self, tokens: Tokens, leaves: np.ndarray
    ) -> Iterator[SoftmaxDecisions]:
        ids_by_unit = {
            "word": tokens.hashes,
            "cell": self.tree.cells.take(leaves).astype(np.int64),
        }
        lengths = np.diff(tokens.offsets)
        row_starts = BRANCHING_FACTOR * np.arange(self.batch_size)
        half_size = len(self.weights) // 2

        def hash_context(kind: int, unit: str, lags: tuple[int, ...]) -> np.ndarray:
            hashes = np.array([kind], np.uint64)
            for lag in lags:
                lagged = np.roll(ids_by_unit[unit], lag)
                lagged[concat_ranges(tokens.offsets[:-1], lengths.clip(max=lag))] = (
                    _BOS_ID
                )
                hashes = combine_hashes(hashes, lagged.view(np.uint64))
            return hashes.view(np.int64)

        for within_cell, features in enumerate((CELL_FEATURES, WORD_FEATURES)):
            context_hashes = [hash_context(*feature) for feature in features]
            token_indices, slots = self.tree.paths(leaves, within_cell)
            for start in range(0, len(slots), self.batch_size):
                batch_tokens, batch_slots = (
                    array[start : start + self.batch_size]
                    for array in (token_indices, slots)
                )
                classes, children = (
                    batch_slots >> _MEMBER_BITS,
                    batch_slots & BRANCHING_FACTOR - 1,
                )
                # A context's weight rows are contiguous by class, giving each path memory locality.
                rows = [
                    h.take(batch_tokens) + classes & half_size - 1
                    | within_cell * half_size
                    for h in context_hashes
                ]
                yield SoftmaxDecisions(
                    batch_tokens,
                    rows,
                    classes,
                    row_starts[: len(batch_tokens)] + children,
                )
