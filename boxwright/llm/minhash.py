"""Shingle sets, Circulant MinHash signatures, and exact intersection sizes within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from boxwright.llm.arrays import combine_hashes, hash_ngrams, run_start_mask
from boxwright.llm.texts import Words

_SLOT_BITS = 20
_SHINGLES_PER_CHUNK = 512
# Shingles in more than this fraction of the sets are cheaper to count with a dense matrix product.
_MIN_DENSE_FRACTION = 1 / 32
_MAX_DENSE_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct word shingles of each text as 64-bit hashes, with A-Z lowercased.

    A text shorter than ``shingle_words`` becomes a single shingle, and one with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    ngrams = hash_ngrams(words.hashes, shingle_words)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            shingles = np.sort(ngrams[start : end - shingle_words + 1])
            yield shingles[run_start_mask(shingles)]
        else:
            yield hash_ngrams(words.hashes[start:end], shingle_words)[:1]


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash using only two permutations (Li and Li, ICML 2022), with LSH banding.

    The first permutation maps a set's elements to slots. Coordinate k of the signature is the set's
    minimum under the second permutation, circularly shifted by k slots. With the default bands, a
    pair with Jaccard similarity 0.8 shares no band with probability 1 in 2 million, and a pair with
    similarity 0.1 shares at least one with probability 1 in 20,000.
    """

    bands: int = 48
    rows_per_band: int = 6
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant (shifted) permutation."""
        rng = np.random.default_rng(self.seed)
        slots = np.arange(1 << _SLOT_BITS, dtype=np.int32)
        return rng.permutation(slots), rng.permutation(slots)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A sliding-window view whose row s holds the values of slot s under shifts 1, 2, etc."""
        permutation = self.permutations[1]
        n_hashes = self.bands * self.rows_per_band
        return sliding_window_view(
            np.concatenate([permutation[1:], permutation[:n_hashes]]), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of shingle hashes."""
        slots = self.permutations[0][shingles >> (64 - _SLOT_BITS)]
        min_hashes = np.full(self.bands * self.rows_per_band, 1 << _SLOT_BITS, np.int32)
        for start in range(0, len(slots), _SHINGLES_PER_CHUNK):
            values = self._shifts[slots[start : start + _SHINGLES_PER_CHUNK]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket hashes, with one row per set and one column per band."""
        signatures = np.reshape(
            list(map(self.signature, sets)), (len(sets), self.bands, -1)
        )
        hashes = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows_per_band):
            hashes = combine_hashes(hashes, signatures[:, :, row])
        return hashes.view(np.int64)


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of the exact intersection size of every pair of sets."""
    n_sets = len(sets)
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    set_ids = np.repeat(np.arange(n_sets), sizes)[order]
    shingle_ids = np.cumsum(run_start_mask(shingles[order]))
    is_common = np.bincount(shingle_ids)[shingle_ids] > max(
        1, n_sets * _MIN_DENSE_FRACTION
    )

    # Sets that share a rare shingle are adjacent after sorting; pair them at increasing distances.
    overlaps = np.zeros(n_sets * n_sets, np.int64)
    active = np.flatnonzero(~is_common)
    distance = 1
    padded_ids = np.append(shingle_ids, 0)
    while len(active := active[padded_ids[active + distance] == padded_ids[active]]):
        np.add.at(overlaps, set_ids[active] * n_sets + set_ids[active + distance], 1)
        distance += 1
    overlaps = overlaps.reshape(n_sets, n_sets)
    overlaps = overlaps + overlaps.T

    set_ids = set_ids[is_common]
    columns = np.cumsum(run_start_mask(shingle_ids[is_common])) - 1
    n_columns = columns.max(initial=-1) + 1
    block_width = max(1, _MAX_DENSE_CELLS // n_sets)
    for start in range(0, n_columns, block_width):
        entries = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((n_sets, min(block_width, n_columns - start)), np.float32)
        incidence[set_ids[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
