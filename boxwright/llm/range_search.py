"""Batched top-k retrieval within one shard, using range maximum queries over posting lists.

Within an interval of document ids, the sum of each term's maximum impact is an upper bound on the
score. The branch-and-bound search takes the intervals with the highest bounds first, scores the
document with the maximum impact (the pivot), and splits the interval around it. It stops when no
interval can improve the current top k, so most documents are never scored.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from boxwright.llm.arrays import owners, concat_ranges

DOCUMENT_BITS = 16
_MAX_DOCUMENTS = 1 << DOCUMENT_BITS
# Break ties between equal impacts by a permuted document id, so that a run of duplicates is split
# at a pseudorandom position instead of one document at a time.
_PERMUTATION_MULTIPLIER = 40503
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, _MAX_DOCUMENTS)
# Batch sizes at which vectorization pays off: total query terms, and intervals per query.
_TERMS_PER_STEP = 2048
_INTERVALS_PER_STEP = 48


class RangeMaxTable:
    """A sparse table for range maximum queries over concatenated lists delimited by ``offsets``.

    Level j holds the maximum of the 2 ** j values starting at each index. Values must be positive.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        levels = (
            np.frexp(np.arange(lengths.max(initial=1) + 1).clip(1))[1].astype(np.int64)
            - 1
        )
        table = np.zeros((levels[-1] + 1, len(values) + 1), values.dtype)
        table[0, :-1] = values
        for level in range(1, len(table)):
            # If long lists come first, short ones cost no time or memory at the higher levels.
            half = 1 << level - 1
            prev_level = table[level - 1]
            end = offsets[1:][lengths >= 2 * half][-1]
            np.maximum(
                prev_level[: end - half],
                prev_level[half:end],
                out=table[level, : end - half],
            )
        self._table = table.ravel()
        self._from_start = levels * table.shape[1]
        self._from_end = self._from_start - (1 << levels)

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each half-open range within a list, or 0 if the range is empty."""
        lengths = ends - starts
        left_max = self._table[self._from_start[lengths] + starts]
        return np.maximum(left_max, self._table[self._from_end[lengths] + ends]) * (
            lengths > 0
        )


class _Intervals(NamedTuple):
    """Document id intervals starting at ``firsts``, with a posting list range per query term."""

    queries: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    peaks: np.ndarray

    def take(self, indices: np.ndarray) -> "_Intervals":
        return _Intervals(*(column[indices] for column in self))


class ImpactLists:
    """Posting lists of ascending ``documents`` and their ``impacts``, delimited by ``offsets``.

    Document ids must be below ``2 ** DOCUMENT_BITS``. ``n_scored`` counts the scores computed.
    """

    def __init__(self, documents: np.ndarray, impacts: np.ndarray, offsets: np.ndarray):
        # Append an empty posting list, used to pad shorter queries.
        self._offsets = np.append(offsets, offsets[-1])
        self._keys = np.append(
            owners(offsets) << DOCUMENT_BITS | documents, np.iinfo(np.int64).max
        )
        self._impacts = np.append(impacts, 0)
        packed = (
            impacts << DOCUMENT_BITS
            | documents.astype(np.int64) * _PERMUTATION_MULTIPLIER % _MAX_DOCUMENTS
        )
        self._maxima = RangeMaxTable(packed, offsets)
        self.n_scored = 0

    def best(
        self, queries: Sequence[np.ndarray], k: int, min_scores: np.ndarray | int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and scores for each query, an array of posting list ids.

        Each row is ordered by descending score, then ascending document id. Scores below the
        query's ``min_scores`` value are pruned, and unfilled slots have score 0.
        """
        documents, scores = np.zeros((2, len(queries), k), np.int64)
        thresholds = scores + np.reshape(min_scores, (-1, 1)) - 1
        for batch in _batch_queries_by_length(queries):
            list_ids = np.full(
                (len(batch), len(queries[batch[0]])), len(self._offsets) - 2
            )
            for row, query_id in zip(list_ids, batch):
                row[: len(queries[query_id])] = queries[query_id]
            documents[batch], scores[batch] = self._best_first(
                list_ids, thresholds[batch]
            )
        return documents, scores * (scores > thresholds)

    def _best_first(
        self, list_ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_ids = np.arange(len(list_ids))
        documents = np.zeros_like(scores)
        k = scores.shape[1]
        full_ranges = self._offsets[list_ids], self._offsets[list_ids + 1]
        pending = self._intervals(query_ids, np.zeros_like(query_ids), *full_ranges)
        while True:
            margin = pending.bounds - scores[pending.queries, -1]
            wins_tie = (margin == 0) & (pending.firsts < documents[pending.queries, -1])
            candidates = np.flatnonzero((margin > 0) | wins_tie)
            if not len(candidates):
                return documents, scores
            candidates = candidates[
                np.lexsort((-margin[candidates], pending.queries[candidates]))
            ]
            in_batch = (
                concat_ranges(0, np.bincount(pending.queries[candidates]))
                < _INTERVALS_PER_STEP
            )
            batch = pending.take(candidates[in_batch])
            pivot_scores, *subintervals = self._split(batch, list_ids)
            pending = _Intervals(
                *map(
                    np.concatenate,
                    zip(pending.take(candidates[~in_batch]), *subintervals),
                )
            )

            result_query_ids = np.append(query_ids.repeat(k), batch.queries)
            documents = np.append(documents, batch.peaks)
            scores = np.append(scores, pivot_scores)
            order = np.lexsort((documents, -scores, result_query_ids))
            top_k = order[concat_ranges(0, np.bincount(result_query_ids)) < k].reshape(
                -1, k
            )
            documents = documents[top_k]
            scores = scores[top_k]

    def _intervals(
        self,
        query_ids: np.ndarray,
        first_docs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> _Intervals:
        maxima = self._maxima.within(starts, ends)
        pivots = (
            maxima.max(axis=1) % _MAX_DOCUMENTS * _PERMUTATION_INVERSE % _MAX_DOCUMENTS
        )
        return _Intervals(
            query_ids,
            first_docs,
            starts,
            ends,
            (maxima >> DOCUMENT_BITS).sum(1),
            pivots,
        )

    def _split(
        self, batch: _Intervals, list_ids: np.ndarray
    ) -> tuple[np.ndarray, _Intervals, _Intervals]:
        """Return the score of each interval's pivot, and the subintervals before and after it."""
        lookup_keys = list_ids[batch.queries] << DOCUMENT_BITS | batch.peaks[:, None]
        # Transpose so that lookups in the same posting list are consecutive, for cache locality.
        positions = np.searchsorted(self._keys, lookup_keys.T).T
        is_match = self._keys[positions] == lookup_keys
        self.n_scored += len(positions)
        return (
            (self._impacts[positions] * is_match).sum(axis=1),
            self._intervals(batch.queries, batch.firsts, batch.starts, positions),
            self._intervals(
                batch.queries, batch.peaks + 1, positions + is_match, batch.ends
            ),
        )


def _batch_queries_by_length(queries: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield batches of query indices, in descending order of query length."""
    remaining = np.argsort([-len(query) for query in queries], kind="stable")
    while len(remaining):
        batch_size = max(1, _TERMS_PER_STEP // len(queries[remaining[0]]))
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]
