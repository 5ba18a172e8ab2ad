"""Token counting for a unigram tokenizer, using dynamic programming over a trie.

A unigram tokenizer segments a word into the pieces with the highest total log probability. The best
score for a prefix depends only on that prefix, so the distinct pre-tokens of many texts are stored
in a trie and each node's forward score is computed once. Terminal nodes store only the piece count;
the segmentation itself is never built.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.llm.arrays import segment_sums
from boxwright.llm.texts import (
    binary_array,
    flatten_bytes,
    chunked_udf,
    iter_chunk_slices,
    struct_array,
    sanitize_text,
)
from boxwright.llm.trie import TRIE_BYTES, PieceMatcher, WordTrie

_SPACE_MARKER = "▁"
# Scores are summed as integer multiples of this unit, so that ties are exact.
_SCORE_QUANTUM = 2.0**-30
# Log probability penalty, relative to the rarest piece, per byte of an out-of-vocabulary character.
_BYTE_FALLBACK_PENALTY = 10.0
_COUNT_BITS = 32


class UnigramTokenizer:
    """A tokenizer defined by pieces and their natural log probabilities. U+2581 denotes a space.

    As in SentencePiece, a space is prepended to each text, and each space starts a pre-token.
    Out-of-vocabulary characters fall back to one token per byte. Ties between segmentations go to
    the one with fewer tokens.
    """

    def __init__(self, log_probabilities: Mapping[str, float]):
        self.log_probabilities = dict(log_probabilities)
        byte_score = (
            min(self.log_probabilities.values(), default=0.0) - _BYTE_FALLBACK_PENALTY
        )
        scores = {bytes([byte]): byte_score for byte in range(256)}
        for piece, score in self.log_probabilities.items():
            scores[piece.replace(_SPACE_MARKER, " ").encode()] = score
        # A cost packs the negated score into its high bits and the piece count into its low bits.
        self._matcher = PieceMatcher(
            {
                piece: (-len(piece), round(-score / _SCORE_QUANTUM) << _COUNT_BITS | 1)
                for piece, score in scores.items()
            }
        )

    @classmethod
    def from_file(cls, path: str) -> "UnigramTokenizer":
        """Load the vocabulary of a SentencePiece model; its normalisation rules are not applied.

        A BPE model stores ranks instead of probabilities. Its pieces are assigned probabilities
        from Zipf's law, so the resulting counts only approximate the model's own.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            ranks = range(1, len(ids) + 1)
            total = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * total) for rank in ranks]
        return cls(dict(zip(map(model.id_to_piece, ids), scores)))

    def count(self, text: Column | str) -> Column:
        """Return a struct of ``n_pre_tokens`` and ``n_tokens``, both 0 for null or empty text."""
        return_type = "struct<n_pre_tokens: bigint, n_tokens: bigint>"
        return chunked_udf(self._count, return_type, TRIE_BYTES)(sanitize_text(text))

    def _count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = zip(
            *(_split(texts[rows]) for rows in iter_chunk_slices(texts))
        )
        trie = WordTrie(list(pre_tokens))
        counts = self._terminal_counts(trie)
        totals = [
            segment_sums(counts[terminals], text_offsets, np.int64)
            for terminals, text_offsets in zip(trie.terminals, offsets)
        ]
        return struct_array(
            n_pre_tokens=np.concatenate(list(map(np.diff, offsets))),
            n_tokens=np.concatenate(totals),
        )

    def _terminal_counts(self, trie: WordTrie) -> np.ndarray:
        """Return the number of pieces in the best segmentation of each word in the trie."""
        counts = array("i")
        count_mask = (1 << _COUNT_BITS) - 1
        # The matcher state and minimum cost at each depth of the current path.
        states, forward_costs = [self._matcher.start], [0]
        for depth, branch in trie.branches():
            del states[depth + 1 :], forward_costs[depth + 1 :]
            state = states[depth]
            for byte in branch:
                state, min_cost = state[byte], None
                for back_offset, cost in state.matches:
                    cost += forward_costs[back_offset]
                    if min_cost is None or cost < min_cost:
                        min_cost = cost
                states.append(state)
                forward_costs.append(min_cost)
            counts.append(forward_costs[-1] & count_mask)
        return np.asarray(counts, np.int32)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pre-tokens, and return it with each text's offset."""
    data, offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARKER, " "))
    text_starts = np.unique(offsets)[:-1]
    data = np.insert(data, text_starts, ord(" "))
    offsets = offsets + np.searchsorted(text_starts, offsets)
    starts = np.flatnonzero(data == ord(" "))
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def count_tokens(
    documents: DataFrame, tokenizer: UnigramTokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` to every row, without a shuffle.

    Texts are never truncated, and null or empty texts have zero tokens. Rows are counted
    independently, so duplicates are preserved and nulls in other columns have no effect. Existing
    columns with the same names are overwritten, and empty input produces empty output.
    """
    counts = tokenizer.count(F.col(text_column))
    return documents.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )
