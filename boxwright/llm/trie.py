"""Tries for tokenization: one over the distinct words of many texts, one over a vocabulary."""

from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxwright.llm.arrays import sliding_uint64_view
from boxwright.llm.texts import flatten_bytes

# More text per trie means fewer nodes per word; this much text uses about 100 MB of memory.
TRIE_BYTES = 16 << 20
_BRANCHES_PER_STEP = 1 << 15


class WordTrie:
    """A trie of the distinct words in the given arrays, laid out in depth-first order.

    Each word ends at a terminal node, and terminal IDs follow that order. The trie is stored as one
    branch per terminal: the depth at which it diverges from the previous terminal's path, and the
    remaining bytes from there. Every node therefore belongs to exactly one branch.
    """

    def __init__(self, arrays: list[pa.Array]):
        encoded = pc.dictionary_encode(pa.concat_arrays(arrays))
        order = pc.sort_indices(encoded.dictionary)
        self._words = encoded.dictionary.take(order)
        terminal_ids = np.empty(len(order), np.int32)
        terminal_ids[order.to_numpy()] = np.arange(len(order))
        ends = np.cumsum([len(words) for words in arrays])
        self.terminals = [
            terminal_ids[codes]
            for codes in np.split(encoded.indices.to_numpy(), ends[:-1])
        ]

    def terminal_of(self, word: bytes) -> int:
        """Return the terminal ID of a word, or -1 if it is not in the trie."""
        return self._words.index(word).as_py()

    def branches(self) -> Iterator[tuple[int, bytes]]:
        """Traverse the trie depth first, yielding each branch's starting depth and bytes."""
        data, offsets = flatten_bytes(self._words)
        depths = _common_prefix_lengths(data, offsets)
        spans = np.column_stack([depths, offsets[:-1] + depths, offsets[1:]])
        text = data.tobytes()
        for batch_start in range(0, len(spans), _BRANCHES_PER_STEP):
            for depth, start, end in zip(
                *spans[batch_start : batch_start + _BRANCHES_PER_STEP].T.tolist()
            ):
                yield depth, text[start:end]


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each word's longest common prefix with the previous word."""
    uint64_view = sliding_uint64_view(data)
    lengths = np.diff(offsets)
    max_lcp = np.minimum(lengths, np.roll(lengths, 1))
    lcp = np.zeros(len(lengths), np.int64)
    pending = np.arange(1, len(lengths))
    while len(pending):
        current_lcp = lcp[pending]
        diff_bits = (
            uint64_view[offsets[pending] + current_lcp]
            ^ uint64_view[offsets[pending - 1] + current_lcp]
        )
        lcp[pending] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        pending = pending[(diff_bits == 0) & (current_lcp + 8 < max_lcp[pending])]
    return np.minimum(lcp, max_lcp)


class PieceMatcher:
    """A lazily built Aho-Corasick automaton over a vocabulary.

    From ``start``, ``state[byte]`` is the next state, and ``state.matches`` holds the values of
    all pieces that end at that byte, longest first.
    """

    def __init__(self, pieces: Mapping[bytes, Any]):
        self._pieces = pieces
        self._states = {}

    @property
    def start(self) -> "_State":
        """The initial state, before any input is consumed."""
        return self.state_after(b"")

    @cached_property
    def _prefixes(self) -> set[bytes]:
        return {
            piece[:size] for piece in self._pieces for size in range(1, len(piece) + 1)
        }

    def state_after(self, text: bytes) -> "_State":
        """Return the state for the longest suffix of ``text`` that is a prefix of some piece."""
        while text and text not in self._prefixes:
            text = text[1:]
        if text not in self._states:
            suffixes = (text[start:] for start in range(len(text)))
            matches = tuple(
                self._pieces[suffix] for suffix in suffixes if suffix in self._pieces
            )
            self._states[text] = _State(self, text, matches)
        return self._states[text]


class _State(dict):
    def __init__(self, matcher: PieceMatcher, text: bytes, matches: tuple):
        self.matcher = matcher
        self.text = text
        self.matches = matches

    def __missing__(self, byte: int) -> "_State":
        self[byte] = self.matcher.state_after(self.text + bytes([byte]))
        return self[byte]
