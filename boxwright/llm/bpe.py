"""Byte-level BPE encoding and decoding that computes each shared word prefix once.

Cutting the last token off an encoding leaves the encoding of the remaining bytes. So the encoding
of a prefix is known from its last token alone, and that is the one vocabulary entry ending there
which the merges keep apart from the last token before it. The distinct pre-tokens of many texts
go into a trie, and a depth-first walk hands these last tokens down from parent to child.
"""

import base64
import copy
import json
import math
import re
from array import array
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from boxwright.llm.arrays import lengths_to_offsets, concat_ranges
from boxwright.llm.pretokens import PreTokenizer
from boxwright.llm.texts import (
    binary_array,
    flatten_bytes,
    list_array,
    chunked_udf,
    iter_chunk_slices,
    struct_array,
    sanitize_text,
)
from boxwright.llm.trie import TRIE_BYTES, PieceMatcher, WordTrie

_WORD_START = -1
_NO_MERGE = (-1, None, None)
_PAIR_CACHE_SIZE = 300_000


class BpeTokenizer:
    """A byte-level BPE vocabulary with its merges, in order of rank.

    It makes columns from one row at a time, so ids, repeated rows and other columns do not matter,
    and an empty table stays empty. ``spellings`` has the bytes of each id.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        self._special_tokens = dict(special_tokens)
        self._pre_tokenizer = PreTokenizer()
        spellings = {
            token: text for text, token in {**vocabulary, **special_tokens}.items()
        }
        # The extra, empty entry stands for every id outside the vocabulary.
        self.spellings = pa.array(
            [spellings.get(n, b"") for n in range(max(spellings) + 2)]
        )
        self._ranks = {}
        self._origins = {}
        self._known_apart = {}
        reachable = {vocabulary[bytes([byte])] for byte in range(256)}
        for rank, (head, tail) in enumerate(merges):
            left = vocabulary[head]
            right = vocabulary[tail]
            merged = vocabulary[head + tail]
            if {left, right} <= reachable and self._stay_apart(left, right):
                self._ranks[left, right], self._origins[merged] = rank, (
                    rank,
                    left,
                    right,
                )
                reachable.add(merged)
        self._lengths = {token: len(spellings[token]) for token in reachable}
        self._matcher = PieceMatcher(
            {
                spellings[token]: (token, length)
                for token, length in self._lengths.items()
            }
        )

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Read a GPT-2 style file of the ``tokenizers`` library; other kinds are refused.

        Its truncation and padding settings are not used, and no tokens are added around a text.
        """
        described = json.loads(Path(path).read_text(encoding="utf-8"))
        model = described["model"]
        split = described.get("pre_tokenizer") or {}
        added = described.get("added_tokens", [])
        extras = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), split.get("type")) != ("BPE", "ByteLevel")
            or described.get("normalizer")
            or split.get("add_prefix_space")
            or not split.get("use_regex", True)
            or any(map(model.get, extras))
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _build_byte_decoder()
        spelled = {
            name: name.translate(alphabet).encode("latin-1") for name in model["vocab"]
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {spelled[name]: token for name, token in model["vocab"].items()},
            [(spelled[head], spelled[tail]) for head, tail in merges],
            {token["content"].encode(): token["id"] for token in added},
        )

    @classmethod
    def from_ranks(cls, path: str) -> "BpeTokenizer":
        """Read a ``tiktoken`` file of ranks, to be used with the GPT-2 rule for pre-tokens."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Of all ways to cut a token in two, the constructor keeps the one that encoding reaches.
        cuts = [
            (t[:n], t[n:])
            for t in sorted(ranks, key=ranks.get)
            for n in range(1, len(t))
        ]
        return cls(
            ranks,
            [(head, tail) for head, tail in cuts if {head, tail} <= ranks.keys()],
            {},
        )

    def without_special_tokens(self) -> "BpeTokenizer":
        """Return a tokenizer to which the strings of special tokens are ordinary text."""
        plain = copy.copy(self)
        plain._special_tokens = {}
        return plain

    def ids_after_space(self, texts: pa.Array) -> pa.ListArray:
        """Inside a task, return the ids of a space followed by each text."""
        return self._encode(pc.binary_replace_slice(texts, 0, 0, " "), packed=False)

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Return the token ids of a whole text; a null or empty text has none.

        They come as an array, or if ``packed`` as little-endian unsigned 32-bit numbers, the form
        that training shards have. A special token that stands in the text gets its own id.
        """
        compute = partial(self._encode, packed=packed)
        return chunked_udf(compute, _ids_type(packed), TRIE_BYTES)(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Return the text of token ids in either form, special tokens included.

        Null gives the empty text. Null and unknown ids are skipped, and bytes that form no
        character become U+FFFD.
        """
        return F.make_valid_utf8(
            chunked_udf(self._decode, "binary")(ids).cast("string")
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a struct of a text's ``ids`` and what they give when ``decoded``.

        This equals ``encode`` followed by ``decode``, but takes one Python worker instead of two.
        """

        def compute(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts, packed)
            decoded = pa.concat_arrays(
                [self._decode(ids[rows]) for rows in iter_chunk_slices(ids)]
            )
            return struct_array(ids=ids, decoded=decoded.cast(pa.string()))

        result_type = f"struct<ids: {_ids_type(packed)}, decoded: string>"
        # Each text is held three times over, so fewer are taken at once.
        return chunked_udf(compute, result_type, TRIE_BYTES // 4)(sanitize_text(text))

    def _encode(self, texts: pa.Array, packed: bool) -> pa.Array:
        words, bounds = zip(
            *(self._split(texts[rows]) for rows in iter_chunk_slices(texts))
        )
        trie = WordTrie(list(words))
        encodings, offsets = self._encode_terminals(trie)
        ids, counts = [], []
        for terminals, text_bounds in zip(trie.terminals, bounds):
            starts = offsets[terminals]
            lengths = offsets[terminals + 1] - starts
            ids.append(encodings[concat_ranges(starts, lengths)])
            counts.append(np.diff(lengths_to_offsets(lengths)[text_bounds]))
        ids = np.concatenate(ids)
        offsets = lengths_to_offsets(np.concatenate(counts))
        return binary_array(ids, 4 * offsets) if packed else list_array(ids, offsets)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of texts, and each text's offset in them."""
        data, bounds = flatten_bytes(texts)
        longest_first = sorted(self._special_tokens, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        # Each text is searched on its own, as a special token cannot reach into the next.
        specials = [
            found.span()
            for start, end in (pairwise(bounds.tolist()) if longest_first else ())
            for found in pattern.finditer(data.data, start, end)
        ]
        starts = self._pre_tokenizer.starts(data, bounds, specials)
        return binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, bounds
        )

    def _encode_terminals(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all words of a trie, and each terminal's offset in them."""
        ids, offsets = array("i"), array("q", [0])
        lengths, apart = self._lengths, self._known_apart
        if len(apart) > _PAIR_CACHE_SIZE:
            apart.clear()
        specials = {
            trie.terminal_of(text): token
            for text, token in self._special_tokens.items()
        }
        # The matcher's state and the last token at each depth of the current path.
        states = [self._matcher.start]
        last = [_WORD_START]
        for terminal, (depth, branch) in enumerate(trie.branches()):
            del states[depth + 1 :], last[depth + 1 :]
            state = states[depth]
            for byte in branch:
                state = state[byte]
                for token, length in state.matches:
                    pair = last[-length] << 32 | token
                    if (fits := apart.get(pair)) is None:
                        fits = apart[pair] = self._stay_apart(last[-length], token)
                    if fits:
                        break
                states.append(state)
                last.append(token)
            backwards, depth = [], len(last) - 1
            while depth:
                backwards.append(token := last[depth])
                depth -= lengths[token]
            ids.fromlist(
                [specials[terminal]] if terminal in specials else backwards[::-1]
            )
            offsets.append(len(ids))
        return np.asarray(ids, "<i4"), np.asarray(offsets)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Tell whether encoding the bytes of two tokens gives these two tokens.

        Their merges are undone latest first. At no time may a merge across the boundary have
        been due before the one just undone; of equal merges the leftmost comes first.
        """
        due_before = math.inf
        while self._ranks.get((left, right), math.inf) >= due_before:
            left_rank, _, left_end = self._origins.get(left, _NO_MERGE)
            right_rank, right_start, _ = self._origins.get(right, _NO_MERGE)
            if left_rank > right_rank:
                due_before, left = left_rank, left_end
            elif right_rank >= 0:
                due_before, right = right_rank + 1, right_start
            else:
                return True
        return False

    def _decode(self, encoded: pa.Array) -> pa.Array:
        if pa.types.is_list(encoded.type):
            ids = encoded.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                encoded.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, bounds = flatten_bytes(encoded.fill_null(b""))
            if (bounds % 4).any():
                raise ValueError("packed token ids must take four bytes each")
            ids, offsets = data.view("<i4"), bounds // 4
        unknown = len(self.spellings) - 1
        spelled = self.spellings.take(
            np.where((ids < 0) | (ids > unknown), unknown, ids)
        )
        data, bounds = flatten_bytes(spelled)
        return binary_array(data, bounds[offsets])


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _build_byte_decoder() -> dict[int, int]:
    """Map the characters that stand for unprintable bytes in a vocabulary file to those bytes."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable, 0x100))
