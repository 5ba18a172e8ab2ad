"""A SentencePiece tokenizer for arrays of texts that encodes each distinct word only once."""

import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from boxwright.llm.arrays import lengths_to_offsets
from boxwright.llm.texts import binary_array, flatten_bytes, list_array

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_BATCH = 1 << 14


class PieceTokenizer:
    """Wraps a model that adds a prefix space. ``spellings`` maps each token id to its bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        vocab_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else _piece_to_bytes(piece)
            )
            for token_id, piece in enumerate(pieces)
        ]
        if (
            b"".join(vocab_bytes[token_id] for token_id in processor.encode("a"))
            != b" a"
        ):
            raise ValueError("the model does not put a space before a text")
        self.spellings = pa.array(vocab_bytes)
        self._joins_words = any(
            re.search(b"[^ ] ", token_bytes) for token_bytes in vocab_bytes
        )

    @classmethod
    def from_file(cls, path: str) -> "PieceTokenizer":
        """Load a tokenizer from a ``.model`` file."""
        return cls(Path(path).read_bytes())

    def ids_after_space(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoded with a prefix space."""
        data, text_offsets = flatten_bytes(texts)
        # Unless a piece spans a word boundary, a text can be split at the first space after each
        # word. That space is dropped because the model adds it back as the prefix space.
        is_space = data == ord(" ")
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = is_space[1:] & ~is_space[:-1] & (not self._joins_words)
        is_split[text_offsets] = is_split[text_offsets - 1] = False
        splits = np.flatnonzero(is_split)
        n_prior_splits = np.searchsorted(splits, text_offsets)
        word_offsets = np.insert(
            splits - np.arange(len(splits)),
            n_prior_splits,
            text_offsets - n_prior_splits,
        )
        words = binary_array(data[~is_split[:-1]], word_offsets).dictionary_encode()
        encoded = self._encode_each(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        first_word_indices = n_prior_splits + np.arange(len(text_offsets))
        return list_array(
            encoded.values, encoded.offsets.to_numpy()[first_word_indices]
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = (
                words[start : start + _WORDS_PER_BATCH]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._model.encode(batch, num_threads=1)
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            encoded_batches.append(
                list_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                )
            )
        return pa.concat_arrays(encoded_batches)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace(_SPACE_MARKER, " ").encode()
