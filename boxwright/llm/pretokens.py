"""Vectorized pre-tokenization for byte-level BPE.

Follows the GPT-2 pattern: English contractions; runs of letters, numbers or other symbols, each
with an optional leading space; and runs of whitespace.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from boxwright.llm.arrays import concat_ranges, run_start_mask

_UNSEEN, _LETTER, _NUMBER, _SPACE, _MARK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Control characters treated as whitespace, in addition to the Unicode separators.
_WHITESPACE_CONTROLS = "\t\n\v\f\r\x85"
# Letters and numbers added in Unicode 16, which tokenizers recognize but Python 3.13 does not.
_NEW_UNICODE_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B-1138B 1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0
    13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0
"""
_NEW_UNICODE_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA
"""


class PreTokenizer:
    """Finds pre-token start offsets. Character classes are looked up lazily and cached."""

    @cached_property
    def _classes(self) -> np.ndarray:
        classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        for char_class, ranges in (
            (_LETTER, _NEW_UNICODE_LETTERS),
            (_NUMBER, _NEW_UNICODE_NUMBERS),
        ):
            for first, last in (hex_range.split("-") for hex_range in ranges.split()):
                classes[int(first, 16) : int(last, 16) + 1] = char_class
        return classes

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        for codepoint in np.unique(
            codepoints[self._classes[codepoints] == _UNSEEN]
        ).tolist():
            category = (
                "Z"
                if chr(codepoint) in _WHITESPACE_CONTROLS
                else unicodedata.category(chr(codepoint))[0]
            )
            self._classes[codepoint] = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}.get(
                category, _MARK
            )
        return self._classes[codepoints]

    def starts(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        atomic_spans: Sequence[tuple[int, int]] = (),
    ) -> np.ndarray:
        """Return the byte offsets in UTF-8 ``data`` at which pre-tokens start.

        ``text_offsets`` marks the text boundaries. Each of ``atomic_spans`` becomes a single
        pre-token, and the text on either side of it is split independently.
        """
        codepoints = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        char_spans = np.searchsorted(
            byte_offsets, np.array(atomic_spans, np.int64).reshape(-1, 2)
        )
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
            char_spans
        ] = True

        classes = self._classify(codepoints)
        is_start = is_boundary | np.append(run_start_mask(classes), True)
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = codepoints[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[codepoints[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start[
            concat_ranges(char_spans[:, 0] + 1, char_spans[:, 1] - char_spans[:, 0] - 1)
        ] = False
        return byte_offsets[is_start[:-1]]
