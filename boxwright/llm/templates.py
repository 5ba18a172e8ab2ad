"""Normalise texts into templates, replacing numbers, names and units with typed slots.

"Mia walks 3 km in two hours" and "Tom Lee walks 1/2 mile in forty-five minutes" have the same
template. Tokens are runs of letters or of digits; case and punctuation are ignored. A name is a
run of capitalised words, excluding common sentence openers. A number may span several tokens. A
unit must follow a number, "many" or "per". In scripts that are written without spaces, every
character is a token.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from boxwright.llm.arrays import (
    HASH_MULTIPLIER,
    combine_hashes,
    hash_ngrams,
    mix_hash,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from boxwright.llm.texts import Words, flatten_bytes, list_array

# A slot's value is a hash whose lowest bits encode its kind.
LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# In these lists, slash-separated variants are treated as the same word.
_SMALL_NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen half twice
"""
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
_MAGNITUDES = "dozen hundred thousand million billion"
# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm/centimeter/centimeters m/meter/meters/metre/metres
    km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet yard/yards mile/miles
    mg g/gram/grams kg/kilogram/kilograms oz/ounce/ounces lb/lbs/pound/pounds ton/tons
    ml l/liter/liters/litre/litres cup/cups pint/pints gallon/gallons
    second/seconds min/minute/minutes h/hour/hours day/days week/weeks month/months year/years
    mph kph cent/cents dollar/dollars euro/euros yen rupee/rupees percent degree/degrees
"""
_UNIT_CONTEXT_WORDS = "many per"
# Pronouns vary with the name they refer to, so they share one canonical form.
_PRONOUNS = "he/him/his/himself/she/her/hers/herself"
# Words that are capitalised at the start of a sentence but are not names.
_SENTENCE_OPENERS = """
    the an this that these those each every all some any both no there here it its
    they their we our you your my what which who whom whose when where why how if then and but or so
    because since while after before during at by for from in of on to with as is are was were do
    does did has have had can could will would should not yes now later first next finally however
    given suppose assume consider let find calculate compute determine solve write explain choose
    question answer
"""
# Inclusive code point ranges of scripts written without spaces, mapped to the approximate number
# of characters per word. Their punctuation ranges map to 0.
_UNSPACED_SCRIPT_RANGES = {
    (0x0E00, 0x0EFF): 4,  # Thai and Lao
    (0x1000, 0x109F): 4,  # Myanmar
    (0x1780, 0x17FF): 4,  # Khmer
    (0x3000, 0x303F): 0,
    (0x3040, 0x30FF): 3,  # Japanese kana
    (0x3400, 0x9FFF): 2,  # CJK ideographs
    (0xF900, 0xFAFF): 2,
    (0xFF00, 0xFF0F): 0,
    (0xFF1A, 0xFF20): 0,
    (0xFF5B, 0xFF65): 0,
}


def _build_canonical_forms(*word_lists: str) -> dict[str, str]:
    """Map every variant of each listed word to its first (canonical) form."""
    words = [word.split("/") for word in " ".join(word_lists).split()]
    return {form: forms[0] for forms in words for form in forms}


_CANONICAL_FORMS = _build_canonical_forms(
    _SMALL_NUMBERS,
    _TENS,
    _MAGNITUDES,
    _UNITS,
    _UNIT_CONTEXT_WORDS,
    _PRONOUNS,
    _SENTENCE_OPENERS,
)
_LEXICON_HASHES = pd.Index(Words.of(pa.array(list(_CANONICAL_FORMS))).hashes)
_CANONICAL_FORM_HASHES = Words.of(pa.array(list(_CANONICAL_FORMS.values()))).hashes


class RollingHasher:
    """Hashes token spans of any length in constant time. ``offsets[i:i + 2]`` bounds text i."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.full(len(tokens), HASH_MULTIPLIER).cumprod(), out=self._sums[1:]
        )
        self._undo = np.full(
            len(tokens) + 1, pow(int(HASH_MULTIPLIER), -1, 1 << 64), np.uint64
        ).cumprod()

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the token spans given by ``starts`` and ``lengths``."""
        return mix_hash(
            (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]
        )


@dataclass
class Templates:
    """The tokens and token kinds of a batch of texts. ``offsets[i:i + 2]`` bounds text i.

    ``words`` hashes the lowercased tokens before slot substitution. ``fineness`` gives, for each of
    those tokens, roughly how many tokens of its script are equivalent to one English word.
    """

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    words: RollingHasher
    fineness: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Canonicalise texts into templates."""
        tokens = _Tokens(texts)
        kinds, hashes = tokens.kinds(), tokens.hashes()
        has_continuation = np.roll(tokens.continuations(kinds), -1)
        last_idx = np.flatnonzero(~has_continuation)
        # A name slot takes the hash of its last word; a number slot combines all its tokens.
        values = hashes[last_idx]
        part_idx = np.flatnonzero(has_continuation & (kinds == NUMBER))
        slot_idx = np.searchsorted(last_idx, part_idx)
        np.add.at(
            values,
            slot_idx,
            combine_hashes(hashes[part_idx], last_idx[slot_idx] - part_idx),
        )
        kinds = kinds[last_idx].astype(np.uint64)
        words = tokens.lowered
        offsets = np.searchsorted(last_idx, words.offsets)
        hasher = RollingHasher(words.hashes, words.offsets)
        return cls(
            kinds,
            values << 2 | kinds,
            offsets,
            hasher,
            _script_granularity(words.data, words.starts),
        )

    def digests(self) -> np.ndarray:
        """Hash each text's full template."""
        tokens = mix_hash(np.where(self.kinds != LITERAL, self.kinds, self.values))
        return RollingHasher(tokens, self.offsets).hashes(
            self.offsets[:-1], np.diff(self.offsets)
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of ``size`` tokens.

        A window that is mostly slots would match too many texts, so its hash includes slot values.
        """
        is_slot = self.kinds != LITERAL
        ends = self.offsets[1:][owners(self.offsets)]
        starts = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        slot_offsets = lengths_to_offsets(is_slot)
        template_hashes = hash_ngrams(np.where(is_slot, self.kinds, self.values), size)[
            starts
        ]
        is_mostly_slots = (
            2 * (slot_offsets[starts + size] - slot_offsets[starts]) > size
        )
        return starts, np.where(
            is_mostly_slots, hash_ngrams(self.values, size)[starts], template_hashes
        )

    def slots(self, window_starts: np.ndarray, size: int) -> pa.Array:
        """Return a list of slot values for each of the given windows."""
        slot_positions = np.flatnonzero(self.kinds)
        starts = np.searchsorted(slot_positions, window_starts)
        counts = np.searchsorted(slot_positions, window_starts + size) - starts
        values = self.values[slot_positions[concat_ranges(starts, counts)]]
        return list_array(values.view(np.int64), lengths_to_offsets(counts))


class _Tokens:
    """The tokens of a batch of texts, with their lexicon entries."""

    def __init__(self, texts: pa.Array):
        self.written = _split(texts)
        self.lowered = _split(pc.utf8_lower(texts))
        self._entries = _LEXICON_HASHES.get_indexer(self.lowered.hashes)

    def hashes(self) -> np.ndarray:
        """Hash each token, using the canonical form for words in the lexicon."""
        return np.where(
            self._entries < 0,
            self.lowered.hashes,
            _CANONICAL_FORM_HASHES[self._entries],
        )

    def kinds(self) -> np.ndarray:
        """Classify each token as a number, unit, name or literal."""
        lowered = self.lowered
        is_number = _is_digit(lowered.data[lowered.starts])
        is_number |= self._among(_SMALL_NUMBERS, _TENS, _MAGNITUDES)
        is_unit = self._among(_UNITS) & self._after(
            is_number | self._among(_UNIT_CONTEXT_WORDS)
        )
        is_name = _is_capitalised(self.written, lowered)
        is_name &= ~self._among(_PRONOUNS, _SENTENCE_OPENERS)
        return np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL)

    def continuations(self, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that continue a multi-token name or number.

        Examples: "Tom Lee", "3/4", "9:30", "twenty-one" and "2 million".
        """
        lowered = self.lowered
        is_name = kinds == NAME
        is_number = kinds == NUMBER
        is_adjacent = lowered.starts == np.roll(lowered.ends, 1) + 1
        separator = lowered.data[lowered.starts - 1]
        is_magnitude = self._among(_MAGNITUDES)
        is_compound = (
            is_adjacent & ((separator == ord("/")) | (separator == ord(":")))
            | self._among(_SMALL_NUMBERS) & self._after(self._among(_TENS))
            | self._among(_SMALL_NUMBERS, _TENS) & self._after(is_magnitude)
            | is_magnitude
        )
        continues_name = is_name & self._after(is_name) & is_adjacent
        return continues_name | is_number & self._after(is_number) & is_compound

    def _among(self, *word_lists: str) -> np.ndarray:
        listed_forms = _build_canonical_forms(*word_lists)
        # The trailing False handles words missing from the lexicon, whose index is -1.
        return np.array([form in listed_forms for form in _CANONICAL_FORMS] + [False])[
            self._entries
        ]

    def _after(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of tokens whose previous token in the same text is set in ``mask``."""
        return np.roll(mask, 1) & (self.lowered.positions > 0)


def _is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def _script_granularity(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Look up the character at each offset in ``_UNSPACED_SCRIPT_RANGES``, defaulting to 1."""
    granularity = np.ones(len(starts), np.int8)
    three_byte_idx = np.flatnonzero(data[starts] >> 4 == 0xE)
    first, second, third = (
        data[starts[three_byte_idx] + i].astype(np.int32) for i in range(3)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    for (low, high), chars_per_word in _UNSPACED_SCRIPT_RANGES.items():
        granularity[three_byte_idx[(low <= code_points) & (code_points <= high)]] = (
            chars_per_word
        )
    return granularity


def _split(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    # U+0080 to U+00BF and U+2000 to U+20BF are spaces, quotes, dashes and currency signs.
    punct2 = np.flatnonzero(data == 0xC2)
    punct3 = np.flatnonzero(data == 0xE2)
    wide_chars = np.flatnonzero(data >= 0xE0)
    granularity = _script_granularity(data, wide_chars)
    punct3 = np.append(punct3[data[punct3 + 1] <= 0x82], wide_chars[granularity == 0])
    unspaced_chars = wide_chars[granularity > 1]
    is_letter[np.concatenate([punct2, punct2 + 1, punct3, punct3 + 1, punct3 + 2])] = (
        False
    )
    is_digit, interior = _is_digit(data), data[1:-1]
    is_digit[1:-1] |= (
        ((interior == ord(".")) | (interior == ord(","))) & is_digit[2:] & is_digit[:-2]
    )
    boundary_idx = np.concatenate(
        [offsets[offsets < len(data)], offsets[offsets > 0] - 1]
    )
    is_digit[boundary_idx] = _is_digit(data[boundary_idx])
    labels = is_letter.view(np.int8) - is_digit.view(np.int8)
    # Alternate two extra labels so that each unspaced-script character becomes its own token.
    labels[unspaced_chars[:, None] + np.arange(3)] = 2 + unspaced_chars[:, None] % 2
    return Words.from_marks(data, offsets, labels)


def _is_capitalised(original: Words, lowered: Words) -> np.ndarray:
    """Return a mask of tokens whose first letter is uppercase and whose last letter is not."""
    lead_bytes = original.data[original.starts]
    # The upper and lower case of a non-ASCII letter differ in the last byte.
    last_byte_offsets = (lead_bytes >= 0xC0).astype(np.int64) + (lead_bytes >= 0xE0)
    lowered_bytes = lowered.data.take(lowered.starts + last_byte_offsets, mode="clip")
    return (original.data[original.starts + last_byte_offsets] != lowered_bytes) & (
        original.data[original.ends - 1] == lowered.data[lowered.ends - 1]
    )
