"""A Bloom filter built with Spark from a hash column and queried in tasks with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 21
_PROBE_SHIFTS = (32, 40, 48)


class BloomFilter:
    """A Bloom filter over 64-bit hashes. Uses at most 24 MB regardless of input size.

    The false positive rate is about 1% with ten million hashes.
    """

    def __init__(self, rows: DataFrame, column: str):
        masks = [
            f"shiftleft(1L, INT(shiftright({column}, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        ]
        grouped = rows.groupBy(F.expr(f"INT({column} & {_FILTER_WORDS - 1}) AS word"))
        nonzero_words = grouped.agg(
            F.expr(f"bit_or({' | '.join(masks)}) AS bits")
        ).toArrow()
        self._places = nonzero_words["word"].to_numpy()
        self._bits = nonzero_words["bits"].to_numpy().view(np.uint64)
        self._words = None

    def __bool__(self) -> bool:
        return len(self._places) > 0

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for unsigned hashes. False positives are possible."""
        if self._words is None:
            self._words = np.zeros(_FILTER_WORDS, np.uint64)
            self._words[self._places] = self._bits
        words = self._words.take((hashes & (_FILTER_WORDS - 1)).view(np.int64))
        matches = np.uint64(1)
        for shift in _PROBE_SHIFTS:
            matches = matches & words >> (hashes >> shift & 63)
        return matches.astype(bool)
