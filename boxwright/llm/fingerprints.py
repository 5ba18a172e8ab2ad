"""Order MinHash fingerprints, whose similarity decreases as edit distance increases.

A text is represented as its sequence of k-mers, each paired with its occurrence number to
distinguish repeats. For each coordinate, a hash function selects the few smallest k-mers; these are
sorted by position in the text, and the tuple is hashed. Two texts match in a coordinate only if
they share the selected k-mers in the same order (Marcais et al., Bioinformatics 2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.llm.arrays import HASH_MULTIPLIER, combine_hashes, run_start_mask
from boxwright.llm.texts import sanitize_text

_HEX_DIGITS = 8
_N_CODE_POINTS = 0x110000
# The first attempt evaluates this many times the number of k-mers it needs to select.
_OVERSAMPLING = 6


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are comparable only if their parameters match."""

    kmer_length: int = 8
    tuple_length: int = 2
    coordinates: int = 64

    def __post_init__(self):
        if min(self.kmer_length, self.tuple_length, self.coordinates) < 1:
            raise ValueError("the settings of a fingerprint must be positive")
        if self.coordinates.bit_count() != 1 or self.coordinates > 4096:
            raise ValueError("coordinates must be a power of two, 4096 at most")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, as eight hex digits per coordinate.

        Identical texts have identical fingerprints, and null is treated as empty. Texts are padded
        at both ends, so those shorter than a k-mer also get distinct fingerprints.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.of_text(value.as_py()) for value in texts], pa.string()
            )

        return F.arrow_udf(fingerprint_batch, "string")(sanitize_text(text))

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the fraction of matching coordinates, or null if either fingerprint is null."""
        pattern = F.lit(f".{{{_HEX_DIGITS}}}")
        left, right = (
            F.regexp_extract_all(column, pattern, 0) for column in (first, second)
        )
        matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
        return F.array_size(matches) / self.coordinates

    def of_text(self, text: str) -> str:
        """Return the fingerprint of a single string, e.g. for a table lookup."""
        hashes, positions = self.numbered_kmers(text)
        selected = self._select(hashes)
        in_text_order = np.take_along_axis(
            selected, positions[selected].argsort(axis=1), axis=1
        )
        tuple_hashes = np.zeros(self.coordinates, np.uint64)
        for kmer_hashes in hashes[in_text_order].T:
            tuple_hashes = combine_hashes(tuple_hashes, kmer_hashes)
        return tuple_hashes.astype(">u4").tobytes().hex()

    def numbered_kmers(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of each (k-mer, occurrence number) pair."""
        padding = np.full(
            max(self.kmer_length - 1, self.tuple_length), _N_CODE_POINTS, np.uint64
        )
        code_points = np.concatenate(
            [padding, np.frombuffer(text.encode("utf-32-le"), "<u4"), padding]
        )
        n_kmers = len(code_points) - self.kmer_length + 1
        kmers = code_points[:n_kmers] * HASH_MULTIPLIER
        for offset in range(1, self.kmer_length):
            kmers += code_points[offset : offset + n_kmers]
            kmers *= HASH_MULTIPLIER
        # Pack the position into the low bits so a single sort groups equal k-mers in text order.
        indices = np.arange(n_kmers, dtype=np.uint64)
        bits = n_kmers.bit_length()
        keys = kmers >> bits << bits | indices
        keys.sort()
        occurrences = indices - np.maximum.accumulate(
            indices * run_start_mask(keys >> bits)
        )
        positions = (keys & np.uint64((1 << bits) - 1)).view(np.int64)
        return combine_hashes(kmers[positions], occurrences), positions

    def _select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the smallest elements under each coordinate's hash function.

        Each element probes every coordinate, using a start and an odd stride derived from its
        hash. Within a coordinate, elements are ranked by probe round, then by hash. The smallest
        are therefore found in the earliest probes, so the rest need not be computed.
        """
        probe_budget = _OVERSAMPLING * self.tuple_length * self.coordinates
        while True:
            n_rounds = min(-(-probe_budget // len(hashes)), self.coordinates)
            max_hash = min((probe_budget << 64) // len(hashes), 1 << 64) - 1
            candidates = np.flatnonzero(hashes <= np.uint64(max_hash))
            candidates = candidates[hashes[candidates].argsort()]
            starts = hashes[candidates].astype(np.uint16)
            strides = (hashes[candidates] >> 16).astype(np.uint16) | 1
            probes = starts + np.arange(n_rounds, dtype=np.uint16)[:, None] * strides
            probes = probes.ravel() & (self.coordinates - 1)
            counts = np.bincount(probes, minlength=self.coordinates)
            if counts.min() >= self.tuple_length:
                offsets = (np.cumsum(counts) - counts)[:, None] + np.arange(
                    self.tuple_length
                )
                return candidates[
                    probes.argsort(kind="stable")[offsets] % len(candidates)
                ]
            probe_budget *= 4


def add_fingerprints(
    documents: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a column with the fingerprint of each row's full text, without a shuffle.

    Null text is treated as empty, and duplicate rows are kept. Compare fingerprints with
    ``sketch.likeness``. An existing ``output_column`` is overwritten. Empty input yields empty
    output.
    """
    return documents.withColumn(output_column, sketch.fingerprint(text_column))
