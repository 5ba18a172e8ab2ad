"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine hashes with integers of any type, element-wise. The result is order-sensitive."""
    return mix_hash(hashes * HASH_MULTIPLIER + values.astype(np.uint64, copy=False))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment independently, so that no result depends on neighbouring segments."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding view of the little-endian uint64 that starts at each byte offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each ``data[start:end]``."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix_hash(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_idx = concat_ranges(1, n_extra_blocks)
    positions = np.repeat(starts[long_spans], n_extra_blocks) + 8 * block_idx
    remaining = np.repeat(ends[long_spans], n_extra_blocks) - positions
    block_hashes = combine_hashes(
        mix_hash(blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
        block_idx,
    )
    hashes[long_spans] += segment_sums(
        block_hashes, lengths_to_offsets(n_extra_blocks), np.uint64
    )
    return combine_hashes(hashes, lengths)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram that starts at each position, in about log2(n) passes.

    The result has the same length as the input. Values past the end are treated as zero.
    """
    if n == 1:
        return hashes
    half_hashes = hash_ngrams(hashes, n // 2)
    ngram_hashes = combine_hashes(half_hashes, _shift_left(half_hashes, n // 2))
    return (
        combine_hashes(ngram_hashes, _shift_left(hashes, n - 1))
        if n % 2
        else ngram_hashes
    )


def _shift_left(values: np.ndarray, shift: int) -> np.ndarray:
    return np.concatenate([values[shift:], np.zeros_like(values[:shift])])
