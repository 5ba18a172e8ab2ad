"""Suffix sampling for a sparse suffix array that finds every repeated byte window.

Each window of ``length`` bytes is assigned to the suffix that starts at its minimizer (the position
with the smallest hash), which depends only on the window's content. Adjacent windows usually share
a minimizer. A suffix is sorted by its bytes up to the end of its last window, and also stores its
left context back to the start of its first. The suffixes of two equal windows therefore share a
prefix (the *core*), sort together, and contain everything needed to compare the windows. Hashes
are used only for sampling; equality is checked on the bytes.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from boxwright.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64_view,
    hash_spans,
    concat_ranges,
    run_start_mask,
)
from boxwright.llm.hash_filter import BloomFilter
from boxwright.llm.sorted_runs import END, Run, sort_run
from boxwright.llm.texts import CHUNK_BYTES, flatten_bytes

MIN_WINDOW_BYTES = 8
# Maximum windows per suffix after the first and second round of splitting skewed cores.
NARROWINGS = (13, 1)
_MAX_CORE_BYTES = 32

# Sort key layout: partition ID, suffix, ``_LEFT_CONTEXT_MARKER``, reversed left context, ``END``.
# Neither marker can occur in UTF-8 or in the base-128 digits of the partition ID.
_LEFT_CONTEXT_MARKER = b"\xfe"
_PARTITION_DIGITS = 4


@dataclass
class Suffixes:
    """Suffixes at ``starts`` in ``data``.

    Each suffix's windows span ``before`` bytes to the left of its start and ``after`` to the right.
    """

    data: np.ndarray
    starts: np.ndarray
    before: np.ndarray
    after: np.ndarray
    core_lengths: np.ndarray

    def take(self, mask: np.ndarray) -> "Suffixes":
        """Return the suffixes selected by ``mask``."""
        columns = self.starts, self.before, self.after, self.core_lengths
        return Suffixes(self.data, *(column[mask] for column in columns))

    def core_hashes(self) -> np.ndarray:
        """Hash each suffix's core."""
        return hash_spans(self.data, self.starts, self.starts + self.core_lengths)

    def context_hashes(self) -> np.ndarray:
        """Hash the full byte range covered by each suffix's windows."""
        return hash_spans(
            self.data, self.starts - self.before, self.starts + self.after
        )

    def cores(self) -> list[bytes]:
        """Return each suffix's core: the prefix contained in every window that could select it."""
        data = self.data.tobytes()
        ends = self.starts + self.core_lengths
        return [
            data[start:end] for start, end in zip(self.starts.tolist(), ends.tolist())
        ]

    def keys(self, partition_ids: np.ndarray) -> list[bytes]:
        """Build the sort keys, given each suffix's partition ID."""
        data = self.data.tobytes()
        bounds = (self.starts - self.before, self.starts + self.after)
        return [
            b"".join(
                (
                    prefix,
                    data[start:right],
                    _LEFT_CONTEXT_MARKER,
                    data[left:start][::-1],
                    END,
                )
            )
            for prefix, start, left, right in zip(
                partition_prefixes(partition_ids),
                self.starts.tolist(),
                *(bound.tolist() for bound in bounds),
            )
        ]


@dataclass(frozen=True)
class SuffixSampler:
    """Samples the suffixes for windows of ``length`` bytes.

    All suffixes with the same core must go to the same task. The ``crowded`` filters hold skewed
    cores, which occur in many distinct contexts; their windows are split across more suffixes with
    longer cores. After the last step of ``NARROWINGS``, a core is a full window with a single key.
    """

    length: int
    crowded: tuple[BloomFilter, ...] = ()

    @property
    def core_length(self) -> int:
        """The length of a non-skewed core."""
        return min(max(self.length // 4, MIN_WINDOW_BYTES), _MAX_CORE_BYTES)

    def pick(
        self, texts: pa.Array
    ) -> Iterator[tuple[Suffixes, np.ndarray, np.ndarray]]:
        """Yield sampled suffixes in chunks, with each suffix's row index and offset in its text."""
        data, offsets = flatten_bytes(texts)
        for chunk_start in range(0, len(data), CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + CHUNK_BYTES + self.length - 1]
            bounds = np.clip(offsets - chunk_start, 0, len(chunk))
            window_starts = concat_ranges(
                bounds[:-1], np.maximum(np.diff(bounds) - self.length + 1, 0)
            )
            if len(window_starts):
                suffixes = self._minimizers(chunk, window_starts)
                for skewed_cores, max_width in zip(self.crowded, NARROWINGS):
                    suffixes = self._narrow(suffixes, skewed_cores, max_width)
                rows = (
                    np.searchsorted(offsets, suffixes.starts + chunk_start, "right") - 1
                )
                yield suffixes, rows, suffixes.starts + chunk_start - offsets[rows]

    def _minimizers(self, data: np.ndarray, window_starts: np.ndarray) -> Suffixes:
        hashes = sliding_uint64_view(data) * HASH_MULTIPLIER
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        width = self.length - self.core_length + 1
        while step := min(covered, width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        minimizers = minima[window_starts].astype(np.uint32)
        first_idx = np.flatnonzero(run_start_mask(minimizers))
        starts = minimizers[first_idx].astype(np.int64)
        last_idx = np.append(first_idx[1:], len(minimizers)) - 1
        before = starts - window_starts[first_idx]
        after = window_starts[last_idx] + self.length - starts
        return Suffixes(
            data, starts, before, after, np.full(len(starts), self.core_length)
        )

    def _narrow(
        self, suffixes: Suffixes, skewed_cores: BloomFilter, max_width: int
    ) -> Suffixes:
        """Split skewed suffixes by bucketing their windows by offset, ``max_width`` per bucket."""
        widths = self.length - suffixes.core_lengths + 1
        widths = np.where(
            skewed_cores.may_hold(suffixes.core_hashes()),
            np.minimum(widths, max_width),
            widths,
        )
        first_buckets = (self.length - suffixes.after) // widths
        counts = suffixes.before // widths - first_buckets + 1
        source_idx = np.repeat(np.arange(len(counts)), counts)
        widths = widths[source_idx]
        shifts = concat_ranges(first_buckets, counts) * widths
        return Suffixes(
            suffixes.data,
            suffixes.starts[source_idx] - shifts,
            np.minimum(suffixes.before[source_idx] - shifts, widths - 1),
            np.minimum(suffixes.after[source_idx] + shifts, self.length),
            self.length - widths + 1,
        )


@dataclass(frozen=True)
class SuffixPartitioner:
    """Range-partitions the suffix array at ``splitters``, keeping equal cores together.

    The number of splitters is bounded, so when a corpus needs more partitions, each range is
    further split into ``lanes`` buckets by the hash of the core.
    """

    splitters: Sequence[bytes]
    lanes: int

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def of(self, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's partition ID."""
        range_ids = np.array(
            [bisect_right(self.splitters, core) for core in suffixes.cores()]
        )
        return range_ids * self.lanes + (suffixes.core_hashes() % self.lanes).astype(
            np.int64
        )


def partition_prefixes(partition_ids: np.ndarray) -> list[bytes]:
    """Encode each partition ID as a sort key prefix."""
    digits = (
        partition_ids[:, None] >> 7 * np.arange(_PARTITION_DIGITS)[::-1] & 127
    ).astype(np.uint8)
    return digits.view(f"V{_PARTITION_DIGITS}").ravel().tolist()


def get_partition_id(key: bytes) -> int:
    """Decode the partition ID from a sort key."""
    return sum(
        digit << 7 * i for i, digit in enumerate(key[_PARTITION_DIGITS - 1 :: -1])
    )


def get_context_lengths(keys: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the left context length and the suffix length of each key, in bytes."""
    marker_positions = np.array(
        [key.index(_LEFT_CONTEXT_MARKER) for key in keys], np.int64
    )
    lengths = np.fromiter(map(len, keys), np.int64)
    return (
        lengths - marker_positions - len(_LEFT_CONTEXT_MARKER + END),
        marker_positions - _PARTITION_DIGITS,
    )


def find_shared_windows(
    run: Run, sampler: SuffixSampler
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the suffixes in a partition that share a window with another suffix.

    Returns their indices in the run, and how far the shared windows extend before and after each
    suffix's start. Two suffixes share the window starting d bytes before them if every longest
    common prefix (LCP) between them is at least ``length - d`` in suffix order, and at least d in
    left context order.
    """
    shares_core = run.shared >= _PARTITION_DIGITS + sampler.core_length
    indices = np.flatnonzero(shares_core | np.roll(shares_core, -1))
    keys = [run.strings[i] for i in indices.tolist()]
    before, after = get_context_lengths(keys)
    right_lcp = np.minimum(run.shared[indices] - _PARTITION_DIGITS, after)
    max_right_lcp = np.maximum(right_lcp, np.roll(right_lcp, -1))
    left_run, order = sort_run([key.partition(_LEFT_CONTEXT_MARKER)[2] for key in keys])
    ranks = np.argsort(order)

    match_before, match_after = np.zeros((2, len(keys)), np.int64)
    for distance in range(before.max(initial=-1) + 1):
        required_lcp = sampler.length - distance
        candidates = np.flatnonzero(
            (before >= distance) & (max_right_lcp >= required_lcp)
        )
        if len(candidates):
            right_groups = np.cumsum(right_lcp < required_lcp)[candidates]
            left_groups = np.cumsum(left_run.shared < distance)[ranks[candidates]]
            matches = candidates[
                pd.Index(right_groups << 32 | left_groups).duplicated(keep=False)
            ]
            match_before[matches], match_after[matches] = distance, match_after[
                matches
            ].clip(required_lcp)
    matches = np.flatnonzero(match_after)
    return indices[matches], match_before[matches], match_after[matches]
