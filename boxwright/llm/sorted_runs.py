"""Front coding and k-way loser tree merging for sorted runs of byte strings.

Every string is terminated by the sentinel byte ``END``, which must not appear elsewhere in it. A
run stores the length of each string's longest common prefix (LCP) with its predecessor. Front
coding omits those prefixes, and the merge uses the LCP lengths to resolve most comparisons without
reading any bytes, as described by Bingmann, Sanders and Schimek in "Communication-Efficient String
Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boxwright.llm.arrays import run_start_mask

END = b"\xff"
_END_BYTE = END[0]
_EXHAUSTED = (-1, b"")
_STRIDE = 24


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length, excluding ``END``, assuming the first ``known`` bytes match."""
    stride_limit = len(first) - _STRIDE
    while (
        known < stride_limit
        and first[known : known + _STRIDE] == second[known : known + _STRIDE]
    ):
        known += _STRIDE
    while first[known] == second[known] != _END_BYTE:
        known += 1
    return known


class FrontCodedRun(NamedTuple):
    """A run serialized for shuffling: the LCP lengths and the compressed remaining bytes."""

    shared: bytes
    tails: bytes
    tail_bytes: int

    def entries(self) -> Iterator[tuple[int, bytes]]:
        """Yield each string's LCP length and remaining bytes, excluding ``END``."""
        tails = pa.decompress(self.tails, self.tail_bytes, "zstd", asbytes=True)
        return zip(np.frombuffer(self.shared, np.int32).tolist(), tails.split(END))

    @property
    def size(self) -> int:
        """The number of strings."""
        return len(self.shared) // 4


@dataclass
class Run:
    """A list of ``strings`` in ascending order, with their LCP array in ``shared``."""

    strings: list[bytes]
    shared: np.ndarray

    def copies(self) -> np.ndarray:
        """Return a mask of the strings that duplicate their predecessor."""
        lengths = np.fromiter(map(len, self.strings), np.int32) - len(END)
        return (self.shared == lengths) & ~run_start_mask(lengths)

    def without(self, is_duplicate: np.ndarray) -> "Run":
        """Drop the masked duplicates. The LCP lengths of the remaining strings stay valid."""
        unique_indices = np.flatnonzero(~is_duplicate)
        return Run(
            [self.strings[index] for index in unique_indices.tolist()],
            self.shared[unique_indices],
        )

    def front_coded(self, start: int, end: int) -> FrontCodedRun:
        """Front-code the slice ``[start, end)`` as a standalone run."""
        lcps = self.shared[start:end].copy()
        lcps[:1] = 0
        tails = b"".join(
            [s[n:] for s, n in zip(self.strings[start:end], lcps.tolist())]
        )
        return FrontCodedRun(
            lcps.tobytes(), pa.compress(tails, "zstd", asbytes=True), len(tails)
        )


def sort_run(strings: Sequence[bytes]) -> tuple[Run, np.ndarray]:
    """Sort strings into a run, and return it with each sorted string's original index."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    sorted_strings = [strings[index] for index in order]
    lcps = np.zeros(len(order), np.int32)
    lcps[1:] = list(map(common_prefix, sorted_strings, sorted_strings[1:]))
    return Run(sorted_strings, lcps), np.array(order, np.int64)


def merge_runs(runs: Sequence[FrontCodedRun]) -> tuple[Run, np.ndarray]:
    """Merge non-empty runs. Also returns each string's index in the concatenated input.

    Each tree node stores the losing run and the LCP of its head with the head that beat it. Along
    the previous winner's path, all these LCPs are relative to that winner, as is the front coding
    of its successor, so the head with the longer LCP is the smaller one. Bytes are compared only
    when the LCPs are equal, starting after the common prefix.
    """
    n_runs = len(runs)
    sizes = [run.size for run in runs]
    readers = [run.entries() for run in runs]
    heads = [next(reader)[1] + END for reader in readers]
    winners = [*range(n_runs)] * 2
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winner, loser = winners[2 * node : 2 * node + 2]
        loser_lcps[node] = node_lcp = common_prefix(heads[winner], heads[loser])
        if heads[loser][node_lcp] < heads[winner][node_lcp]:
            winner, loser = loser, winner
        winners[node], losers[node] = winner, loser

    strings, lcps, source_runs = [], [], []
    winner, winner_lcp = winners[1], 0
    for _ in range(sum(sizes)):
        strings.append(heads[winner])
        lcps.append(winner_lcp)
        source_runs.append(winner)
        winner_lcp, tail = next(readers[winner], _EXHAUSTED)
        heads[winner] = heads[winner][:winner_lcp] + tail + END
        node = winner + n_runs
        while node := node >> 1:
            node_lcp = loser_lcps[node]
            if node_lcp > winner_lcp:
                winner, losers[node] = losers[node], winner
                winner_lcp, loser_lcps[node] = node_lcp, winner_lcp
            elif node_lcp == winner_lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                if winner_head[node_lcp] == loser_head[node_lcp] != _END_BYTE:
                    loser_lcps[node] = node_lcp = common_prefix(
                        winner_head, loser_head, node_lcp + 1
                    )
                if loser_head[node_lcp] < winner_head[node_lcp]:
                    winner, losers[node] = losers[node], winner

    order = np.empty(len(source_runs), np.int64)
    order[np.argsort(source_runs, kind="stable")] = np.arange(len(source_runs))
    return Run(strings, np.array(lcps, np.int32)), order
