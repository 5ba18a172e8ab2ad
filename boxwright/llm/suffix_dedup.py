"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of its texts (see ``suffixes``) into runs, splits the runs at global
splitters and shuffles the front-coded segments. The receiving task merges them with a loser tree,
which also yields the longest common prefix (LCP) of adjacent keys, and derives the repeats from
those LCPs. No task splits or merges more than ``fan_in`` ways, so a larger corpus is merged in
several levels. Each level is a shuffle, so the partitions are then sorted in as many sequential
passes as there are levels, which keeps disk usage within that of a single level.

Equal keys are always repeats, so every task records their spans and forwards only one copy. This
prevents skew, even from a passage that appears in a third of all documents.
"""

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxwright.functions.planning import once
from boxwright.llm.arrays import run_start_mask
from boxwright.llm.hash_filter import BloomFilter
from boxwright.llm.identity import unique_column_name
from boxwright.llm.sorted_runs import FrontCodedRun, Run, merge_runs, sort_run
from boxwright.llm.suffixes import (
    NARROWINGS,
    MIN_WINDOW_BYTES,
    SuffixPartitioner,
    SuffixSampler,
    get_partition_id,
    partition_prefixes,
    get_context_lengths,
    find_shared_windows,
)
from boxwright.llm.texts import sanitize_text
from boxwright.runtime import (
    group_task_count,
    materialize,
    releases_scratch,
    target_task_count,
)

# Sampling settings for balancing partitions. They affect where a suffix is sorted, not the result.
_SAMPLE_SHARE = 1 / 32
_SAMPLED_BYTES = 2048
_SAMPLES_PER_RANGE = 32
_MOST_RANGES = 4096

# A text is keyed by the hashes of its row id and its bytes. An origin is that key plus an offset,
# and a span is the key plus start and end offsets. Both are serialized as int64 matrices.
_TEXT_KEY = ["id_hash", "text_hash"]
_SPAN = pa.schema(dict.fromkeys([*_TEXT_KEY, "start", "end"], pa.int64()))
_PIECE = pa.schema(
    {
        "merger": pa.int32(),
        "shared": pa.binary(),
        "tails": pa.binary(),
        "tail_bytes": pa.int64(),
        "origins": pa.binary(),
        "spans": pa.binary(),
    }
)


@releases_scratch
def remove_repeated_bytes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = 200,
    run_length: int = 1 << 16,
    fan_in: int = 512,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same text, but
    never cross text boundaries. Adds ``spans`` (the sorted, maximal, half-open ranges of removed
    UTF-8 bytes), the counts ``n_bytes`` and ``n_removed``, and ``kept`` (the remaining bytes, as
    binary because a removal may split a character). Columns with those names are overwritten.

    Every row is returned, and null texts are treated as empty. Ids may be of any type, null or
    duplicated; a duplicate row counts as a repeat of its text. Empty input returns an empty result.
    Each task buffers about ``run_length`` suffixes at a time, each 1.5 times ``min_bytes`` long.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"a repeat must have at least {MIN_WINDOW_BYTES} bytes")
    data = sanitize_text(text_column).cast("binary")
    key = F.struct(
        F.xxhash64(id_column).alias("id_hash"), F.xxhash64(data).alias("text_hash")
    )
    texts = documents.select(key.alias("key"), data.alias("text")).select(
        "key.*", "text"
    )
    sorter = _plan(texts, min_bytes, run_length, fan_in)
    final_pass, *earlier_passes = (
        sorter.repeated_spans(texts, pass_index)
        for pass_index in range(sorter.n_passes)
    )
    repeats = reduce(DataFrame.union, map(materialize, earlier_passes), final_pass)

    join_key, spans_column, bytes_column = (
        unique_column_name(documents, name) for name in ("owner", "found", "whole")
    )
    spans_by_text = materialize(_merge_spans(repeats).toDF(join_key, spans_column))
    joined = documents.join(
        spans_by_text.hint("shuffle_hash"), key == F.col(join_key), "left"
    )
    spans = F.coalesce(spans_column, F.array())
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    new_columns = {
        "spans": spans,
        "n_bytes": F.length(bytes_column).cast("long"),
        "n_removed": n_removed,
        "kept": _remove_spans(spans, F.col(bytes_column)),
    }
    return (
        joined.withColumn(bytes_column, once(data))
        .withColumns(new_columns)
        .drop(join_key, spans_column, bytes_column)
    )


@dataclass
class _Sorted:
    """A sorted run of suffix keys, their ``origins``, and the repeated ``spans`` found so far."""

    run: Run
    origins: np.ndarray
    spans: np.ndarray

    @classmethod
    def of_keys(cls, keys: list[bytes], origins: list[np.ndarray]) -> "_Sorted":
        run, order = sort_run(keys)
        return cls(
            run, np.concatenate(origins)[order], np.empty((0, 4), np.int64)
        ).folded()

    @classmethod
    def of_pieces(cls, segments: pa.Table) -> "_Sorted":
        def decode_matrix(name: str, width: int) -> np.ndarray:
            return np.frombuffer(
                b"".join(segments[name].to_pylist()), np.int64
            ).reshape(-1, width)

        encoded_runs = [
            FrontCodedRun(**segment)
            for segment in segments.select(FrontCodedRun._fields).to_pylist()
        ]
        run, order = merge_runs(encoded_runs)
        return cls(
            run, decode_matrix("origins", 3)[order], decode_matrix("spans", 4)
        ).folded()

    def folded(self) -> "_Sorted":
        """Deduplicate the keys, recording all windows of equal keys as repeated spans."""
        is_duplicate = self.run.copies()
        repeated_indices = np.flatnonzero(is_duplicate | np.roll(is_duplicate, -1))
        context_lengths = get_context_lengths(
            [self.run.strings[index] for index in repeated_indices.tolist()]
        )
        spans = self.spans_with(repeated_indices, *context_lengths)
        return _Sorted(
            self.run.without(is_duplicate), self.origins[~is_duplicate], spans
        )

    def spans_with(
        self, indices: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Merge the existing spans with the spans around the suffixes at ``indices``."""
        *text_key, starts = self.origins[indices].T
        spans = np.vstack(
            [self.spans, np.column_stack([*text_key, starts - before, starts + after])]
        )
        spans = spans[np.lexsort(spans.T[2::-1])]
        # Shift each text into a disjoint range so a single running maximum works for all texts.
        text_shifts = (
            np.cumsum(run_start_mask(spans[:, 0]) | run_start_mask(spans[:, 1])) << 32
        )
        max_ends = np.maximum.accumulate(spans[:, 3] + text_shifts)
        is_new_span = np.append(True, (spans[:, 2] + text_shifts)[1:] > max_ends[:-1])[
            : len(spans)
        ]
        return np.column_stack(
            [spans[is_new_span, :3], (max_ends - text_shifts)[np.roll(is_new_span, -1)]]
        )

    def pieces(self, width: int) -> pa.RecordBatch:
        """Split the run into ranges of ``width`` partitions, each with ``width`` merge groups."""
        keys, segments, start = self.run.strings, [], 0
        while start < len(keys):
            first_partition = get_partition_id(keys[start]) // width * width
            [next_prefix] = partition_prefixes(np.array([first_partition + width]))
            end = bisect_left(keys, next_prefix, start)
            encoded_run = self.run.front_coded(start, end)
            origins = self.origins[start:end].tobytes()
            span_slice = slice(
                *(bound * len(self.spans) // len(keys) for bound in (start, end))
            )
            merge_group = first_partition + zlib.crc32(origins) % width
            segments.append(
                (merge_group, *encoded_run, origins, self.spans[span_slice].tobytes())
            )
            start = end
        return pa.record_batch(list(zip(*segments)), _PIECE)


@dataclass(frozen=True)
class _DistributedSuffixSorter:
    picker: SuffixSampler
    parts: SuffixPartitioner
    run_length: int
    fan_in: int

    @property
    def n_passes(self) -> int:
        return self._levels(len(self.parts))

    def repeated_spans(self, texts: DataFrame, turn: int) -> DataFrame:
        """Sort the suffixes of pass ``turn`` and return their repeated spans, not fully merged."""
        n_partitions = math.ceil(len(self.parts) / self.n_passes)
        n_levels = self._levels(n_partitions)
        fan_out = math.ceil(n_partitions ** (1 / n_levels))
        width = fan_out ** (n_levels - 1)
        segments = self._sort(texts, turn, width)
        while width > 1:
            segments = self._merge(segments, width, width // fan_out)
            width = width // fan_out
        return self._merge(segments, width, None)

    def _levels(self, n_partitions: int) -> int:
        return max(1, math.ceil(math.log(n_partitions, self.fan_in)))

    def _sort(self, texts: DataFrame, turn: int, width: int) -> DataFrame:
        def sort_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, origins = [], []
            for batch in batches:
                text_keys = np.column_stack(
                    [batch[name].to_numpy() for name in _TEXT_KEY]
                )
                for suffixes, row_indices, offsets in self.picker.pick(batch["text"]):
                    partition_ids, pass_indices = np.divmod(
                        self.parts.of(suffixes), self.n_passes
                    )
                    in_current_pass = pass_indices == turn
                    keys += suffixes.take(in_current_pass).keys(
                        partition_ids[in_current_pass]
                    )
                    origins.append(
                        np.column_stack([text_keys[row_indices], offsets])[
                            in_current_pass
                        ]
                    )
                    if len(keys) >= self.run_length:
                        yield _Sorted.of_keys(keys, origins).pieces(width)
                        keys, origins = [], []
            if keys:
                yield _Sorted.of_keys(keys, origins).pieces(width)

        return texts.mapInArrow(sort_partition, from_arrow_schema(_PIECE))

    def _merge(
        self, segments: DataFrame, width: int, next_width: int | None
    ) -> DataFrame:
        """Merge each group's segments, then split the run again or, at the end, emit its spans."""

        def merge_segments(group: pa.Table) -> pa.Table:
            merged = _Sorted.of_pieces(group)
            if next_width:
                return pa.table(merged.pieces(next_width))
            spans = merged.spans_with(*find_shared_windows(merged.run, self.picker))
            return pa.table(list(spans.T), schema=_SPAN)

        n_tasks = group_task_count(
            segments.sparkSession, math.ceil(len(self.parts) / width) * width
        )
        grouped = segments.repartitionById(n_tasks, "merger").groupBy("merger")
        return grouped.applyInArrow(
            merge_segments, from_arrow_schema(_PIECE if next_width else _SPAN)
        )


def _plan(
    texts: DataFrame, min_bytes: int, run_length: int, fan_in: int
) -> _DistributedSuffixSorter:
    """Build a sorter by sampling text chunks to detect skewed cores and choose range splitters."""
    starts = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(_SAMPLED_BYTES)))
    chunk = F.substring("text", F.col("start"), _SAMPLED_BYTES + min_bytes - 1)
    candidates = texts.where(F.length("text") >= min_bytes).select(
        "text", starts.alias("start")
    )
    sampled_chunks = materialize(
        candidates.sample(_SAMPLE_SHARE, seed=0).select(chunk.alias("text"))
    )

    sampler = SuffixSampler(min_bytes)
    while True:
        cores = materialize(_count_core_contexts(sampled_chunks, sampler))
        total_size = cores.agg(F.sum("size")).first()[0] or 0
        n_partitions = max(
            target_task_count(texts.sparkSession),
            math.ceil(total_size / _SAMPLE_SHARE / run_length),
        )
        skewed_cores = cores.where(
            F.col("size") > max(total_size / n_partitions, _SAMPLES_PER_RANGE)
        )
        if len(sampler.crowded) == len(NARROWINGS) or not (
            skew_filter := BloomFilter(skewed_cores, "hash")
        ):
            break
        sampler = replace(sampler, crowded=(*sampler.crowded, skew_filter))

    n_ranges = max(
        1, min(n_partitions // math.ceil(n_partitions / _MOST_RANGES), total_size // 4)
    )
    expected_count = F.col("size") * (
        n_ranges * _SAMPLES_PER_RANGE / max(total_size, 1)
    )
    sampled_cores = cores.select(
        "core", F.floor(expected_count + F.rand(0)).alias("times")
    ).where("times > 0")
    sorted_cores = sorted(
        bytes(core) for core, count in sampled_cores.collect() for _ in range(count)
    )
    splitters = [
        sorted_cores[i * len(sorted_cores) // n_ranges] for i in range(1, n_ranges)
    ]
    return _DistributedSuffixSorter(
        sampler,
        SuffixPartitioner(splitters, math.ceil(n_partitions / n_ranges)),
        run_length,
        fan_in,
    )


def _count_core_contexts(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return each ``core`` with its ``hash`` and its number of distinct contexts as ``size``."""

    def extract_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes, _, _ in sampler.pick(batch["text"]):
                hashes = suffixes.core_hashes(), suffixes.context_hashes()
                columns = [
                    suffixes.cores(),
                    *(column.view(np.int64) for column in hashes),
                ]
                yield pa.record_batch(columns, ["core", "hash", "context"])

    core_contexts = texts.mapInArrow(
        extract_cores, "core BINARY, hash BIGINT, context BIGINT"
    )
    return core_contexts.groupBy("core", "hash").agg(
        F.count_distinct("context").alias("size")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning each text's key and sorted array of spans."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    numbered = spans.distinct().withColumn("opens", is_new_span)
    numbered = numbered.withColumn("number", F.count_if("opens").over(window_spec))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = numbered.groupBy(*_TEXT_KEY, "number").agg(span.alias("span"))
    spans_by_text = merged.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return spans_by_text.select(F.struct(*_TEXT_KEY), "spans")


def _remove_spans(spans: Column, data: Column) -> Column:
    """Concatenate the bytes outside the given spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))

    def slice_bytes(start: Column, end: Column) -> Column:
        return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    # array_join only accepts strings. The round trip is safe because neither cast validates UTF-8.
    return F.array_join(F.zip_with(starts, ends, slice_bytes), "").cast("binary")
