"""Passage-level deduplication using seed-and-extend matching.

A window is a sequence of ``min_words`` consecutive words. Winnowing selects the shorter n-gram with
the minimum hash in each window as its anchor, so identical windows share an anchor and only a small
fraction of positions are anchors.

1. Seed: join documents on their anchors. Each occurrence is paired only with the earliest one, so a
   passage in a billion documents produces a billion seeds instead of a quadratic number of pairs.
2. Extend: chain seeds with the same alignment, fetch the surrounding words from the source
   document, and extend the match word by word in both directions.
3. Resolve: a window that does not match the earliest occurrence of its anchor may still match a
   later one. These unresolved windows are joined on their full window hash.
4. Remove: merge each document's matches into maximal repeated spans and remove them.

Repeats within a single document need no join and are detected locally.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.functions.planning import once
from boxwright.llm.arrays import (
    combine_hashes,
    covered,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    run_start_mask,
    find_true_runs,
)
from boxwright.llm.identity import (
    select_keyed_texts,
    deduplicate_by_id,
    unique_column_name,
)
from boxwright.llm.texts import (
    Words,
    binary_array,
    flatten_bytes,
    list_array,
    map_chunks,
    chunked_udf,
    struct_array,
    sanitize_text,
)
from boxwright.operators.skew import prepare_for_skew_join
from boxwright.runtime import materialize, releases_scratch

# Seeds are chained within buckets of this many words, which caps the passage fetched per chain.
_CHAIN_WORDS = 256
_DEDUP_RESULT_TYPE = """struct<
    text: string, n_words: bigint, n_removed: bigint, repeats: array<struct<start: int, end: int>>
>"""


@releases_scratch
def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower position in the same text.
    Matches are always evaluated against the original input. The remaining text is preserved,
    including whitespace. Adds ``n_words`` (the input word count), ``n_removed``, and ``repeats``
    (half-open spans of zero-based word positions), overwriting any columns with those names.

    Null texts stay null and have zero words. Rows are deduplicated by id, keeping one with the
    smallest text. A row with a null id cannot be ordered and is compared only with itself.
    Ids must be integers. Empty input returns an empty result.
    """
    result_df, result_column = _with_dedup_result(
        documents, id_column, text_column, min_words
    )
    result = F.col(result_column)
    new_columns = {
        field: result[field] for field in ("n_words", "n_removed", "repeats")
    }
    text = F.when(result["n_removed"] > 0, result["text"]).otherwise(F.col(text_column))
    return result_df.withColumns({text_column: text, **new_columns}).drop(result_column)


@releases_scratch
def drop_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    length_column: str | None = None,
) -> DataFrame:
    """Like ``remove_repeats``, but add no columns and drop rows whose words are all removed.

    If ``length_column`` exists, it is updated to the new character count of each modified text.
    """
    result_df, result_column = _with_dedup_result(
        documents, id_column, text_column, min_words
    )
    result = F.col(result_column)
    is_modified = result["n_removed"] > 0
    updates = {text_column: result["text"]}
    if length_column in documents.columns:
        updates[length_column] = F.char_length(result["text"])
    return (
        result_df.withColumns(
            {
                c: F.when(is_modified, new).otherwise(F.col(c))
                for c, new in updates.items()
            }
        )
        .where(~is_modified | (result["n_removed"] < result["n_words"]))
        .drop(result_column)
    )


def _with_dedup_result(
    documents: DataFrame, id_column: str, text_column: str, min_words: int
) -> tuple[DataFrame, str]:
    """Add a struct column with each text's dedup result; return the DataFrame and column name."""
    if min_words < 2:
        raise ValueError("a repeat must have at least two words")
    documents = deduplicate_by_id(documents, id_column, text_column)
    texts = select_keyed_texts(documents, id_column, text_column).dropna(subset="doc")
    chains = materialize(_chain_seeds(_find_seeds(texts, min_words), min_words))
    extended = materialize(
        _extend_chains(texts, _with_source_passages(chains, texts), min_words)
    )
    matches = extended.where(F.col("window").isNull()).unionByName(
        _get_later_occurrences(extended.dropna(subset="window"), "window").select(
            extended.columns
        )
    )

    join_key = unique_column_name(documents, "doc")
    temp_column = unique_column_name(documents, "matches")
    matches_by_doc = materialize(
        matches.groupBy(F.col("doc").alias(join_key)).agg(
            F.collect_list(F.struct("start", "end")).alias(temp_column)
        )
    )
    joined = documents.join(
        matches_by_doc.hint("shuffle_hash"), F.col(id_column) == F.col(join_key), "left"
    )
    dedup_udf = chunked_udf(
        lambda batch: _remove_repeats(batch, min_words), _DEDUP_RESULT_TYPE
    )
    result = dedup_udf(
        F.struct(
            sanitize_text(text_column).alias("text"),
            F.col(temp_column).alias("matches"),
        )
    )
    return joined.withColumn(temp_column, once(result)).drop(join_key), temp_column


class _Windows:
    """Sliding word windows over a batch of texts, identified by the index of their first word.

    ``fresh`` holds the first occurrence of each window within its text, and ``repeated`` the rest.
    """

    def __init__(self, texts: pa.Array, window_size: int):
        self.words = Words.of(texts)
        self.length = window_size
        self.hashes = hash_ngrams(self.words.hashes, window_size)
        starts = np.flatnonzero(self.words.remaining >= window_size)
        dedup_keys = combine_hashes(self.hashes[starts], self.words.rows[starts])
        is_duplicate = pd.Series(dedup_keys, copy=False).duplicated().to_numpy()
        self.fresh = starts[~is_duplicate]
        self.repeated = starts[is_duplicate]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and hash of the leftmost min-hash n-gram in each ``fresh`` window."""
        ngram_size = _anchor_length(self.length)
        ngram_hashes = hash_ngrams(self.words.hashes, ngram_size)
        minima = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        n_candidates = self.length - ngram_size + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        indices = minima[self.fresh].astype(np.uint32).astype(np.int64)
        return indices, ngram_hashes[indices].view(np.int64)


def _anchor_length(window_size: int) -> int:
    """Return the anchor size in words. Shorter anchors are sparser but match by chance more."""
    return max(1, window_size * 2 // 5)


def _find_seeds(texts: DataFrame, window_size: int) -> DataFrame:
    """Return all occurrences of anchors that appear more than once."""

    def winnow(batch: pa.RecordBatch) -> dict:
        windows = _Windows(batch["text"], window_size)
        indices, hashes = windows.anchors()
        is_distinct = run_start_mask(indices)
        words = windows.words
        return {
            "anchor": hashes[is_distinct],
            "doc": batch["doc"].take(words.rows[indices[is_distinct]]),
            "start": words.positions[indices[is_distinct]],
        }

    anchors = materialize(
        map_chunks(texts, winnow, "anchor bigint, doc bigint, start int")
    )
    duplicates = (
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    return materialize(
        anchors.join(
            prepare_for_skew_join(duplicates).hint("shuffle_hash"),
            "anchor",
            "left_semi",
        )
    )


def _get_later_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return all but the earliest occurrence per key, adding its ``first`` position and count."""
    position = F.struct("doc", "start")
    key_stats = occurrences.groupBy(key).agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    duplicates = prepare_for_skew_join(key_stats.where(F.col("count") > 1)).hint(
        "shuffle_hash"
    )
    return occurrences.join(duplicates, key).where(position != F.col("first"))


def _chain_seeds(seeds: DataFrame, window_size: int) -> DataFrame:
    """Chain seeds by source document and shift, and compute the source span each chain can match.

    A seed is ``contested`` if its anchor occurs at least three times.
    """
    chains = (
        _get_later_occurrences(seeds, "anchor")
        .groupBy(
            "doc",
            F.col("first.doc").alias("source"),
            (F.col("start") - F.col("first.start")).alias("shift"),
            F.floor(F.col("first.start") / _CHAIN_WORDS),
        )
        .agg(
            F.min("first.start").alias("leftmost"),
            F.max("first.start").alias("rightmost"),
            F.collect_list(F.when(F.col("count") > 2, F.col("start"))).alias(
                "contested"
            ),
        )
    )
    min_start = F.col("leftmost") - (window_size - _anchor_length(window_size))
    return chains.select(
        "doc",
        "source",
        "shift",
        "contested",
        F.greatest(min_start, -F.col("shift"), F.lit(0)).alias("start"),
        (F.col("rightmost") + window_size).alias("end"),
    )


def _with_source_passages(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each chain to its source passage, extracting each distinct passage only once."""

    def extract_passages(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        spans = batch["wanted"].flatten()
        row_indices = batch["wanted"].value_parent_indices().to_numpy()
        start = spans.field("start").to_numpy()
        end = spans.field("end").to_numpy()
        byte_starts = words.starts[words.offsets[row_indices] + start]
        byte_ends = words.ends[
            np.minimum(words.offsets[row_indices] + end, words.offsets[row_indices + 1])
            - 1
        ]
        passages = [
            words.data[lo:hi].tobytes() for lo, hi in zip(byte_starts, byte_ends)
        ]
        return {
            "source": batch["doc"].take(row_indices),
            "start": start,
            "end": end,
            "passage": passages,
        }

    spans_by_source = chains.groupBy(F.col("source").alias("doc")).agg(
        F.collect_set(F.struct("start", "end")).alias("wanted")
    )
    sources = texts.join(spans_by_source.hint("shuffle_hash"), "doc")
    passages = map_chunks(
        sources, extract_passages, "source bigint, start int, end int, passage binary"
    )
    return chains.join(materialize(passages), ["source", "start", "end"])


def _extend_chains(texts: DataFrame, chains: DataFrame, window_size: int) -> DataFrame:
    """Return spans that match a source passage, plus unresolved spans with a ``window`` hash."""

    def extend_batch(batch: pa.RecordBatch) -> dict:
        windows = _Windows(batch["text"], window_size)
        chains = batch["chains"].flatten()
        words = windows.words
        row_indices = batch["chains"].value_parent_indices().to_numpy()
        is_matched = _mark_matching_windows(words, chains, row_indices, window_size)
        run_starts, run_ends = find_true_runs(is_matched)

        contested = chains.field("contested")
        is_contested = np.zeros(len(is_matched), bool)
        text_starts = words.offsets[
            row_indices[contested.value_parent_indices().to_numpy()]
        ]
        is_contested[text_starts + contested.flatten().to_numpy()] = True
        unresolved = windows.fresh[
            is_contested[windows.anchors()[0]] & ~is_matched[windows.fresh]
        ]

        indices = np.concatenate([run_starts, unresolved])
        span_lengths = (
            np.concatenate([run_ends - run_starts - 1, np.zeros_like(unresolved)])
            + window_size
        )
        return {
            "doc": batch["doc"].take(words.rows[indices]),
            "start": words.positions[indices],
            "end": words.positions[indices] + span_lengths,
            "window": pa.array(
                windows.hashes[indices].view(np.int64), mask=is_matched[indices]
            ),
        }

    chain = F.struct(
        (F.col("start") + F.col("shift")).alias("start"), "passage", "contested"
    )
    chains_by_doc = chains.groupBy("doc").agg(F.collect_list(chain).alias("chains"))
    targets = texts.join(materialize(chains_by_doc).hint("merge"), "doc")
    return map_chunks(
        targets, extend_batch, "doc bigint, start int, end int, window bigint"
    )


def _mark_matching_windows(
    words: Words, chains: pa.Array, row_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Align each source passage with its target text and return a mask of matching windows."""
    passages = Words.of(chains.field("passage"))
    target_indices = (words.offsets[row_indices] + chains.field("start").to_numpy())[
        passages.rows
    ]
    target_indices += passages.positions
    is_equal = words.hashes.take(target_indices, mode="clip") == passages.hashes
    match_cumsum = lengths_to_offsets(
        is_equal & (target_indices < words.offsets[row_indices + 1][passages.rows])
    )
    starts = np.flatnonzero(passages.remaining >= window_size)
    is_matched = np.zeros(len(words.starts), bool)
    is_matched[
        target_indices[
            starts[
                match_cumsum[starts + window_size] - match_cumsum[starts] == window_size
            ]
        ]
    ] = True
    return is_matched


def _remove_repeats(batch: pa.Array, window_size: int) -> pa.Array:
    """Merge each text's matches into maximal repeated spans and remove them."""
    windows = _Windows(batch.field("text"), window_size)
    matches = batch.field("matches")
    words, spans = windows.words, matches.flatten()
    text_starts = words.offsets[matches.value_parent_indices().to_numpy()]
    is_removed = covered(
        np.concatenate(
            [text_starts + spans.field("start").to_numpy(), windows.repeated]
        ),
        np.concatenate(
            [
                text_starts + spans.field("end").to_numpy(),
                windows.repeated + window_size,
            ]
        ),
        len(words.starts),
    )
    repeats = Words.from_marks(is_removed, words.offsets, is_removed)

    # Remove each repeat's trailing whitespace too, or its leading whitespace if it ends the text.
    first, last = repeats.starts, repeats.ends - 1
    at_text_end = words.remaining[last] == 1
    at_text_start = words.positions[first] == 0
    cut_starts = np.where(
        at_text_end & ~at_text_start, words.ends[first - 1], words.starts[first]
    )
    cut_ends = np.where(
        at_text_end, words.ends[last], words.starts.take(last + 1, mode="clip")
    )
    data, offsets = flatten_bytes(batch.field("text"))
    output_data = np.delete(data, concat_ranges(cut_starts, cut_ends - cut_starts))
    output_offsets = (
        offsets - lengths_to_offsets(cut_ends - cut_starts)[repeats.offsets]
    )
    positions = words.positions.astype(np.int32)
    spans = struct_array(start=positions[first], end=positions[last] + 1)
    return struct_array(
        text=binary_array(output_data, output_offsets).view(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=segment_sums(is_removed, words.offsets, np.int64),
        repeats=list_array(spans, repeats.offsets),
    )
