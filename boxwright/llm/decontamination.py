"""Detect benchmark items in a corpus, either verbatim or with different numbers, names and units.

Items and documents are converted to templates and joined on the hashes of their token windows.
Windows with the same relative offset form a match. A match is a leak if enough windows are verbatim
or if its slots are substituted consistently: a value repeated in the item always gets the same
replacement, and distinct names stay distinct. Text that only has the same phrasing fails this
check. Each item's full word sequence is indexed as an extra window, so exact copies are found even
for short items.

A window shared by items with different templates, such as part of an instruction, is counted but
never treated as evidence of a leak. Each document window therefore matches at most one template.

A fixed-size Bloom filter removes nearly all corpus windows before the join, so the benchmark can
be of any size and is never broadcast itself.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwright.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from boxwright.llm.hash_filter import BloomFilter
from boxwright.llm.identity import unique_column_name
from boxwright.llm.templates import KIND_MASK, NAME, RollingHasher, Templates
from boxwright.llm.texts import list_array, map_chunks, sanitize_text
from boxwright.operators.skew import prepare_for_skew_join, first_by
from boxwright.runtime import broadcast_if_small, materialize, releases_scratch

_WINDOW_SCHEMA = "position int, window bigint, slots array<bigint>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for how much of an item must match to count as a leak.

    A match requires as many windows of ``window_tokens`` as fit in ``min_tokens`` consecutive
    tokens, or all of the item's unshared windows if it has fewer. An item shorter than
    ``min_words``, such as "yes", would match everywhere, so it only counts as a leak in a text that
    contains no other words.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    min_words: int = 3


@releases_scratch
def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **settings
) -> DataFrame:
    """Add a ``contaminated`` flag and the leaked ``item_ids`` to every row.

    ``coverage`` is the largest fraction of an item's unshared windows found in the text, and
    ``reparameterised`` is true if some item leaks only with substituted values. ``n_sharing`` is
    the maximum number of items that share one of the text's windows, or 0 if none is shared. These
    five columns overwrite existing ones of the same name. See ``find_leaks`` for ``settings``.

    Each row is evaluated on its full text alone, so ids are ignored and duplicate rows are kept.
    Null or empty text is clean, as is every row if the benchmark is empty. Empty input gives empty
    output.
    """
    join_key = unique_column_name(documents, "digest")
    result_col = unique_column_name(documents, "verdict")
    # Each item matches its own window in the text, so the text length bounds the size of item_ids.
    summary = F.struct(
        F.bool_or("is_leak").alias("contaminated"),
        F.max("coverage").alias("coverage"),
        F.bool_or(F.col("is_leak") & ~F.col("verbatim")).alias("reparameterised"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("n_sharing").alias("n_sharing"),
    )
    leaks = find_leaks(documents, benchmark, text_column, **settings)
    results = materialize(
        leaks.groupBy(F.col("digest").alias(join_key)).agg(summary.alias(result_col))
    )
    defaults = dict(
        contaminated=False,
        coverage=0.0,
        reparameterised=False,
        item_ids=[],
        n_sharing=0,
    )
    new_columns = {
        name: F.coalesce(F.col(result_col)[name], F.lit(value))
        for name, value in defaults.items()
    }
    keyed = documents.withColumn(join_key, text_digest(text_column))
    return (
        keyed.join(results, join_key, "left")
        .withColumns(new_columns)
        .drop(join_key, result_col)
    )


@releases_scratch
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **settings
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, with the input schema.

    If few texts leak, their digests are broadcast so the corpus is filtered without a shuffle.
    """
    leaks = find_leaks(documents, benchmark, text_column, **settings).filter("is_leak")
    leak_digests = broadcast_if_small(materialize(leaks.select("digest")).distinct())
    return documents.join(
        leak_digests, text_digest(text_column) == leak_digests["digest"], "left_anti"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    evidence: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per leak with the text's ``digest``, ``item_id``, ``coverage``, ``verbatim``.

    Items with identical words are deduplicated to the smallest id, and items without words are
    ignored. If several items (``n_sharing``) have the same template, a matching text is reported as
    a leak with a null ``item_id``, unless it is an exact copy. Windows shared by several templates
    produce one extra row with their ``n_sharing``; only that row has ``is_leak`` set to false.
    """
    raw_items = benchmark.select(
        F.col(item_id_column).alias("item_id"), sanitize_text(item_text_column)
    )
    hashed_items = _with_item_hashes(
        raw_items.toDF("item_id", "text"), evidence
    ).filter("n_words > 0")
    items = materialize(
        first_by(hashed_items, ["wording"], ["item_id", "text"]).drop("n_rows")
    )
    index = materialize(_index(items, evidence))
    hashes = index.select("window").union(items.select(F.explode("openings")))
    # Safe to collect: a benchmark of n words has fewer than sqrt(2 n) distinct item lengths.
    item_lengths = items.select("n_words").distinct().toArrow()[0].to_numpy()
    texts = documents.select(sanitize_text(text_column).alias("text"))
    text_windows = _extract_text_windows(
        texts, BloomFilter(hashes, "window"), item_lengths, evidence
    ).distinct()

    text_slots = F.col("text.slots")
    item_slots = F.col("item.slots")
    substitutions = F.zip_with(
        item_slots,
        text_slots,
        lambda old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    offset = F.col("text.position") - F.col("item.position")
    matches = (
        text_windows.alias("text")
        .join(index.alias("item"), "window")
        .groupBy("digest", "template", "item_id", "spelling", "n_own", "needed", offset)
        .agg(
            F.count("*").alias("n_matched"),
            F.count_if(text_slots == item_slots).alias("n_verbatim"),
            F.array_distinct(F.flatten(F.collect_list(substitutions))).alias(
                "fillings"
            ),
            F.max("n_sharing").alias("n_sharing"),
        )
        .withColumn("verbatim", F.col("n_verbatim") >= F.col("needed"))
    )
    # A lowercased template has no name slots, so it only counts if it matches more windows.
    by_template = Window.partitionBy("digest", "template")
    max_cased_matches = F.max(F.expr("IF(spelling = 0, n_matched, 0)")).over(
        by_template
    )
    is_eligible = F.expr(
        "n_matched >= needed AND (spelling = 0 OR n_matched > as_written)"
    )
    return (
        matches.withColumn("as_written", max_cased_matches)
        .filter(
            F.isnull("template")
            | F.col("verbatim")
            | is_eligible & _is_consistent_substitution("fillings")
        )
        .withColumn("verbatim", F.bool_or("verbatim").over(by_template))
        .groupBy("digest", "item_id", F.isnotnull("template").alias("is_leak"))
        .agg(
            F.expr("max(least(n_matched, n_own) / n_own) AS coverage"),
            F.bool_and("verbatim").alias("verbatim"),
            F.max("n_sharing").alias("n_sharing"),
        )
    )


def text_digest(text_column: str) -> Column:
    """Return the MD5 digest of a text, which is the join key for ``find_leaks`` results."""
    return F.unhex(F.md5(sanitize_text(text_column)))


def _is_consistent_substitution(pairs_column: str) -> Column:
    """Return whether each old value maps to one new value, and each new name to one old name."""
    name_pairs = F.filter(
        pairs_column, lambda pair: pair["old"].bitwiseAND(KIND_MASK) == NAME
    )
    return (
        F.size(F.array_distinct(F.col(pairs_column)["old"])) == F.size(pairs_column)
    ) & (F.size(F.array_distinct(name_pairs["new"])) == F.size(name_pairs))


def _with_item_hashes(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Add hashes of each item's words (``wording``), ``template`` and prefixes (``openings``).

    Prefix lengths are 1, 2, 4, ... words. Scripts written without spaces use several tokens per
    word, so their minimum number of matching windows (``needed``) is higher.
    """

    def hash_items(batch: pa.RecordBatch) -> dict:
        templates = Templates.of(batch["text"])
        words = templates.words
        starts = templates.words.offsets[:-1]
        n_words = np.diff(words.offsets)
        n_prefixes = np.frexp(n_words)[1]
        prefix_hashes = words.hashes(
            starts.repeat(n_prefixes), 1 << concat_ranges(0, n_prefixes)
        )
        tokens_per_word = segment_sums(
            templates.fineness, words.offsets
        ) / n_words.clip(1)
        n_tokens = np.rint(thresholds.min_tokens * tokens_per_word).astype(np.int64)
        return {
            "item_id": batch["item_id"],
            "text": batch["text"],
            "n_words": n_words,
            "wording": mix_hash(words.hashes(starts, n_words)).view(np.int64),
            "template": templates.digests().view(np.int64),
            "openings": list_array(
                prefix_hashes.view(np.int64), lengths_to_offsets(n_prefixes)
            ),
            "needed": (n_tokens - thresholds.window_tokens).clip(0) + 1,
        }

    fields = "n_words int, wording bigint, template bigint, openings array<bigint>, needed bigint"
    return map_chunks(
        items, hash_items, f"item_id {items.dtypes[0][1]}, text string, {fields}"
    )


def _index(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Build an index with one row per full item, shared window and unshared template window."""
    # Names cannot be detected in all-lowercase text, so also index each item in lowercase.
    case_variants = F.posexplode(F.array("text", F.lower("text"))).alias(
        "spelling", "text"
    )
    item_variants = items.select("wording", "template", case_variants)

    def extract_windows(batch: pa.RecordBatch) -> dict:
        templates = Templates.of(batch["text"])
        row_indices, columns = _build_window_columns(
            templates, *templates.windows(size), size
        )
        return columns | {
            name: batch[name].take(row_indices) for name in batch.schema.names[:-1]
        }

    size = thresholds.window_tokens
    fields = "wording bigint, template bigint, spelling int"
    all_windows = materialize(
        map_chunks(item_variants, extract_windows, f"{fields}, {_WINDOW_SCHEMA}")
    )
    window_stats = all_windows.groupBy("window").agg(
        F.expr("min(template) != max(template) AS is_shared"),
        F.count_distinct("wording").alias("n_sharing"),
    )
    shared = materialize(window_stats.filter("is_shared").drop("is_shared"))
    # Use the first item of each template as its representative.
    representatives = first_by(
        items.drop("text", "openings"), ["template"], ["item_id", "wording"]
    )
    attribution = (
        "IF(n_rows = 1, item_id, NULL) AS item_id",
        "IF(n_rows = 1, 0, n_rows) AS n_sharing",
    )
    unshared = all_windows.join(shared, "window", "left_anti")
    template_windows = (
        first_by(unshared, ["wording", "spelling", "window"], ["position"])
        .withColumn(
            "n_own", F.count("*").over(Window.partitionBy("wording", "spelling"))
        )
        .join(
            prepare_for_skew_join(
                representatives.selectExpr("wording", "needed", *attribution)
            ),
            "wording",
        )
        .withColumn("needed", F.least("needed", "n_own"))
        .drop("wording", "n_rows")
    )
    defaults = "array() AS slots", "1 AS n_own", "1 AS needed", "0 AS n_sharing"
    full_items = items.selectExpr("wording AS window", "template", "item_id", *defaults)
    return template_windows.unionByName(full_items, True).unionByName(shared, True)


def _build_window_columns(
    templates: Templates, starts: np.ndarray, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, dict]:
    """Return each window's source row index and the ``_WINDOW_SCHEMA`` columns."""
    row_indices = np.searchsorted(templates.offsets, starts, "right") - 1
    positions = starts - templates.offsets[row_indices]
    slots = templates.slots(starts, size)
    return row_indices, {
        "position": positions,
        "window": hashes.view(np.int64),
        "slots": slots,
    }


def _extract_text_windows(
    texts: DataFrame,
    bloom_filter: BloomFilter,
    item_lengths: np.ndarray,
    thresholds: LeakThresholds,
) -> DataFrame:
    """Return template windows and word spans that pass the Bloom filter, keyed by ``digest``."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        templates = Templates.of(batch["text"])
        size = thresholds.window_tokens
        starts, hashes = templates.windows(size)
        hits = bloom_filter.may_hold(hashes)
        window_rows, columns = _build_window_columns(
            templates, starts[hits], hashes[hits], size
        )
        span_rows, span_hashes = _find_verbatim_candidates(
            templates.words, bloom_filter, item_lengths, thresholds.min_words
        )
        return {
            "digest": batch["digest"].take(np.append(window_rows, span_rows)),
            "position": np.append(columns["position"], 0 * span_rows),
            "window": np.append(columns["window"], span_hashes.view(np.int64)),
            "slots": pa.concat_arrays(
                [columns["slots"], templates.slots(span_rows, 0)]
            ),
        }

    keyed = texts.withColumn("digest", text_digest("text"))
    return map_chunks(keyed, extract_windows, f"digest binary, {_WINDOW_SCHEMA}")


def _find_verbatim_candidates(
    words: RollingHasher,
    bloom_filter: BloomFilter,
    item_lengths: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``wording`` hash of each word span that may be a full item.

    A start position is pruned as soon as its prefix hash is absent from the Bloom filter.
    """
    n_words = np.diff(words.offsets)
    row_indices = np.arange(len(n_words)).repeat(n_words)
    starts = np.arange(len(row_indices))
    prefix_length = 1
    n_remaining = words.offsets[1:][row_indices] - starts
    candidates = [(row_indices[:0], np.zeros(0, np.uint64))]
    while len(starts := starts[n_remaining[starts] >= prefix_length]):
        starts = starts[bloom_filter.may_hold(words.hashes(starts, prefix_length))]
        for length in item_lengths[item_lengths // prefix_length == 1].tolist():
            fits = n_remaining[starts] >= length
            if length < min_words:
                fits &= n_words[row_indices[starts]] == length
            span_hashes = mix_hash(words.hashes(starts[fits], length))
            hits = bloom_filter.may_hold(span_hashes)
            candidates.append((row_indices[starts[fits][hits]], span_hashes[hits]))
        prefix_length *= 2
    return tuple(map(np.concatenate, zip(*candidates)))
