"""Score texts with a hashed maximum-entropy language model trained on a whole corpus.

The full word counts stay in a table. The weights have a fixed size and are trained in rounds of
parameter mixing: each task takes gradient steps on one shard of a round's texts, and Spark averages
the deltas. A row's round, shard and position in the shard are derived from its content, so the
model does not depend on input order or partitioning. Training makes a single pass over the rows.
See ``maxent`` for the model itself.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwright.llm.arrays import segment_sums
from boxwright.llm.maxent import (
    N_RARE_WORD_BUCKETS,
    BRANCHING_FACTOR,
    ClassTree,
    MaxEnt,
    Tokens,
)
from boxwright.llm.texts import list_array, map_chunks, iter_text_chunks, sanitize_text
from boxwright.runtime import materialize, releases_scratch, scratch_scope

_TOKENS_PER_FLUSH = 2 << 20
# Past this limit, shards get larger instead. This caps the data averaged per block at 200 MB.
_MAX_SHARDS = 4096
# Cap each weight row's visit count between rounds so that float32 counters can still increment.
_MAX_VISITS = 1 << 22
# Weight deltas are shuffled in blocks of rows, quantized to int16. Integer sums do not depend on
# order, so refitting gives the same model.
_BLOCK_ROWS = 2048
_DELTA_QUANTUM = 2.0**-10
# For the same reason, logarithms are summed as fixed-point integers with this scale factor.
_LOG_PROB_SCALE = 2.0**34


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model whose counts are backed by a scratch table in the shared directory.

    Common words are shipped to every task; ``rare_counts`` holds the counts of all other words.
    """

    maxent: MaxEnt
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    shard_tokens: int = 2 << 20,
    table_bits: int = 19,
    common_words: int = 1 << 19,
) -> LanguageModel:
    """Count words and train the model on every token of every row, including duplicate rows.

    A null or empty text contributes only an end token. Ids may be null or duplicated; they are only
    used to spread copies of a text across shards. The weight table has ``2 ** table_bits`` rows of
    32 bytes, and at most ``common_words`` words are held in memory. Empty input gives a model that
    is uniform over the spelling buckets.
    """
    text = sanitize_text(text_column).alias("text")
    texts = documents.select(text, F.xxhash64(id_column, text).alias("lot"))
    partial_counts = texts.mapInArrow(
        _count_words, "word bigint, spelling smallint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )

    # Histogram of words by spelling bucket and count bit length; its size is bounded on any corpus.
    bit_length = F.length(F.bin("count"))
    histogram = (
        counts.groupBy("spelling", bit_length.alias("magnitude"))
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
        .to_pandas()
    )
    cumulative_words = histogram.groupby("magnitude")["words"].sum()[::-1].cumsum()
    rare_bit_lengths = cumulative_words.index[cumulative_words > common_words]
    is_common = bit_length > int(max(rare_bit_lengths, default=0))
    masses = np.bincount(
        histogram["spelling"],
        histogram["tokens"] + histogram["words"],
        N_RARE_WORD_BUCKETS,
    )
    tree = ClassTree(counts.where(is_common).toArrow().to_pandas(), masses)

    n_tokens = int(histogram["tokens"].sum())
    n_distinct = int(histogram["words"].sum())
    n_shards = min(n_tokens // (rounds * shard_tokens) + 1, _MAX_SHARDS)
    untrained = MaxEnt(tree, np.zeros((1 << table_bits, BRANCHING_FACTOR), np.float32))
    rare_counts = counts.where(~is_common).select("word", "count")
    return LanguageModel(
        _train(texts, untrained, rounds, n_shards), rare_counts, n_tokens, n_distinct
    )


@releases_scratch
def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under an add-one smoothed unigram model. A null or empty text is scored as a single end
    token. Rows are scored independently, even if their ids are null or duplicated. Empty input
    gives an empty result.
    """
    maxent = model.maxent
    leaf_log_masses = np.log10(model.maxent.tree.masses)

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = Tokens.of(batch["text"])
        leaves = maxent.tree.leaves(tokens)
        offsets = tokens.offsets
        log_masses = leaf_log_masses.take(leaves)
        is_common = leaves >= N_RARE_WORD_BUCKETS
        log_per_count = (
            maxent.log_probabilities(tokens, leaves) / math.log(10) - log_masses
        )
        rare_indices = np.flatnonzero(~is_common)
        return {
            "id": batch["id"],
            "n_tokens": np.diff(offsets),
            "n_common": segment_sums(is_common, offsets, np.int64),
            "log_common": segment_sums(log_masses * is_common, offsets),
            "log_per_count": segment_sums(log_per_count, offsets),
            "others": list_array(
                tokens.hashes[rare_indices], np.searchsorted(rare_indices, offsets)
            ),
        }

    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"""id {texts.dtypes[0][1]}, n_tokens bigint, n_common bigint, log_common double,
        log_per_count double, others array<bigint>"""
    partial_scores = materialize(
        map_chunks(texts, score_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Only rare words are joined to their counts, so frequent words cannot skew the join.
    log_units = (
        F.round(F.log10(F.col("count") + 1) * _LOG_PROB_SCALE)
        .cast("long")
        .alias("log_units")
    )
    rare_scores = (
        partial_scores.select("row", F.explode("others").alias("word"))
        .join(model.rare_counts.select("word", log_units).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            (F.sum("log_units") / _LOG_PROB_SCALE).alias("log_rare"),
        )
    )
    log_counts = F.col("log_common") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return materialize(
        partial_scores.join(rare_scores, "row", "left").select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_per_count")).alias("score"),
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts a few million tokens at a time, so few rows go back to the JVM."""

    def aggregate_counts(chunks: list[Tokens]) -> pa.RecordBatch:
        codes, words = pd.factorize(np.concatenate([chunk.hashes for chunk in chunks]))
        spellings = np.empty(len(words), np.int16)
        spellings[codes] = np.concatenate([chunk.spellings for chunk in chunks])
        return pa.record_batch(
            {"word": words, "spelling": spellings, "count": np.bincount(codes)}
        )

    buffer, n_buffered = [], 0
    for batch in iter_text_chunks(batches):
        buffer.append(Tokens.of(batch["text"]))
        if (n_buffered := n_buffered + len(buffer[-1].hashes)) >= _TOKENS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield aggregate_counts(buffer)


@scratch_scope()
def _train(texts: DataFrame, maxent: MaxEnt, rounds: int, n_shards: int) -> MaxEnt:
    round_id = F.pmod("lot", F.lit(rounds)).alias("round")
    shard_id = F.pmod(F.shiftright("lot", 32), F.lit(n_shards)).cast("int")
    texts_by_round = materialize(texts.select("*", round_id), partition_by=["round"])
    visits = np.zeros(len(maxent.weights), np.float32)
    for round_index in range(rounds):
        shards = texts_by_round.where(F.col("round") == round_index).repartitionById(
            n_shards, shard_id
        )
        maxent, visits = _train_round(
            shards.sortWithinPartitions("lot", "text"), maxent, visits
        )
    return maxent


def _train_round(
    texts: DataFrame, model: MaxEnt, visits: np.ndarray
) -> tuple[MaxEnt, np.ndarray]:
    """Train a copy of the model on each partition, then apply the mean delta to each weight row."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = replace(model, weights=model.weights.copy())
        local_visits = visits.copy()
        for batch in iter_text_chunks(batches):
            local_model.learn(Tokens.of(batch["text"]), local_visits)
        for start_row in range(0, len(local_visits), _BLOCK_ROWS):
            block = slice(start_row, start_row + _BLOCK_ROWS)
            if (new_visits := local_visits[block] - visits[block]).any():
                deltas = (
                    local_model.weights[block] - model.weights[block]
                ) / _DELTA_QUANTUM
                yield _block(start_row, deltas, new_visits)

    schema = "first int, changes binary, visits binary"
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("first")
        .applyInArrow(_average_block_deltas, schema)
    )
    weights = model.weights.copy()
    total_visits = visits.copy()
    for block in materialize(averaged).toArrow().to_pylist():
        deltas, new_visits = _unpack_block(block)
        rows = slice(block["first"], block["first"] + len(new_visits))
        weights[rows] += deltas * _DELTA_QUANTUM
        total_visits[rows] += new_visits
    return replace(model, weights=weights), total_visits.clip(max=_MAX_VISITS)


def _average_block_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average one block's deltas across tasks, row by row, weighted by visit count."""
    weighted_sum = total_visits = n_tasks = 0
    for batch in batches:
        for block in batch.to_pylist():
            deltas, visits = _unpack_block(block)
            weighted_sum = weighted_sum + deltas * visits[:, None]
            total_visits = total_visits + visits
            n_tasks = n_tasks + 1
    yield _block(
        block["first"],
        weighted_sum / np.maximum(total_visits, 1)[:, None],
        total_visits // n_tasks,
    )


def _block(start_row: int, deltas: np.ndarray, visits: np.ndarray) -> pa.RecordBatch:
    packed_deltas = np.rint(deltas).clip(-32767, 32767).astype(np.int16).tobytes()
    start_row = pa.array([start_row], pa.int32())
    packed_visits = visits.astype(np.int32).tobytes()
    return pa.record_batch(
        {"first": start_row, "changes": [packed_deltas], "visits": [packed_visits]}
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    deltas = np.frombuffer(block["changes"], np.int16).reshape(-1, BRANCHING_FACTOR)
    return deltas, np.frombuffer(block["visits"], np.int32).astype(np.int64)
