"""Which tokens of one tokenizer stand for which of another, as distillation between models needs.

Both tokenizers, A and B, cut a space followed by the text. Each cut is a sparse matrix of tokens by
bytes, and in their product A * B^T every entry is a *link*: two tokens and the bytes they share.
Where tokens of both end at one byte, a *group* ends. The product of the two matrices of tokens by
groups links all tokens that share a group, whether they overlap or not.

Texts are aligned where they lie. Only counts of id pairs are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwright.llm.arrays import lengths_to_offsets, owners
from boxwright.llm.identity import unique_column_name
from boxwright.llm.sparse import CsrMatrix
from boxwright.llm.texts import (
    binary_array,
    flatten_bytes,
    list_array,
    streaming_chunked_udf,
    iter_chunk_slices,
    struct_array,
    sanitize_text,
)
from boxwright.runtime import materialize, releases_scratch

# What can be asked of an alignment, and the type of each answer. ``a`` and ``b`` count a text's
# tokens from 0. ``groups`` spells the ids group by group, as in ``a1,a2|b1;a3|b2,b3``.
OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, n_bytes: int>>",
    "group_links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links", "n_group_links"], "bigint"),
}

_ID_BITS = 21
_PAIR_KEY = ["a_id", "b_id"]
# The tokenizers work on distinct words, so they get more text at a time than the matrices do.
_TOKENIZE_CHUNK_BYTES = 8 << 20
_ALIGN_CHUNK_BYTES = 96 << 10


class Tokenizer(Protocol):
    """What alignment needs of a tokenizer, such as a ``BpeTokenizer`` or a ``PieceTokenizer``."""

    spellings: pa.Array

    def ids_after_space(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of a space followed by each text. ``spellings`` has each id's bytes."""


def align_tokens(
    documents: DataFrame,
    first: Tokenizer,
    second: Tokenizer,
    text_column: str = "text",
    outputs: Sequence[str] = ("a_ids", "b_ids", "links"),
) -> DataFrame:
    """Add some of the ``OUTPUTS`` to every row, in place of any columns of those names.

    Whole texts are aligned, each on its own, so ids and repeated rows do not matter and an empty
    table stays empty. A text has no tokens if it is null or empty, or if the tokens of either side
    do not spell it. Its arrays and ``groups`` are then empty, and its counts 0. ``group_links`` is
    quadratic in a group's tokens, of which a long run of one letter can have many.
    """
    sizes = len(first.spellings), len(second.spellings)
    if max(sizes) > 1 << _ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << _ID_BITS} ids at most")
    outputs, numerals = list(outputs), _IdStringTable(max(sizes))

    def align(texts: pa.Array) -> Iterator[pa.Array]:
        a_ids = first.ids_after_space(texts)
        b_ids = second.ids_after_space(texts)
        for rows in iter_chunk_slices(texts, _ALIGN_CHUNK_BYTES):
            sides = (a_ids[rows], first.spellings), (b_ids[rows], second.spellings)
            alignment = _Alignment(*_tokenize_lossless(texts[rows], sides), numerals)
            yield struct_array(**{name: getattr(alignment, name)() for name in outputs})

    fields = ", ".join(f"{name}: {OUTPUT_TYPES[name]}" for name in outputs)
    aligned = streaming_chunked_udf(align, f"struct<{fields}>", _TOKENIZE_CHUNK_BYTES)(
        sanitize_text(text_column)
    )
    return documents.withColumns({name: aligned[name] for name in outputs})


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Sum the ``id_pairs`` of all rows into a table that maps one vocabulary to the other.

    Each ``a_id`` and ``b_id`` has the ``count`` of its links, and ``is_best`` if no other id of A
    is linked to that of B more often.
    """
    pairs = aligned.select(F.inline("id_pairs")).groupBy(_PAIR_KEY)
    counts = materialize(pairs.agg(F.sum("n_links").alias("count")))
    # One row per id of a vocabulary, whose size is bounded.
    highest = F.broadcast(counts.groupBy("b_id").agg(F.max("count").alias("highest")))
    return counts.join(highest, "b_id").selectExpr(
        *_PAIR_KEY, "count", "count = highest AS is_best"
    )


@releases_scratch
def score_links(aligned: DataFrame, frequent_pairs: int = 1 << 21) -> DataFrame:
    """Replace each row's ``id_pairs`` by how usual its links are in all rows together.

    ``n_best`` counts its links whose pair ``is_best``, and ``count_sum`` adds up their pairs'
    counts; see ``count_id_pairs``. Both are 0 without links. Pairs with more than one in
    ``frequent_pairs`` of all links cannot be more than that many, and are broadcast. The others are
    joined, and none of them is a hot key.
    """
    row = unique_column_name(aligned, "row")
    stored = materialize(aligned.withColumn(row, F.monotonically_increasing_id()))
    counts = materialize(count_id_pairs(stored))
    n_links = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > n_links // frequent_pairs

    def total(weight: Column) -> Column:
        return F.sum(F.col("n_links") * weight.cast("long"))

    totals = total(F.col("is_best")).alias("n_best"), total(F.col("count")).alias(
        "count_sum"
    )
    pairs = stored.select(row, F.inline("id_pairs"))
    looked_up = pairs.join(F.broadcast(counts.filter(is_frequent)), _PAIR_KEY, "left")
    # A row's frequent pairs fold into one row without ids, before anything is shuffled.
    if_rare = [
        F.when(F.isnull("count"), F.col(name)).alias(name)
        for name in (*_PAIR_KEY, "n_links")
    ]
    folded = materialize(looked_up.groupBy(row, *if_rare).agg(*totals))
    rare = folded.join(counts.filter(~is_frequent), _PAIR_KEY).groupBy(row).agg(*totals)
    both = folded.filter("a_id IS NULL").select(rare.columns).unionByName(rare)
    sums = both.groupBy(row).agg(
        *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    )
    scored = stored.drop("id_pairs", "n_best", "count_sum").join(sums, row, "left")
    return scored.fillna(0, ["n_best", "count_sum"]).drop(row)


@dataclass
class _Tokens:
    """One side's tokens: their ``ids``, their ``bounds`` in bytes and each text's ``offsets``."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def groups(self, other: "_Tokens") -> CsrMatrix:
        """Return the matrix of groups by tokens."""
        is_bound = np.zeros(self.bounds[-1] + 1, bool)
        is_bound[other.bounds] = True
        return CsrMatrix.of_spans(np.flatnonzero(is_bound[self.bounds]))


def _tokenize_lossless(
    texts: pa.Array, sides: Sequence[tuple[pa.ListArray, pa.Array]]
) -> list[_Tokens]:
    """Return each side's tokens, but none for a text that is empty or that either side alters."""
    expected = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")
    is_sound, found = pc.binary_length(texts).to_numpy() > 0, []
    for ids, spellings in sides:
        data, bounds = flatten_bytes(spellings.take(ids.flatten()))
        counts = ids.value_lengths().to_numpy()
        spelled = binary_array(data, bounds[lengths_to_offsets(counts)])
        is_sound &= pc.equal(spelled, expected).to_numpy(zero_copy_only=False)
        found.append((ids.flatten().to_numpy(), np.diff(bounds), counts))
    return [
        _Tokens(
            ids[kept],
            lengths_to_offsets(lengths[kept]),
            lengths_to_offsets(counts * is_sound),
        )
        for ids, lengths, counts in found
        for kept in [is_sound.repeat(counts)]
    ]


@dataclass
class _IdStringTable:
    """Every id in decimal digits, with each mark that can follow it."""

    MARKS = (",", "|", ";", "")
    n_ids: int

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            [f"{token}{mark}" for token in range(self.n_ids) for mark in self.MARKS]
        )

    def spell(self, ids: np.ndarray, marks: np.ndarray) -> pa.Array:
        return self._spellings.take(ids * len(self.MARKS) + marks)


@dataclass
class _Alignment:
    """The alignment of several texts. Its public methods are the ``OUTPUTS``, a value per text."""

    a: _Tokens
    b: _Tokens
    numerals: _IdStringTable

    @cached_property
    def _overlaps(self) -> CsrMatrix:
        return (
            CsrMatrix.of_spans(self.a.bounds)
            @ CsrMatrix.of_spans(self.b.bounds).transposed()
        )

    @cached_property
    def _groups(self) -> tuple[CsrMatrix, CsrMatrix]:
        return self.a.groups(self.b), self.b.groups(self.a)

    @cached_property
    def _first_groups(self) -> np.ndarray:
        return np.searchsorted(self._groups[0].offsets, self.a.offsets)

    def a_ids(self) -> pa.Array:
        return list_array(self.a.ids, self.a.offsets)

    def b_ids(self) -> pa.Array:
        return list_array(self.b.ids, self.b.offsets)

    def links(self) -> pa.Array:
        return self._entries(self._overlaps, n_bytes=self._overlaps.values)

    def group_links(self) -> pa.Array:
        in_a, in_b = self._groups
        return self._entries(in_a.transposed() @ in_b)

    def groups(self) -> pa.Array:
        a_starts, b_starts = (groups.offsets for groups in self._groups)
        group_ends = (a_starts + b_starts)[1:]
        text_bounds = self.a.offsets + self.b.offsets
        ids, marks = np.zeros((2, text_bounds[-1]), np.int32)
        ids[np.arange(len(self.a.ids)) + b_starts[:-1].repeat(np.diff(a_starts))] = (
            self.a.ids
        )
        ids[np.arange(len(self.b.ids)) + a_starts[1:].repeat(np.diff(b_starts))] = (
            self.b.ids
        )
        a_ends = a_starts[1:] + b_starts[:-1]
        text_ends = text_bounds[text_bounds > 0]
        for mark, ends in {"|": a_ends, ";": group_ends, "": text_ends}.items():
            marks[ends - 1] = _IdStringTable.MARKS.index(mark)
        data, bounds = flatten_bytes(self.numerals.spell(ids, marks))
        return binary_array(data, bounds[text_bounds]).view(pa.string())

    def id_pairs(self) -> pa.Array:
        overlaps = self._overlaps
        mask = (1 << _ID_BITS) - 1
        codes = owners(overlaps.offsets[self.a.offsets]) << _ID_BITS
        codes = (codes | self.a.ids.repeat(np.diff(overlaps.offsets))) << _ID_BITS
        codes, counts = np.unique(
            codes | self.b.ids[overlaps.columns], return_counts=True
        )
        pairs = _int_struct_array(
            a_id=codes >> _ID_BITS & mask, b_id=codes & mask, n_links=counts
        )
        texts = np.arange(len(self.a.offsets))
        return list_array(pairs, np.searchsorted(codes, texts << 2 * _ID_BITS))

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._first_groups)

    def n_links(self) -> np.ndarray:
        return np.diff(self._overlaps.offsets[self.a.offsets])

    def n_group_links(self) -> np.ndarray:
        in_a, in_b = (np.diff(groups.offsets) for groups in self._groups)
        return np.diff(lengths_to_offsets(in_a * in_b)[self._first_groups])

    def _entries(self, matrix: CsrMatrix, **more: np.ndarray) -> pa.Array:
        """List the entries of a matrix of A's tokens by B's, text by text."""
        offsets = matrix.offsets[self.a.offsets]
        texts = owners(offsets)
        a = matrix.rows() - self.a.offsets[texts]
        b = matrix.columns - self.b.offsets[texts]
        return list_array(_int_struct_array(a=a, b=b, **more), offsets)


def _int_struct_array(**fields: np.ndarray) -> pa.Array:
    return struct_array(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )
