"""A document-sharded inverted index, built locally within each input partition.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. No
text is shuffled, and a frequent term only adds one short posting list to each shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxwright.llm.arrays import hash_spans, lengths_to_offsets, owners, segment_sums
from boxwright.llm.hash_filter import BloomFilter
from boxwright.llm.identity import select_keyed_texts
from boxwright.llm.range_search import DOCUMENT_BITS
from boxwright.llm.texts import (
    Words,
    binary_array,
    flatten_bytes,
    list_array,
    chunked_udf,
    struct_array,
    iter_text_chunks,
    sanitize_text,
)
from boxwright.runtime import materialize

_CHUNK_BYTES = 1 << 20
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)

# Each row is a term's posting list in one shard: 16-bit local document ids and 32-bit frequencies.
# The metadata row (null term) holds the shard's sorted 64-bit ids and document lengths in terms.
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_documents": pa.int64(),
        "n_occurrences": pa.int64(),
        "documents": pa.binary(),
        "counts": pa.binary(),
    }
)


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    wanted: DataFrame | None = None,
    shard_postings: int = 1 << 20,
) -> DataFrame:
    """Build a full-text index as a plain table that can be saved and searched later.

    Ids must be integers. Every row with a non-null id and at least one term is indexed, including
    duplicates; other rows are dropped, and empty input gives an empty index. If ``wanted`` (the
    output of ``extract_query_terms``) is given, posting lists are kept only for those terms and a
    few Bloom filter false positives. Document lengths still count all terms.
    """
    term_filter = None if wanted is None else BloomFilter(wanted, "hash")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _ShardBuilder(TaskContext.get().partitionId() << 32)
        for chunk in iter_text_chunks(batches, min(_CHUNK_BYTES, shard_postings)):
            if not shard.has_room(chunk.num_rows, shard_postings):
                yield from shard.rows()
                shard = _ShardBuilder(shard.number + 1)
            shard.add(chunk["doc"].to_numpy(), chunk["text"], term_filter)
        yield from shard.rows()

    texts = select_keyed_texts(documents, id_column, text_column).dropna(subset="doc")
    return materialize(
        texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def extract_query_terms(
    queries: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the distinct (``query`` id, ``term``) pairs, along with each term's ``hash``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        terms, offsets = _extract_terms(texts)
        hashes = _hash_terms(terms).view(np.int64)
        return list_array(
            struct_array(term=terms.cast(pa.string()), hash=hashes), offsets
        )

    terms = chunked_udf(tokenize, "array<struct<term: string, hash: bigint>>")(
        sanitize_text(text_column)
    )
    return queries.select(F.col(id_column).alias("query"), F.inline(terms)).distinct()


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms and each text's offset into it."""
    data, text_offsets = flatten_bytes(texts)
    is_term_byte = _IS_TERM_BYTE.take(data)
    words = Words.from_marks(data, text_offsets, is_term_byte)
    lowercased = _LOWERCASE_TABLE.take(data[is_term_byte])
    return (
        binary_array(lowercased, lengths_to_offsets(words.ends - words.starts)),
        words.offsets,
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(terms)
    return hash_spans(data, offsets[:-1], offsets[1:])


@dataclass
class _ShardBuilder:
    """Accumulates the postings of one shard, one chunk of documents at a time."""

    number: int
    ids: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    terms: list[pa.DictionaryArray] = field(default_factory=list)
    owners: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    n_documents: int = 0

    def has_room(self, n_documents: int, max_postings: int) -> bool:
        fits_id_range = self.n_documents + n_documents <= 1 << DOCUMENT_BITS
        return fits_id_range and sum(map(len, self.terms)) < max_postings

    def add(
        self, ids: np.ndarray, texts: pa.Array, term_filter: BloomFilter | None
    ) -> None:
        terms, offsets = _extract_terms(texts)
        lengths = np.diff(offsets)
        encoded = terms.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        term_doc_pairs = codes << 32 | owners(np.unique(offsets)) + self.n_documents
        is_indexed = np.ones(len(encoded.dictionary), bool)
        if term_filter is not None:
            is_indexed = term_filter.may_hold(_hash_terms(encoded.dictionary))
        postings, counts = np.unique(
            term_doc_pairs[is_indexed[codes]], return_counts=True
        )
        remapped_codes = np.cumsum(is_indexed, dtype=np.int32)[postings >> 32] - 1
        vocabulary = encoded.dictionary.filter(is_indexed)
        self.terms.append(pa.DictionaryArray.from_arrays(remapped_codes, vocabulary))
        self.owners.append(postings.astype(np.uint16))
        self.counts.append(counts.astype(np.int32))
        self.ids.append(ids[lengths > 0])
        self.lengths.append(lengths[lengths > 0].astype(np.int32))
        self.n_documents += len(self.ids[-1])

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.n_documents:
            return
        ids = np.concatenate(self.ids)
        terms = pa.chunked_array(self.terms).combine_chunks()
        id_order = np.argsort(ids, kind="stable")
        lengths = np.concatenate(self.lengths)[id_order]
        yield self._rows(
            pa.nulls(1, pa.string()), ids[id_order], lengths, np.array([0, len(ids)])
        )

        codes = terms.indices.to_numpy().astype(np.int64)
        local_ids = np.argsort(id_order).astype(np.uint16)[np.concatenate(self.owners)]
        order = np.argsort(codes << DOCUMENT_BITS | local_ids, kind="stable")
        counts = np.concatenate(self.counts)[order]
        offsets = lengths_to_offsets(np.bincount(codes))
        yield self._rows(
            terms.dictionary.cast(pa.string()), local_ids[order], counts, offsets
        )

    def _rows(
        self,
        terms: pa.Array,
        documents: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        stats = np.diff(offsets), segment_sums(counts, offsets, np.int64)
        packed = (
            binary_array(values, offsets * values.itemsize)
            for values in (documents, counts)
        )
        return pa.record_batch(
            [np.full(len(terms), self.number), terms, *stats, *packed], _INDEX_SCHEMA
        )
