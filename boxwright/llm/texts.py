"""Executor-side text utilities: size-bounded chunking and vectorised word splitting."""

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwright.llm.arrays import hash_spans, lengths_to_offsets, owners

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and ``offsets`` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each. An oversized value is never split.

    Lists are sized by their element count, and structs by their ``text`` field.
    """
    if pa.types.is_struct(values.type):
        values = values.field("text")
    is_list = pa.types.is_list(values.type)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(0)
    offsets = lengths_to_offsets(sizes.to_numpy() + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Return an Arrow UDF that applies ``func`` to its input one chunk at a time."""
    return streaming_chunked_udf(
        lambda values: [func(values)], return_type, chunk_bytes
    )


def streaming_chunked_udf(
    func: Callable[[pa.Array], Iterable[pa.Array]], return_type: str, chunk_bytes: int
) -> Callable[[Column], Column]:
    """Like ``chunked_udf``, but ``func`` can stream large results as several arrays per chunk."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, and reference cycles may keep an earlier task's model in memory.
        gc.collect()
        for values in batches:
            for chunk_slice in iter_chunk_slices(values, chunk_bytes):
                yield from func(values[chunk_slice])
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_chunks, return_type)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema_ddl: str
) -> DataFrame:
    """Map each chunk of a DataFrame with a ``text`` column to any number of output rows.

    ``func`` returns a dict with one array per field in ``schema_ddl``, keyed by field name.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(func(chunk), schema)

    return df.mapInArrow(process_chunks, schema_ddl)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], chunk_bytes)
    )


@dataclass
class Words:
    """The words of a batch of texts as byte spans. ``offsets[i:i + 2]`` bounds text i's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_offsets = flatten_bytes(texts)
        return cls.from_marks(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def from_marks(
        cls, data: np.ndarray, text_offsets: np.ndarray, labels: np.ndarray
    ) -> "Words":
        """Build words from runs of bytes with the same nonzero label, split at text boundaries."""
        in_word = labels.astype(bool, copy=False)
        continues_run = np.zeros(len(data) + 1, bool)
        continues_run[1:-1] = labels[1:] == labels[:-1]
        continues_run[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_run[:-1])
        ends = np.flatnonzero(in_word & ~continues_run[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return owners(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word in its text."""
        return np.arange(len(self.starts)) - self.offsets[self.rows]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.rows] - np.arange(len(self.starts))
