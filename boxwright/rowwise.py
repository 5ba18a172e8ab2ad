"""Row-level operations that SQL cannot express: decoding, network requests and file I/O."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RowFunction = Callable[..., dict]
# Takes an iterator of input tuples and yields one result per row, in order. It may read ahead.
RowStream = Callable[[Iterator[tuple]], Iterator[dict]]

# A row can grow from a short key to megabytes, so tasks emit results in small batches.
_MAX_ROWS_PER_BATCH = 256
_MAX_BYTES_PER_BATCH = 32 << 20


def map_rows(
    df: DataFrame,
    open_task: Callable[[], AbstractContextManager[RowFunction]],
    input_cols: Sequence[str],
    added_ddl: str = "",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to each row in Arrow batches, adding the columns declared in ``added_ddl``.

    ``open_task`` is entered once per task. The function it yields takes a row's ``input_cols`` and
    returns the new values keyed by column name; missing values become null. Columns not in ``drop``
    are passed through and Spark cannot prune them, so select the required columns first.
    """

    @contextmanager
    def open_stream() -> Iterator[RowStream]:
        with open_task() as row_fn:
            yield partial(starmap, row_fn)

    return stream_rows(df, open_stream, input_cols, added_ddl, drop)


def stream_rows(
    df: DataFrame,
    open_task: Callable[[], AbstractContextManager[RowStream]],
    input_cols: Sequence[str],
    added_ddl: str = "",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Iterator variant of ``map_rows``, for functions that benefit from batching rows."""
    added_schema = StructType.fromDDL(added_ddl) if added_ddl else StructType()
    result_type = pa.struct(to_arrow_schema(added_schema))
    passthrough_cols = [name for name in df.columns if name not in drop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with open_task() as stream_fn:
            for batch in batches:
                for chunk, results in _compute_in_chunks(batch, stream_fn, input_cols):
                    columns = (
                        chunk.select(passthrough_cols).columns
                        + pa.array(results, result_type).flatten()
                    )
                    yield pa.record_batch(
                        columns, names=passthrough_cols + result_type.names
                    )

    return df.mapInArrow(
        process_partition,
        StructType(
            [df.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def _compute_in_chunks(
    batch: pa.RecordBatch, stream_fn: RowStream, input_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
    """Yield consecutive slices of a batch with their results."""
    chunks = (
        batch.slice(offset, _MAX_ROWS_PER_BATCH)
        for offset in range(0, batch.num_rows, _MAX_ROWS_PER_BATCH)
    )
    input_rows = (
        row
        for chunk in chunks
        for row in zip(*[chunk[name].to_pylist() for name in input_cols])
    )
    start = 0
    for results in bounded_batches(stream_fn(input_rows)):
        yield batch.slice(start, len(results)), results
        start += len(results)


def bounded_batches(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group rows into batches, flushing when the row or byte limit is reached."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(map(_byte_size, row.values()))
        if n_bytes >= _MAX_BYTES_PER_BATCH or len(batch) == _MAX_ROWS_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _byte_size(value: object) -> int:
    if isinstance(value, list):
        return sum(map(_byte_size, value))
    return len(value) if isinstance(value, bytes) else 0
