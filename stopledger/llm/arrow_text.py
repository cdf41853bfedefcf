"""Text columns as numpy byte arrays, so that a task handles many documents in one pass."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that the vectorised steps handle at once; a longer document is handled alone.
SLICE_BYTES = 1 << 19


def add_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence[pa.Array]],
    result: T.StructType,
    keep: Sequence[str],
    text: str = "text",
    others: Sequence[str] = (),
) -> DataFrame:
    """``keep`` columns of ``docs`` in a struct ``doc``, with the columns ``compute`` derives from the text.

    ``compute`` gets one Arrow batch of texts (nulls included), and of the whole numbers in
    ``others``, and returns one array per field of ``result``.  It must be importable or picklable; it runs in the tasks that read ``docs``,
    so nothing is shuffled.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.col(f"`{text}`").cast("string").alias("text"),
        *[F.col(f"`{c}`").cast("long").alias(f"other_{i}") for i, c in enumerate(others)],
    )
    schema = T.StructType([rows.schema["doc"], *result.fields])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(*batch.columns[1:])], names)

    return rows.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows back to back, and where each row starts (one more at the end).

    Null counts as empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with at most ``most`` bytes each, or one longer row alone."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, side="right")) - 1)
        yield first, last
        first = last


def in_slices(column: pa.Array, measure: Callable[[np.ndarray, np.ndarray], tuple]) -> list[np.ndarray]:
    """``measure(bytes, starts)`` over slices of whole rows; its per-row arrays joined again."""
    data, starts = text_bytes(column)
    parts = [measure(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a]) for a, b in slices(starts)]
    if not parts:
        parts = [measure(data, starts)]
    return [np.concatenate(column) for column in zip(*parts)]


def total_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in the whole table, to size groups in proportion to it."""
    return docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")))).first()[0] or 0


def binary_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row: its share of ``values`` (``counts`` items each) as raw bytes."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
