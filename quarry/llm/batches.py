"""Arrow batch helpers for per-document Python steps with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: A step sees at most this many bytes of text at once, or one longer document by itself.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose values in ``column`` total about ``limit`` bytes."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for i, j in zip(starts, starts[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def raw_values(column: pa.Array) -> list[bytes]:
    """The values as UTF-8 bytes; null becomes empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the values one after the other, and where each begins, with the end of the last; null is empty."""
    raw = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(raw):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
    return np.frombuffer(raw.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def binary_array(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values that ``binary_parts`` takes apart."""
    offsets = np.ascontiguousarray(edges, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def add_column(
    df: DataFrame, source: str, field: StructField, make: Callable[[], Callable[[list[bytes]], list]]
) -> DataFrame:
    """``df`` with ``field`` computed from the bytes of column ``source``.

    ``make()`` runs once per task and returns the function from a list of values to a list of
    results. A column of ``df`` that already has the field's name is replaced.
    """
    def on_arrays() -> Callable[[pa.Array], list]:
        compute = make()
        return lambda column: compute(raw_values(column))

    return map_column(df, source, field, on_arrays)


def map_column(
    df: DataFrame, source: str, field: StructField, make: Callable[[], Callable[[pa.Array], pa.Array | list]]
) -> DataFrame:
    """As ``add_column``, for functions that take an Arrow array; they may return one too."""
    kept = [f for f in df.schema.fields if f.name != field.name]
    names, output = [f.name for f in kept], field.name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, source):
                values = compute(part.column(source))
                values = values.cast(arrow_type) if isinstance(values, pa.Array) else pa.array(values, arrow_type)
                yield pa.RecordBatch.from_arrays([*map(part.column, names), values], [*names, output])
                del values
                pa.default_memory_pool().release_unused()  # workers outlive their tasks, and so would this memory

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_type = to_arrow_type(field.dataType)
    return df.mapInArrow(run, StructType([*kept, field]))
