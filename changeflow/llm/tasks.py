"""Run vectorised functions on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm.arrays import split_by_weight
from changeflow.llm.scratch import distribute_library
from changeflow.plans.frames import as_schema

CHUNK_BYTES = 2 * 1024 * 1024

Columns = Mapping[str, Any]


def chunks(
    batch: pa.RecordBatch, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` of ``column``. Larger values are never split."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    for start, end in pairwise(split_by_weight(sizes, chunk_bytes)):
        yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    carry: Sequence[str] = (),
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df`` without a shuffle; it must return ``schema``'s columns.

    If it returns one row for each input row, the ``carry`` columns can be passed through.
    """
    distribute_library(df.sparkSession)
    carry, output_schema = list(carry), as_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, sized_by, chunk_bytes):
                columns = [chunk[name] for name in carry] + _cast_columns(
                    func(chunk), arrow_schema
                )
                yield pa.record_batch(columns, names=carry + arrow_schema.names)

    return df.mapInArrow(
        process_batches,
        StructType([df.schema[name] for name in carry] + output_schema.fields),
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_group(group):
        return pa.table(
            _cast_columns(func(group), arrow_schema), names=arrow_schema.names
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and its byte ``offsets`` without copying the data."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten numeric ``lists`` into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def encoded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the dictionary in first-seen order and the indices."""
    dict_array = pa.array(values).dictionary_encode()
    return dict_array.dictionary.to_numpy(), dict_array.indices.to_numpy().astype(
        np.int64
    )


def _cast_columns(columns: Columns, arrow_schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array | pa.ChunkedArray)
            else pa.array(values, field.type)
        )
        for field in arrow_schema
    ]
