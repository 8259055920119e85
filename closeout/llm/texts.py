"""Helpers for processing text with NumPy inside Spark tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from closeout.llm.arrays import lengths_to_offsets, find_runs

# Bytes of text per block, small enough for the derived arrays to fit in the CPU cache.
BLOCK_SIZE = 1 << 18


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Yield row slices of a text or list array, each with under `block_size` elements excluding its last row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)[:-1]
    for start, num_rows in zip(*find_runs(row_offsets // block_size)):
        yield slice(start, start + num_rows)


def blockwise_udf(
    func: Callable[..., pa.Array], return_type: str, block_size: int = BLOCK_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on blocks of its input columns, sized by the first column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block_slice in iter_block_slices(columns[0], block_size):
                yield func(*(column[block_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def unpack_binary(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offset_buffer, data_buffer = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offset_dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` into values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges into a binary array. Ranges may overlap."""
    return pack_binary(
        pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy(),
        lengths,
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
