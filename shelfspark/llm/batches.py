"""Helpers for running NumPy and Arrow code over a column with bounded memory in the Python worker."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct


def batched_udf(
    return_type: str, func: Callable[..., pa.Array], slice_bytes: int = 2**20
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF whose first argument must be a non-null string or binary column.

    `func` receives slices of complete rows, about `slice_bytes` bytes at a time. The UDF is marked nondeterministic to
    stop Spark from duplicating the call during filter pushdown.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            cumulative_bytes = np.cumsum(pc.binary_length(arrays[0]).to_numpy())
            split_indices = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
            for start, end in pairwise([0, *split_indices, len(batch)]):
                yield func(*(array[start:end] for array in arrays))

    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(struct(*columns))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' byte buffer and offsets, where text i is `data[offsets[i] : offsets[i + 1]]`."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    offsets_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
