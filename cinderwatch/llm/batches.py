"""Utilities for running NumPy code over size-bounded Arrow batches.

Variable-length rows are stored as flat `values` and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BatchFunction = Callable[[pa.Array], pa.Array]

TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_BYTES = 2 << 20


def make_batch_udf(
    factory: Callable[[], BatchFunction],
    return_type: str,
    batch_bytes: int = _BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes string or binary values in batches of about `batch_bytes`.

    Values are never split, and nulls are passed as empty values. Each Python worker calls `factory`
    once and reuses the result across tasks, so models are loaded once and caches stay warm.

    By default Spark sends batches of up to 64 MB, and the executor and worker each hold several
    off-heap copies. Only a session config limits the size, so this function sets it if it is unset.
    """
    spark = SparkSession.active()
    if spark.conf.get(TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(TRANSFER_BYTES_SETTING, _BATCH_BYTES)
    # Use a broadcast variable as a per-worker cache: a worker keeps its copy as long as its tasks use it.
    worker_cache = spark.sparkContext.broadcast([])

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not worker_cache.value:
                worker_cache.value.append(factory())
            yield from map(
                worker_cache.value[0], _slice_by_bytes(batch.fill_null(""), batch_bytes)
            )
        # The worker outlives the task, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def _slice_by_bytes(values: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    _, offsets = get_bytes_and_offsets(values)
    starts = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def concat_row_parts(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `parts` of each row."""
    data, part_offsets = get_bytes_and_offsets(parts)
    return binary_array(data, part_offsets[offsets])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty: float = 0
) -> np.ndarray:
    """Reduce each row with `ufunc`, returning `empty` for rows with no values."""
    non_empty = offsets[1:] > offsets[:-1]
    if non_empty.all():
        return ufunc.reduceat(values, offsets[:-1])
    reduced = np.full(len(non_empty), empty, values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def chain_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Combine `value` into the unsigned 64-bit hash `state` using the SplitMix64 mixing steps."""
    state = (state ^ value) + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))
