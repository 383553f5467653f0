"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

AMOUNTS_SCHEMA = "place long, amount long"
_CHUNK_BYTES = 1 << 19


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes between consecutive ``offsets``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def classify_code_points(
    text: str, classify: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and their classes, calling ``classify`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    classes = np.bincount(code_points).astype(bool).astype(np.uint8)
    classes[classes > 0] = [
        classify(chr(code_point)) for code_point in np.flatnonzero(classes)
    ]
    return code_points, classes.take(code_points)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column without nulls."""
    return to_numpy(pc.list_flatten(column)), to_numpy(pc.list_value_length(column))


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts, in order, in chunks of about ``chunk_bytes``. Nulls become empty.

    Spark's batches are too large to keep several numbers per character in memory.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    chunk_ids = np.cumsum(to_numpy(pc.binary_length(encoded)) + 1) // chunk_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(encoded)]
    ):
        yield encoded[start:stop].to_pylist()


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to one chunk of texts at a time, producing a column of ``return_type``."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts, chunk_bytes))

    return arrow_udf(process_partition, return_type)(text)


def collect_sums(amounts: DataFrame, size: int) -> np.ndarray:
    """Sum ``AMOUNTS_SCHEMA`` rows into an array of length ``size``, indexed by ``place``.

    Aggregation runs on the executors, so the collected size does not depend on the task count.
    """
    summed = amounts.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[to_numpy(summed["place"])] = to_numpy(summed["amount"])
    return totals


def sum_counters(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` counters that ``count_batch`` returns for each batch of ``df``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = sum(map(count_batch, batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(counters)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": counters[nonzero_indices]}
        )

    return collect_sums(df.mapInArrow(process_partition, AMOUNTS_SCHEMA), size)
