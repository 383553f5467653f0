"""Compute corpus-wide n-gram counts and return them to each block of the corpus.

This is a grouped sum followed by a join back, in two shuffles. Each block requests each of its
distinct n-grams once. Requests to the same bucket are packed into one row, as are the responses,
which can omit the keys. This makes the shuffles several times smaller than one row per n-gram.
"""

import numpy as np
import pyarrow as pa

from starcart.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

COUNT_REQUEST_SCHEMA = "block int, bucket int, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block int, bucket int, totals binary"

# Truncated hash width. In a bucket of a million n-grams, about one key in 300 million collides.
_KEY_BYTES = 6
_VARINT_STOP_BIT = 0x80


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode counts as varints (seven bits per byte) and return the bytes and value offsets."""
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), values, side="right")
    encoded = (
        (np.repeat(values, widths) >> 7 * concat_ranges(0, widths)) & 0x7F
    ).astype(np.uint8)
    offsets = lengths_to_offsets(widths)
    encoded[offsets[1:] - 1] |= _VARINT_STOP_BIT
    return encoded, offsets


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    widths = np.diff(np.flatnonzero(encoded & _VARINT_STOP_BIT), prepend=-1)
    digits = (encoded & 0x7F).astype(np.int64) << 7 * concat_ranges(0, widths)
    return np.add.reduceat(digits, lengths_to_offsets(widths)[:-1])


def _flatten_binary_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's flat bytes and offsets. Inverse of ``to_binary_array``."""
    _, offsets, data = pa.concat_arrays(column.cast(pa.large_binary()).chunks).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket keys by an odd modulus, which uses all bits, so no key byte is fixed in a bucket."""
    return (keys % (buckets | 1)).astype(np.int32)


def ask(block_id: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Build a block's ``COUNT_REQUEST_SCHEMA`` rows from 64-bit keys and a row of counts each."""
    bucket_ids = _assign_buckets(keys, buckets)
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    truncated_keys = keys[order].view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    encoded, varint_offsets = _encode_varints(counts[order].ravel())
    return pa.table(
        {
            "block": np.full(len(used_buckets), block_id, np.int32),
            "bucket": used_buckets,
            "keys": to_binary_array(truncated_keys, bucket_offsets * _KEY_BYTES),
            "counts": to_binary_array(
                encoded, varint_offsets[bucket_offsets * counts.shape[1]]
            ),
        }
    )


def answer(questions: pa.Table) -> pa.Table:
    """Sum one bucket's counts per key across blocks and return ``COUNT_RESPONSE_SCHEMA`` rows."""
    truncated_keys, key_offsets = _flatten_binary_column(questions["keys"])
    keys = np.pad(truncated_keys.reshape(-1, _KEY_BYTES), [(0, 0), (0, 8 - _KEY_BYTES)])
    unique_keys, key_indices = np.unique(
        keys.view(np.uint64).ravel(), return_inverse=True
    )
    counts = _decode_varints(_flatten_binary_column(questions["counts"])[0]).reshape(
        len(key_indices), -1
    )
    sums = np.zeros((counts.shape[1], len(unique_keys)), np.int64)
    for column_sums, column in zip(sums, counts.T):
        np.add.at(column_sums, key_indices, column)
    encoded, varint_offsets = _encode_varints(sums.T[key_indices].ravel())
    totals = to_binary_array(
        encoded, varint_offsets[key_offsets // _KEY_BYTES * counts.shape[1]]
    )
    return questions.select(["block", "bucket"]).append_column("totals", totals)


def read_count_responses(
    responses: pa.Table, keys: np.ndarray, buckets: int
) -> np.ndarray:
    """Decode a block's responses into one row of totals for each key it passed to ``ask``."""
    encoded, _ = _flatten_binary_column(responses.sort_by("bucket")["totals"])
    decoded = _decode_varints(encoded).reshape(len(keys), -1)
    totals = np.empty_like(decoded)
    totals[np.argsort(_assign_buckets(keys, buckets), kind="stable")] = decoded
    return totals
