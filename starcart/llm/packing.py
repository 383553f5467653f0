"""Compact encoding of sorted integer arrays to reduce shuffle size.

Shuffle compression does poorly on sorted hashes, but the deltas between them are small. Each delta
is Rice coded: the low bits (remainder) are stored verbatim and the small quotient in unary.
"""

import struct

import numpy as np

# Header fields: first value, number of deltas, and remainder bit width.
_HEADER_FORMAT = "<QIB"


def pack_ascending(values: np.ndarray) -> bytes:
    """Encode a non-decreasing array of integers in the range [0, 2 ** 64)."""
    if not len(values):
        return b""
    deltas = np.diff(values).astype("<u8")
    bit_width = (int(deltas.sum()) // len(values) // 2).bit_length()
    remainder_bits = np.unpackbits(deltas.view(np.uint8), bitorder="little").reshape(
        -1, 64
    )[:, :bit_width]
    unary_lengths = (deltas >> bit_width).astype(np.int64) + 1
    quotient_bits = np.zeros(unary_lengths.sum(), np.uint8)
    quotient_bits[np.cumsum(unary_lengths) - 1] = 1
    header = struct.pack(_HEADER_FORMAT, values[0], len(deltas), bit_width)
    return header + np.packbits(np.append(remainder_bits, quotient_bits)).tobytes()


def unpack_ascending(packed: bytes, kind: type = np.int64) -> np.ndarray:
    """Decode the output of ``pack_ascending`` into an array of dtype ``kind``."""
    if not packed:
        return np.zeros(0, kind)
    first_value, num_deltas, bit_width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainder_bits = np.zeros((num_deltas, 64), np.uint8)
    remainder_bits[:, :bit_width] = bits[: num_deltas * bit_width].reshape(
        num_deltas, bit_width
    )
    quotients = (
        np.diff(np.flatnonzero(bits[num_deltas * bit_width :].view(bool)), prepend=-1)
        - 1
    )
    deltas = (quotients.astype(np.uint64) << bit_width) | np.packbits(
        remainder_bits, bitorder="little"
    ).view("<u8")
    return np.cumsum(np.append(np.uint64(first_value), deltas)).view(kind)


def pack_counts(counts: np.ndarray) -> bytes:
    """Encode counts, which need not be sorted. A smaller mean gives a smaller encoding."""
    return pack_ascending(np.cumsum(counts))


def unpack_counts(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_counts``."""
    return np.diff(unpack_ascending(packed), prepend=0)
