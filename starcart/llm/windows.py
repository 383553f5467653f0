"""Count the pages containing each token window across all shards of a host.

Most windows occur in only one shard, and their 64-bit hashes would be larger than the pages. Each
shard therefore first sends only hash prefixes, bucketed by prefix, to find those shared with other
shards. For these it sends the full hash and page count, which the bucket sums. All other windows
are counted locally. Prefix collisions do not affect the counts.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from starcart.llm.arrays import lengths_to_offsets, concat_ranges
from starcart.llm.packing import (
    pack_ascending,
    pack_counts,
    unpack_ascending,
    unpack_counts,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class _CountRequest(NamedTuple):
    """A shard's request for window counts from one bucket. Every field is packed.

    Attributes:
        pages: for each of the ``hashes``, the count of pages whose content is unique to this shard.
        copied: hashes of page contents duplicated in other shards. They are sent instead of counts
            so that the bucket can deduplicate them.
        pairs: which of them contain which window, as flat indices of ``hashes`` by ``copied``.
    """

    hashes: bytes
    pages: bytes
    copied: bytes
    pairs: bytes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned integer with SplitMix64, which is collision-free."""
    values = values + _HASH_MULTIPLIER
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-line word counts. Each word must end in a space or newline."""
    buffer = np.frombuffer(lines + bytes(8), np.uint8)
    ends = np.flatnonzero((buffer == ord(" ")) | (buffer == ord("\n")))
    words_per_line = np.diff(np.flatnonzero(buffer[ends] == ord("\n")), prepend=-1)
    lengths = np.diff(ends, prepend=-1) - 1

    # Read each word in 8-byte chunks and hash each chunk with its offset from the word's end.
    num_chunks = (lengths + 7) // 8
    remaining = np.repeat(lengths, num_chunks) - 8 * concat_ranges(0, num_chunks)
    chunks = np.ndarray(len(lines), "<u8", buffer, strides=1)[
        np.repeat(ends, num_chunks) - remaining
    ]
    chunks <<= np.maximum(64 - 8 * remaining, 0).view(np.uint64)
    hashes = splitmix64(splitmix64(chunks) + remaining.view(np.uint64))
    return (
        np.diff(np.cumsum(hashes)[np.cumsum(num_chunks) - 1], prepend=np.uint64(0)),
        words_per_line,
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    width = right.max(initial=0) + 1
    pair_keys = np.sort(left * width + right)
    return np.divmod(pair_keys[_run_starts(pair_keys)], width)


class TokenWindows:
    """Sliding windows of ``length`` tokens within the pages of one shard.

    ``tokens`` are unsigned hashes. The last of each page's ``page_sizes`` tokens is a terminator,
    and pages with equal ``content_hashes`` count once. All shards of a host must use the same
    ``prefix_bits`` and number of ``buckets``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        page_sizes: np.ndarray,
        content_hashes: np.ndarray,
        length: int,
        prefix_bits: int,
        buckets: int,
    ):
        self._size, self._length = len(tokens), length
        self._per_page = np.maximum(page_sizes - length, 0)
        self._starts = concat_ranges(
            lengths_to_offsets(page_sizes)[:-1], self._per_page
        )
        self._contents, self._owners = np.unique(
            content_hashes.view(np.uint64), return_inverse=True
        )
        hashes = np.zeros(len(tokens), np.uint64)
        for offset in range(length):
            hashes = (
                (hashes ^ (hashes >> 32)) + np.roll(tokens, -offset)
            ) * _HASH_MULTIPLIER
        self._hashes, self._places = np.unique(
            hashes[self._starts], return_inverse=True
        )

        prefixes = self._hashes >> (64 - prefix_bits)
        self._prefix_bounds = np.append(_run_starts(prefixes), len(prefixes))
        self._prefixes = prefixes[self._prefix_bounds[:-1]].view(np.int64)
        # Prefixes are range-partitioned, so each bucket gets a slice of the sorted hashes.
        bucket_width = (1 << prefix_bits) // buckets + 1
        self._bucket_bounds = np.searchsorted(
            self._prefixes, np.arange(buckets + 1) * bucket_width
        )

    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        return _distinct_pairs(self._places, np.repeat(self._owners, self._per_page))

    def _candidates(self, bucket: int, packed_indices: bytes) -> np.ndarray:
        prefix_idx = self._bucket_bounds[bucket] + unpack_ascending(packed_indices)
        starts = self._prefix_bounds[prefix_idx]
        return concat_ranges(starts, self._prefix_bounds[prefix_idx + 1] - starts)

    def prefixes(self) -> Iterator[tuple[int, bytes]]:
        """Yield each bucket with its packed distinct prefixes, as input to ``shared_prefixes``."""
        for bucket in np.flatnonzero(np.diff(self._bucket_bounds)).tolist():
            start, stop = self._bucket_bounds[bucket : bucket + 2]
            yield bucket, pack_ascending(self._prefixes[start:stop])

    def questions(
        self, shared_by_bucket: Mapping[int, bytes], duplicates: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each bucket with its ``count_pages`` request for windows with a shared prefix.

        ``duplicates`` holds the content hashes that also occur in other shards.
        """
        window_idx, content_idx = self._holders()
        is_duplicate = np.isin(self._contents, duplicates.view(np.uint64))[content_idx]
        page_counts = np.bincount(
            window_idx[~is_duplicate], minlength=len(self._hashes)
        )
        dup_counts = np.bincount(window_idx[is_duplicate], minlength=len(self._hashes))
        dup_hashes = self._contents[content_idx[is_duplicate]]
        offsets = lengths_to_offsets(dup_counts)
        for bucket, packed_indices in shared_by_bucket.items():
            candidates = self._candidates(bucket, packed_indices)
            content_hashes = dup_hashes[
                concat_ranges(offsets[candidates], dup_counts[candidates])
            ]
            content_hashes, columns = np.unique(content_hashes, return_inverse=True)
            rows = np.repeat(np.arange(len(candidates)), dup_counts[candidates])
            request = _CountRequest(
                pack_ascending(self._hashes[candidates]),
                pack_counts(page_counts[candidates]),
                pack_ascending(content_hashes),
                pack_ascending(rows * len(content_hashes) + columns),
            )
            yield bucket, tuple(request)

    def sharing_pages(
        self,
        shared_by_bucket: Mapping[int, bytes],
        counts_by_bucket: Mapping[int, bytes],
    ) -> np.ndarray:
        """Return, for each token, the highest host-wide page count of any window covering it."""
        page_counts = np.bincount(self._holders()[0])
        for bucket, packed_indices in shared_by_bucket.items():
            page_counts[self._candidates(bucket, packed_indices)] = unpack_counts(
                counts_by_bucket[bucket]
            )
        counts_at_start = np.ones(self._size, np.int64)
        counts_at_start[self._starts] = page_counts[self._places]
        max_counts = counts_at_start.copy()
        for offset in range(1, self._length):
            np.maximum(
                max_counts[offset:], counts_at_start[:-offset], out=max_counts[offset:]
            )
        return max_counts


def shared_prefixes(sent: Sequence[bytes]) -> list[bytes]:
    """Return, per shard, the indices of its prefixes in one bucket that another shard also sent."""
    by_shard = list(map(unpack_ascending, sent))
    _, inverse, shard_counts = np.unique(
        np.concatenate(by_shard), return_inverse=True, return_counts=True
    )
    is_shared = np.split(
        (shard_counts > 1)[inverse], lengths_to_offsets(list(map(len, by_shard)))[1:-1]
    )
    return [pack_ascending(np.flatnonzero(mask)) for mask in is_shared]


def count_pages(sent: Sequence[tuple]) -> list[bytes]:
    """Return, per request to one bucket, the host-wide distinct page count of each window."""
    requests = list(map(_CountRequest._make, sent))
    hashes = [unpack_ascending(request.hashes, np.uint64) for request in requests]
    distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    by_shard = np.split(inverse, lengths_to_offsets(list(map(len, hashes)))[1:-1])

    page_counts, dup_windows, dup_hashes = np.zeros(len(distinct), np.int64), [], []
    for request, window_idx in zip(requests, by_shard):
        page_counts[window_idx] += unpack_counts(request.pages)
        content_hashes = unpack_ascending(request.copied, np.uint64)
        rows, columns = np.divmod(unpack_ascending(request.pairs), len(content_hashes))
        dup_windows.append(window_idx[rows])
        dup_hashes.append(content_hashes[columns])
    _, content_idx = np.unique(np.concatenate(dup_hashes), return_inverse=True)
    page_counts += np.bincount(
        _distinct_pairs(np.concatenate(dup_windows), content_idx)[0],
        minlength=len(page_counts),
    )
    return [pack_counts(page_counts[window_idx]) for window_idx in by_shard]
