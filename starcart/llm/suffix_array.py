"""Detect substrings repeated across pages using a token-level suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic suffix order.

    Uses prefix doubling: suffixes with equal prefixes are ordered by the rank of the tokens that
    follow. Only suffixes that are still tied are re-sorted.
    """
    size = len(tokens)
    suffixes = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_len = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffixes[tied]] * (size + 1)
            + ranks[np.minimum(suffixes[tied] + prefix_len, size)]
        )
        prefix_len *= 2
    return suffixes


def sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the maximum page count of a covering substring of at least ``min_length``.

    ``page_ids`` gives each token's page. Each page must end in a unique sentinel token so that
    matches cannot cross page boundaries. Tokens must be non-negative.
    """
    suffixes = build_suffix_array(tokens)
    padded = np.append(tokens, np.full(min_length, -1))
    # Suffix array indices whose common prefix with the previous suffix is at least min_length.
    matches = np.arange(1, len(tokens))
    for i in range(min_length):
        matches = matches[
            padded[suffixes[matches] + i] == padded[suffixes[matches - 1] + i]
        ]

    interval_ids = np.tile(np.cumsum(np.diff(matches, prepend=-1) > 1), 2)
    starts = suffixes[np.append(matches - 1, matches)]
    num_pages = page_ids.max(initial=0) + 1
    page_counts = np.bincount(
        np.unique(interval_ids * num_pages + page_ids[starts]) // num_pages
    )

    max_counts = np.ones(len(tokens), np.int64)
    for i in range(min_length):
        max_counts[starts + i] = np.maximum(
            max_counts[starts + i], page_counts[interval_ids]
        )
    return max_counts
