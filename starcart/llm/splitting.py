"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from starcart.llm.arrays import (
    to_binary_array,
    classify_code_points,
    lengths_to_offsets,
)

# Pre-tokenization pattern used by the public 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION_PATTERN = regex.compile("'s|'t|'re|'ve|'m|'ll|'d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1


def _split_by_classes(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Find ``SPLIT_PATTERN`` matches by character class, several times faster than the regex."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    code_points, classes = classify_code_points(
        joined, lambda char: _CHAR_CLASS_PATTERN.match(char).lastindex
    )
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run; a plain space prefixes the next word.
    is_whitespace = classes == _WHITESPACE_CLASS
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_word_start[run_ends], is_word_start[run_ends + 1] = True, code_points[
        run_ends
    ] != ord(" ")
    for start, end in (match.span() for match in _CONTRACTION_PATTERN.finditer(joined)):
        if is_word_start[start] and not is_text_start[start + 1 : end].any():
            is_word_start[start + 1], is_word_start[end] = False, True

    encoded = np.frombuffer(joined.encode() + b" ", np.uint8)
    word_starts = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero((encoded & 0xC0) != 0x80)
    return to_binary_array(encoded, byte_offsets[word_starts]), np.diff(
        np.searchsorted(word_starts, text_offsets)
    )


def split_words(
    texts: list[bytes], pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return the matches of ``pattern`` in UTF-8 texts as bytes, and the match count per text."""
    decoded = [text.decode(errors="replace") for text in texts]
    if pattern == SPLIT_PATTERN:
        return _split_by_classes(decoded)
    words = [regex.findall(pattern, text) for text in decoded]
    return pa.array(chain.from_iterable(words), pa.binary()), np.array(
        list(map(len, words))
    )
