"""Vectorized tokenization and hashing of words and n-grams, run within a task."""

import unicodedata

import numpy as np

from starcart.llm.arrays import classify_code_points, lengths_to_offsets

_SPACE, _LETTER, _SYMBOL = range(3)
# The constants of the SplitMix64 generator. The first is also the base of the polynomial hash.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_TEXT_START, _TEXT_END = 1, 2


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    return _LETTER if unicodedata.category(character)[0] in "LMN" else _SYMBOL


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """A batch of UTF-8 texts split into words: alphanumeric runs and runs of other symbols.

    Attributes:
        rows: the index of the text each word belongs to.
        counts: the number of words in each text.
        lengths: the length of each word in characters.
    """

    def __init__(self, texts: list[bytes], *, lower: bool):
        decoded = [text.decode(errors="replace") for text in texts]
        if lower:
            decoded = [text.lower() for text in decoded]
        code_points, char_classes = classify_code_points(
            f" {' '.join(decoded)} ", _classify_character
        )

        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        start_idx = np.flatnonzero(char_classes[boundaries] != _SPACE)
        self._starts = boundaries[start_idx]
        self.lengths = boundaries[start_idx + 1] - self._starts
        text_starts = lengths_to_offsets([len(text) + 1 for text in decoded])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

        # A word's polynomial hash is the difference of two prefix sums, rescaled to the first power.
        self._sums = np.cumsum((code_points + 1) * _powers(_BASE, len(code_points)))
        self._shifts = _powers(pow(_BASE, -1, 1 << 64), len(code_points))[self._starts]

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_length`` characters."""
        lengths = (
            self.lengths
            if stem_length is None
            else np.minimum(self.lengths, stem_length)
        )
        sums = self._sums[self._starts + lengths - 1] - self._sums[self._starts - 1]
        return _mix_bits(sums * self._shifts + (stem_length or 0))

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, for each n from 1 to ``order``.

        A text's tokens are its words plus an end marker. N-grams are left-padded with start markers.
        """
        offsets = lengths_to_offsets(self.counts)
        ngram_hashes = [np.insert(self.hashes(), offsets[1:], _TEXT_END)]
        for length in range(1, order):
            context = np.roll(ngram_hashes[-1], 1)
            context[lengths_to_offsets(self.counts + 1)[:-1]] = _TEXT_START + (
                length << 8
            )
            ngram_hashes.append(_mix_bits(context * _BASE + ngram_hashes[0]))
        return np.array(ngram_hashes)


def count_cells(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (row, column) pairs and their counts. Requires ``columns < width``."""
    cells, counts = np.unique(rows * np.int64(width) + columns, return_counts=True)
    return *np.divmod(cells, width), counts
