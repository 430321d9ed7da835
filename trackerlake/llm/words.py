"""Splitting texts into hashed words with array operations, for use inside tasks."""

import unicodedata

import numpy as np

# An odd multiplier for polynomial hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# Kana and Chinese characters are written without spaces, so each counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Make all bits of unsigned 64-bit values depend on each other. Different values stay different."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_BASE)
    return values ^ (values >> 29)


class TokenizedTexts:
    """The words of several texts, end to end: runs of letters, digits and marks, in lower case.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends`` give
    each word's place in its own text, in code points.
    """

    def __init__(self, texts: list[str]):
        codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        letters = _lower_case_letters(codes)
        in_word = letters != 0
        joins = in_word & (
            (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        )
        is_break = ~(joins[1:] & joins[:-1])
        self._first = np.flatnonzero(in_word[1:] & is_break) + 1
        self.lengths = np.flatnonzero(in_word[:-1] & is_break) + 1 - self._first

        origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._first, origins)
        self.counts = np.diff(self.bounds)
        self.starts = self._first - np.repeat(origins[:-1], self.counts)
        self.ends = self.starts + self.lengths

        # A stretch hashes to a difference of running sums, divided by the power at which it begins.
        powers = np.cumprod(np.full(len(codes), HASH_BASE, np.uint64))
        self._sums = np.cumsum(letters * powers)
        self._sums_before = self._sums[self._first - 1]
        self._divisors = powers[-self._first] * np.uint64(
            pow(HASH_BASE, -len(codes), 1 << 64)
        )

    def __len__(self) -> int:
        return len(self._first)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``prefix`` characters."""
        lengths = self.lengths if prefix is None else np.minimum(self.lengths, prefix)
        return mix_bits(
            (self._sums[self._first + lengths - 1] - self._sums_before) * self._divisors
        )

    def by_text(self) -> list[slice]:
        """The stretch of each text in any array that has one entry per word."""
        bounds = self.bounds.tolist()
        return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _lower_case_letters(codes: np.ndarray) -> np.ndarray:
    """Code points in lower case, with zero for those that are no part of a word."""
    occurrences = np.bincount(codes)
    table = np.zeros(len(occurrences), np.uint64)
    for code in np.flatnonzero(occurrences).tolist():
        if unicodedata.category(chr(code))[0] in "LMN":
            table[code] = ord(min(chr(code).casefold(), chr(code).lower(), key=len)[0])
    return table[codes]
