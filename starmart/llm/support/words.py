"""Vectorized tokenization of texts into hashed words, without a Python object per word."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.support.arrays import mix

SPACE = ord(" ")

_HASH_BASE = 0x2545F4914F6CDD1D
_POWER_CACHE_SIZE = 1 << 19

# All letters, digits and whitespace characters are in the first four Unicode planes.
_ASSIGNED_CODE_POINT_LIMIT = 0x40000


class SpanHasher:
    """Polynomial hash of any span in constant time. Equal spans hash equally at any offset."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        powers, self._inverses = (
            _get_cached_powers() if size <= _POWER_CACHE_SIZE else _compute_powers(size)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(powers[: len(values)] * values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts in order, with each word's text index, span and hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    hasher: SpanHasher


@dataclass(frozen=True)
class CodePointBatch:
    """The concatenated code points of a batch of texts, with a space before and after each text."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Decode Arrow strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        decoded = [(raw or b"").decode(errors="replace") for raw in encoded]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
        return cls(code_points, np.cumsum(lengths + 1) - lengths, lengths)

    def words(self) -> WordBatch:
        """Tokenize into lowercased runs of letters, marks and digits."""
        return self._between_spaces(_get_folding_table().take(self.points))

    def tokens(self) -> WordBatch:
        """Tokenize on whitespace, preserving case and punctuation."""
        return self._between_spaces(self.spaced())

    def spaced(self) -> np.ndarray:
        """Return the code points with each whitespace character normalized to a plain space."""
        return _get_spacing_table().take(self.points)

    def _between_spaces(self, code_points: np.ndarray) -> WordBatch:
        in_word = code_points != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2]
        ends = boundaries[1::2]
        hasher = SpanHasher(code_points)
        word_counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        text_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        return WordBatch(text_idx, starts, ends, hasher(starts, ends), hasher)


@cache
def _get_folding_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    word_chars = [
        cp
        for cp in range(_ASSIGNED_CODE_POINT_LIMIT)
        if unicodedata.category(chr(cp))[0] in "LMN"
    ]
    table[word_chars] = [ord(chr(cp).lower()[0]) for cp in word_chars]
    return table


@cache
def _get_spacing_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[[cp for cp in range(_ASSIGNED_CODE_POINT_LIMIT) if chr(cp).isspace()]] = SPACE
    return table


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


def _compute_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute successive powers of the hash base and of its inverse, modulo 2^64."""
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in bases)
