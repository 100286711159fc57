"""Words and word-sequence hashes shared by the text operators.

A word is a maximal run of characters other than ASCII white space (blank and
U+0009 to U+000D). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Odd 64-bit constants: the multiplier joins word hashes, the other two finish the mix.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array column; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; ``bytes.split`` knows exactly the ASCII white space."""
    return text.split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered for a bounded number of words per task."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash for each run of ``n`` consecutive words (none if there are fewer)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= _STEP
        out += hashes[i : i + count]
    out ^= out >> np.uint64(30)
    out *= _MIX_A
    out ^= out >> np.uint64(27)
    out *= _MIX_B
    return out ^ (out >> np.uint64(31))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit word whose bits are set in over half of ``hashes``; 0 if there are none."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.ascontiguousarray(hashes[at : at + 65_536], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")
