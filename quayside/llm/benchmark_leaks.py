"""Search for benchmark items inside documents.

An item leaks if a window of its own length in words is at least ``similarity``
alike to it, measured as the weighted Jaccard similarity of 5-word shingles:
shared occurrences over all occurrences.

Windows are compared by SimHash. Fingerprints of items lie in a multi-index:
64 bits in four blocks, a table per block. Two fingerprints within ``RADIUS``
bits differ in at most RADIUS // 4 bits of some block, so looking up every
value that near in each table finds all of them, and visits about 4% of the
items. What is found is then verified on the exact shingles. Only windows aligned with an item at a shared shingle are
fingerprinted: without one the similarity would be zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import WordHashes, bound, gram_hashes, majority_bits, split_words, word_array

SHINGLE = 5
SIMILARITY = 0.8
# Shingle sets that are 0.8 alike differ in about 9 of 64 bits, and in over 15 once in a hundred; closer ones never did.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
# Text of the items searched for in one pass over the documents; more takes more passes. An index holds about
# five times as much.
PASS_BYTES = 16_000_000

# Case and outer punctuation don't tell a leak from its source.
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PUNCTUATION = b".,;:!?\"'()[]"


def _plain_words(text: bytes | None) -> list[bytes]:
    return split_words(text.translate(_LOWER, _PUNCTUATION)) if text else []


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared occurrences over all occurrences of two shingle counts."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared) if shared else 0.0


class ItemIndex:
    """Items of one shingle length, found by fingerprint and by shared shingles."""

    def __init__(self, gram: int, items: list[tuple[int, np.ndarray]], radius: int):
        """``items`` has pairs of item id and word hashes, each of ``gram`` words or more."""
        self.gram, self.radius = gram, radius
        self.ids = [i for i, _ in items]
        self.grams = [gram_hashes(h, gram) for _, h in items]
        self.codes = np.array([majority_bits(g) for g in self.grams], np.uint64)
        # Where each shingle stands in its item, and how long that item is, in the order of shingles.
        known = np.concatenate(self.grams)
        order = np.argsort(known)
        self.known = known[order]
        self.offset = np.concatenate([np.arange(len(g), dtype=np.int32) for g in self.grams])[order]
        self.length = np.repeat(np.array([len(h) for _, h in items], np.int32), [len(g) for g in self.grams])[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known & np.uint64((1 << 20) - 1)] = True
        # Per block, the items sorted by their bits in it, and where each value starts.
        self.tables = []
        for b in range(BLOCKS):
            value = self._bits(self.codes, b)
            self.tables.append((np.argsort(value), np.searchsorted(np.sort(value), np.arange((1 << BLOCK_BITS) + 1))))
        flips = range(radius // BLOCKS + 1)
        self.nearby = np.array([sum(1 << i for i in bits) for k in flips for bits in combinations(range(BLOCK_BITS), k)])

    @staticmethod
    def _bits(codes: np.ndarray, block: int) -> np.ndarray:
        return (codes >> np.uint64(BLOCK_BITS * block)).astype(np.int64) & (1 << BLOCK_BITS) - 1

    def visited(self, code: int) -> np.ndarray:
        """Items that agree with ``code`` on a block but for the bits allowed in it."""
        found = []
        for b, (items, starts) in enumerate(self.tables):
            values = self._bits(np.uint64(code), b) ^ self.nearby
            begin, end = starts[values], starts[values + 1]
            found += [items[s:e] for s, e in zip(begin[end > begin], end[end > begin])]
        return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)

    def within(self, code: int) -> np.ndarray:
        """Items whose fingerprint is within the radius of ``code``."""
        near = self.visited(code)
        return near[np.bitwise_count(self.codes[near] ^ np.uint64(code)) <= self.radius]

    def leaks(self, hashes: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Best match per item in a document: similarity, first word and number of words."""
        grams = gram_hashes(hashes, self.gram)
        maybe = np.flatnonzero(self.filter[grams & np.uint64((1 << 20) - 1)])
        windows = set()
        begin, end = np.searchsorted(self.known, grams[maybe]), np.searchsorted(self.known, grams[maybe], "right")
        for at, s, e in zip(maybe.tolist(), begin.tolist(), end.tolist()):
            for offset, size in zip(self.offset[s:e].tolist(), self.length[s:e].tolist()):
                size = min(size, len(hashes))
                windows.add((min(max(0, at - offset), len(hashes) - size), size))
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in sorted(windows):
            inside = grams[start : start + size - self.gram + 1]
            near = self.within(majority_bits(inside))
            counts = Counter(inside.tolist()) if len(near) else None
            for n in near.tolist():
                alike = weighted_similarity(Counter(self.grams[n].tolist()), counts)
                if alike >= similarity and alike > best.get(self.ids[n], (0.0,))[0]:
                    best[self.ids[n]] = (alike, start, size)
        return best


def _indexes(items: list[tuple[int, bytes]], radius: int) -> list[ItemIndex]:
    known, by_gram = WordHashes(), defaultdict(list)
    for item, text in items:
        words = _plain_words(text)
        if words:
            by_gram[min(SHINGLE, len(words))].append((item, known.of(words)))
    return [ItemIndex(gram, group, radius) for gram, group in sorted(by_gram.items())]


def _leak_finder(items: Broadcast, similarity: float, radius: int):
    @F.pandas_udf("array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indexes, known = _indexes(items.value, radius), WordHashes()
        for batch in batches:
            out = []
            for text in batch:
                hashes = known.of(_plain_words(text))
                found = {}
                for index in indexes:
                    found |= index.leaks(hashes, similarity)
                out.append([
                    {"item_id": i, "similarity": s, "first_word": at, "n_words": size}
                    for i, (s, at, size) in sorted(found.items())
                ])
            yield pd.Series(out)

    return leaks


def _leak_columns(docs: DataFrame, benchmark: DataFrame, similarity: float, radius: int) -> Iterator[Column]:
    """The leaks in each document's ``text``, one array column per pass over the benchmark."""
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", F.col("text").cast("binary").alias("text"))
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_BYTES
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()
        part = sorted({(r["item_id"], bytes(r["text"] or b"")) for r in part})
        finder = _leak_finder(docs.sparkSession.sparkContext.broadcast(part), similarity, radius)
        yield finder(F.col("text").cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Leaked items: ``doc_id, item_id, similarity, first_word, n_words``, one row per document row and item.

    All documents are searched in full, for all items: a benchmark with more than
    ``PASS_BYTES`` of text is searched for in several passes, so executors hold
    one bounded index at a time. Items under five words match by their
    whole word sequence. Null or empty items and texts match nothing; items
    with equal text are all reported; a null ``item_id`` is ignored; a null
    ``doc_id`` is reported as null. Extra columns are ignored.
    """
    found = [
        docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        for leaks in _leak_columns(docs, benchmark, similarity, radius)
    ]
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """``docs`` without the rows in which :func:`find_leaks` finds an item; all columns stay.

    Items under five words, such as one-word answers, also stand in unrelated
    texts. They remove a row only if one makes up over half of its words.
    """
    def leaked(longest: Column) -> Column:
        return (longest >= SHINGLE) | (2 * longest > F.size(word_array(F.col("text"))))

    for leaks in _leak_columns(docs, benchmark, similarity, radius):
        longest = F.array_max(F.transform(leaks, lambda leak: leak["n_words"]))
        docs = docs.where(~bound(F.coalesce(longest, F.lit(0)), leaked))
    return docs
