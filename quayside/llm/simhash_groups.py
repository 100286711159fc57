"""Near-duplicate groups by SimHash with a Gray-order hierarchical index.

A document's fingerprint has 64 bits; two documents are linked if their
fingerprints differ in at most ``radius`` bits, and groups are the connected
components of these links.

Fingerprints are first spread over buckets without losing a link: two that
differ in at most r bits agree on at least one of r + 1 slices of their bits.
Buckets that are still large are sliced again over the bits not yet fixed.
Inside a bucket, fingerprints are sorted by Gray rank, which puts similar ones
side by side, and a tree is built over the sorted run. A node keeps the bit
pattern that all fingerprints below it share and its parents don't hold yet.
A search adds up differences on the way down and drops a whole subtree as soon
as they exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.links import smallest_reachable
from quayside.llm.tables import small_side, stored
from quayside.llm.words import majority_bits, split_words

SHINGLE = 4
RADIUS = 4
SEED = 42
# Fingerprints a bucket may hold before it is sliced again, and how often that may happen.
BUCKET_ROWS = 20_000
MAX_SLICINGS = 4
# Children of an index node; comparisons held in memory at once.
FANOUT = 16
FRONTIER = 4_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: the majority of each bit over the XXH64 of all word shingles."""
    words = split_words(text.translate(_LOWER)) if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return majority_bits(np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1]
    spans = zip(starts.tolist(), ends[shingle - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter((digest(joined[s:e], SEED) for s, e in spans), np.uint64, len(starts)))


def fingerprint_column(shingle: int = SHINGLE):
    """A Spark function from a UTF-8 binary text to its fingerprint as a (signed) long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Index over fingerprints sorted by bucket and Gray rank; one root per bucket."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        self.codes = codes
        self.levels = []
        shared, pattern, group = np.full(len(codes), ~np.uint64(0)), codes, buckets
        while True:
            first = np.concatenate([[True], group[1:] != group[:-1]])
            begin = np.flatnonzero(first)
            rank = np.arange(len(group)) - np.repeat(begin, np.diff(np.append(begin, len(group))))
            starts = np.flatnonzero(rank % FANOUT == 0)
            same = np.bitwise_and.reduceat(shared, starts)
            same &= ~(np.bitwise_or.reduceat(pattern, starts) ^ np.bitwise_and.reduceat(pattern, starts))
            parent = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(group))))
            # What the parent holds is not compared again below it.
            self.levels.append((pattern, shared & ~same[parent], np.append(starts, len(group))))
            pattern, shared, group = pattern[starts], same, group[starts]
            if len(group) == len(begin):
                break
        self.levels.append((pattern, shared, None))
        self.root = np.repeat(np.arange(len(group)), np.diff(np.append(np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])), len(buckets))))

    def near(self, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, later member of its bucket) of positions within ``radius`` bits."""
        node, missed = self.root[query], np.zeros(len(query), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, own, _ = self.levels[depth]
            missed = missed + np.bitwise_count((self.codes[query] ^ pattern[node]) & own[node])
            alive = missed <= radius
            query, node, missed = query[alive], node[alive], missed[alive]
            if depth:
                bounds = self.levels[depth - 1][2]
                width = bounds[node + 1] - bounds[node]
                offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                query, missed, node = np.repeat(query, width), np.repeat(missed, width), np.repeat(bounds[node], width) + offset
        later = node > query
        return query[later], node[later]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions their smallest label, until nothing changes."""
    while len(a):
        low = np.minimum(label[a], label[b])
        apart = label[a] != label[b]
        if not apart.any():
            break
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (jumped := label[label]).tobytes() != label.tobytes():
            label = jumped
    return label


def bucket_links(codes: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within their bucket: fewer than members, never all pairs."""
    tree, label = GrayTree(codes, buckets), np.arange(len(codes))
    begin = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff(np.append(begin, len(buckets)))
    work = np.cumsum(np.repeat(sizes, sizes)) // FRONTIER
    for part in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(work)) + 1):
        label = _merge(label, *tree.near(part, radius))
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return moved, label[moved]


def _search(radius: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            codes = rows["code"].to_numpy(np.int64).view(np.uint64)
            number = (rows[["mask", "value"]].diff() != 0).any(axis=1).cumsum().to_numpy()
            order = np.lexsort((gray_rank(codes), number))
            docs = rows["doc"].to_numpy()[order]
            a, b = bucket_links(codes[order], number[order], radius)
            return pd.DataFrame({"a": docs[a], "b": docs[b]})

        # Rows arrive sorted by bucket; each search takes whole buckets.
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["mask"] == held["mask"].iat[-1]) & (held["value"] == held["value"].iat[-1])
            cut = len(held) - int(last.sum())
            if cut >= 50_000:
                yield links(held.iloc[:cut])
                held = held.iloc[cut:].reset_index(drop=True)
        if held is not None and len(held):
            yield links(held)

    return search


def _slices(mask: int, parts: int) -> list[int]:
    """The free bits of ``mask`` in ``parts`` nearly equal runs, each added to ``mask``."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[s:e]) for s, e in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between documents that connect all fingerprints within ``radius`` bits.

    ``codes`` has one row per distinct fingerprint: ``code`` and ``doc``, its
    smallest document.
    """
    spark = codes.sparkSession
    masks = [0]
    waiting = codes.select("code", "doc", F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("value"))
    ready = None
    for depth in range(MAX_SLICINGS + 1):
        size = waiting.groupBy("mask", "value").agg(F.count("*").alias("n"))
        small = size.where((F.col("n") > 1) & (F.col("n") <= BUCKET_ROWS if depth < MAX_SLICINGS else F.lit(True)))
        done = waiting.join(small.drop("n"), ["mask", "value"])
        ready = done if ready is None else ready.unionByName(done)
        large = size.where(F.col("n") > BUCKET_ROWS)
        if depth == MAX_SLICINGS or large.isEmpty():
            break
        finer = {m: _slices(m, radius + 1) for m in masks}
        masks = [m for children in finer.values() for m in children]
        children = spark.createDataFrame(
            [(_signed(m), _signed(c)) for m, cs in finer.items() for c in cs], "mask long, child long"
        )
        waiting = stored(
            waiting.join(large.drop("n"), ["mask", "value"])
            .join(F.broadcast(children), "mask")
            .select("code", "doc", F.col("child").alias("mask"), F.col("code").bitwiseAND(F.col("child")).alias("value")),
            "fingerprint-buckets",
        )
    return (
        ready.select("mask", "value", "code", "doc")
        .repartition("mask", "value")
        .sortWithinPartitions("mask", "value")
        .mapInPandas(_search(radius), "a long, b long")
    )


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id, text_hash, code, component_id`` for every row; rows without ``doc_id`` have no component."""
    codes = stored(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_column(shingle)(F.col("text").cast("binary")).alias("code")
        ),
        "fingerprints",
    )
    distinct = stored(
        codes.where(F.col("doc_id").isNotNull()).groupBy("code").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints"
    )
    # Fingerprints are linked, not ids: rows that share an id may hold different texts.
    roots = smallest_reachable(fingerprint_links(distinct.select("code", F.col("code").alias("doc")), radius))
    rooted = stored(
        distinct.join(roots, F.col("code") == F.col("node"), "left").select("code", "doc", F.coalesce("root", "code").alias("root")),
        "fingerprint-roots",
    )
    first = rooted.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = stored(rooted.join(first, "root").select(F.col("code").alias("_code"), "component_id"), "fingerprint-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return codes.join(small_side(named), F.col("code") == F.col("_code"), "left").select("doc_id", "text_hash", "code", component)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` the smallest
    ``doc_id`` reachable over links. Null and empty texts have fingerprint
    zero and link like any other. A row without ``doc_id`` gets a fingerprint
    but no component. Rows that share a ``doc_id`` are grouped by their own
    texts. Repeated rows stay; extra columns are ignored.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each near-duplicate group; all columns stay.

    A row goes only for its own text, whatever other rows share its id. Of rows
    equal in id and text one stays. Rows without ``doc_id`` belong to no group and stay.
    """
    others = (
        _grouped(docs, shingle, radius)
        .where(F.col("component_id") < F.col("doc_id"))
        .select(F.col("doc_id").alias("_other"), F.col("text_hash").alias("_other_text"))
    )
    same = (F.col("doc_id") == F.col("_other")) & (F.xxhash64("text") == F.col("_other_text"))
    return docs.join(others, same, "left_anti").dropDuplicates(["doc_id", "text"])
