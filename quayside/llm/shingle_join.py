"""Groups of documents that share most of their word shingles.

Two documents are linked if the Jaccard similarity of their sets of three-word
shingles is at least 0.9; groups are the connected components of these links.

Linked documents differ in a bounded number d of shingles. So if the hash range
is cut into more than d slices, their sets agree on a whole slice. Documents of
similar size that agree on one form a circle, and a circle meets in one bucket
if a task can hold it, otherwise in a bucket for each slice content. In a bucket
the documents are indexed by shingle, and each one searches for others that
occur in the required number T of its inverted lists (DivideSkip): its shorter
lists are merged, and only what they hold often enough is looked up in its
longest lists by binary search. Documents that are already connected are not
compared again, so a bucket returns fewer links than it has members.

A bucket of one slice that is still too large for a task is dealt out in
blocks; each block is searched by the rest of the bucket.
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
from quayside.llm.words import WordHashes, gram_hashes

SHINGLE = 3
SIMILARITY = 90
# Slices beyond the number needed, so that a few empty ones don't matter.
SPARE_SLICES = 2
# Shingles indexed in one task; bytes of sets sent on at once.
BLOCK_SHINGLES = 4_000_000
SENT_BYTES = 32_000_000
# Weight of merging against looking up when lists are divided.
MERGE_WEIGHT = 0.01

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: bytes | None, hashes: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    words = text.translate(_LOWER).split() if text else []
    return np.unique(gram_hashes(hashes.of(words), min(shingle, max(len(words), 1))))


def _least_overlap(size: int, similarity: int) -> int:
    return -(-similarity * size // 100)


def slice_keys(found: np.ndarray, similarity: int) -> np.ndarray:
    """Keys of the slices of a shingle set; any two different linked sets have one in common.

    Sizes fall into classes so that linked sets are in the same or in
    neighbouring ones. A set is sliced for its own class and for the one below,
    each time finely enough for the largest set of the class and the next.
    """
    growth = 100 / similarity
    own = int(np.log(len(found)) / np.log(growth))
    keys = []
    for level in (own - 1, own):
        differing = int(2 * growth ** (level + 2) * (100 - similarity) / (100 + similarity))
        if not differing:
            continue  # Sets this small are linked only if they are equal.
        slices = differing + 1 + SPARE_SLICES
        place = (found >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        salt = np.uint64(xxhash.xxh64_intdigest(b"", seed=level + 1))
        keys.append(np.add.reduceat(found, first) ^ salt)
        if slices - len(first) > SPARE_SLICES:
            empty = np.setdiff1d(np.arange(slices, dtype=np.uint64), place)
            keys.append(empty ^ salt)
    return np.concatenate(keys) if keys else found[:0]


def _describe(shingle: int, similarity: int):
    """A Spark function from a text to the size, digest and slice keys of its shingle set."""

    @F.pandas_udf("n long, digest binary, slices array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, hashes, shingle)
                if len(found):
                    keys = slice_keys(found, similarity).view(np.int64)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n", "digest", "slices"])

    return describe


def _send_sets(shingle: int):
    """Each document's shingle set for every bucket and block in which it is indexed or searches."""
    columns = ["bucket", "block", "searches", "number", "shingles"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, rows, size = WordHashes(), [], 0
        for batch in batches:
            for number, digest, buckets, text in zip(batch["number"], batch["digest"], batch["buckets"], batch["text"]):
                found = shingle_set(text, hashes, shingle).tobytes()
                # Another text under the same id has buckets of its own.
                if xxhash.xxh3_128_digest(found) != digest:
                    continue
                for bucket in buckets:
                    own = int.from_bytes(digest[:4], "big") % bucket["blocks"]
                    for block in range(own + 1):
                        rows.append((bucket["bucket"], block, block < own, number, found))
                        size += len(found)
                        if size > SENT_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


class ShingleIndex:
    """Inverted lists over the shingle sets of one block."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.keys, self.starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(self.starts, len(shingles))
        # All lists in one sorted array of (list, member), for binary search.
        self.cells = np.repeat(np.arange(len(self.keys)), np.diff(self.starts)) * len(sets) + self.members

    def similar(self, query: np.ndarray, similarity: int, wanted: np.ndarray) -> np.ndarray:
        """Members among ``wanted`` (a mask) whose similarity to ``query`` reaches the limit, in percent."""
        least = _least_overlap(len(query), similarity)
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        lists = at[self.keys[at] == query]
        if len(lists) < least:
            return lists[:0]
        length = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(length, kind="stable")]
        probed = min(least - 1, int(least / (MERGE_WEIGHT * np.log2(length.max() + 1) + 1)))
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]

        # The lists are sorted runs, which a stable sort merges.
        merged = np.sort(np.concatenate([self.members[self.starts[i] : self.starts[i + 1]] for i in short]), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        found, hits = merged[first], np.diff(np.append(first, len(merged)))
        alive = wanted[found] & (hits >= least - probed)
        found, hits = found[alive], hits[alive]
        for start in range(0, len(long), 32):
            if not len(found):
                break
            probes = long[start : start + 32, None] * len(self.sizes) + found
            place = np.minimum(np.searchsorted(self.cells, probes), len(self.cells) - 1)
            hits = hits + (self.cells[place] == probes).sum(axis=0)
            alive = hits + max(len(long) - start - 32, 0) >= least
            found, hits = found[alive], hits[alive]
        return found[(100 + similarity) * hits >= similarity * (len(query) + self.sizes[found])]


class BlockSearch:
    """Links within one block and from later searches into it; members already connected are not compared again."""

    def __init__(self, docs: list[int], sets: list[np.ndarray], similarity: int):
        self.docs, self.similarity, self.index = docs, similarity, ShingleIndex(sets)
        self.group = np.arange(len(docs))
        members = {i: [i] for i in range(len(docs))}
        self.links = []
        for i, query in enumerate(sets):
            wanted = self.group != self.group[i]
            wanted[:i] = False
            for other in self.index.similar(query, similarity, wanted).tolist():
                a, b = int(self.group[i]), int(self.group[other])
                if a != b:
                    self.links.append((docs[i], docs[other]))
                    small, large = sorted((a, b), key=lambda g: len(members[g]))
                    self.group[members[small]] = large
                    members[large] += members.pop(small)

    def search(self, doc: int, query: np.ndarray) -> None:
        """Link ``doc`` to one member of each group it reaches."""
        found = self.index.similar(query, self.similarity, np.ones(len(self.docs), bool))
        self.links += [(doc, self.docs[i]) for i in found[np.unique(self.group[found], return_index=True)[1]]]


def _search_blocks(similarity: int):
    """Rows arrive sorted by bucket and block, those to be indexed before those that only search."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> pd.DataFrame:
            links = block.links if block else BlockSearch(docs, sets, similarity).links if len(docs) > 1 else []
            return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

        current, docs, sets, block = None, [], [], None
        for batch in batches:
            for bucket, number, searches, doc, shingles in batch.itertuples(index=False, name=None):
                if (bucket, number) != current:
                    if current:
                        yield found()
                    current, docs, sets, block = (bucket, number), [], [], None
                if not searches:
                    docs.append(doc)
                    sets.append(np.frombuffer(shingles, np.uint64))
                elif docs:
                    block = block or BlockSearch(docs, sets, similarity)
                    block.search(doc, np.frombuffer(shingles, np.uint64))
        if current:
            yield found()

    return run


def _buckets(sets: DataFrame) -> DataFrame:
    """``digest, buckets``: where each distinct set meets those that agree with it on a slice."""
    # Two digests that shorten to the same number only widen a circle.
    sets = sets.withColumn("set", F.xxhash64("digest"))
    slices = sets.select("set", F.explode("slices").alias("slice"))
    shared = (
        slices.groupBy("slice").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last").drop("last")
    )
    # Shuffled at any size: what slices share grows with the documents.
    meeting = stored(slices.join(shared.hint("merge"), "slice").distinct(), "meetings")
    circles = smallest_reachable(meeting.select(F.col("set").alias("a"), F.col("first").alias("b")))
    members = sets.select("set", "digest", "n").distinct().join(meeting.select("set").distinct(), "set", "left_semi")
    members = members.join(circles, F.col("set") == F.col("node"), "left")
    members = stored(members.select("set", "digest", "n", F.coalesce("root", "set").alias("circle")), "circles")
    small = members.groupBy("circle").agg(F.sum("n").alias("size")).where(F.col("size") <= BLOCK_SHINGLES).select("circle")
    together = members.join(small, "circle").select(
        "digest", F.array(F.struct(F.col("circle").alias("bucket"), F.lit(1).cast("long").alias("blocks"))).alias("buckets")
    )
    scattered = meeting.join(members.join(small, "circle", "left_anti").select("set", "digest", "n"), "set")
    blocks = scattered.groupBy("slice").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    apart = (
        scattered.join(blocks, "slice")
        .groupBy("digest")
        .agg(F.collect_list(F.struct(F.col("slice").alias("bucket"), "blocks")).alias("buckets"))
    )
    return together.unionByName(apart)


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, a
    document's own if it has none. Texts without words, null included, have no
    shingles and no links; a text with fewer than ``shingle`` words is one
    shingle. A row without ``doc_id`` is counted, but links nothing and has no
    component. Rows that share a ``doc_id`` are judged by their own text.
    Repeated rows stay; extra columns are ignored.
    """
    describe = _describe(shingle, similarity)
    sets = stored(
        docs.select("doc_id", describe(F.col("text").cast("binary")).alias("set")).select("doc_id", "set.*"), "shingle-sets"
    )
    known = sets.where("doc_id is not null and n > 0")
    # Sets are numbered for the search for groups: rows that share an id may hold different texts.
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("doc")).withColumn("number", F.monotonically_increasing_id())
    classes = stored(classes, "distinct-sets")
    buckets = small_side(stored(_buckets(known).join(classes, "digest"), "buckets"))
    links = (
        docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("binary").alias("text"))
        .join(buckets, "doc")
        .mapInPandas(_send_sets(shingle), "bucket long, block long, searches boolean, number long, shingles binary")
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block", "searches")
        .mapInPandas(_search_blocks(similarity), "a long, b long")
    )
    roots = smallest_reachable(links)
    rooted = classes.join(roots, F.col("number") == F.col("node"), "left").select("digest", "doc", F.coalesce("root", "number").alias("root"))
    rooted = stored(rooted, "rooted-sets")
    named = stored(rooted.join(rooted.groupBy("root").agg(F.min("doc").alias("group")), "root").select("digest", "group"), "groups")
    return sets.join(small_side(named), "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"),
    )
