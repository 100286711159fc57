"""Removal of word passages that already occur in an earlier document.

A passage is repeated if it has at least ``length`` consecutive words that
also stand in a document with a smaller ``doc_id``. Finding them follows seed
and extend:

1. Every window of ``length`` words picks one anchor, the smallest hash among
   its 5-word grams. Equal windows pick equal anchors, so no repeat is missed,
   and a document has far fewer anchors than windows.
2. Documents are joined on anchors. An anchor that only one text has can't
   lie in a repeat and is dropped. Exact copies count as one text here.
3. Shared anchors are extended both ways, to every window that picked them;
   windows are matched by hash, and each learns its first document.
4. Overlapping matched windows together are the maximal repeats. Their words
   are removed in every document but the first.

No step forms pairs of documents: each row is only compared with the smallest
and largest one of its anchor or window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import stored
from quayside.llm.words import WordHashes, gram_hashes, split_words

LENGTH = 13
GRAM = 5


def _window_anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` words, the smallest hash of the grams inside it."""
    low = gram_hashes(hashes, min(GRAM, length))
    left = length - min(GRAM, length) + 1
    span = 1
    while span < left:
        step = min(span, left - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    return low


def _covered(repeated: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Marks the words that lie in a repeated window; ``repeated`` has one flag per window."""
    edges = np.zeros(n_words + 1, np.int32)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _digest(words: list[bytes]) -> int:
    """Equal for texts with the same words."""
    return xxhash.xxh64_intdigest(b" ".join(words))


def _anchors_of(length: int):
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            texts, found = [], []
            for text in batch["text"]:
                words = split_words(text)
                if len(words) >= length:
                    texts.append(_digest(words))
                    found.append(np.unique(_window_anchors(known.of(words), length)))
            if found:
                sizes = [len(f) for f in found]
                yield pd.DataFrame({
                    "copy": np.repeat(np.array(texts, np.uint64).view(np.int64), sizes),
                    "anchor": np.concatenate(found).view(np.int64),
                })

    return anchors


def _copies_of(length: int):
    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            digests = np.array([_digest(w) for w in words], np.uint64)
            out = pd.DataFrame({"doc_id": batch["doc_id"], "copy": digests.view(np.int64)})
            yield out[[len(w) >= length for w in words]]

    return copies


def _windows_of(length: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            docs, found = [], []
            for doc, text, anchors in zip(batch["doc_id"], batch["text"], batch["_anchors"]):
                words = split_words(text)
                if len(words) >= length:
                    hashes = known.of(words)
                    shared = np.isin(_window_anchors(hashes, length), np.asarray(anchors, np.int64).view(np.uint64))
                    docs.append(doc)
                    found.append(np.unique(gram_hashes(hashes, length)[shared]))
            if found:
                yield pd.DataFrame({
                    "first_doc": np.repeat(np.array(docs, np.int64), [len(f) for f in found]),
                    "window": np.concatenate(found).view(np.int64),
                })

    return windows


def _kept_text(length: int):
    @F.pandas_udf("n_words long, n_removed long, kept_text binary")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts, copies, found in batches:
            rows = []
            for text, copied, repeated in zip(texts, copies, found):
                words = split_words(text)
                total = len(words)
                if copied is not None and total >= length and np.uint64(_digest(words)) in np.asarray(copied, np.int64).view(np.uint64):
                    words = []
                elif repeated is not None and total >= length:
                    windows = gram_hashes(known.of(words), length)
                    gone = _covered(np.isin(windows, np.asarray(repeated, np.int64).view(np.uint64)), length, total)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((total, total - len(words), b" ".join(words)))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return kept


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    ``kept_text`` has the words that remain, joined by one blank. Whether a
    window is repeated is judged on the input, not on what is left. A text
    under ``length`` words keeps all of them. Null and empty texts give an
    empty ``kept_text``; a row without ``doc_id`` stays whole and is no
    earlier document to others; rows with an equal ``doc_id`` are one document
    and don't remove each other's words. Extra columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    known = texts.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())

    copies = stored(known.mapInPandas(_copies_of(length), "doc_id long, copy long"), "text-copies")
    # Read from files, both sides of the next join are shuffled for it, so Spark can split a text with very many copies.
    firsts = stored(copies.groupBy("copy").agg(F.min("doc_id").alias("first_doc")), "first-copies")
    # Rows may share a doc_id, so a document is marked with the texts that are copies.
    copied = (
        copies.join(firsts, "copy")
        .where(F.col("first_doc") < F.col("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("copy").alias("_copied"))
    )

    anchors = known.mapInPandas(_anchors_of(length), "copy long, anchor long")
    # Window functions need each text hashed and each row shuffled once; joining an aggregate back would take both twice.
    same_anchor, same_window = Window.partitionBy("anchor"), Window.partitionBy("window")
    seeds = stored(
        anchors.withColumn("low", F.min("copy").over(same_anchor))
        .withColumn("high", F.max("copy").over(same_anchor))
        .where("low < high")
        .groupBy("copy")
        .agg(F.collect_set("anchor").alias("_anchors"))
        .join(firsts, "copy")
        .groupBy("first_doc")
        .agg(F.array_distinct(F.flatten(F.collect_list("_anchors"))).alias("_anchors")),
        "shared-anchors",
    )

    windows = stored(
        known.join(seeds, F.col("doc_id") == F.col("first_doc"))
        .select("doc_id", "text", "_anchors")
        .mapInPandas(_windows_of(length), "first_doc long, window long"),
        "seeded-windows",
    )
    repeated = (
        windows.withColumn("owner", F.min("first_doc").over(same_window))
        .where("owner < first_doc")
        .groupBy("first_doc")
        .agg(F.collect_list("window").alias("_windows"))
    )
    marks = stored(
        copied.join(
            repeated.withColumnRenamed("first_doc", "doc_id"), "doc_id", "full_outer"
        ).withColumnRenamed("doc_id", "_doc"),
        "repeated-windows",
    )
    return (
        texts.join(marks, F.col("doc_id") == F.col("_doc"), "left")
        .select("doc_id", _kept_text(length)("text", "_copied", "_windows").alias("kept"))
        .select("doc_id", "kept.n_words", "kept.n_removed", F.col("kept.kept_text").cast("string").alias("kept_text"))
    )
