"""Text quality scores from gradient-boosted trees over document statistics.

The statistics describe form, not topic or language: length, variety and
repetition of words, and the shares of kinds of characters. Trees are grown on
histograms of binned statistics and flattened into arrays, so that a batch of
documents walks all trees at once with a few numpy steps per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import fixed_draw
from quayside.llm.words import split_words

# Labelled documents a model is fitted on at most; a fixed draw by document id.
TRAINING_ROWS = 20_000
ACCEPT_SCORE = 0.3

STATISTICS = (
    "words", "word_length", "distinct_words", "stutter", "lines", "distinct_lines",
    "capitals", "digits", "symbols", "bars", "exclamations", "stops", "non_ascii",
)

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=+_\\", b"|", b"!", b".,;:?")


def text_statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of :data:`STATISTICS` for a whole UTF-8 text; null counts as empty."""
    text = text or b""
    words = split_words(text)
    n, lines = max(1, len(words)), text.split(b"\n")
    per_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = max(1, sum(map(len, words)))
    shares = [per_byte[list(c)].sum() / chars for c in _CLASSES]
    return (
        np.log1p(len(words)),
        chars / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        np.log1p(len(lines)),
        len(set(lines)) / len(lines),
        *shares,
        per_byte[128:].sum() / chars,
    )


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], np.float64).reshape(len(texts), len(STATISTICS))


@dataclass(frozen=True)
class TreeModel:
    """Complete binary trees as arrays of shape (trees, nodes); children of i are 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, penalty: float = 2.0
) -> TreeModel:
    """Boost ``trees`` regression trees on the logistic loss of labels ``y`` (0 or 1).

    Without rows every score is 0.5; with one class only, near that class.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, leaves))
    if not len(y):
        return TreeModel(start, feature, threshold, leaf)
    edges = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(e, col, side="left") for e, col in zip(edges, x.T)], axis=1)
    margin = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for f, e in enumerate(edges):
                key = (node - first) * bins + binned[:, f]
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(key, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty) - total_g**2 / (total_h + penalty)
                gain[:, len(e):] = 0
                at = gain.argmax(axis=1)
                value = gain[np.arange(width), at]
                better = value > best
                best[better], cut[better] = value[better], at[better]
                nodes = first + np.flatnonzero(better)
                feature[t, nodes], threshold[t, nodes] = f, e[at[better]] if len(e) else np.inf
            split = np.append(cut, bins)[node - first]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[t, node]] > split)
        g, h = (np.bincount(node - inner, v, leaves) for v in (slope, curve))
        leaf[t] = rate * g / (h + penalty)
        margin += leaf[t, node - inner]
    return TreeModel(start, feature, threshold, leaf)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their id, is never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TreeModel:
    """Fit a model on at most ``rows`` labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is no label).
    """
    known = labels.where(
        F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    ).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = fixed_draw(known, "doc_id", rows)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(_matrix(batch["text"]), columns=list(STATISTICS))
            yield out.assign(doc_id=batch["doc_id"].to_numpy(), quality=batch["quality"].to_numpy())

    schema = ", ".join(f"{name} double" for name in STATISTICS) + ", doc_id long, quality int"
    sample = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(described, schema)
        .toPandas()
        .sort_values(["doc_id", "quality", *STATISTICS])
    )
    return fit_trees(sample[list(STATISTICS)].to_numpy(np.float64), sample["quality"].to_numpy(np.float64))


def quality_score(model: TreeModel):
    """A Spark function from a UTF-8 binary text to its score between 0 and 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(texts)))

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``predicted`` is 1 from a score of 0.3 on. Only the text is scored; null
    texts count as empty and are scored too. Repeated rows score alike, a null
    ``doc_id`` is not held out, and extra columns are ignored.
    """
    score = quality_score(fit_quality(docs, labels))
    return docs.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score(F.col("text").cast("binary")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`score_quality` predicts to be poor; all columns stay."""
    score = quality_score(fit_quality(docs, labels))
    return docs.where(score(F.col("text").cast("binary")) >= ACCEPT_SCORE)
