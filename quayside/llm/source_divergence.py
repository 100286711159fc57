"""How the vocabulary of each source differs from the rest of its language.

Every (lang, source) group gets a smoothed share of each term that at least
``MIN_DOCS`` documents of the language hold. Two reports come from these
shares: how far each pair of sources lies apart, and the terms that a source
uses most beyond its language.

The second is a top-k over all terms of all groups. A term ranks behind
another one for certain if the other is at least as frequent in the group, at
most as frequent in the language and earlier in UTF-8 order: the other
*dominates* it. Terms with k or more dominators can't be among the first k, so
each task drops them from what it holds (its skyband) before anything is
shuffled. The skybands are then merged and ranked exactly, and no group ever
has to fit in one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import small_side, stored

MIN_DOCS = 30
TOP_TERMS = 50
# Distinct entries a task counts before it hands them on; shares compared at once in one task.
COUNTED_TERMS = 500_000
MATRIX_CELLS = 8_000_000

# Letters and all characters beyond ASCII make up terms; A-Z are lower-cased, everything else separates.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group; a row without a term for each group itself."""

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            columns = {
                "lang": pa.repeat(lang, len(n) + 1),
                "source": pa.repeat(source, len(n) + 1),
                "term": pa.array([None, *n], pa.binary()),
                "n": pa.array([0, *n.values()], pa.int64()),
                "docs": pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    held, size = {}, 0
    for batch in batches:
        # One group after the other: its counters then stay in the processor's cache.
        texts = defaultdict(list)
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            texts[lang, source].append(text)
        for group, members in texts.items():
            n, docs = held.setdefault(group, (Counter(), Counter()))
            size -= len(n)
            for text in members:
                terms = text.translate(_TERM_BYTES).split()
                n.update(terms)
                docs.update(set(terms))
            size += len(n)
            if size > COUNTED_TERMS:
                yield from rows()
                held, size = {}, 0
    yield from rows()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in thousand-millionths; decimals keep products beyond 64 bits exact."""
    top = (count + 5).cast("decimal(28,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, (total + 5 * terms).cast("decimal(28,0)"))


def skyband(group_count: np.ndarray, lang_count: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms with fewer than ``k`` dominators.

    Candidates come in an order in which dominators stand first. Whoever has k
    dominators has k of them in the skyband, so comparing with it is enough.
    """
    order = np.lexsort((term, lang_count, -group_count))
    keep = order[:0]
    for at in range(0, len(order), 512):
        rows = order[at : at + 512]
        for rivals in (keep, rows):
            above = (
                (group_count[rivals] >= group_count[rows, None])
                & (lang_count[rivals] <= lang_count[rows, None])
                & (term[rivals] < term[rows, None])
            ).sum(axis=1)
            if rivals is keep:
                rows, above = rows[above < k], above[above < k]
                before = above
        keep = np.concatenate([keep, rows[before + above < k]])
    return keep


def _skybands(k: int):
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        # Ranks stand for terms: byte order is what UTF-8 order means.
        rows = rows.assign(place=np.unique(rows["term"].to_numpy(), return_inverse=True)[1])
        parts = [
            part.iloc[skyband(part["n"].to_numpy(), part["lang_n"].to_numpy(), part["place"].to_numpy(), k)]
            for _, part in rows.groupby(["lang", "source"], sort=False)
        ]
        return pd.concat(parts, ignore_index=True).drop(columns="place")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, reduced = [], 0, 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size > 2 * reduced + 100_000:
                held = [reduce(pd.concat(held, ignore_index=True))]
                size = reduced = len(held[0])
                if size > COUNTED_TERMS:
                    yield held[0]
                    held, size, reduced = [], 0, 0
        if held:
            yield reduce(pd.concat(held, ignore_index=True))

    return run


def _distances(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over one block of its terms."""
    groups = groups.sort_values("source", ignore_index=True)
    column, names = pd.factorize(terms["term"])
    share = np.repeat(groups["unseen"].to_numpy()[:, None], len(names), axis=1)
    share[pd.Index(groups["source"]).get_indexer(terms["source"]), column] = terms["p"]
    apart = [np.abs(share - own).sum(axis=1) for own in share]
    size = len(groups)
    table = {
        "lang": key[0],
        "source": np.repeat(groups["source"].to_numpy(), size),
        "item": np.tile(groups["source"].to_numpy(), size),
        "value": np.concatenate(apart),
    }
    return pd.DataFrame(table)[~np.eye(size, dtype=bool).ravel()]


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows ``lang, source, part, item, value, rank`` over ``docs`` (lang, source, text).

    ``part`` is ``pair`` (item: another source of the language, value: their
    distance) or ``term`` (item: a term the source overuses, value: by how
    much; the first ``top_terms``). Ranks follow falling values, ties the
    UTF-8 order of items.

    Null texts, languages and sources count as empty ones. Groups without
    terms take part in pairs. Repeated rows count each time; extra columns are
    ignored; no documents give no rows.
    """
    spark = docs.sparkSession
    plain = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    counts = stored(
        plain.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
        # Tasks have counted their own terms already, so rows are not merged again before they are dealt out.
        .repartition("lang", "source", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "term-counts",
    )
    kept = stored(
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "frequent-terms",
    )
    used = stored(counts.drop("docs").join(small_side(kept), ["lang", "term"]), "kept-terms")
    groups = (
        counts.where("term is null")
        .select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms")), "lang", "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
        .withColumn("blocks", F.ceil((F.col("terms") * F.col("sources") + 1) / MATRIX_CELLS))
    )
    groups = stored(groups, "groups")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", "blocks",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    over = (
        shares.where("p > q")
        .select("lang", "source", "term", "n", "lang_n", (F.col("p") - F.col("q")).alias("value"))
        .mapInPandas(_skybands(top_terms), "lang string, source string, term binary, n long, lang_n long, value long")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value")
    )
    unseen = groups.where("terms > 0").select(
        "lang", "source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("unseen"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    ).unionByName(groups.where("terms = 0").selectExpr("lang", "source", "0L unseen", "0L block"))
    pairs = (
        shares.select("lang", "source", "term", "p", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
        .groupBy("lang", "block")
        .cogroup(unseen.groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (
        pairs.unionByName(over)
        .withColumn("rank", ranked)
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )
