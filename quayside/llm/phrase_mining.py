"""Phrases of two to four words that occur together more often than apart.

Every word position starts a suffix, of which up to four words matter. A
multikey three-way quicksort orders suffix pointers word by word: those equal
to the pivot go on to the next word, and the size of such an equal partition is
the number of occurrences of the words read so far. Partitions below the
minimum are abandoned.

Before suffixes leave the task that read them, those whose leading word or
leading word pair is too rare in the whole language are abandoned as well, and
equal ones are merged. The rest is routed by ranges of leading words. Ranges
are cut by volume and may split a frequent beginning anywhere, so no word or
pair has to fit in one task. Only the first and last beginning of a range can
have occurrences elsewhere; their partial sizes are always reported and added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import stored
from quayside.llm.words import WordHashes, gram_hashes

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
# A longer phrase with this share of a phrase's occurrences (in percent) replaces it.
ABSORBED = 80
NO_LANGUAGE = "und"

# Words a task handles at once, distinct words it counts before handing them on, suffixes sorted in one task.
BLOCK_WORDS = 2_000_000
COUNTED_WORDS = 500_000
RANGE_ROWS = 3_000_000
# Bits of a filter for frequent beginnings (8 MB). A fuller filter lets more rare ones through to the sort.
FILTER_BITS = 26

# A-Z are lower-cased. All characters that end a piece become full stops, which then stand as words of their own.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
_STOP = np.uint64(xxhash.xxh64_intdigest(b"."))
_SUFFIX = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


def _tokens(text: bytes) -> list[bytes]:
    return text.translate(_PIECES).replace(b".", b" . ").split()


def _lang_hash(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang.encode(), seed=1))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each word per language, with its code; a row without a word holds the language's total."""

    def rows() -> pd.DataFrame:
        parts = []
        for lang, counts in held.items():
            counts.pop(b".", None)
            words = list(counts)
            codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) ^ _lang_hash(lang)
            parts.append(pd.DataFrame({"lang": lang, "word": words, "code": codes.view(np.int64), "n": list(counts.values())}))
            parts.append(pd.DataFrame({"lang": [lang], "word": [None], "code": [0], "n": [sum(counts.values())]}))
        return pd.concat(parts, ignore_index=True)

    held = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, Counter()).update(_tokens(text))
        if sum(map(len, held.values())) > COUNTED_WORDS:
            yield rows()
            held = {}
    if held:
        yield rows()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Word codes of many texts in a row; 0 ends each piece. A code stands for a word in its language."""
    hashes, parts, size = WordHashes(), [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            codes = hashes.of(_tokens(text))
            parts += [np.where(codes == _STOP, np.uint64(0), codes ^ _lang_hash(lang)), np.zeros(1, np.uint64)]
            size += len(codes)
            if size >= BLOCK_WORDS:
                yield np.concatenate(parts)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def _filter_of(keys: DataFrame, key: str) -> np.ndarray:
    """A bit table with the slot of every ``key`` set; at most 2**FILTER_BITS bits reach the driver."""
    slot = F.col(key).bitwiseAND((1 << FILTER_BITS) - 1)
    found = (
        keys.groupBy(F.shiftright(slot, 5).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({key} & 31 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def _in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (table[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def _word_pairs(codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next one are both frequent and in one piece, and a key for those pairs."""
    known = _in_filter(words, codes) & (codes != 0)
    joined = known[:-1] & known[1:]
    return joined, gram_hashes(codes, 2)[joined]


def _count_pairs(words: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes in _blocks(batches):
            keys, n = np.unique(_word_pairs(codes, words)[1], return_counts=True)
            yield pd.DataFrame({"pair": keys.view(np.int64), "n": n})

    return run


def _suffixes(words: np.ndarray, pairs: np.ndarray):
    """Suffixes that begin with a frequent pair, cut where the next pair is rare; equal ones of a block are merged."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes in _blocks(batches):
            joined, keys = _word_pairs(codes, words)
            joined[joined] = _in_filter(pairs, keys)
            padded = np.concatenate([codes, np.zeros(MAX_WORDS, np.uint64)]).view(np.int64)
            follows = np.concatenate([joined, np.zeros(MAX_WORDS, bool)])
            at = np.flatnonzero(joined)
            goes_on, columns = np.ones(len(at), bool), [padded[at]]
            for i in range(1, MAX_WORDS):
                goes_on = goes_on & follows[at + i - 1]
                columns.append(np.where(goes_on, padded[at + i], 0))
            table = np.stack(columns)[:, np.lexsort(columns[::-1])]
            first = np.flatnonzero(np.concatenate([[True], (table[:, 1:] != table[:, :-1]).any(axis=0)])) if len(at) else at
            n = np.diff(np.append(first, len(at)))
            yield pd.DataFrame(dict(zip(_SUFFIX, table[:, first])) | {"n": n})

    return run


def equal_partitions(words: list[np.ndarray], n: np.ndarray, least: int) -> dict[tuple, int]:
    """Multikey three-way quicksort of suffix pointers: word sequences of two or more words and their counts.

    ``words[d]`` holds word d of each suffix (0: none), ``n`` how often the
    suffix occurs. Partitions with fewer than ``least`` occurrences are abandoned.
    """
    found, stack = {}, [((), np.arange(len(n)))]
    while stack:
        prefix, pointers = stack.pop()
        if n[pointers].sum() < least:
            continue
        keys = words[len(prefix)][pointers]
        pivot = keys[len(keys) // 2]
        equal = keys == pivot
        if not equal.all():
            stack.append((prefix, pointers[keys < pivot]))
            stack.append((prefix, pointers[keys > pivot]))
            pointers = pointers[equal]
        size = int(n[pointers].sum())
        if pivot == 0 or size < least:
            continue
        longer = (*prefix, int(pivot))
        if len(longer) > 1:
            found[longer] = size
        if len(longer) < len(words):
            stack.append((longer, pointers))
    return found


def _range_ends(words: list[np.ndarray], n: np.ndarray) -> dict[tuple, int]:
    """Sizes of all beginnings of the first and the last suffix of a range."""
    ends = {}
    for pick in (np.min, np.max):
        rows, prefix = np.arange(len(n)), ()
        for column in words:
            word = pick(column[rows])
            rows, prefix = rows[column[rows] == word], (*prefix, int(word))
            if word == 0:
                break
            if len(prefix) > 1:
                ends[prefix] = int(n[rows].sum())
    return ends


def _sort_ranges(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [[batch[c].to_numpy() for c in (*_SUFFIX, "n")] for batch in batches if len(batch)]
        if parts:
            *words, n = (np.concatenate(column) for column in zip(*parts))
            found = equal_partitions(words, n, least) | _range_ends(words, n)
            yield pd.DataFrame({"codes": [list(c) for c in found], "n": list(found.values())})

    return run


def frequent_phrases(texts: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """``codes, n`` for every run of two to ``MAX_WORDS`` words that occurs ``least`` times or more."""
    words = _filter_of(vocabulary, "code")
    pairs = texts.mapInPandas(_count_pairs(words), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = _filter_of(pairs.where(F.col("n") >= least), "pair")
    schema = ", ".join(f"{c} long" for c in (*_SUFFIX, "n"))
    suffixes = stored(texts.mapInPandas(_suffixes(words, pairs), schema), "suffixes")
    ranges = suffixes.count() // RANGE_ROWS + suffixes.sparkSession.sparkContext.defaultParallelism
    return (
        suffixes.repartitionByRange(ranges, *_SUFFIX)
        .mapInPandas(_sort_ranges(least), "codes array<long>, n long")
        .groupBy("codes")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``cut``: score, place and part counts of the cut at which each phrase holds together least."""

    def part(name: str) -> DataFrame:
        return counts.select(F.col("codes").alias(f"{name}_part"), F.col("n").alias(name))

    joint = F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
    score = F.call_function("div", joint, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    return (
        phrases.select("codes", "n", F.explode(F.expr("sequence(1, size(codes) - 1)")).alias("k"))
        .withColumn("l_part", F.expr("slice(codes, 1, k)"))
        .withColumn("r_part", F.expr("slice(codes, k + 1, size(codes) - k)"))
        .join(part("l"), "l_part")
        .join(part("r"), "r_part")
        .groupBy("codes", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )


def _absorbed(phrases: DataFrame) -> DataFrame:
    """The phrases that mostly occur inside one longer phrase."""
    starts = "flatten(transform(sequence(2, size(codes) - 1), m -> transform(sequence(1, size(codes) - m + 1), i -> slice(codes, i, m))))"
    inner = (
        phrases.where(F.size("codes") > 2)
        .select(F.explode(F.expr(starts)).alias("codes"), F.col("n").alias("longer"))
        .groupBy("codes")
        .agg(F.max("longer").alias("longer"))
    )
    return phrases.join(inner, "codes").where(100 * F.col("longer") >= ABSORBED * F.col("n")).select("codes")


def mine_phrases(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The first ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has two to four words of one piece of text and ``a`` >= ``least``
    occurrences. ``score`` is its lowest ratio of joint to separate occurrences
    (2,000,000 a / (l + r)) over all places to cut it in two; ``l`` and ``r``
    are the counts of the parts at that cut, ``n`` all words of the language.
    Phrases that mostly occur inside a longer one are left out.

    Null texts are empty, a null language counts as ``und``. Repeated rows
    count each time; extra columns are ignored; no documents give no rows.
    Words are compared by 64-bit hashes.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    words = stored(
        texts.mapInPandas(_count_words, "lang string, word binary, code long, n long")
        .groupBy("lang", "word", "code")
        .agg(F.sum("n").alias("n"))
        .where(F.col("word").isNull() | (F.col("n") >= least)),
        "words",
    )
    vocabulary = words.where("word is not null")
    phrases = stored(frequent_phrases(texts, vocabulary, least), "phrases")
    counts = phrases.unionByName(vocabulary.select(F.array("code").alias("codes"), "n"))
    scored = _weakest_cut(phrases, counts).join(_absorbed(phrases), "codes", "left_anti")
    langs = vocabulary.select(F.col("code").alias("first"), "lang")
    scored = stored(scored.withColumn("first", F.col("codes")[0]).join(langs, "first").drop("first"), "scored-phrases")

    # Slices of a language are cut first, so that no task ranks all its phrases. Ties stay until phrases are spelled out.
    best = [F.desc("cut.score"), F.desc("n")]
    for group in (["lang", F.pmod(F.xxhash64("codes"), F.lit(256))], ["lang"]):
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("place") <= top)
    spelled = (
        scored.select("*", F.posexplode("codes").alias("at", "code"))
        .join(vocabulary.select("code", "word"), "code")
        .groupBy("lang", "codes", "n", "cut")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
        .withColumn("phrase", F.concat_ws(" ", "words.word"))
    )
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    return (
        spelled.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"),
            "cut.l", "cut.r", F.col("total").alias("n"), "cut.score",
        )
    )
