"""Document quality from many weak rules, weighted by how far they agree.

Each rule votes for a document (1), against it (-1) or abstains (0). No rule
has to be right and no label is needed: expectation-maximisation over the
table of distinct vote patterns estimates how accurate every rule is, and a
document's posterior probability of being good replaces "must pass every
rule". All steps are DataFrame operations; only one row of totals per
iteration reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored
from quayside.llm.words import bound, word_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that for was with it as on be by this are at from or an have not "
    "der die das und ist ein eine von mit für auf den dem des nicht sich auch im zu als "
    "le la les et est un une des de du dans pour que qui sur pas par avec au ce il elle "
    "el los las y en una por con para del se su lo como más pero sus al es"
).split()


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the array.

    Window hashes are sorted together with their positions, so equal windows
    become neighbours; the cost stays near-linear for texts of any length.
    """

    def covered(hashes: Column) -> Column:
        def positions(pairs: Column) -> Column:
            last = F.size(pairs) - 1
            twin = F.filter(
                pairs,
                lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"]) | ((i < last) & (F.get(pairs, i + 1)["h"] == p["h"])),
            )
            return F.sort_array(F.transform(twin, lambda p: p["at"]))

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        # Each repeated window adds the words up to the next one's start, three at most.
        count = bound(
            bound(pairs, positions),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(count)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return bound(windows, covered)


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document (``doc_id``) that the rules vote on.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal
    an earlier one; ``n_repeat_words``, words in 3-word windows found twice or
    more; ``n_stop_words``; ``n_capitals``. All are 0 for a null or empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def repeats(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id",
        bound(word_array(text), counted).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, repeats).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.n_stop_words", "n_capitals"
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rules() -> dict[str, Column]:
    """The voting rules over :func:`measures`: 1 for, -1 against, 0 abstains.

    A rule that nearly every text passes only votes against; its silence says
    nothing, so such rules cannot outvote one that has found a fault.
    """

    def vote(against: Column, in_favour: Column | None = None) -> Column:
        chosen = F.when(against, F.lit(-1))
        if in_favour is not None:
            chosen = chosen.when(in_favour, F.lit(1))
        return chosen.otherwise(F.lit(0))

    symbols = _share("n_symbols", "n_words")
    stops = _share("n_stop_words", "n_words")
    repeats = _share("n_repeat_words", "n_words")
    capitals = _share("n_capitals", "word_chars")
    letters = _share("word_chars", "n_words")
    return {
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "stop_words": vote(stops < 0.03, stops > 0.1),
        "repetition": vote(repeats > 0.3),
        "capitals": vote(capitals > 0.3),
        "word_length": vote((letters < 2.5) | (letters > 12)),
        "repeated_lines": vote(F.col("n_dup_lines") >= 5),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents and accuracy of each rule when it votes."""

    good_share: float
    accuracy: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a document is good, from its vote columns."""
        logit = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, p in self.accuracy.items():
            logit = logit + F.col(name) * F.lit(math.log(p / (1 - p)))
        return 1 / (1 + F.exp(-logit))


def fit_votes(votes: DataFrame, names: list[str], rounds: int = 30, tolerance: float = 1e-4) -> VoteModel:
    """Estimate rule accuracies from vote columns by expectation-maximisation.

    The rows are first counted by vote pattern (at most 3 to the number of
    rules), so an iteration costs the same for any corpus. Accuracies stay
    between 0.55 and 0.99: a rule is taken to be better than a coin, and none
    decides alone. With no rows the starting values are returned.
    """
    patterns = stored(votes.groupBy(*names).count(), "vote-patterns").coalesce(1)
    model = VoteModel(0.8, dict.fromkeys(names, 0.8))
    for _ in range(rounds):
        weighed = patterns.withColumn("_p", model.posterior())
        right = {
            n: F.sum(F.when(F.col(n) == 1, F.col("_p")).when(F.col(n) == -1, 1 - F.col("_p")) * F.col("count")) for n in names
        }
        cast = {n: F.sum(F.abs(F.col(n)) * F.col("count")) for n in names}
        row = weighed.agg(
            F.sum("count").alias("all"),
            F.sum(F.col("_p") * F.col("count")).alias("good"),
            *[right[n].alias(f"right_{n}") for n in names],
            *[cast[n].alias(f"cast_{n}") for n in names],
        ).first()
        if not row["all"]:
            return model

        accuracy = {
            n: min(0.99, max(0.55, row[f"right_{n}"] / row[f"cast_{n}"])) if row[f"cast_{n}"] else model.accuracy[n]
            for n in names
        }
        new = VoteModel(min(0.99, max(0.01, row["good"] / row["all"])), accuracy)
        moved = max(abs(new.accuracy[n] - model.accuracy[n]) for n in names)
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, posterior quality and verdict.

    ``base_failed`` marks texts too short or too repetitive to judge (under 50
    words, or over half the words in repeated 3-word windows); they are never
    ``kept``. Others are kept when their ``quality`` is at least 0.5. Null and
    empty texts count as base failures; repeated rows are judged alike; an
    empty table gives an empty result; extra columns are ignored.
    """
    named = rules()
    counted = stored(measures(docs), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    voted = counted.withColumn("base_failed", failed).withColumns(named)
    model = fit_votes(voted.where(~F.col("base_failed")), list(named))
    return voted.withColumn("quality", model.posterior()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
        *named,
    )
