"""Phrases, shingle groups and source vocabularies against brute force; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.llm import phrase_mining, shingle_join
from quayside.llm.phrase_mining import equal_partitions, mine_phrases
from quayside.llm.shingle_join import similar_documents
from quayside.llm.source_divergence import audit_sources, skyband

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n long, digest string, rank string, code string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus():
    rng = random.Random(11)

    def sentence(n):
        return " ".join(rng.choice(["Red", "red", "Blue", "über", "new york city", "of the", "a|b", "x1"] + list("pqrstuv")) for _ in range(n))

    texts = [". ".join(sentence(rng.randrange(2, 9)) for _ in range(rng.randrange(1, 14))) for _ in range(160)]
    texts += texts[:12] + [t + " tail" for t in texts[10:40]] + [" ".join(t.split()[1:]) for t in texts[30:60]]
    texts += [None, "", " \t\n", "one", "One", "two words", "É É É", "p\x0bq\x0cr\rs", "long " * 40_000]
    rows = [
        (i * 2, t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["hot", "hot", "b", "é", None]), 1, "c", "c", "c")
        for i, t in enumerate(texts)
    ]
    # Two rows share the id of an edited copy and hold other texts.
    shared = [(i * 2, sentence(60), "en", "b", 1, "c", "c", "c") for i in (175, 176)]
    return rows + shared + [rows[5], rows[5], (None, texts[0], "en", "only here", 1, "c", "c", "c"), (900, "", "xx", "empty", 1, "c", "c", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def phrases_by_count(rows, least, top):
    runs = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            runs["und" if lang is None else lang].update(
                tuple(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1)
            )
    for lang, f in runs.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = {
            p[i : i + m] for p, n in frequent.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
            if 100 * n >= 80 * f[p[i : i + m]]
        }
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total, -score


@pytest.mark.parametrize("range_rows, top", [(3_000_000, 2000), (40, 7)])
def test_phrases_match_counted_runs(docs, monkeypatch, range_rows, top):
    monkeypatch.setattr(phrase_mining, "RANGE_ROWS", range_rows)
    found = [tuple(r) for r in mine_phrases(docs, top=top).collect()]
    assert sorted(found) == sorted(phrases_by_count(corpus(), 30, top))
    assert {"new york city", "of the"} <= {r[2] for r in found} and "new york" not in {r[2] for r in found}


def test_quicksort_counts_equal_beginnings():
    rng = np.random.default_rng(2)
    rows = rng.integers(1, 5, (600, 4))
    rows[rng.random(600) < 0.3, 3] = 0
    n = rng.integers(1, 4, 600)
    expected = Counter()
    for row, times in zip(rows.tolist(), n.tolist()):
        for m in (2, 3, 4):
            if row[m - 1]:
                expected[tuple(row[:m])] += times
    assert equal_partitions(list(rows.T), n, 20) == {p: c for p, c in expected.items() if c >= 20}


def groups_by_all_pairs(rows, limit=90):
    sets = []
    for doc, text, *_ in rows:
        words = (text or "").translate(LOWER).encode().split()
        grams = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}
        sets.append((doc, grams))
    group = list(range(len(sets)))
    for i, (a, left) in enumerate(sets):
        for j, (b, right) in enumerate(sets[:i]):
            if left and None not in (a, b) and 100 * len(left & right) >= limit * len(left | right) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc, _) in zip(group, sets):
        least[g] = min(doc, least.get(g, doc)) if doc is not None else None
    return Counter((doc, len(grams), least[g]) for g, (doc, grams) in zip(group, sets))


@pytest.mark.parametrize("block", [4_000_000, 60])
def test_shingle_groups_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    found = Counter(tuple(r) for r in similar_documents(docs).collect())
    assert found == groups_by_all_pairs(corpus())
    assert sum(doc != root for doc, _, root in found) > 20


def test_lists_are_divided_without_losing_members():
    rng = np.random.default_rng(4)
    base = np.arange(1, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 384, replace=False), rng.integers(1000, 10**6, 6, np.uint64)])) for _ in range(90)]
    index = shingle_join.ShingleIndex(sets)
    for query in sets[:20]:
        same = [len(np.intersect1d(query, s)) for s in sets]
        expected = [i for i, n in enumerate(same) if 100 * n >= 90 * (len(query) + len(sets[i]) - n)]
        assert sorted(index.similar(query, 90, np.ones(90, bool)).tolist()) == expected
        assert 1 < len(expected) < 90


def divergence_by_formula(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}

        groups = {s: n for (l, s), n in counts.items() if l == lang}
        p, q = {s: shares(n) for s, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            apart = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            over = sorted((q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t])[:top]
            for part, items in (("pair", apart), ("term", over)):
                yield from ((lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(items, 1))


@pytest.mark.parametrize("top", [50, 3])
def test_source_divergence_matches_its_formula(docs, top):
    found = [tuple(r) for r in audit_sources(docs, min_docs=5, top_terms=top).collect()]
    assert sorted(found) == sorted(divergence_by_formula(corpus(), 5, top))
    assert ("xx", "empty") not in {r[:2] for r in found} and ("en", "only here") in {r[:2] for r in found}


def test_skyband_holds_exactly_the_terms_with_few_dominators():
    rng = np.random.default_rng(6)
    a, b, term = rng.integers(0, 30, 2000), rng.integers(0, 60, 2000), rng.permutation(2000)
    above = [int(((a >= a[i]) & (b <= b[i]) & (term < term[i])).sum()) for i in range(2000)]
    assert sorted(skyband(a, b, term, 5).tolist()) == [i for i, n in enumerate(above) if n < 5]


def test_empty_tables_give_no_rows(nothing):
    for operator in (mine_phrases, similar_documents, audit_sources):
        assert operator(nothing).collect() == []
