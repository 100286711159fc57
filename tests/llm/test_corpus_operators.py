"""Corpus operators against brute force on small texts built here; all texts are made up for the tests."""

import hashlib
import random
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import benchmark_leaks, license_scan, line_spread, quality_trees, quality_votes, repeated_passages
from quayside.llm import simhash_groups, source_mix, web_archive
from quayside.llm.article_text import extract_articles, judge_alone, main_text, text_blocks
from quayside.llm.links import smallest_reachable
from quayside.llm.words import split_words

DOCS = "doc_id long, text string, source string, n_words string, label string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def corpus():
    """Unrelated texts, copies, edited copies, shared passages and odd rows."""
    rng = random.Random(7)
    base = [prose(rng, rng.randrange(20, 120)) for _ in range(40)]
    passage = prose(rng, 30)
    texts = base + base[:5] + [t + " end" for t in base[5:15]] + [f"{prose(rng, 20)} {passage}\n{prose(rng, 9)}" for _ in range(8)]
    texts += [None, "", "   \n\t", "one", "w1 w2", "é " * 40, "x " * 30_000]
    rows = [(i * 3, t, f"s{i % 4}" if i % 9 else None, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_a_window_scan(docs):
    first, expected = {}, {}
    for doc, text, *_ in sorted(set(corpus()), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        expected[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(rows) == len(corpus())
    assert sum(r.n_removed for r in rows) > 500
    for r in rows:
        assert (r.n_words, r.n_removed, r.kept_text) == expected[r.doc_id]


def test_a_copy_does_not_remove_other_text_under_its_id(spark):
    rng = random.Random(5)
    old, new = prose(rng, 40), prose(rng, 40)
    df = spark.createDataFrame([(1, old), (2, old), (2, new), (2, f"{new} {old}")], "doc_id long, text string")
    out = sorted((r.doc_id, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeated_passages(df).collect())
    assert out == sorted([(1, 0, old), (2, 40, ""), (2, 0, new), (2, 40, new)])


def test_texts_are_searched_for_anchors_once(spark, docs, monkeypatch):
    searched, anchors_of = spark.sparkContext.accumulator(0), repeated_passages._anchors_of

    def counting(length):
        def anchors(batches):
            for batch in batches:
                searched.add(len(batch))
                yield from anchors_of(length)(iter([batch]))

        return anchors

    monkeypatch.setattr(repeated_passages, "_anchors_of", counting)
    repeated_passages.remove_repeated_passages(docs).collect()
    assert searched.value == docs.where("text IS NOT NULL").count()


@pytest.mark.parametrize("bucket_rows", [20_000, 4])
def test_near_duplicate_groups_match_all_pairs(docs, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash_groups, "BUCKET_ROWS", bucket_rows)
    rows = simhash_groups.near_duplicate_groups(docs).collect()
    codes = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {d: d for d in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if group[a] < group[b] and (codes[a] ^ codes[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    assert {r.doc_id: r.component_id for r in rows} == group
    assert codes[3 * 63] == 0 and len(set(group.values())) < len(codes) - 5


def test_dense_clusters_are_linked_without_listing_all_pairs():
    rng = np.random.default_rng(3)
    codes = np.unique(np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64) | np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64))
    codes = codes[np.argsort(simhash_groups.gray_rank(codes))]
    a, b = simhash_groups.bucket_links(codes, np.zeros(len(codes), np.int64), 4)
    assert len(a) == len(codes) - 1 and set(b.tolist()) == {0}


def test_long_chains_reach_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (7, 7)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {9: 5}


def test_one_document_of_each_group_stays(docs):
    kept = simhash_groups.one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in simhash_groups.near_duplicate_groups(docs).collect()}
    assert sorted(ids) == sorted(groups)


def test_a_copy_does_not_take_other_texts_under_its_id_along(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (None, a), (2, None)]
    kept = simhash_groups.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([(1, a), (2, b), (3, c), (None, a), (2, None)], key=str)


def test_pipeline_keeps_clashing_columns_and_rows_with_shared_ids(spark, scratch, nothing):
    rng = random.Random(9)
    schema = "doc_id long, text string, lang string, source string, n_chars long, Size string, source_size int, target int, taken int, n_lines_removed int"
    texts = [". ".join(" ".join(rng.choice(["the", "of", "and", *(f"{c}ing" for c in "bcdfghklmnprstw")]) for _ in range(12)) for _ in range(15)) for _ in range(60)]
    texts += [texts[0], None, "", "the " * 30_000]
    rows = [(i // 2, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "own", 1, 2, 3, 4) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[5] + " more", "en", "s1", 0, "own", 1, 2, 3, 4)]
    for folder, documents in (("full", rows), ("empty", [])):
        root = f"{scratch}/{folder}"
        spark.createDataFrame(documents, schema).write.parquet(f"{root}/documents.parquet")
        labels = [(r[0], int(r[0] % 5 > 0)) for r in documents[::2] if r[0] is not None]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
        spark.createDataFrame([(1, "one two three four five six")] if documents else [], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        out = corpus_pipeline.run(spark, root)
        assert out.columns == [*schema.replace(",", "").split()[::2], "mix_size", "mix_source_size", "mix_target", "mix_taken"]
        found = out.collect()
        assert all((r["Size"], r.source_size, r.target, r.taken, r.n_lines_removed) == ("own", 1, 2, 3, 4) for r in found)
        assert bool(found) == bool(documents)


def test_widespread_lines_keep_their_first_place(spark):
    rows = [(i, f"Subscribe now \nown line {i}\n\nSubscribe now", f"site{i % 12}") for i in range(24)]
    rows += [(100, "few sites\nkept", "a"), (101, "few sites", "b"), (102, None, "c"), (103, "Subscribe now", None)]
    out = {r.doc_id: r for r in line_spread.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0].text == "Subscribe now \nown line 0\n" and out[0].n_lines_removed == 1
    assert all(out[i].text == f"own line {i}\n" for i in range(1, 24))
    assert out[100].text == "few sites\nkept" and out[102].text is None and out[103].text == ""


def test_sites_near_the_threshold_are_counted_exactly(spark):
    rows = [(i, "on nine", f"s{i % 9}") for i in range(40)] + [(100 + i, "on ten", f"s{i % 10}") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    removed = [r.doc_id for r in line_spread.remove_widespread_lines(df).collect() if r.n_lines_removed]
    assert sorted(removed) == list(range(101, 140))


def test_text_measures_match_plain_counting(docs):
    texts = dict((r[0], r[1] or "") for r in corpus())
    for r in quality_votes.judge_quality(docs).collect():
        words = texts[r.doc_id].split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))


def test_votes_separate_marked_up_noise_from_prose(spark):
    rng = random.Random(1)
    words = ["the", "and", "of", "river", "stone", "bridge", "under", "morning", "to", "in"] + [f"term{i}" for i in range(60)]
    good = [(i, " ".join(rng.choice(words[: 10 + rng.randrange(60)]) for _ in range(150))) for i in range(80)]
    noise = [(1000 + i, " ".join(f"t{rng.randrange(900)}{rng.choice(['***', '%%%', '&&&'])}" for _ in range(150))) for i in range(12)]
    rows = quality_votes.judge_quality(spark.createDataFrame(good + noise, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id < 1000) for r in rows if not r.base_failed)


def test_trees_learn_a_rule_and_hold_out_a_fifth(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) if i % 3 else "! ".join(prose(rng, 60).upper().split())) for i in range(600)] + [(9_999, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, None)], "doc_id long, quality int")
    out = quality_trees.score_quality(df, labels).collect()
    held = [r for r in out if r.held_out and r.doc_id < 600]
    assert 60 < len(held) < 180 and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(0 <= r.score <= 1 for r in out) and len(out) == 601
    unlabelled = quality_trees.score_quality(df, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_leaks_match_a_search_of_every_window(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, rng.randrange(15, 50))) for i in range(30)] + [(90, None), (91, ""), (92, "three word item")]
    rows = []
    for i in range(60):
        words = prose(rng, 80).split()
        leak = items[i % 30][1].split()
        if i % 4 == 1:
            leak[len(leak) // 2] = "changed"
        rows.append((i, " ".join(words[:40] + (leak if i % 2 else []) + words[40:])))
    rows += [(100, items[0][1].upper() + "!"), (101, None), (102, "a three word item here")]
    shingles = lambda words: Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    expected = {(102, 92)}
    for doc, text in rows[:61]:
        words = benchmark_leaks._plain_words(text.encode())
        for item, wanted in items[:30]:
            w = wanted.encode().split()
            best = max(benchmark_leaks.weighted_similarity(shingles(w), shingles(words[i : i + len(w)])) for i in range(max(1, len(words) - len(w) + 1)))
            if best >= 0.8:
                expected.add((doc, item))
    df, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(df, benchmark).collect()}
    assert found == expected and len(found) > 15
    clean = {r.doc_id for r in benchmark_leaks.without_leaks(df, benchmark).collect()}
    assert clean == {r[0] for r in rows} - {d for d, _ in found}


def test_item_index_visits_few_items_and_finds_all_within_the_radius():
    rng = np.random.default_rng(9)
    index = benchmark_leaks.ItemIndex(5, [(i, rng.integers(0, 2**63, 50).astype(np.uint64)) for i in range(5000)], benchmark_leaks.RADIUS)
    visited = 0
    for code in index.codes[:200].tolist():
        for bit in rng.choice(64, benchmark_leaks.RADIUS, replace=False).tolist():
            code ^= 1 << bit
        distance = np.bitwise_count(index.codes ^ np.uint64(code))
        assert index.within(code).tolist() == np.flatnonzero(distance <= benchmark_leaks.RADIUS).tolist()
        visited += len(index.visited(code))
    assert visited < 0.05 * 200 * 5000


def test_long_benchmarks_are_searched_in_passes(spark, monkeypatch):
    rng = random.Random(21)
    items = [(i, prose(rng, 30)) for i in range(20)]
    df, benchmark = spark.createDataFrame(items, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(benchmark_leaks, "PASS_BYTES", 900)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(df, benchmark).collect()} == {(i, i) for i in range(20)}


def test_licenses_from_notices_and_wrapped_full_texts(spark):
    full = "\n".join(s.replace(" to ", " to\n  ") + "." for i, s in license_scan.SENTENCES if i.startswith("Mit") and "Notice" not in i[:9] or i == "MitNoticeKept")
    rows = [(1, full), (2, "Some prose.\nReleased under the MIT License."), (3, None), (4, ""), (5, "Licensed under the Foo License"), (6, "ALL RIGHTS\nRESERVED")]
    out = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].licenses == out[2].licenses == ["MIT"]
    assert out[1].sentence_ids == ["MitGrant", "MitNoticeKept"]
    assert out[3].licenses == out[4].licenses == out[5].licenses == [] and out[5].n_unknown == 1
    assert out[6].licenses == ["all-rights-reserved"]


def test_licenses_named_in_tags_sentences_and_titles(spark):
    cases = [
        ("// SPDX-License-Identifier: MIT", ["MIT"], 0),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], 0),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], 0),
        ("License: ISC", ["ISC"], 0),
        ("License: MIT or Apache-2.0", ["Apache-2.0", "MIT"], 0),
        ("License plates at MIT.", [], 1),
        ("Foo is released under the MIT license.", ["MIT"], 0),
        ("Distributed under the terms of the MIT License. See below.", ["MIT"], 0),
        ("You may use it under the GNU Lesser General Public License.", ["LGPL"], 0),
        ("Our code is under GPLv3.", ["GPL-3.0"], 0),
        ("        Apache License\n   Version 2.0, January 2004\n", ["Apache-2.0"], 0),
        ("It is not released under the MIT license.", [], 1),
        ("They study under a teacher at MIT.", [], 0),
        ("Ask us for a license.", [], 1),
        ("Data under CC0.", ["CC0-1.0"], 0),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.n_unknown) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {i: (names, unknown) for i, (_, names, unknown) in enumerate(cases)}


def test_short_items_do_not_remove_unrelated_documents(spark):
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "a question of six words here")], "item_id long, text string")
    rows = [(1, "We flew to Paris in the spring."), (2, "Paris!"), (3, "In Paris: a question of six words here"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1), (3, 1), (3, 2)}
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()} == {1, 4, 5}


@pytest.mark.parametrize(("width", "gap"), [(60, "\n\n"), (72, "\n\n"), (36, "\n"), (1, "\n \n\n")])
def test_licenses_are_found_however_they_are_wrapped(spark, width, gap):
    wording = dict(license_scan.SENTENCES)
    full = gap.join(line for i in ("MitGrant", "MitNoticeKept") for line in textwrap.wrap(f"{wording[i]}.", width, break_long_words=False))
    row = license_scan.scan_licenses(spark.createDataFrame([(1, f"Some prose.\n{full}\nThe end.")], "doc_id long, text string")).first()
    assert (row.licenses, row.sentence_ids, row.n_unknown) == (["MIT"], ["MitGrant", "MitNoticeKept"], 0)


def test_targets_share_excess_by_weight():
    assert source_mix.capped_targets([100, 100, 100], [5, 2, 1], 300) == [187.5, 75.0, 37.5]
    assert source_mix.capped_targets([10, 100, 100], [5, 2, 1], 210) == [30.0, 120.0, 60.0]
    assert source_mix.capped_targets([0, 0], [5, 2], 0) == [0.0, 0.0]


def test_routing_prefers_unrepeated_words():
    flow = source_mix.route_words({0: 100, 1: 50, 2: 100}, {0: [0], 1: [0, 1], 2: [1]}, {0: 150, 1: 100})
    used = defaultdict(int)
    for (p, _), n in flow.items():
        used[p] += n
    assert used == {0: 100, 1: 50, 2: 100}
    assert sum(n for (_, s), n in flow.items() if s == 0) == 150


def test_routing_costs_no_more_than_exhaustive_search():
    rng = random.Random(4)
    cost = lambda used, size: sum(max(0, used - k * size) for k in (1, 2))
    for _ in range(60):
        sizes = {p: rng.randrange(1, 4) for p in range(3)}
        members, quota = {0: [0], 1: [0, 1], 2: [1]}, {0: rng.randrange(6), 1: rng.randrange(6)}
        flow = source_mix.route_words(sizes, members, quota)
        used = {p: sum(n for (q, _), n in flow.items() if q == p) for p in sizes}
        best = min(
            ((-(a + b + c + d), cost(a, sizes[0]) + cost(b + c, sizes[1]) + cost(d, sizes[2]))
             for a in range(quota[0] + 1) for b in range(quota[0] - a + 1) for d in range(quota[1] + 1) for c in range(quota[1] - d + 1)
             if a <= 3 * sizes[0] and b + c <= 3 * sizes[1] and d <= 3 * sizes[2]),
        )
        assert (-sum(used.values()), sum(cost(used[p], sizes[p]) for p in sizes)) == best


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(1, 60)), "abc"[min(i % 9, 2)]) for i in range(2000)] + [(5000, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r.doc_id: r for r in source_mix.mix_sources(df).collect()}
    assert first == {r.doc_id: r for r in source_mix.mix_sources(df.repartition(5)).collect()}
    for s in "abc":
        own = [first[i] for i, _, source in rows if source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r.size for r in own)
    lists = spark.createDataFrame([(1, "a b", ["x", "y"]), (2, "c", ["y"]), (3, "d", []), (4, "e", None)], "doc_id long, text string, source array<string>")
    assert source_mix.mix_sources(lists).count() == 4


def test_mixed_documents_keep_every_row_the_mix_takes(spark):
    rows = [(None, "a b c", "x"), (None, "d e", "x"), (7, "f g h i", "x"), (7, "j", "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert sorted((r.text, r.taken) for r in out) == [("a b c", 3), ("d e", 2), ("f g h i", 4), ("j", 1)]


def test_articles_lose_page_furniture():
    page = (
        "<!DOCTYPE html><head><title>no</title><script>if (a<b) '</p>'</script></head><header>Site</header>"
        "<nav><a href='/'>Home</a></nav><div class='cookie-banner'>We use cookies</div>"
        "<article><h1>T&eacute;st</h1><p class=x>One <b>bold</b>\n  line<p>Next &lt;tag&gt;<br>here"
        "<aside>see also</aside><form>mail</form><!-- <p>no</p> --><div id=comments><p>Reader</div></article><footer>(c)</footer>"
    )
    assert main_text(page) == "Tést\nOne bold line\nNext <tag> here"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article>{}</article></div>",
    "<div class='layout with-sidebar'><main>{}</main></div>",
    "<div class='layout sidebar'><div id=related><article>More</article></div><main class=widget>{}</main></div>",
    "<main><article class='post has-comments'>{}</article><div class=comment-list><article>Me too</article></div></main>",
    "<main><h1></h1><article class='post sponsored'>{}</article></main>",
    "<div class='content-sidebar-wrap'><div class=entry>{}</div></div>",
])
def test_layout_names_do_not_hide_the_article(page):
    sentence = "It was the end of the day and all of the boats were on their way to the harbour in the bay."
    furniture = f"<div class='cookie-banner'>{sentence}</div><span class=ad>Buy</span><section id=comments><p>Reader</p></section>"
    assert main_text(page.format(f"<p>{sentence}</p>{furniture}")) == sentence


def test_short_blocks_follow_their_nearest_neighbours():
    sentence = "It was the end of the day and all of the boats were on their way to the harbour in the bay."
    page = f"<div><p>{sentence}</p><p>So it goes.</p><p>{sentence}</p></div><ul><li><a href=a>One</a><li>two<li><a href=b>Three</a></ul>"
    assert main_text(page).split("\n") == [sentence, "So it goes.", sentence]


PAGES = "page_id long, url string, html string"


def test_articles_without_marked_areas_are_found_in_any_language():
    # Sentences made up for the test; Russian has no stop words here, so length and links must do.
    russian = "Весной суда стояли на рейде, и портовые краны работали без перерыва до самого позднего вечера."
    english = "The ships lay at anchor in the spring, and all of the cranes in the port worked until it was late."
    for prose_ in (russian, english):
        page = f"<body><div><a href=/>Home</a> <a href=/p>Ports</a></div><div>{prose_}</div><div>1924</div><div>{prose_} 2</div><div><a href=/x>Next</a></div></body>"
        assert main_text(page) == f"{prose_}\n1924\n{prose_} 2"


def test_text_decides_before_names_do():
    prose_ = "The ships lay at anchor in the spring, and all of the cranes in the port worked until it was late."
    labels = [judge_alone(b) for b in text_blocks(f"<main><p>{prose_}<p>Short</main><div class=comments><p>{prose_}</div><div><a>{prose_}</a></div>")]
    assert labels == [True, None, False, False]


def test_time_grows_with_the_length_of_unclosed_markup():
    def seconds(n):
        start = time.perf_counter()
        assert main_text("<main>" + "<div><p>a<b>b</i>" * n)
        return time.perf_counter() - start

    seconds(500)
    assert seconds(16_000) < 12 * seconds(4_000)


def test_archives_round_trip(spark, scratch):
    same = "<p>ü</p>" * 30
    rows = [(7, "http://a/x", same), (3, None, same), (9, "u", same + "!"), (4, "u", None), (5, "u", ""), (6, "u", "short"), (8, "u", "short")]
    df = spark.createDataFrame(rows, PAGES)
    web_archive.write_archives(df, f"{scratch}/a")
    out = {r.page_id: r for r in web_archive.read_archives(spark, f"{scratch}/a").collect()}
    for page, _, text in rows:
        payload = (text or "").encode()
        assert (out[page].payload_bytes, out[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert out[page].record_type == ("revisit" if page == 7 else "response")
        assert out[page].payload == (b"" if page == 7 else payload)
    assert out[7].refers_to == 3 and out[3].refers_to is None
    web_archive.write_archives(df.limit(0), f"{scratch}/b")
    assert web_archive.read_archives(spark, f"{scratch}/b").count() == 0


def test_pages_without_an_id_are_archived(spark, scratch):
    same = "<p>ü</p>" * 30
    rows = [(None, "http://a/x", same), (None, "u", same), (2**60 + 1, "u", same), (None, None, None)]
    web_archive.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/a")
    out = web_archive.read_archives(spark, f"{scratch}/a").collect()
    assert {r.record_type for r in out} == {"response"}
    assert Counter((r.page_id, r.url, r.payload.decode()) for r in out) == Counter((p, u, t or "") for p, u, t in rows)


def test_damaged_records_are_refused():
    good = web_archive.record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert web_archive.parse_record(good).payload == b"payload"
    for bad in (good[:-1], good.replace(b"payload", b"pay1oad"), good.replace(b"WARC-Date", b"X-Date"), b"", good[5:]):
        with pytest.raises(ValueError):
            web_archive.parse_record(bad)


def test_archive_with_a_dictionary_is_read_frame_by_frame():
    rng = random.Random(8)
    samples = [prose(rng, 400).encode() for _ in range(700)]
    dictionary = web_archive.train_dictionary(samples, 4096)
    assert dictionary
    import pandas as pd

    batch = pd.DataFrame({
        "page_id": range(50), "url": "u", "payload": samples[:50], "digest": [hashlib.sha256(s).hexdigest() for s in samples[:50]],
        "first_page": 0, "again": False,
    })
    written = next(web_archive._record_frames(dictionary)(iter([batch])))["frame"]
    archive = web_archive.SEPARATOR.join(written)
    assert [web_archive.parse_record(r).payload for r in web_archive.frames(archive)] == samples[:50]
    with pytest.raises(ValueError):
        list(web_archive.frames(archive[:-5]))


def test_empty_tables_give_empty_results(spark, nothing):
    labels, benchmark = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    results = [
        repeated_passages.remove_repeated_passages(nothing), simhash_groups.near_duplicate_groups(nothing),
        line_spread.remove_widespread_lines(nothing), quality_votes.judge_quality(nothing), source_mix.mix_sources(nothing),
        quality_trees.score_quality(nothing, labels), benchmark_leaks.find_leaks(nothing, benchmark),
        license_scan.scan_licenses(nothing), extract_articles(spark.createDataFrame([], PAGES)),
    ]
    assert all(r.count() == 0 for r in results)


def test_rows_without_an_id_are_returned(spark):
    rows = [(None, "w1 " * 20, None, None, None), (2**60 + 1, "w1 " * 20, "s", "n", "l"), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    for f in (repeated_passages.remove_repeated_passages, simhash_groups.near_duplicate_groups, line_spread.remove_widespread_lines,
              quality_votes.judge_quality, source_mix.mix_sources, license_scan.scan_licenses):
        assert sorted(str(r.doc_id) for r in f(df).collect()) == [str(2**60 + 1), "None", "None"]


def test_words_are_split_at_ascii_white_space_only():
    assert split_words("a b\x0bc\x1cd".encode()) == ["a b".encode(), b"c\x1cd"]
