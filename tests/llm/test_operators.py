"""Corpus operators against brute force, on small made-up tables."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from furlong.llm import (components, decontamination, language, licenses, line_dedup, mixing, near_duplicates, quality,
                         sampling, secrets, text, warc)
from furlong.llm.text import NON_SPACE, Words
from furlong.session import run_folder


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def edited(text, places, word="changed"):
    words = text.split()
    for p in places:
        words[p] = f"{word}{p}"
    return " ".join(words)


def test_words_match_a_regular_expression():
    texts = ["", "a  b\tc", "é x", "\n\n", "end"]
    words = Words([t.encode() for t in texts], NON_SPACE, lower=False)
    assert words.counts.tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
    twice = Words([b"one two one", b"one"], NON_SPACE).hashes
    assert twice[0] == twice[2] == twice[3] != twice[1]


def test_long_spans_leave_no_large_tables():
    """The longest ones are hashed piece by piece, to the same value at any place."""
    line = b"longer " * 400_000
    data = np.frombuffer(b"ab" + line + b"c" + line, dtype=np.uint8)
    n = len(line)
    hashes = text.hash_spans(data, np.array([0, 2, n + 3]), np.array([2, n + 2, 2 * n + 3]), (5,))
    assert hashes[0, 1] == hashes[0, 2] != hashes[0, 0]
    assert hashes[1, 1] == hashes[1, 2] == text.hash_spans(data, np.array([2]), np.array([7]), (5,))[0, 0]
    assert all(len(text._powers(base)) == text.BLOCK_BYTES + 1 for base in (text._STEP, pow(text._STEP, -1, 1 << 64)))


def test_texts_with_one_id_lose_only_their_own_repeats(spark, prose):
    one, two = prose(1, 80), prose(2, 80)
    docs = spark.createDataFrame([(1, one, "x"), (5, one, "y"), (5, two, "z")], "doc_id long, text string, repeated_doc string")
    got = {r.repeated_doc: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got["x"] == one and got["z"] == two and not got["y"].strip()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (2, 1)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}}
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_near_duplicates(table, prose, odd_rows):
    base = prose(1, 200)
    family = [(20 + k, edited(base, [(37 * k) % 190])) for k in range(30)]
    rows = [(10, base), (11, base), *family, (60, edited(base, range(0, 200, 7))), *[(100 + s, prose(s, 200)) for s in range(2, 40)], *odd_rows]
    got = by_id(near_duplicates.near_duplicate_classes(table(rows)))
    assert set(got) == {i for i, _ in rows if i is not None}
    assert all(got[i].class_id == 10 for i in [10, 11, *(i for i, _ in family)])
    assert got[11].text_id == 10 and got[60].class_id == 60
    assert all(got[i].class_id == i for i in [1, 2, 3, 4, 5, 6, 7, *range(102, 140)])


def test_chains_of_edits_keep_their_links(table, prose):
    rng, chains = np.random.default_rng(2), []
    for seed in range(8):
        chains.append([prose(500 + seed, 200)])
        while len(chains[-1]) < 25:
            chains[-1].append(edited(chains[-1][-1], rng.integers(0, 200, 1 + seed % 3), f"v{len(chains[-1])}x"))
    rows = [(100 * c + i, text) for c, chain in enumerate(chains) for i, text in enumerate(chain)]
    shingles = {i: {tuple(text.split()[k:k + 5]) for k in range(196)} for i, text in rows}
    seen = Counter(s for own in shingles.values() for s in own)
    weight = lambda some: sum(np.log2(2 / (1 + seen[s] / len(rows))) for s in some)
    links = [(i, j) for i in shingles for j in shingles if i < j and i // 100 == j // 100
             and weight(shingles[i] & shingles[j]) >= 0.805 * weight(shingles[i] | shingles[j])]
    got = by_id(near_duplicates.near_duplicate_classes(table(rows)))
    assert len(links) > 300 and all(got[i].class_id == got[j].class_id for i, j in links)


def test_alike_pages_of_one_template_keep_their_links(table, prose):
    template, rng, pages = prose(900, 160), np.random.default_rng(4), 800
    rows = [(i, f"{template} {prose(10_000 + i, 40)}") for i in range(pages)]       # about 0.6 alike
    pairs = [(i, pages + i) for i in range(0, pages, 8)]
    rows += [(copy, edited(rows[i][1], rng.integers(0, 200, 2))) for i, copy in pairs]
    rows += [(10_000 + i, prose(i, 20)) for i in range(8000)]
    shingles = {i: {tuple(text.split()[k:k + 5]) for k in range(196)} for i, text in rows[:pages + len(pairs)]}
    seen = Counter(s for own in shingles.values() for s in own)
    weight = lambda some: sum(np.log2(2 / (1 + seen[s] / len(rows))) for s in some)
    links = [(i, j) for i, j in pairs if weight(shingles[i] & shingles[j]) >= 0.805 * weight(shingles[i] | shingles[j])]
    got = by_id(near_duplicates.near_duplicate_classes(table(rows)))
    assert len(links) >= 90 and sum(got[i].class_id == got[j].class_id for i, j in links) >= 0.98 * len(links)
    assert len({got[i].class_id for i in range(pages)}) == pages


def test_near_duplicates_of_an_empty_table(table):
    assert near_duplicates.near_duplicate_classes(table([])).count() == 0


def test_languages(spark, odd_rows):
    words = {"aa": ["kala", "moro", "tika"], "bb": ["streng", "wurst", "pflicht"]}      # made-up languages
    odd_rows = [*odd_rows, (8, "\u201c\u2026\u201d \u2014 12")]
    rows = [(i, "\u201c" + " ".join(np.random.default_rng(i).choice(words[lang], 30)) + "\u2026\u201d", lang) for i in range(100, 180) for lang in [["aa", "bb"][i % 2]]]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in odd_rows], "doc_id long, text string, lang string")
    learned = language.fit_language_filter(docs)
    got = by_id(language.identify_languages(docs, learned))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert {got[i].lang_pred for i in (1, 2, 3, 7, 8)} == {"und"} and got[6].lang_pred in words
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.keep_identified(docs, learned).filter("doc_id in (1, 2, 3, 7)").count() == 0


def test_more_languages_than_one_mask_holds(spark):
    word = lambda i, k: "".join(chr(0x4E00 + 40 * i + 5 * k + j) for j in range(5))      # 150 made-up languages with letters of their own
    rows = [(10 * i + n, " ".join(word(i, (n + k) % 8) for k in range(20)), f"l{i:03}") for i in range(150) for n in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.identify_languages(docs, language.fit_language_filter(docs)))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)


def test_licenses(table, odd_rows):
    rows = [(20, "Released UNDER the MIT License, under the mit license."), (21, "Apache License, Version 2.0; CC BY-NC"),
            (22, "GNU General Public License as published by the Free Software Foundation, either version 3"),
            (23, "GNU General Public License in version 3"), (24, "under the mitt license")]
    got = by_id(licenses.scan_licenses(table(rows + odd_rows)))
    assert (got[20].n_base, got[20].first_word, got[20].last_word, got[20].base_labels) == (2, 1, 5, "mit")
    assert got[21].base_labels == "apache-2,cc-by-nc"
    assert (got[22].base_labels, got[22].labels) == ("", "gpl-3")
    assert got[23].labels == got[24].labels == "" and got[24].first_word is None
    assert got[1].n_words == 0 and got[5].n_words == 300_000


def test_template_regions():
    automaton = licenses.TemplateAutomaton("by the <<beginOptional>>kind <<endOptional>>name of <<var;words=2>> only")
    match = lambda text: automaton.match(text.split().__getitem__, 0, len(text.split()))
    assert match("by the name of only") == 5 and match("by the kind name of a b only") == 8
    assert match("by the name of a b c only") is None and match("by the kind of only") is None


def test_leaks(table, spark, prose, odd_rows):
    item, other = prose(900, 40), prose(901, 30)
    rows = [(20, f"{prose(1)} {item} {prose(2)}"), (21, f"{prose(3)} {edited(item, [5, 13, 22, 30])} end"), (22, prose(4, 3000)), (23, other)]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(table(rows + odd_rows), benchmark).collect()}
    assert set(got) == {(20, 1), (21, 1), (23, 2)}
    assert got[20, 1].score == 1 and (got[20, 1].first_word, got[20, 1].end_word) == (120, 160) and got[21, 1].score < 1
    assert decontamination.find_leaks(table(rows), benchmark.limit(0)).count() == 0


def test_leaks_of_items_whose_words_are_common(prose):
    items = [prose(1000 + i, 30) for i in range(100)]
    chances = np.random.default_rng(4).uniform(0.005, 0.05, decontamination.CELLS)
    index = decontamination.ItemIndex(list(range(100)), [t.encode() for t in items], chances)
    copies = [(i, edited(t, range(first, 30, 5))) for i, t in enumerate(items) for first in range(5)]
    text, item, *_ = index.search([f"{prose(1)} {t} {prose(2)}".encode() for _, t in copies], 0.5)
    assert {(k, i) for k, (i, _) in enumerate(copies)} <= set(zip(text.tolist(), item.tolist()))


def test_alignment_matches_the_textbook_recurrence():
    rng = np.random.default_rng(3)
    items, passages = rng.integers(2, 6, (20, 7)).astype(np.uint64), rng.integers(2, 6, (20, 11)).astype(np.uint64)
    best, _ = decontamination.align(items, passages)
    for a, b, score in zip(items, passages, best):
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert score == h.max()


def test_quality_statistics_and_verdict(spark, table, prose, odd_rows):
    repeated = "one two three four five six"
    rows = [(20, f"{repeated}\n{repeated}\n#new | line & more words here"), (21, prose(5, 60)), (22, " ".join(f"w{i}###" for i in range(60)))]
    good = [(i, prose(i, 60)) for i in range(100, 140)]
    docs = table(rows + good + odd_rows)
    labels = spark.createDataFrame([(i, 1) for i, _ in good], "doc_id long, quality int")
    got = by_id(quality.rate_quality(docs, quality.fit_quality_model(docs, labels)))
    r = got[20]
    assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (19, 3, 1, 12, True)
    assert got[21].kept and not got[22].base_failed and not got[22].kept
    assert got[1].base_failed and got[6].word_chars == 1


def test_all_texts_with_a_rare_shingle_meet(spark):
    """Two texts of 400 are alike in half of their samples, but far from each other in the sorted order."""
    rng = np.random.default_rng(1)
    sketches = rng.integers(-128, 128, (400, 16))
    sketches[0, 0], sketches[1, 0], sketches[1, 8:] = -128, 127, sketches[0, 8:]
    rows = [(i, [7, *rng.integers(10**6, 10**9, 15).tolist()], sketch.tolist()) for i, sketch in enumerate(sketches)]
    near = spark.createDataFrame(rows, "text_id long, rare array<int>, sketch array<tinyint>")
    alone = spark.createDataFrame([], "node long, component long")
    first = near_duplicates._relatives(near, alone)
    assert (1, 0) not in set(map(tuple, first.collect()))
    assert (1, 0) in set(map(tuple, near_duplicates._unmet(near, alone, first).collect()))
    one_class = spark.createDataFrame([(i, 0) for i in range(400)], "node long, component long")
    assert near_duplicates._unmet(near, one_class, first).isEmpty()


@pytest.mark.parametrize("budget", [0, 1, 17, 250, 999, 10_000])
def test_budgets_are_met_exactly_where_possible(budget):
    sizes, counts = np.array([0, 3, 7, 20, 50]), np.array([4, 5, 6, 7, 8])
    taken = mixing.fit_budget(budget, sizes, counts)
    reachable = {0}
    for s, n in zip(sizes.tolist(), counts.tolist()):
        reachable = {r + k * s for r in reachable for k in range(n + 1)}
    assert (taken <= counts).all() and (taken >= 0).all()
    assert (taken * sizes).sum() == max(r for r in reachable if r <= budget)


def test_mix(spark, prose):
    rows = [(i, prose(i, 5 + i % 13), ["a", "b", None][min(i % 4, 2)]) for i in range(400)] + [(900, None, "a"), (901, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    for source in ("a", "b", None, "c"):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken <= 2 * r.size for r in own)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)


def test_repeated_lines_match_brute_force(table, odd_rows):
    rng = np.random.default_rng(1)
    rows = [(i, "\n".join(rng.choice(["a b", "c", "d e f", "", "  ", "g"], rng.integers(0, 12)))) for i in range(20, 80)]
    got = by_id(line_dedup.remove_repeated_lines(table(rows + odd_rows), "windows"))
    seen = set()
    for i, text in rows:
        lines = text.split("\n")
        worded = [k for k, line in enumerate(lines) if line.strip()]
        cut, mine = set(), set()
        for k in range(len(worded) - 2):
            window = tuple(lines[w] for w in worded[k:k + 3])
            cut |= set(worded[k:k + 3]) if window in seen | mine else set()
            mine.add(window)
        seen |= mine
        assert got[i].text == "\n".join(line for k, line in enumerate(lines) if k not in cut)
    assert got[1].text is None and got[3].text == " \n\t " and got[5].node == "x"


def test_repeats_inside_of_lines_are_removed(table, prose):
    passage = prose(700, 50)
    wrapped = "\n".join(" ".join(passage.split()[k:k + 8]) for k in range(0, 50, 8))
    rows = [(1, f"{prose(701)} {passage} {prose(702)}"), (2, f"{prose(703)}\n{passage}\n{prose(704)}"), (3, passage), (4, f"{prose(705)} {wrapped} {prose(706)}")]
    rows += [(10 + k, f"{prose(710 + k)} {passage} {prose(750 + k)}") for k in range(30)]
    got = by_id(line_dedup.remove_repeated_lines(table(rows)))
    assert got[1].text == rows[0][1] and got[3].text == ""
    for i, text in rows[1:2] + rows[3:]:
        words, whole = got[i].text.split(), text.split()
        assert words[:120] == whole[:120] and words[-120:] == whole[-120:] and len(words) <= 240 + 2 * (line_dedup.SPACING - 1)


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/\n", "<p>é</p>"), (4, "u", ""), (5, "v", "x\r\n\r\ny"), (None, "w", "z")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "archives"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None), None: ("response", None)}
    assert got[3].payload_bytes == 9 and got[3].payload_digest == got[1].payload_digest
    assert got[5].payload == "x\r\n\r\ny" and got[2].payload == "" and got[1].url == "http://a.example/"
    assert [r.page_id for r in warc.read_records(index.filter("page_id = 5")).collect()] == [5]


def test_secrets(table, prose, odd_rows):
    # All credentials here are invented for the test.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(20, 'é Password = "hunter22" end'), (21, "AKIA" + "Q" * 16), (22, "token: abc"), (23, prose(1))]
    rows += [(100 + i, f'{prose(i, 10)} token = "{key(i)}" {prose(i, 5)}') for i in range(60)]
    rows += [(200 + i, f"{prose(i, 10)} {10**15 + 7919 * i} {prose(i, 5)}") for i in range(60)]
    docs = table(rows + odd_rows)
    got = by_id(secrets.scan_secrets(docs, secrets.fit_secret_model(docs)))
    assert got[20].spans == "assign:2:22" and got[20].base_sha256 == hashlib.sha256(b"assign:2:22").hexdigest()
    assert got[21].n_access == 1 and got[22].spans == got[23].spans == got[1].spans == ""
    assert all((got[100 + i].n_assign, got[100 + i].n_hex) == (1, 1) for i in range(60))
    assert sum("model" in got[200 + i].spans for i in range(60)) <= 3


def test_samples_are_bounded_and_repeatable(spark):
    labels = spark.range(20_000).selectExpr("id as doc_id", "if(id % 100 = 0, 'rare', 'common') as label")
    first = sampling.labelled_sample(labels, "label", 500)
    sizes = {r.label: r["count"] for r in first.groupBy("label").count().collect()}
    assert sizes["rare"] == 200 and 400 < sizes["common"] < 600
    assert first.exceptAll(sampling.labelled_sample(labels, "label", 500)).count() == 0


def test_every_good_document_counts(spark):
    n = 30_000
    docs = spark.range(n).selectExpr("id AS doc_id", "'word' AS text")
    model = quality.fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS quality"))
    counted = docs.filter("xxhash64(doc_id, 2) % 2 = 0").count()
    share = lambda count: (count + 1) / (count + quality.BUCKETS)
    assert np.isclose(model.ratios.min(), np.log(share(counted) / share(n)), atol=1e-5)


def test_quality_shuffles_few_texts_but_those_of_good_documents(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('made-up text ', id) AS text").union(
        spark.createDataFrame([(None, "a text without an id")], "doc_id long, text string"))
    good = spark.range(0, 5000, 50).selectExpr("cast(id AS int) AS doc_id")
    rows = quality._likely(docs, good).collect()
    assert {i for i in range(0, 5000, 50)} <= {r.doc_id for r in rows} and len(rows) < 200
    assert all(r.text == f"made-up text {r.doc_id}" for r in rows if r.doc_id is not None)
