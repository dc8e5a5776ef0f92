"""Spelling groups against a listing of all one-letter edits; the words are made up."""

import random
import re
from collections import Counter

import pytest

from furlong.llm.spelling import LOWER, UPPER, near_words, spelling_variants, symbols_for

LETTERS = [*LOWER, *map(chr, range(0xC0, 0x100))]
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def brute_force(texts, least_length=6, least_count=5, times=5):
    n = Counter(w.translate(str.maketrans(UPPER, LOWER)) for t in texts for w in WORD.findall(t or ""))
    n = {w: k for w, k in n.items() if len(w) >= least_length and k >= least_count}
    near = {}
    for w in n:
        edits = {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in LETTERS}
        edits |= {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in [*LETTERS, ""]}
        near[w] = sorted((x for x in edits if x != w and x in n), key=lambda x: (-n[x], x))
    form = {w: x[0] if x and n[x[0]] >= times * n[w] else None for w, x in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts(seed=3, words=60):
    """Texts of invented words, many of them with a letter added, dropped or changed."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abcdeéÀÿß", k=rng.randint(5, 9))) for _ in range(words)]
    out = []
    for stem in stems:
        for _ in range(rng.choice([1, 6, 40, 200])):
            out.append(stem)
        for _ in range(3):
            i, letter = rng.randrange(len(stem)), rng.choice("abcé")
            edited = rng.choice([stem[:i] + letter + stem[i:], stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i + 1:]])
            out += [edited, edited.capitalize()] * rng.choice([1, 3, 8])
    rng.shuffle(out)
    return [" ".join(out[i:i + 50]) for i in range(0, len(out), 50)]


def found(docs, **options):
    return {tuple(r) for r in spelling_variants(docs, **options).collect()}


def test_equals_all_edits(table):
    texts = [*made_up_texts(), None, "", "short one", "x" * 100_000, "Straße;STRASSE straßE"]
    want = brute_force(texts)
    assert sum(form is not None for _, form, *_ in want) > 20
    assert found(table(enumerate(texts))) == want


def test_roots_follow_chains_and_ties_go_by_letters(table):
    texts = ["planets " * 625, "planeta " * 125, "planetaa " * 25, "planetaab " * 5, "bananas bananbs " * 30, "banants " * 6]
    rows = {r[0]: r for r in found(table(enumerate(texts)))}
    assert rows["planetaab"][1:3] == ("planetaa", "planets")
    assert rows["banants"][1] == "bananas" and rows["bananas"][1] is None


@pytest.mark.parametrize("symbols", [2, 6, 40])
def test_any_number_of_symbols_gives_the_same_pairs(spark, symbols):
    words = ["", "a", "b", "ab", "ba", "abc", "aabc", "éa", "zzzz", "zzz"]
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), symbols)
    one_apart = {("", "a"), ("", "b"), ("a", "b"), ("a", "ab"), ("a", "ba"), ("b", "ab"), ("b", "ba"), ("a", "éa"), ("ba", "éa"),
                 ("ab", "abc"), ("abc", "aabc"), ("zzzz", "zzz")}
    assert {(r.word, r.near) for r in pairs.collect()} == one_apart | {(b, a) for a, b in one_apart}


def test_no_words(table):
    assert found(table([])) == found(table([(1, None), (2, "..."), (3, "rarely")])) == set()


def test_symbols_grow_with_the_vocabulary():
    assert symbols_for(0) == 6 < symbols_for(10**6) < symbols_for(10**12) == 40
