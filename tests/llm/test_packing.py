"""Packing: exact round trips through the pieces, and cuts against all possible ones."""

import itertools
import random
import zlib

import numpy as np
import pytest

from furlong.llm.packing import _possible_cuts, choose_cuts, pack_documents, padding
from furlong.llm.tokens import Encoder, default_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer())


def test_ids_equal_the_tokenizers(encoder, prose):
    rng = random.Random(5)
    parts = ["'", "s", "t", "re", "ll", "d", "a", "B", " ", "  ", "\n", "\t", " ", " ", "1", "²", "é", "中", "😀", "!", "_", "\r\n", "\x1c", "́", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)] + [prose(1, 2000), "", "y" * 3_000_000, "ab cd  ef\n" * 300_000]
    for _ in range(2):                          # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(300):
        places = np.cumsum([0, *(rng.randint(1, 8) for _ in range(rng.randint(1, 9)))])
        penalties = np.array([rng.choice([0, 1, 3]) for _ in places])
        cost = lambda cuts: (sum(padding(int(places[b] - places[a]), 8) for a, b in zip(cuts, cuts[1:])) + sum(int(penalties[i]) for i in cuts[1:]))
        last = len(places) - 1
        ways = [(0, *inner, last) for n in range(last) for inner in itertools.combinations(range(1, last), n)]
        best = min(cost(w) for w in ways if all(places[b] - places[a] <= 8 for a, b in zip(w, w[1:])))
        chosen = choose_cuts(places, penalties, 8).tolist()
        assert chosen[0] == 0 and chosen[-1] == last and cost(chosen) == best
        assert (np.diff(places[chosen]) <= 8).all()


def test_long_sentences_can_be_cut():
    places, cost = _possible_cuts(np.zeros(30, np.uint32), np.array([3, 30]), np.array([False]), 10)
    assert places.tolist() == [0, 3, 13, 23, 30] and cost.tolist() == [1, 0, 8, 8, 0]


@pytest.mark.parametrize("length", [64, 1024])
def test_pieces_make_up_the_documents(table, prose, encoder, length):
    texts = [prose(i, 10 + i * 7 % 400).replace(" ba", ". Ba") for i in range(300)] + [None, "", "   ", "no end " * 60_000, "<|endoftext|>"]
    rows = pack_documents(table(enumerate(texts)), length=length).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at and n > 0
            at += n
        sizes.append(at)
    assert max(sizes) <= length
    assert sum(padding(n, length) for n in sizes) < (0.03 if length == 1024 else 0.2) * sum(sizes)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_odd_and_empty_tables(table, odd_rows):
    rows = pack_documents(table(odd_rows)).collect()
    assert sum(r.start == 0 for r in rows) == len(odd_rows)
    assert pack_documents(table([])).collect() == []
