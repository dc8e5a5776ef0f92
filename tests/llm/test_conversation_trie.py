"""The prefix tree against a plain listing of all beginnings; the chat turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from furlong.llm import conversation_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, depth int, k1 string"


def brute_force(conversations):
    """Rows of the tree of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((len(k), min(m), min(members[k[:-1]]) if k else -1, len(m), children[k], leaves[k], saved[k], digest(ends[k]))
                  for k, m in members.items())


def tree(spark, conversations, **more):
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    out = T.conversation_trie(spark.createDataFrame(rows, SCHEMA), **more).collect()
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in out)


def made_up(seed, n, longest=12, choices=2):
    rng = random.Random(seed)
    return {c: [("user", f"turn {rng.randrange(choices)}é") for _ in range(rng.randint(1, longest))] for c in rng.sample(range(-5, 10 * n), n)}


@pytest.mark.parametrize("stored,piece", [(1 << 18, 1 << 12), (50, 3)])
def test_equals_listing(spark, monkeypatch, stored, piece):
    """Also when tries are emptied often and conversations come in pieces."""
    monkeypatch.setattr(T, "STORED", stored)
    monkeypatch.setattr(T, "PIECE", piece)
    chats = made_up(1, 400) | {7000 + c: [("user", "the same")] * 5 for c in range(300)}
    assert tree(spark, chats) == brute_force(chats)


def test_trie_counts_every_prefix():
    """The trie alone, over random insertions in any order."""
    for seed in range(40):
        trie, counts = T.FatTrie(), Counter()
        for c, turns in made_up(seed, 60, longest=20).items():
            keys = [T.ROOT]
            for turn in turns:
                keys.append(hashlib.blake2b(keys[-1] + turn[1].encode(), digest_size=16).digest())
            trie.insert(c, 0, keys, [1] * len(turns))
            counts.update(keys)
        rows = trie.expand().to_pylist()
        assert sorted(r["n_convs"] for r in rows) == sorted(counts.values()) and len(rows) == len(counts)


def test_fattest():
    for a in range(40):
        for b in range(a + 1, 41):
            assert T.fattest(a, b) == max(range(a + 1, b + 1), key=lambda x: x & -x)


def test_null_turns_ties_and_conversations_without_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 5, "user", "last"), (2, 1, "user", "first"), (2, 2, "", ""), (2, 2, "", ""),
            (None, 1, "user", "lost")]
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    got = T.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids)
    want = brute_force({1: [("user", "first"), ("", ""), ("user", "last")], 2: [("user", "first"), ("", ""), ("", "")], 9: []})
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got.collect()) == sorted(
        (r[0], r[1], r[3], r[5], r[6], r[7]) for r in want)


def test_empty_table(spark):
    assert tree(spark, {}) == []
