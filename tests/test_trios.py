"""Trio generation against a plain Python listing of every triple."""

import itertools
import math
import random


def brute_force(runners, n):
    """Every triple of a race's pool, sorted, cut at n (one race per call)."""
    rs = sorted(runners, key=lambda r: (-1.0 / (r[2] + 0.1), r[0]))
    size = len(rs)
    k = max(3, math.floor(size * 0.3))
    listing = rs[:k] + rs[size - k:] + rs
    pool, scores = [], {}
    for rid, name, odds in listing:
        if name is None:
            continue
        if name not in pool:
            pool.append(name)
    for rid, name, odds in rs:
        if name is not None:
            s = 1.0 / (odds + 0.1)
            scores[name] = min(scores.get(name, s), s)
    trios = []
    for a, b, c in itertools.combinations(range(len(pool)), 3):
        vals = sorted([scores[pool[a]], scores[pool[b]], scores[pool[c]]])
        trios.append((round((vals[0] + vals[1]) + vals[2], 9), a, b, c, pool[a], pool[b], pool[c]))
    trios.sort(key=lambda t: (-t[0], t[1], t[2], t[3]))
    return [(i + 1, t[4], t[5], t[6]) for i, t in enumerate(trios[:n])]


def _race(rnd, race_id, size, start):
    rows = []
    for i in range(size):
        rid = start + i
        # Invented horse names; some repeat and some are missing on purpose.
        name = None if rnd.random() < 0.05 else f"H{rnd.randint(0, size)}"
        odds = rnd.choice([1.5, 2.0, 3.2, 4.9, 4.9, 7.5, 12.0, 999.0]) + rnd.randint(0, 3) / 10
        rows.append((race_id, rid, name, odds))
    return rows


def test_history_trios_match_full_listing_on_small_tables(spark):
    """Includes the bulk card, whose pool is pruned before the self-join."""
    from furlong.plans import trios
    from oracle import assert_same, sf_dir
    tables = sf_dir("sf0.001")
    n = assert_same(trios.history_top_trios(spark, tables),
                    trios.HISTORY_TOP_TRIOS_BRUTE_FORCE_SQL, tables)
    assert n > 0


def test_top_trio_members_are_candidates(spark, tables):
    from furlong.plans import trios
    cands = {(r.race_id, r.name) for r in trios.trio_candidates(spark, tables).collect()}
    for r in trios.top_trios(spark, tables).collect():
        for name in (r.name_1, r.name_2, r.name_3):
            assert (r.race_id, name) in cands
    pool = trios.trio_pool(spark, tables).count()
    assert 0 < len(cands) <= pool
