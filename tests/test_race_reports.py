"""Reports of made-up card files and pages, with their trios against a full listing."""

import glob
import itertools
import json

from furlong.plans import reports
from furlong.plans.scoring import ScoringState
from furlong.schema import HISTORY_SCHEMA

HEADER = "Nom,Numéro de corde,Cote,Poids,placement"


def trios_of(runners):
    """All trios of a field of up to six runners with different names and odds, best first."""
    by_odds = sorted(runners, key=lambda r: r[1])
    k = 3
    pool = by_odds[:k] + [r for r in by_odds[-k:] if r not in by_odds[:k]]
    place = {name: i for i, (name, _) in enumerate(pool)}
    score = lambda t: round(sum(1 / (odds + 0.1) for _, odds in t), 9)
    best = sorted(itertools.combinations(pool, 3), key=lambda t: (-score(t), [place[n] for n, _ in t]))
    return [[n for n, _ in t] for t in best[:35]]


def test_every_race_gets_its_report(spark, tmp_path):
    fields = {("upload", 1, 7): [("Ab", 2.0), ("Bo", 4.5), ("Cy", 16.0), ("Do", 9.0), ("Ed", 30.0)],
              ("upload", 2, 7): [("Fa", 3.0), ("Gu", 6.0)],                 # the same race_id in another file
              ("upload", 2, None): [("Hi", 2.5), ("Io", 3.5), ("Ju", 5.5)],
              ("page", 5, 5): [("Ka", 8.0), ("Lo", 3.0), ("Mi", 20.0), ("Ny", 4.0)]}
    line = lambda race, r, won="": f"{r[0]},1,{r[1]},56,{won},{'' if race is None else race}"
    first, second = [f"{HEADER},race_id"], [f"{HEADER},race_id"]
    first += [line(7, r, "1" if i == 0 else "") for i, r in enumerate(fields["upload", 1, 7])]
    second += [line(race, r) for race in (7, None) for r in fields["upload", 2, race]]
    uploads = spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(second)), (3, "no card")], "upload_id long, content string")
    rows = "".join(f"<tr><td>1</td><td>{n}</td><td>1a</td><td>4H</td><td>56</td><td>{o}</td></tr>" for n, o in fields["page", 5, 5])
    pages = spark.createDataFrame([(5, "u", 200, f"<table><tr><th>x</th></tr>{rows}</table>"), (6, "v", 404, "")],
                                  "page_id long, url string, http_status int, html string")
    profiles = spark.createDataFrame([("PLAT", "flat", [1])], "race_type string, description string, optimal_draws array<int>")
    state = ScoringState(str(tmp_path))
    # One result is too little to learn from, so the market alone ranks.
    got = reports.report_intake(spark, uploads, pages, spark.createDataFrame([], HISTORY_SCHEMA), profiles, state).collect()
    assert {(r.source, r.source_id, r.race_id) for r in got} == set(fields)
    for r in got:
        runners = fields[r.source, r.source_id, r.race_id]
        assert r.top_names == [n for n, _ in sorted(runners, key=lambda x: x[1])[:3]]
        assert r.trios == trios_of(runners) and (r.race_type, r.description) == ("PLAT", "flat")
        assert (r.n_runners, r.n_favourites, r.n_outsiders) == (len(runners), sum(o < 5 for _, o in runners), sum(o > 15 for _, o in runners))
    exported = [json.loads(x) for part in sorted(glob.glob(f"{tmp_path}/exports/*.json/part-*")) for x in open(part)]
    assert len(exported) == sum(map(len, fields.values()))
    keys = [(e["source"], e["source_id"], e.get("race_id"), e["race_rank"]) for e in exported]
    assert len(set(keys)) == len(keys) and all(b[3] == a[3] + 1 for a, b in zip(keys, keys[1:]) if a[:3] == b[:3])
    assert spark.read.parquet(f"{state.root}/quarantine").count() == 1 and spark.read.parquet(f"{state.root}/page_status").count() == 2
    assert spark.read.parquet(state.batches).select("batch_id").distinct().count() == 3
