"""Races without a history to learn from, appends at once, and feeds without cards; all rows are made up."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F
from furlong.plans import scoring
from furlong.schema import HISTORY_SCHEMA
from furlong.sources import history as H

CARD = "race_id long, runner_id long, name string, draw string, odds string, weight string, form string, age_sex string"


def made_up_cards(spark, races, runners=10):
    rng = np.random.default_rng(5)
    return spark.createDataFrame([(r, 100 * r + i, f"H{i}", str(i + 1), f"{1.5 + 20 * rng.random():.1f}", "56",
                                   "a".join(map(str, rng.integers(1, 9, 4))), "4H") for r in races for i in range(runners)], CARD)


def test_network_learns_from_one_race_without_history(spark, tmp_path):
    card = H.stamp_batch(made_up_cards(spark, [1]), 0, dt.datetime(2025, 1, 1))
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    rows = scoring.training_rows(history, card).orderBy("runner_id").collect()
    top = max(r.features[7] for r in rows)
    assert len(rows) == 10 and all(abs(r.label - 0.7 / (r.features[0] + 0.1) - 0.3 * r.features[7] / (top + 1e-6)) < 1e-9 for r in rows)
    state = scoring.ScoringState(str(tmp_path))
    assert scoring.train_models(spark, history, state, 0).network is None
    trained = scoring.train_models(spark, history, state, 0, fallback=card)
    assert trained.forest is None and trained.network.history and trained.outcomes["network"] == ("trained", None)
    given = scoring.training_rows(history, card.withColumn("placement", F.lit("1"))).collect()
    assert {round(r.label, 9) for r in given} == {round(1 / 1.1, 9)}


def test_each_race_is_scored_by_its_own_network(spark):
    cards = made_up_cards(spark, range(40)).unionByName(made_up_cards(spark, [90], 1)).unionByName(made_up_cards(spark, [91], 2))
    columns = ["race_id", "runner_id", "label", "market_score", "ml_score", "dl_score", "score_final", "race_rank"]
    pdf = scoring.score_alone(cards, ["race_id"]).select(columns).toPandas()
    correlation = []
    for race, part in pdf.groupby("race_id"):
        assert sorted(part.race_rank) == list(range(1, len(part) + 1))
        assert np.allclose(part.score_final, 0.4 * part.market_score + 0.3 * part.dl_score)
        if len(part) == 10:
            correlation.append(part.dl_score.rank().corr(part.label.rank()))
    assert np.mean(correlation) > 0.3 and (pdf[pdf.race_id == 90].dl_score == 0).all()
    alone = scoring.score_alone(cards.filter("race_id = 7"), ["race_id"]).select(columns).toPandas()
    assert np.allclose(alone.sort_values("runner_id"), pdf[pdf.race_id == 7].sort_values("runner_id"))


def test_an_oversized_race_is_trained_on_many_tasks(spark):
    spark.conf.set("furlong.hotGroupRows", "50")
    try:
        cards = made_up_cards(spark, [1], 80).unionByName(made_up_cards(spark, [2, 3]))
        pdf = scoring.score_alone(cards, ["race_id"], epochs=2).toPandas()
    finally:
        spark.conf.unset("furlong.hotGroupRows")
    assert pdf.groupby("race_id").size().to_dict() == {1: 80, 2: 10, 3: 10}
    assert sorted(pdf[pdf.race_id == 1].race_rank) == list(range(1, 81)) and pdf[pdf.race_id == 1].dl_score.max() == 1


def test_appends_at_once_keep_every_batch(spark, tmp_path):
    batches, cards = f"{tmp_path}/batches", made_up_cards(spark, [1])
    with ThreadPoolExecutor(4) as pool:
        ids = list(pool.map(lambda _: H.append_cards(spark, cards, None, batches, H.ingest_time()), range(6)))
    assert len(set(ids)) == 6
    stored = {r.batch_id: r["count"] for r in H.read_history(spark, None, batches).groupBy("batch_id").count().collect()}
    assert stored == dict.fromkeys(ids, 10)


def test_claims_skip_the_ranges_of_others_and_repeated_tasks_keep_theirs(spark, tmp_path):
    claim = lambda first, n=1: H.claim_batch_ids(spark, str(tmp_path / "b"), first, n)
    assert [claim(5, 10), claim(5), claim(5, 3), claim(16), claim(40)] == [5, 15, 16, 19, 40]
    task = lambda name: H.batch_id_of(spark, str(tmp_path / "b"), 5, name)
    assert task("x") == task("x") == 20 and task("y") == 21
