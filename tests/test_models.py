"""Model arithmetic, training laws and the scoring pipeline's invariants."""

import math
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.ml import mlp
from furlong.plans import market, scoring, training
from oracle import sf_dir


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = mlp.init_params(8, 1)
    params["gamma"] = rng.uniform(0.5, 1.5, 128)
    x = rng.normal(size=(6, 8))
    y = rng.normal(size=6)
    m1, m2 = mlp.dropout_masks(rng, 6)
    _, grads, _, _ = mlp.loss_and_grads(params, x, y, m1, m2)
    for name in ["W1", "b1", "gamma", "beta", "W2", "b2", "W3", "b3"]:
        flat = params[name].ravel()
        for i in rng.choice(flat.size, size=min(5, flat.size), replace=False):
            old = flat[i]
            flat[i] = old + 1e-6
            up = mlp.loss_and_grads(params, x, y, m1, m2)[0]
            flat[i] = old - 1e-6
            down = mlp.loss_and_grads(params, x, y, m1, m2)[0]
            flat[i] = old
            numeric = (up - down) / 2e-6
            assert math.isclose(grads[name].ravel()[i], numeric, rel_tol=1e-4, abs_tol=1e-7), name


def test_pseudo_labels_follow_their_laws(spark, tables):
    pdf = training.pseudo_labels(spark, tables).toPandas()
    e = pdf["label"] - pdf["label_clean"]
    n = len(pdf)
    assert (e.abs() < 0.2).all()
    assert abs(e.mean()) < 0.08 / math.sqrt(n)
    assert abs(e.std(ddof=0) - 0.02) < 0.02 * 4 / math.sqrt(2 * n)
    again = training.pseudo_labels(spark, tables).toPandas()
    assert sorted(zip(pdf.runner_id, pdf.label)) == sorted(zip(again.runner_id, again.label))
    assert set(pdf.label_source) == {"pseudo"}


def test_scoring_pipeline_laws(spark):
    d = sf_dir("sf0.001")
    cards = spark.read.parquet(f"{d}/race_cards.parquet")
    base = spark.read.parquet(f"{d}/card_history.parquet")
    state = scoring.ScoringState(tempfile.mkdtemp(prefix="scoring-test-"))
    ranked = scoring.score_cards(spark, cards, base, state, enable_network=True, epochs=2)
    pdf = ranked.toPandas()
    for _, race in pdf.groupby("race_id"):
        assert sorted(race.race_rank) == list(range(1, len(race) + 1))
        order = race.sort_values(["score_final", "runner_id"], ascending=[False, True])
        assert list(order.race_rank) == list(range(1, len(race) + 1))
    for col in ("ml_score", "dl_score"):
        for _, race in pdf.groupby("race_id"):      # scaled to 0..1, unless all predictions are equal
            assert race[col].nunique() == 1 or (race[col].min(), race[col].max()) == (0.0, 1.0)
    # A replay of the same batch adds no history rows and no second log row.
    before = spark.read.parquet(state.batches).count()
    scoring.score_cards(spark, cards, base, state, enable_network=True, epochs=2,
                        batch_id=int(spark.read.parquet(state.batches).agg(F.max("batch_id")).first()[0]))
    assert spark.read.parquet(state.batches).count() == before
    assert spark.read.parquet(state.log).count() == 1


def test_zero_model_weight_equals_market_ranking(spark):
    d = sf_dir("sf0.001")
    cards = spark.read.parquet(f"{d}/race_cards.parquet")
    base = spark.read.parquet(f"{d}/card_history.parquet")
    state = scoring.ScoringState(tempfile.mkdtemp(prefix="scoring-test-"))
    ranked = scoring.score_cards(spark, cards, base, state, ml_weight=0.0, epochs=2)
    got = ranked.select("race_id", "runner_id", F.round("score_final", 9).alias("s"), "race_rank")
    want = market.market_ranking(spark, d).select("race_id", "runner_id",
                                                  F.round("score_final", 9).alias("s"), "race_rank")
    assert sorted(got.collect()) == sorted(want.collect())


def test_scoring_without_retraining_uses_the_saved_models(spark):
    d = sf_dir("sf0.001")
    cards = spark.read.parquet(f"{d}/race_cards.parquet")
    base = spark.read.parquet(f"{d}/card_history.parquet")
    state = scoring.ScoringState(tempfile.mkdtemp(prefix="scoring-test-"))
    first = scoring.score_cards(spark, cards, base, state, epochs=2)
    batch = int(spark.read.parquet(state.batches).agg(F.max("batch_id")).first()[0])
    again = scoring.score_cards(spark, cards, base, state, batch_id=batch + 1, retrain=False)
    cols = ["race_id", "runner_id", "ml_score", "dl_score", "race_rank"]
    a = sorted(first.select(*cols).collect())
    b = sorted(again.select(*cols).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.race_id == y.race_id and x.runner_id == y.runner_id and x.race_rank == y.race_rank
        assert math.isclose(x.ml_score, y.ml_score, abs_tol=1e-9)
        assert math.isclose(x.dl_score, y.dl_score, abs_tol=1e-9)
    assert spark.read.parquet(state.log).count() == 1
