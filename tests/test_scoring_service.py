"""The scoring service on made-up cards: failures, retries, saved sets and repeatable training."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.ml import network as NN
from furlong.ml import store as S
from furlong.ml import trees as TR
from furlong.plans import intake, scoring
from furlong.sources import history as H
from oracle import sf_dir


@pytest.fixture(scope="module")
def train(spark):
    """Made-up training rows whose label follows the first feature."""
    rows = [(1, i, i // 8, [float(i % 17), 1.0, 60.0, 4.0, 0.0, 0.0, 0.0, float(i % 5)], 1.0 / (1 + i % 17)) for i in range(300)]
    return spark.createDataFrame(rows, "batch_id long, runner_id long, race_id long, features array<double>, label double") \
        .withColumn("source_ts", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))


def test_training_does_not_depend_on_parallelism(spark, train):
    split = train.withColumn("split", F.when(F.col("runner_id") < 250, "train").otherwise("validation"))
    scaling, nets = [(0.0, 10.0)] * 8, []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = split.repartition(int(partitions))
            nets.append(NN.fit_network(rows, scaling, ["runner_id"], epochs=2, shards=5, rounds_per_epoch=2))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name, value in nets[0].params.items():
        assert np.allclose(value, nets[1].params[name], rtol=1e-9), name


def test_only_whole_model_sets_are_reloaded(spark, train):
    root = tempfile.mkdtemp(prefix="models-test-")
    split = train.withColumn("split", F.when(F.col("runner_id") < 250, "train").otherwise("validation"))
    network = NN.fit_network(split, [(0.0, 1.0)] * 8, ["runner_id"], epochs=2)
    forest = TR.fit_forest(train, numTrees=2)
    S.save_model_set(spark, root, 1, network, forest, n_rows=300)
    S.save_model_set(spark, root, 2, None, forest, n_rows=300)
    assert S.latest_version(spark, root) == 2
    assert S.latest_version(spark, root, needs=("network", "scaler")) == 1
    assert S.load_network(spark, S.version_path(root, 1)).scaling == [(0.0, 1.0)] * 8
    listed = {r.batch_id: r for r in S.list_versions(spark, root).collect()}
    assert listed[1].parts == ["forest", "network", "scaler"] and not listed[1].complete and listed[1].n_rows == 300


def test_a_source_is_appended_once(spark):
    batches = tempfile.mkdtemp(prefix="history-test-") + "/batches"
    cards = spark.createDataFrame([(7, 1, "A"), (7, 2, "B"), (9, 1, "C")], "upload_id long, runner_id long, name string") \
        .withColumn("race_id", F.col("upload_id"))
    last = H.append_per_source(spark, cards, "upload_id", None, batches, H.ingest_time())
    assert H.append_per_source(spark, cards, "upload_id", None, batches, H.ingest_time()) == last == 1
    stored = H.read_batches(spark, batches)
    assert sorted((r.upload_id, r.batch_id) for r in stored.collect()) == [(7, 0), (7, 0), (9, 1)]


def test_uploads_that_share_a_race_id_stay_apart(spark, monkeypatch):
    # Made-up uploads of the same race id; no history, so the market alone ranks (too few rows to train on).
    header = "race_id,Nom,Numéro de corde,Cote,Poids\n"
    uploads = spark.createDataFrame([(1, header + "5,A,1,2.0,56\n5,B,2,4.0,56\n"), (2, header + "5,C,1,3.0,56\n"), (3, "x")],
                                    "upload_id long, content string")
    monkeypatch.setattr(scoring, "train_models", lambda *a, **k: scoring.TrainedModels())
    state = scoring.ScoringState(tempfile.mkdtemp(prefix="scoring-test-"))
    ranked = scoring.score_parsed_uploads(spark, scoring.U.parse_uploads(uploads), None, state)
    assert sorted((r.upload_id, r.name, r.race_rank) for r in ranked.collect()) == [(1, "A", 1), (1, "B", 2), (2, "C", 1)]
    assert [r.upload_id for r in spark.read.parquet(f"{state.root}/quarantine").collect()] == [3]


def test_quarantine_keeps_earlier_runs(spark):
    folder = tempfile.mkdtemp(prefix="quarantine-test-") + "/report"
    first = intake.quarantine_report(spark, sf_dir("sf0.001"), folder).collect()
    both = intake.quarantine_report(spark, sf_dir("sf0.001"), folder).collect()
    assert len(both) == 2 * len(first) and set(first) < set(both) and len({r.run_id for r in both}) == 2
