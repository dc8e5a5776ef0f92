"""Training data prepared batch by batch equals what a full pass over the raw history gives."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from furlong.operators import cards as C
from furlong.plans import scoring
from furlong.schema import HISTORY_SCHEMA
from furlong.sources import history as H
from furlong.sources import prepared as PR


def _cards(spark, races, results=True, batch=0):
    # Made-up runners; every third has no placement, one in seven odds that don't count.
    rows = [(race, race * 10 + i, f"H{race}-{i}", str(i + 1), "0" if (race + i) % 7 == 0 else f"{2 + i * race % 9},5", f"{50 + i}", "1a2a3p",
             "F4" if i % 2 else "H6", str(i + 1) if results and i % 3 else None, None, None, dt.datetime(2024, 1, 1) + dt.timedelta(days=race), batch)
            for race in races for i in range(8)]
    return spark.createDataFrame(rows + rows[:3], HISTORY_SCHEMA)     # some rows twice


def _same_training(spark, base, batches, folder):
    prepared = PR.prepared_history(spark, base, batches, folder)
    want = scoring.training_rows(H.read_history(spark, base, batches))
    got = prepared.training_set().select(want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    if not want.isEmpty():
        full = scoring.scaling_of(want)
        assert [x for pair in prepared.scaling() for x in pair] == pytest.approx([x for pair in full for x in pair], abs=1e-9)
    return want.count()


@pytest.mark.parametrize("results", [True, False])
def test_each_batch_is_parsed_once(spark, monkeypatch, results):
    root = tempfile.mkdtemp(prefix="prepared-")
    _cards(spark, range(1, 9), results).write.parquet(f"{root}/base")
    base, batches, folder = spark.read.parquet(f"{root}/base"), f"{root}/batches", f"{root}/prepared"
    parsed = []
    plain = PR._prepare
    monkeypatch.setattr(PR, "_prepare", lambda raw: parsed.append(raw.count()) or plain(raw))
    first = _same_training(spark, base, batches, folder)
    for n, races in enumerate([range(20, 23), range(30, 31)], 1):
        H.append_cards(spark, _cards(spark, races, results).drop("batch_id", "source_ts"), base, batches, dt.datetime(2025, 1, n))
        assert _same_training(spark, base, batches, folder) > first
    _same_training(spark, spark.read.parquet(f"{root}/base"), batches, folder)      # nothing new
    assert parsed == [67, 27, 11]


def test_other_bases_and_odd_parts(spark):
    root = tempfile.mkdtemp(prefix="prepared-")
    batches, folder = f"{root}/batches", f"{root}/prepared"
    base = _cards(spark, range(1, 4))
    _same_training(spark, base, batches, folder)
    _same_training(spark, base.filter("race_id > 1"), batches, folder)
    _same_training(spark, base.filter("race_id > 99"), batches, folder)       # no rows
    # Cards without a result column or valid odds, as a history of their own.
    H.append_cards(spark, base.drop("placement", "rank", "batch_id").withColumn("odds", F.lit("0")), None, batches, dt.datetime(2025, 1, 1))
    _same_training(spark, None, batches, folder)
    _same_training(spark, base, batches, folder)


def test_moments_of_parts_far_from_zero(spark):
    base = _cards(spark, range(1, 5)).withColumn("odds", F.format_string("%d", F.lit(900_000_000) + F.col("runner_id")))
    rows = C.prepare_runners(base.drop("batch_id"))
    parts = rows.groupBy("race_id").agg(PR.feature_moments(F.lit(True)).alias("m")).select("m.*")
    # Doubles of this size are exact to 1e-7, and the spread is about 11.
    got = [(r.mean, r.scale) for r in PR.merged_moments(parts).orderBy("position").collect()]
    assert got[0] == pytest.approx(tuple(rows.agg(F.avg("odds_numeric"), F.stddev_pop("odds_numeric")).first()), rel=1e-7)
