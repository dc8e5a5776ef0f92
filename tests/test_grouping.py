"""Hot groups take the range-partitioned route and give the same numbers as a window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.operators import grouping as G
from furlong.operators.market import market_ranking


def _rows(n_groups=6, hot_size=500, seed=7):
    """Made-up (group, id, value) rows; group 0 is oversized."""
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for g in range(n_groups):
        size = hot_size if g == 0 else rnd.randint(1, 12)
        for _ in range(size):
            # Repeated scores on purpose, so ties are broken by the id.
            rows.append((g, rid, float(rnd.randint(0, 20))))
            rid += 1
    return rows


def test_row_number_hot_path_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g long, id long, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    hot = G.find_hot_groups(df, ["g"], threshold=100)
    assert hot.rows == [(0,)]
    got = G.with_row_number(df, ["g"], order, "rn", hot)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_group_stats_hot_path(spark):
    df = spark.createDataFrame(_rows(), "g long, id long, v double")
    hot = G.find_hot_groups(df, ["g"], threshold=100)
    got = G.with_extremes(df, ["g"], "v", "lo", "hi", hot)
    w = Window.partitionBy("g")
    want = df.withColumns({"lo": F.min("v").over(w), "hi": F.max("v").over(w)})
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_row_number_is_a_permutation(spark):
    df = spark.createDataFrame(_rows(n_groups=40, hot_size=3000), "g long, id long, v double")
    got = G.global_row_number(df, [F.col("v").asc(), F.col("id").asc()], "pos")
    pdf = got.toPandas().sort_values("pos")
    assert list(pdf["pos"]) == list(range(1, len(pdf) + 1))
    assert list(zip(pdf["v"], pdf["id"])) == sorted(zip(pdf["v"], pdf["id"]))


def test_oversized_groups_are_split_once(spark):
    df = spark.createDataFrame(_rows(), "g long, id long, v double")
    hot = G.find_hot_groups(df, ["g"], threshold=100)
    calls = []

    def steps(rows, hot):
        calls.append(rows.count())
        rows = G.with_extremes(rows, ["g"], "v", "lo", "hi", hot)
        return G.with_row_number(rows, ["g"], [F.col("v").desc(), F.col("id").asc()], "rn", hot)

    got = G.per_group(df, ["g"], hot, steps)
    assert len(calls) == 2 and sum(calls) == df.count() and max(calls) == 500
    want = steps(df, G.HotGroups(["g"], []))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())


def test_market_ranking_same_with_hot_route(spark):
    rows = [(1 if i < 300 else 2 + i % 9, i, f"N{i % 50}", str(1 + (i * 7) % 23) + ".5")
            for i in range(400)]
    df = spark.createDataFrame(rows, "race_id long, runner_id long, name string, odds string")
    df = df.withColumn("odds_numeric", F.col("odds").cast("double"))
    normal = market_ranking(df).select("race_id", "runner_id", "market_score", "race_rank")
    spark.conf.set(G.HOT_ROWS_CONF, "100")
    try:
        hot = market_ranking(df).select("race_id", "runner_id", "market_score", "race_rank")
    finally:
        spark.conf.unset(G.HOT_ROWS_CONF)
    assert sorted(normal.collect()) == sorted(hot.collect())


def test_numbering_shuffles_the_rows_once(spark):
    df = spark.createDataFrame(_rows(), "g long, id long, v double")
    for keys in ([], ["g"]):
        slices = G.sorted_slices(df, keys, [F.col("v").asc(), F.col("id").asc()])
        plan = slices._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Window" not in plan, plan


def test_oversized_group_without_a_key(spark):
    rows = spark.createDataFrame([(None if i % 3 else i % 2, i) for i in range(300)], "g int, id long")
    got = G.with_row_number(rows, ["g"], [F.col("id").desc()], "rn", G.HotGroups(["g"], [(None,)], only=True))
    want = rows.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("id").desc())))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
