"""Jobs that describe new races and audit the history's cards and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import parsing as P
from furlong.operators import cards as C
from furlong.operators import race_stats as RS
from furlong.operators import market as M
from furlong.operators.grouping import find_hot_groups
from furlong.plans.market import MARKET_INPUT, new_hot_races, new_runners
from furlong.schema import HISTORY_CARD, HISTORY_ROW_KEY
from furlong.sources.tables import read_table


def _history_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prepare_runners(read_table(spark, tables_dir, "card_history"), HISTORY_ROW_KEY)


def weight_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight mean and sample std of every history card with a valid runner."""
    raw = read_table(spark, tables_dir, "card_history").select(
        "race_id", "batch_id", "runner_id", "odds", "weight")
    cluster = None if find_hot_groups(raw, HISTORY_CARD) else HISTORY_CARD
    stats = RS.weight_stats(C.prepare_runners(raw, HISTORY_ROW_KEY, cluster), HISTORY_CARD)
    return stats.select("race_id", "batch_id", "n_runners", "weight_mean", "weight_std")


def card_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded, valid runners and odds defaults of every history card."""
    raw = read_table(spark, tables_dir, "card_history").select(
        "race_id", "batch_id", "runner_id", "odds")
    by_card = not find_hot_groups(raw, HISTORY_CARD)
    if by_card:
        # No oversized card: one shuffle by card serves both steps.
        raw = raw.repartition(*HISTORY_CARD)
    rows = C.with_odds(C.distinct_rows(raw, HISTORY_ROW_KEY, dealt=by_card))
    is_valid = F.col("odds_numeric") > 0
    return (rows.groupBy(*HISTORY_CARD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(is_valid & ~P.odds_is_number(F.col("odds"))).alias("n_odds_default"))
        .withColumn("has_valid", F.col("n_valid") > 0))


def detect_race_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    types = RS.detect_race_type(new_runners(spark, tables_dir, columns=MARKET_INPUT),
                                read_table(spark, tables_dir, "races"))
    return types.select("race_id", "race_type", "source")


def race_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    types = RS.detect_race_type(new_runners(spark, tables_dir),
                                read_table(spark, tables_dir, "races"))
    prof = RS.race_profile(types, read_table(spark, tables_dir, "race_profiles"))
    return prof.select("race_id", "race_type", "description", "optimal_draws")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.market_summary(new_runners(spark, tables_dir, columns=["race_id", "runner_id", "odds"]))


def odds_histogram(spark: SparkSession, tables_dir: str, bins: int = 8) -> DataFrame:
    hot = new_hot_races(spark, tables_dir)
    runners = new_runners(spark, tables_dir, hot, ["race_id", "runner_id", "odds"])
    return RS.odds_histogram(runners, bins, hot=hot)


def race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis panel: type, field, market counts, weights and top three names."""
    hot = new_hot_races(spark, tables_dir)
    runners = new_runners(spark, tables_dir, hot, MARKET_INPUT)
    races = read_table(spark, tables_dir, "races")
    types = RS.detect_race_type(runners, races)
    counts = RS.market_summary(runners).drop("n_runners")
    ranked = M.market_ranking(runners, hot=hot)
    ranked = ranked.filter(F.col("race_rank") <= 3)
    top = ranked.groupBy("race_id").agg(*[
        F.max(F.when(F.col("race_rank") == i, F.col("name"))).alias(f"top_{i}") for i in (1, 2, 3)])
    return (types.join(counts, "race_id")
            .join(races.select("race_id", "track"), "race_id", "left")
            .join(top, "race_id", "left")
            .select("race_id", "track", "race_type", "n_runners", "n_favourites", "n_outsiders",
                    "weight_mean", "weight_std", "top_1", "top_2", "top_3"))


def history_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit line per upload batch, with whether it only replays older rows.

    A batch is a replay when each of its distinct rows (ignoring ingest time
    and batch id) already occurs in an earlier batch. One grouping of the raw
    rows by content gives each content's batches (copies merge map-side);
    the content's first batch is the smallest (ingest time, batch id), and a
    batch is a replay exactly when it is the first batch of none of its
    rows. Every other count follows from those (content, batch) pairs, so the
    history is shuffled in full only once.
    """
    raw = read_table(spark, tables_dir, "card_history")
    content = [c for c in raw.columns if c not in ("source_ts", "batch_id")]
    seen = (raw.groupBy(*content)
            .agg(F.collect_set(F.struct("source_ts", "batch_id")).alias("_in"))
            .select("race_id", "placement", "rank", F.array_min("_in").alias("_first"),
                    F.explode("_in").alias("_at")))
    has_result = F.col("placement").isNotNull() | F.col("rank").isNotNull()
    stats = (seen.groupBy(F.col("_at.batch_id").alias("batch_id")).agg(
        F.min("_at.source_ts").alias("source_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("race_id").alias("n_races"),
        F.count_if(has_result).alias("n_results"),
        F.count_if(F.col("_first") == F.col("_at")).alias("_n_first")))
    totals = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_total"))
    return (stats.join(totals, "batch_id")
            .select("batch_id", "source_ts", "n_rows",
                    (F.col("_total") - F.col("n_rows")).alias("n_duplicates"),
                    "n_races", "n_results", (F.col("_n_first") == 0).alias("replayed")))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid runners, those with a numeric placement, and rank-only ones."""
    raw = read_table(spark, tables_dir, "card_history").select(
        "batch_id", "runner_id", "race_id", "odds", "placement", "rank")
    runners = C.prepare_runners(raw, HISTORY_ROW_KEY)
    labelled = P.placement_label(F.col("placement")).isNotNull()
    return (runners.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(F.col("placement").isNull() & F.col("rank").isNotNull()).alias("n_rank_only"))
        .withColumn("n_unlabelled", F.col("n_valid") - F.col("n_labelled")))


# --- DuckDB statements ------------------------------------------------------

_HIST_RUNNERS = C.runners_sql("card_history")
_NEW_RUNNERS = C.runners_sql("race_cards")

WEIGHT_STATS_SQL = f"""
SELECT race_id, batch_id, CAST(count(*) AS BIGINT) AS n_runners, avg(weight_kg) AS weight_mean,
       stddev_samp(weight_kg) AS weight_std
FROM ({_HIST_RUNNERS}) AS r GROUP BY race_id, batch_id"""

CARD_COUNTS_SQL = f"""
SELECT race_id, batch_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(odds_numeric > 0) AS BIGINT) AS n_valid,
       CAST(count_if(odds_numeric > 0 AND NOT {P.odds_is_number_sql('odds')}) AS BIGINT) AS n_odds_default,
       count_if(odds_numeric > 0) > 0 AS has_valid
FROM ({C.prepared_sql('card_history')}) AS p GROUP BY race_id, batch_id"""

_TYPES = f"""
SELECT s.race_id,
       CASE WHEN q.asked IN ('PLAT', 'ATTELE_AUTOSTART', 'ATTELE_VOLTE') THEN q.asked
            WHEN round(s.sd, 9) IS NULL THEN 'PLAT'
            WHEN round(s.sd, 9) > 2.5 THEN 'PLAT'
            WHEN round(s.m, 9) > 65 AND round(s.sd, 9) < 1.5 THEN 'ATTELE_AUTOSTART'
            ELSE 'PLAT' END AS race_type,
       CASE WHEN q.asked IN ('PLAT', 'ATTELE_AUTOSTART', 'ATTELE_VOLTE') THEN 'given'
            ELSE 'detected' END AS source,
       s.n, s.m, s.sd
FROM (SELECT race_id, CAST(count(*) AS BIGINT) AS n, avg(weight_kg) AS m, stddev_samp(weight_kg) AS sd
      FROM ({_NEW_RUNNERS}) AS r GROUP BY race_id) AS s
LEFT JOIN (SELECT race_id, upper({P.trim_ws_sql('race_type')}) AS asked FROM races) AS q
  ON s.race_id = q.race_id"""

DETECT_RACE_TYPE_SQL = f"SELECT race_id, race_type, source FROM ({_TYPES}) AS t"

RACE_PROFILE_SQL = f"""
SELECT t.race_id, t.race_type, p.description, p.optimal_draws
FROM ({_TYPES}) AS t LEFT JOIN race_profiles AS p ON t.race_type = p.race_type"""

MARKET_SUMMARY_SQL = f"""
SELECT race_id, CAST(count(*) AS BIGINT) AS n_runners,
       CAST(count_if(odds_numeric < 5) AS BIGINT) AS n_favourites,
       CAST(count_if(odds_numeric > 15) AS BIGINT) AS n_outsiders
FROM ({_NEW_RUNNERS}) AS r GROUP BY race_id"""

ODDS_HISTOGRAM_SQL = f"""
SELECT race_id, bin, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT race_id, CAST(CASE WHEN hi = lo THEN 1
                            ELSE least(8, floor(8 * (odds_numeric - lo) / (hi - lo)) + 1) END AS INTEGER) AS bin
  FROM (SELECT *, min(odds_numeric) OVER (PARTITION BY race_id) AS lo,
               max(odds_numeric) OVER (PARTITION BY race_id) AS hi FROM ({_NEW_RUNNERS}) AS r) AS s) AS b
GROUP BY race_id, bin"""

RACE_SUMMARY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY market_score DESC, runner_id) AS race_rank
  FROM (SELECT *, CASE WHEN hi = lo THEN fav_score ELSE (fav_score - lo) / (hi - lo) END AS market_score
        FROM (SELECT *, min(fav_score) OVER (PARTITION BY race_id) AS lo,
                     max(fav_score) OVER (PARTITION BY race_id) AS hi FROM ({_NEW_RUNNERS}) AS r) AS s) AS m),
top AS (SELECT race_id, max(CASE WHEN race_rank = 1 THEN name END) AS top_1,
               max(CASE WHEN race_rank = 2 THEN name END) AS top_2,
               max(CASE WHEN race_rank = 3 THEN name END) AS top_3
        FROM ranked GROUP BY race_id),
counts AS ({MARKET_SUMMARY_SQL})
SELECT t.race_id, r.track, t.race_type, c.n_runners, c.n_favourites, c.n_outsiders,
       t.m AS weight_mean, t.sd AS weight_std, top.top_1, top.top_2, top.top_3
FROM ({_TYPES}) AS t JOIN counts AS c ON t.race_id = c.race_id
LEFT JOIN races AS r ON t.race_id = r.race_id
LEFT JOIN top ON t.race_id = top.race_id"""

HISTORY_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_history),
stats AS (SELECT batch_id, min(source_ts) AS source_ts, CAST(count(*) AS BIGINT) AS n_rows,
                 CAST(count(DISTINCT race_id) AS BIGINT) AS n_races,
                 CAST(count_if(placement IS NOT NULL OR rank IS NOT NULL) AS BIGINT) AS n_results
          FROM d GROUP BY batch_id),
totals AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS total FROM card_history GROUP BY batch_id),
seen AS (SELECT a.batch_id,
                bool_and(EXISTS (SELECT 1 FROM d AS b
                   WHERE b.race_id IS NOT DISTINCT FROM a.race_id AND b.runner_id IS NOT DISTINCT FROM a.runner_id
                     AND b.name IS NOT DISTINCT FROM a.name AND b.draw IS NOT DISTINCT FROM a.draw
                     AND b.odds IS NOT DISTINCT FROM a.odds AND b.weight IS NOT DISTINCT FROM a.weight
                     AND b.form IS NOT DISTINCT FROM a.form AND b.age_sex IS NOT DISTINCT FROM a.age_sex
                     AND b.placement IS NOT DISTINCT FROM a.placement AND b.rank IS NOT DISTINCT FROM a.rank
                     AND b.jockey IS NOT DISTINCT FROM a.jockey
                     AND (b.source_ts < a.source_ts OR (b.source_ts = a.source_ts AND b.batch_id < a.batch_id))))
                  AS replayed
         FROM d AS a GROUP BY a.batch_id)
SELECT s.batch_id, s.source_ts, s.n_rows, t.total - s.n_rows AS n_duplicates, s.n_races, s.n_results,
       seen.replayed
FROM stats AS s JOIN totals AS t ON s.batch_id = t.batch_id JOIN seen ON s.batch_id = seen.batch_id"""

LABEL_COVERAGE_SQL = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS n_valid,
       CAST(count_if({P.placement_label_sql('placement')} IS NOT NULL) AS BIGINT) AS n_labelled,
       CAST(count_if(placement IS NULL AND rank IS NOT NULL) AS BIGINT) AS n_rank_only,
       CAST(count(*) - count_if({P.placement_label_sql('placement')} IS NOT NULL) AS BIGINT) AS n_unlabelled
FROM ({_HIST_RUNNERS}) AS r GROUP BY batch_id"""
