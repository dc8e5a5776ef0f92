"""Jobs that score and rank new races by the betting market.

New cards are read from ``race_cards`` (rows equal in ``runner_id`` are
copies); a race is one ``race_id``. The history backfill ranks every card of
``card_history``, where a card is one ``(race_id, batch_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.operators import cards as C
from furlong.operators import market as M
from furlong.operators.grouping import find_hot_groups
from furlong.schema import HISTORY_CARD, HISTORY_ROW_KEY, NEW_CARD_ROW_KEY
from furlong.sources.tables import read_table


# Card columns the market ranking reads; rows equal in the row key are
# copies, so distinct rows over the key and these columns are exact and the
# scan skips the rest.
MARKET_INPUT = ["race_id", "runner_id", "name", "draw", "odds", "weight"]


def new_runners(spark: SparkSession, tables_dir: str, hot=None,
                columns: list[str] | None = None) -> DataFrame:
    """Valid runners of the new cards, with features.

    Given the hot-race list and none is hot, rows are clustered by race up
    front so per-race windows need no further shuffle. ``columns`` (which
    must hold ``race_id`` and ``runner_id``) limits what is read.
    """
    cluster = ["race_id"] if hot is not None and not hot else None
    cards = read_table(spark, tables_dir, "race_cards")
    if columns:
        cards = cards.select(*columns)
    return C.prepare_runners(cards, NEW_CARD_ROW_KEY, cluster)


def new_hot_races(spark: SparkSession, tables_dir: str):
    """Oversized new races, counted on the raw table (one scan, combined map-side)."""
    return find_hot_groups(read_table(spark, tables_dir, "race_cards"), ["race_id"])


def favourite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = C.favourite_score(new_runners(spark, tables_dir, columns=["race_id", "runner_id", "odds"]))
    return r.select("race_id", "runner_id", "odds_numeric", "fav_score")


def market_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    hot = new_hot_races(spark, tables_dir)
    r = M.market_score(new_runners(spark, tables_dir, hot, ["race_id", "runner_id", "odds"]), hot=hot)
    return r.select("race_id", "runner_id", "fav_score", "market_score")


RANKED_COLUMNS = ["race_id", "runner_id", "name", "draw", "odds", "weight", "odds_numeric",
                  "market_score", "ml_score", "dl_score", "score_final", "race_rank"]


def ranked_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid runner of the new cards with market score and rank, all columns."""
    hot = new_hot_races(spark, tables_dir)
    return M.market_ranking(new_runners(spark, tables_dir, hot, MARKET_INPUT), hot=hot)


def market_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_by_market(spark, tables_dir).select(*RANKED_COLUMNS)


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_report(ranked_by_market(spark, tables_dir))


def score_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.score_series(ranked_by_market(spark, tables_dir))


def top_runners(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    ranked = M.top_ranked(ranked_by_market(spark, tables_dir), k)
    return ranked.select("race_id", "race_rank", "name", "odds", "score_final")


def preview_cards(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` distinct lines of every card by runner id, as received.

    ``row_number() <= n`` lets Spark keep only ``n`` rows per race inside
    each task before the shuffle, so an oversized card costs ``n`` rows.
    """
    cards = C.distinct_rows(read_table(spark, tables_dir, "race_cards"), NEW_CARD_ROW_KEY)
    w = Window.partitionBy("race_id").orderBy("runner_id")
    return (cards.withColumn("row_no", F.row_number().over(w))
            .filter(F.col("row_no") <= n)
            .select("race_id", "row_no", "runner_id", "name", "draw", "odds", "weight",
                    "form", "age_sex"))


def history_market_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market ranking of every card ever uploaded, oversized cards included."""
    raw = read_table(spark, tables_dir, "card_history").select(
        "race_id", "batch_id", "runner_id", "odds")
    hot = find_hot_groups(raw, HISTORY_CARD)
    runners = C.prepare_runners(raw, HISTORY_ROW_KEY, None if hot else HISTORY_CARD)
    ranked = M.market_ranking(runners, HISTORY_CARD, hot=hot)
    return ranked.select("race_id", "batch_id", "runner_id", "market_score", "race_rank")


# --- DuckDB statements ------------------------------------------------------

_NEW = C.runners_sql("race_cards")


def market_sql(runners: str, keys: str) -> str:
    return f"""
SELECT *, CASE WHEN hi = lo THEN fav_score ELSE (fav_score - lo) / (hi - lo) END AS market_score
FROM (SELECT *, min(fav_score) OVER (PARTITION BY {keys}) AS lo,
             max(fav_score) OVER (PARTITION BY {keys}) AS hi FROM ({runners}) AS r) AS s"""


_RANKED = f"""
SELECT *, 0.0 AS ml_score, 0.0 AS dl_score, market_score AS score_final,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY market_score DESC, runner_id) AS INTEGER)
         AS race_rank
FROM ({market_sql(_NEW, 'race_id')}) AS m"""

FAVOURITE_SCORE_SQL = f"SELECT race_id, runner_id, odds_numeric, fav_score FROM ({_NEW}) AS r"
MARKET_SCORE_SQL = f"SELECT race_id, runner_id, fav_score, market_score FROM ({market_sql(_NEW, 'race_id')}) AS m"
MARKET_RANKING_SQL = f"SELECT {', '.join(RANKED_COLUMNS)} FROM ({_RANKED}) AS k"
RANKING_REPORT_SQL = f"""
SELECT race_id, race_rank, name, odds, draw, weight, round_even(score_final, 3) AS score
FROM ({_RANKED}) AS k"""
SCORE_SERIES_SQL = f"""
SELECT race_id, runner_id, name, race_rank, weight_kg, score_final AS score FROM ({_RANKED}) AS k"""
TOP_RUNNERS_SQL = f"""
SELECT race_id, race_rank, name, odds, score_final FROM ({_RANKED}) AS k WHERE race_rank <= 3"""
PREVIEW_CARDS_SQL = """
SELECT race_id, row_no, runner_id, name, draw, odds, weight, form, age_sex
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY race_id ORDER BY runner_id) AS INTEGER) AS row_no
      FROM (SELECT DISTINCT * FROM race_cards) AS d) AS p
WHERE row_no <= 5"""
HISTORY_MARKET_RANKING_SQL = f"""
SELECT race_id, batch_id, runner_id, market_score,
       CAST(row_number() OVER (PARTITION BY race_id, batch_id ORDER BY market_score DESC, runner_id)
            AS INTEGER) AS race_rank
FROM ({market_sql(C.runners_sql('card_history'), 'race_id, batch_id')}) AS m"""
STREAM_MARKET_RANKING_SQL = f"""
SELECT race_id, runner_id, name, odds, market_score, score_final, race_rank FROM ({_RANKED}) AS k"""
