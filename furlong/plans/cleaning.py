"""Jobs that clean the whole card history field by field.

Each job reads ``card_history`` from a tables folder, drops exact duplicate
rows (rows equal in ``batch_id, runner_id`` are copies) and parses one field.
The ``*_SQL`` constants state the same result in DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import parsing as P
from furlong.operators import cards as C
from furlong.schema import FEATURES, HISTORY_ROW_KEY
from furlong.sources.tables import read_table


def distinct_history(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Distinct history rows, reading only the row key and ``fields``.

    Rows equal in the row key are copies, so distinct rows of the key and a
    few fields are exactly the distinct rows of the table, cut down.
    """
    h = read_table(spark, tables_dir, "card_history")
    if fields:
        h = h.select(*HISTORY_ROW_KEY, *fields)
    return C.distinct_rows(h, HISTORY_ROW_KEY)


def parse_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "odds")
    return h.select("batch_id", "runner_id", "odds", P.odds_numeric(F.col("odds")).alias("odds_numeric"))


def parse_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "draw")
    return h.select("batch_id", "runner_id", "draw", P.draw_numeric(F.col("draw")).alias("draw_numeric"))


def parse_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "weight")
    return h.select("batch_id", "runner_id", "weight", P.weight_kg(F.col("weight")).alias("weight_kg"))


def parse_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "age_sex")
    return h.select("batch_id", "runner_id", "age_sex", P.age(F.col("age_sex")).alias("age"))


def flag_female(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "age_sex")
    return h.select("batch_id", "runner_id", "age_sex", P.is_female(F.col("age_sex")).alias("is_female"))


def form_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "form")
    d = P.form_finishes(F.col("form"))
    return h.select("batch_id", "runner_id", "form",
                    P.recent_wins(d).alias("recent_wins"), P.recent_top3(d).alias("recent_top3"))


def form_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = distinct_history(spark, tables_dir, "form")
    return h.select("batch_id", "runner_id", "form",
                    P.recent_weighted(P.form_finishes(F.col("form"))).alias("recent_weighted"))


def valid_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = C.valid(C.with_odds(distinct_history(spark, tables_dir, "race_id", "odds")))
    return h.select("batch_id", "runner_id", "race_id", "odds_numeric")


def prepared_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prepare_runners(read_table(spark, tables_dir, "card_history"), HISTORY_ROW_KEY)


def prepare_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["race_id", "runner_id", "batch_id", "source_ts", "name", "draw", "odds",
            "weight", "form", "age_sex", "placement", "rank", "jockey", *FEATURES]
    return prepared_history(spark, tables_dir).select(*cols)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = distinct_history(spark, tables_dir, "race_id", "odds", "draw", "weight", "form", "age_sex")
    r = C.assemble_features(C.valid(C.with_features(fields)))
    return r.select("batch_id", "runner_id", "race_id", "features")


_HISTORY = "(SELECT DISTINCT * FROM card_history)"

PARSE_ODDS_SQL = f"SELECT batch_id, runner_id, odds, {P.odds_numeric_sql('odds')} AS odds_numeric FROM {_HISTORY} h"
PARSE_DRAW_SQL = f"SELECT batch_id, runner_id, draw, {P.draw_numeric_sql('draw')} AS draw_numeric FROM {_HISTORY} h"
PARSE_WEIGHT_SQL = f"SELECT batch_id, runner_id, weight, {P.weight_kg_sql('weight')} AS weight_kg FROM {_HISTORY} h"
PARSE_AGE_SQL = f"SELECT batch_id, runner_id, age_sex, {P.age_sql('age_sex')} AS age FROM {_HISTORY} h"
FLAG_FEMALE_SQL = f"SELECT batch_id, runner_id, age_sex, {P.is_female_sql('age_sex')} AS is_female FROM {_HISTORY} h"
FORM_COUNTS_SQL = f"""
SELECT batch_id, runner_id, form, {P.recent_wins_sql('d')} AS recent_wins, {P.recent_top3_sql('d')} AS recent_top3
FROM (SELECT *, {P.form_finishes_sql('form')} AS d FROM {_HISTORY} h) AS x"""
FORM_SCORE_SQL = f"""
SELECT batch_id, runner_id, form, {P.recent_weighted_sql('d')} AS recent_weighted
FROM (SELECT *, {P.form_finishes_sql('form')} AS d FROM {_HISTORY} h) AS x"""
VALID_RUNNERS_SQL = f"""
SELECT batch_id, runner_id, race_id, odds_numeric FROM ({C.prepared_sql('card_history')}) AS p
WHERE odds_numeric > 0"""
PREPARE_RUNNERS_SQL = f"""
SELECT race_id, runner_id, batch_id, source_ts, name, draw, odds, weight, form, age_sex, placement,
       rank, jockey, {', '.join(FEATURES)}
FROM ({C.prepared_sql('card_history')}) AS p WHERE odds_numeric > 0"""
ASSEMBLE_FEATURES_SQL = f"""
SELECT batch_id, runner_id, race_id,
       [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features
FROM ({C.prepared_sql('card_history')}) AS p WHERE odds_numeric > 0"""
