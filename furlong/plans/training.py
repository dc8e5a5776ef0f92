"""Jobs that turn the history into model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.functions import parsing as P
from furlong.operators import cards as C
from furlong.operators import labels as L
from furlong.plans.market import new_runners
from furlong.schema import FEATURES, HISTORY_ROW_KEY
from furlong.sources.tables import read_table

# Training rows are ordered by ingest time, then batch, then runner.
TRAINING_ORDER = ["source_ts", "batch_id", "runner_id"]


def history_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prepare_runners(read_table(spark, tables_dir, "card_history"), HISTORY_ROW_KEY)


def history_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "card_history")
    return L.training_set(C.prepare_runners(raw, HISTORY_ROW_KEY), HISTORY_ROW_KEY,
                          results=L.has_results(raw))


def result_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "card_history").select(
        "batch_id", "runner_id", "race_id", "odds", "placement", "rank")
    labelled = L.result_labels(C.prepare_runners(raw, HISTORY_ROW_KEY))
    return labelled.select("batch_id", "runner_id", "placement", "label")


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_training_set(spark, tables_dir).select(
        "batch_id", "runner_id", "source_ts", "features", "label")


def pseudo_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded pseudo-labels for the new cards, which carry no results."""
    labelled = L.pseudo_labels(new_runners(spark, tables_dir), ["race_id", "runner_id"])
    return labelled.select("race_id", "runner_id", "label_clean", "label", "label_source")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.standardize_stats(history_training_set(spark, tables_dir))


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = L.validation_split(history_training_set(spark, tables_dir), TRAINING_ORDER)
    return split.select("batch_id", "runner_id", "pos", "split")


# --- DuckDB statements ------------------------------------------------------

_LABELLED = f"""
SELECT *, {P.placement_label_sql('placement')} AS label
FROM ({C.runners_sql('card_history')}) AS r
WHERE {P.placement_label_sql('placement')} IS NOT NULL"""

_TRAIN = f"""
SELECT * FROM ({_LABELLED}) AS l WHERE (SELECT count(*) FROM ({_LABELLED}) AS c) >= 4"""

RESULT_LABELS_SQL = f"SELECT batch_id, runner_id, placement, label FROM ({_LABELLED}) AS l"
TRAINING_SET_SQL = f"""
SELECT batch_id, runner_id, source_ts,
       [{', '.join(f'CAST({c} AS DOUBLE)' for c in FEATURES)}] AS features, label
FROM ({_TRAIN}) AS t"""
STANDARDIZE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, {i + 1} AS position, avg(CAST({c} AS DOUBLE)) AS mean,
       CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS scale
FROM ({_TRAIN}) AS t HAVING count(*) > 0""" for i, c in enumerate(FEATURES))
VALIDATION_SPLIT_SQL = f"""
SELECT batch_id, runner_id, pos,
       CASE WHEN pos <= (n * 85) // 100 THEN 'train' ELSE 'validation' END AS split
FROM (SELECT batch_id, runner_id,
             CAST(row_number() OVER (ORDER BY source_ts, batch_id, runner_id) AS BIGINT) AS pos
      FROM ({_TRAIN}) AS t) AS p,
     (SELECT count(*) AS n FROM ({_TRAIN}) AS c) AS k"""
