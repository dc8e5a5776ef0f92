"""Jobs that show users what to mend in their card files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import parsing as P
from furlong.operators import cards as C
from furlong.schema import HISTORY_ROW_KEY
from furlong.sources.tables import read_table


def _unreadable() -> dict[str, F.Column]:
    """For each card field, whether its text can't be read; NULL texts are missing instead."""
    clean = lambda c: P.trim_ws(F.replace(F.col(c), F.lit(","), F.lit(".")))
    return {"odds": ~P.odds_is_number(F.col("odds")) & (F.lower(clean("odds")) != "nan"),
            "draw": ~clean("draw").rlike(P.INTEGER_PATTERN),
            "weight": ~F.col("weight").rlike(P.DIGITS_PATTERN),
            "age_sex": ~F.col("age_sex").rlike(P.DIGITS_PATTERN),
            "placement": ~P.trim_ws(F.col("placement")).rlike(P.NUMBER_PATTERN)}


def unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text in the history that the parsers replaced or skipped, with its frequency and newest batch.

    Texts are counted by batch first, so a common one such as ``NP`` reaches the last step as one row a batch.
    """
    tests = _unreadable()
    rows = C.distinct_rows(read_table(spark, tables_dir, "card_history")
                           .select("race_id", *HISTORY_ROW_KEY, "source_ts", *tests), HISTORY_ROW_KEY)
    found = F.array(*[F.when(bad, F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c, bad in tests.items()])
    by_batch = (rows.select("batch_id", "source_ts", F.inline(F.filter(found, lambda x: x.isNotNull())))
                .groupBy("field", "value", "batch_id").agg(F.count("*").alias("n"), F.max("source_ts").alias("at")))
    return by_batch.groupBy("field", "value").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_batches"),
        F.max_by("batch_id", F.struct("at", "batch_id")).alias("last_batch_id"))


# --- DuckDB statement --------------------------------------------------------

def _texts_sql(field: str, unreadable: str) -> str:
    return f"""
SELECT '{field}' AS field, {field} AS value, batch_id, source_ts
FROM (SELECT DISTINCT * FROM card_history) AS t
WHERE {field} IS NOT NULL AND {unreadable}"""


_NUMBER = f"'{P.NUMBER_PATTERN}'"
UNREADABLE_VALUES_SQL = f"""
SELECT field, value, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       arg_max(batch_id, (source_ts, batch_id)) AS last_batch_id
FROM ({' UNION ALL '.join([
    _texts_sql('odds', f"{P.odds_numeric_sql('odds')} = 999 AND NOT {P.odds_is_number_sql('odds')}"),
    _texts_sql('draw', f"NOT regexp_matches({P.trim_ws_sql('draw')}, '{P.INTEGER_PATTERN}')"),
    _texts_sql('weight', f"regexp_extract(weight, '{P.WEIGHT_PATTERN}', 0) = ''"),
    _texts_sql('age_sex', "NOT regexp_matches(age_sex, '[0-9]')"),
    _texts_sql('placement', f"NOT regexp_matches({P.trim_ws_sql('placement')}, {_NUMBER})")])}) AS u
GROUP BY field, value"""
