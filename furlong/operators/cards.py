"""Cleaning race cards into runners the models can score.

All of it is one projection and one filter per row: no shuffle beyond the
de-duplication, no Python. Raw columns pass through untouched next to the
parsed ones, so reports can still show the text the user typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import parsing as P
from furlong.schema import FEATURES


def distinct_rows(df: DataFrame, key: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Drop exact duplicate rows.

    ``key`` documents the table's row key (rows equal in it are copies). The
    de-duplication still groups on every column: grouping keys stay in
    Spark's hash aggregate, whereas keeping text columns with ``first()``
    falls back to a sort-based aggregate that is about twice as slow.

    Rows are dealt out before copies merge. Merging first would hold all distinct rows of an
    input split in a task's memory, and a split of well-packed files has many millions. With ``dealt``
    copies lie together already, as after a join or a repartition by race.
    """
    return (df if dealt else df.repartition(*df.columns)).distinct()


def with_odds(df: DataFrame) -> DataFrame:
    return df.withColumn("odds_numeric", P.odds_numeric(F.col("odds")))


def valid(df: DataFrame) -> DataFrame:
    """Runners the project can score: odds read as a positive number.

    NULL, ``nan``, zero and negative odds are left out; unreadable odds
    (set to 999) stay.
    """
    return df.filter(F.col("odds_numeric") > 0)


def _col_or(df: DataFrame, name: str) -> F.Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def with_features(df: DataFrame) -> DataFrame:
    """Add the eight parsed features; absent optional columns read as NULL."""
    finishes = "_finishes"
    out = df.withColumns({
        "odds_numeric": P.odds_numeric(F.col("odds")),
        "draw_numeric": P.draw_numeric(_col_or(df, "draw")),
        "weight_kg": P.weight_kg(_col_or(df, "weight")),
        "age": P.age(_col_or(df, "age_sex")),
        "is_female": P.is_female(_col_or(df, "age_sex")),
        finishes: P.form_finishes(_col_or(df, "form")),
    })
    out = out.withColumns({
        "recent_wins": P.recent_wins(F.col(finishes)),
        "recent_top3": P.recent_top3(F.col(finishes)),
        "recent_weighted": P.recent_weighted(F.col(finishes)),
    })
    return out.drop(finishes)


def prepare_runners(cards: DataFrame, row_key: list[str] | None = None,
                    cluster_by: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Distinct card rows with the eight features, keeping valid runners only.

    With ``cluster_by`` (the race key) the rows are hash-partitioned by race
    before de-duplication: copies share their race, so the de-duplication and
    every later per-race window reuse that one shuffle. Only use it when no
    race is oversized (see ``grouping.find_hot_groups``), since it puts each
    race in one task. ``dealt`` is that of ``distinct_rows``.
    """
    if cluster_by:
        cards = cards.repartition(*cluster_by)
    return valid(with_features(distinct_rows(cards, row_key, dealt or bool(cluster_by))))


def feature_vector(df: DataFrame) -> F.Column:
    """The eight features as ``ARRAY<DOUBLE>`` in fixed order, missing as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES])


def assemble_features(runners: DataFrame) -> DataFrame:
    return runners.withColumn("features", feature_vector(runners))


def favourite_score(df: DataFrame) -> DataFrame:
    """Market favourite score ``1 / (odds + 0.1)``: shorter odds, higher score."""
    return df.withColumn("fav_score", F.lit(1.0) / (F.col("odds_numeric") + F.lit(0.1)))


# --- DuckDB statements for the independent check ---------------------------

def prepared_sql(table: str) -> str:
    """``SELECT`` of the distinct rows of ``table`` with all eight features."""
    d = P.form_finishes_sql("form")
    return f"""
SELECT *,
       {P.odds_numeric_sql('odds')} AS odds_numeric,
       {P.draw_numeric_sql('draw')} AS draw_numeric,
       {P.weight_kg_sql('weight')} AS weight_kg,
       {P.age_sql('age_sex')} AS age,
       {P.is_female_sql('age_sex')} AS is_female,
       {P.recent_wins_sql(d)} AS recent_wins,
       {P.recent_top3_sql(d)} AS recent_top3,
       {P.recent_weighted_sql(d)} AS recent_weighted
FROM (SELECT DISTINCT * FROM {table}) AS t"""


def runners_sql(table: str) -> str:
    """Valid runners of ``table`` with features and ``fav_score``."""
    return f"""
SELECT *, 1.0 / (odds_numeric + 0.1) AS fav_score
FROM ({prepared_sql(table)}) AS p
WHERE odds_numeric > 0"""
