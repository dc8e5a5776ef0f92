"""Jobs that build trio pools and the best trios of new races and history cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import cards as C
from furlong.operators import trios as TR
from furlong.operators.grouping import find_hot_groups
from furlong.plans.market import new_hot_races, new_runners
from furlong.schema import HISTORY_CARD, HISTORY_ROW_KEY
from furlong.session import materialize
from furlong.sources.tables import read_table


# Trios read only the keys, names and odds of a card.
TRIO_INPUT = ["race_id", "runner_id", "name", "odds"]


def segment_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    hot = new_hot_races(spark, tables_dir)
    seg = TR.segment_field(new_runners(spark, tables_dir, hot, TRIO_INPUT), hot=hot)
    return seg.select("race_id", "runner_id", "fav_pos", "is_favourite", "is_outsider")


def _pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trio pool of the new races, written once (it feeds self-joins)."""
    hot = new_hot_races(spark, tables_dir)
    runners = new_runners(spark, tables_dir, hot, TRIO_INPUT)
    return materialize(TR.trio_pool(TR.segment_field(runners, hot=hot), hot=hot))


def trio_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pool(spark, tables_dir).select("race_id", "name", "pool_pos", "name_score")


def enumerate_trios(spark: SparkSession, tables_dir: str) -> DataFrame:
    trios = TR.enumerate_trios(_pool(spark, tables_dir))
    return trios.select("race_id", "name_1", "name_2", "name_3", "trio_score")


def top_trios(spark: SparkSession, tables_dir: str, n: int = TR.DEFAULT_TRIOS) -> DataFrame:
    return TR.top_trios(_pool(spark, tables_dir), n)


def trio_candidates(spark: SparkSession, tables_dir: str, n: int = TR.DEFAULT_TRIOS) -> DataFrame:
    """Pool names of each new race that can still be part of a top-``n`` trio.

    An audit of the trio bound: every other pool name is dominated by at
    least ``n + 2`` names, so none of its trios can reach the top ``n``.
    """
    cands = TR.trio_candidates(_pool(spark, tables_dir), n)
    return cands.select("race_id", "name", "pool_pos", "name_score")


def history_top_trios(spark: SparkSession, tables_dir: str,
                      n: int = TR.DEFAULT_TRIOS) -> DataFrame:
    """Best trios of every history card, oversized bulk cards included."""
    raw = read_table(spark, tables_dir, "card_history").select("batch_id", *TRIO_INPUT)
    hot = find_hot_groups(raw, HISTORY_CARD)
    runners = C.prepare_runners(raw, HISTORY_ROW_KEY, None if hot else HISTORY_CARD)
    return TR.race_trios(runners, n, HISTORY_CARD, hot=hot)


# --- DuckDB statements: a brute-force listing of every trio -----------------

def _pool_sql(runners: str, keys: str) -> str:
    return f"""
SELECT {keys}, name, name_score,
       CAST(row_number() OVER (PARTITION BY {keys} ORDER BY first_key) AS INTEGER) AS pool_pos
FROM (SELECT {keys}, name, min(seg * 1000000000 + fav_pos) AS first_key, min(fav_score) AS name_score
      FROM (SELECT *, CASE WHEN fav_pos <= k THEN 0 WHEN fav_pos > n - k THEN 1 ELSE 2 END AS seg
            FROM (SELECT *, greatest(3, CAST(floor(CAST(n AS DOUBLE) * 0.3::DOUBLE) AS BIGINT)) AS k
                  FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY fav_score DESC, runner_id)
                                    AS fav_pos,
                               count(*) OVER (PARTITION BY {keys}) AS n
                        FROM ({runners}) AS r) AS a) AS b) AS c
      WHERE name IS NOT NULL GROUP BY {keys}, name) AS d"""


def _segment_sql(runners: str) -> str:
    return f"""
SELECT race_id, runner_id, CAST(fav_pos AS INTEGER) AS fav_pos, fav_pos <= k AS is_favourite,
       fav_pos > n - k AS is_outsider
FROM (SELECT *, greatest(3, CAST(floor(CAST(n AS DOUBLE) * 0.3::DOUBLE) AS BIGINT)) AS k
      FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY fav_score DESC, runner_id) AS fav_pos,
                   count(*) OVER (PARTITION BY race_id) AS n FROM ({runners}) AS r) AS a) AS b"""


def _trios_sql(pool: str, keys: list[str]) -> str:
    on_b = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    on_c = " AND ".join(f"b.{k} = c.{k}" for k in keys)
    sel = ", ".join(f"a.{k}" for k in keys)
    return f"""
SELECT {sel}, a.name AS name_1, b.name AS name_2, c.name AS name_3,
       a.pool_pos AS p1, b.pool_pos AS p2, c.pool_pos AS p3,
       (list_sort([a.name_score, b.name_score, c.name_score])[1]
        + list_sort([a.name_score, b.name_score, c.name_score])[2])
        + list_sort([a.name_score, b.name_score, c.name_score])[3] AS trio_score
FROM ({pool}) AS a JOIN ({pool}) AS b ON {on_b} AND a.pool_pos < b.pool_pos
JOIN ({pool}) AS c ON {on_c} AND b.pool_pos < c.pool_pos"""


def _top_sql(trios: str, keys: list[str], n: int = TR.DEFAULT_TRIOS) -> str:
    ks = ", ".join(keys)
    return f"""
SELECT {ks}, trio_rank, name_1, name_2, name_3, trio_score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {ks}
                     ORDER BY round(trio_score, 9) DESC, p1, p2, p3) AS INTEGER) AS trio_rank
      FROM ({trios}) AS t) AS r
WHERE trio_rank <= {n}"""


_NEW_POOL = _pool_sql(C.runners_sql("race_cards"), "race_id")

SEGMENT_FIELD_SQL = _segment_sql(C.runners_sql("race_cards"))
TRIO_POOL_SQL = f"SELECT race_id, name, pool_pos, name_score FROM ({_NEW_POOL}) AS p"
ENUMERATE_TRIOS_SQL = f"""
SELECT race_id, name_1, name_2, name_3, trio_score FROM ({_trios_sql(_NEW_POOL, ['race_id'])}) AS t"""
TOP_TRIOS_SQL = _top_sql(_trios_sql(_NEW_POOL, ["race_id"]), ["race_id"])

# Every trio of every history card, listed in full: the brute-force statement
# of history_top_trios. Its size is cubic in a card's names, so it only suits
# small tables.
HISTORY_TOP_TRIOS_BRUTE_FORCE_SQL = _top_sql(
    _trios_sql(_pool_sql(C.runners_sql("card_history"), "race_id, batch_id"),
               ["race_id", "batch_id"]),
    ["race_id", "batch_id"])
