"""Market scores, blending and ranking within a race.

A race (or, in history, a card) is a group of runners given by ``keys``.
Scores are scaled and runners ranked inside their group, so the work is a
single shuffle on the group key (see ``grouping`` for oversized groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.operators.cards import favourite_score
from furlong.operators.grouping import (HotGroups, min_max_scale, per_group, with_group_stats,
                                        with_row_number)

DEFAULT_ML_WEIGHT = 0.6


def market_score(runners: DataFrame, keys: Sequence[str] = ("race_id",),
                 hot: HotGroups | None = None) -> DataFrame:
    """Favourite score min-max scaled within the group (constant: raw value kept)."""
    return scale_scores(favourite_score(runners), {"market_score": ("fav_score", "keep")}, keys, hot)


def scale_scores(df: DataFrame, scores: dict[str, tuple[str, str]], keys: Sequence[str] = ("race_id",),
                 hot: HotGroups | None = None) -> DataFrame:
    """Min-max scale several values within the group, in one pass.

    ``scores`` gives for each new column the value to scale and what a
    constant group gets: ``"keep"`` keeps the raw value (odds, tree
    predictions), ``"zero"`` gives 0 (network predictions).
    """
    if any(constant not in ("keep", "zero") for _, constant in scores.values()):
        raise ValueError("constant must be 'keep' or 'zero'")
    values = {value for value, _ in scores.values()}
    ends = {f"_min_{v}": F.min(v) for v in values} | {f"_max_{v}": F.max(v) for v in values}
    return (with_group_stats(df, list(keys), ends, hot)
            .withColumns({out: min_max_scale(value, f"_min_{value}", f"_max_{value}",
                                             F.col(value) if constant == "keep" else F.lit(0.0))
                          for out, (value, constant) in scores.items()})
            .drop(*ends))


def normalize_scores(df: DataFrame, value: str, out: str, constant: str,
                     keys: Sequence[str] = ("race_id",),
                     hot: HotGroups | None = None) -> DataFrame:
    """Min-max scale one ``value`` within the group (see ``scale_scores``)."""
    return scale_scores(df, {out: (value, constant)}, keys, hot)


def blend_scores(df: DataFrame, ml_weight: float = DEFAULT_ML_WEIGHT) -> DataFrame:
    """``(1 - w) * market + w * (0.5 * ml + 0.5 * dl)``; weights are never rescaled."""
    if not 0.0 <= ml_weight <= 1.0:
        raise ValueError("ml_weight must lie in [0, 1]")
    w = F.lit(float(ml_weight))
    return df.withColumn(
        "score_final",
        (F.lit(1.0) - w) * F.col("market_score")
        + w * (F.lit(0.5) * F.col("ml_score") + F.lit(0.5) * F.col("dl_score")))


def rank_runners(df: DataFrame, keys: Sequence[str] = ("race_id",),
                 score: str = "score_final", tie: Sequence[str] = ("runner_id",),
                 out: str = "race_rank", hot: HotGroups | None = None) -> DataFrame:
    """Number each group's runners 1..n by score descending, ties by ``tie``."""
    order: list[Column] = [F.col(score).desc_nulls_last(), *[F.col(t).asc() for t in tie]]
    return with_row_number(df, list(keys), order, out, hot)


def attach_scores(runners: DataFrame, scores: DataFrame, score: str, out: str,
                  keys: Sequence[str] = ("race_id", "runner_id")) -> DataFrame:
    """Give each runner its model score by key, 0 where the model gave none."""
    preds = scores.select(*keys, F.col(score).alias("_attached"))
    return (runners.join(preds, list(keys), "left")
            .withColumn(out, F.coalesce(F.col("_attached"), F.lit(0.0)))
            .drop("_attached"))


def market_ranking(runners: DataFrame, keys: Sequence[str] = ("race_id",),
                   tie: Sequence[str] = ("runner_id",), hot: HotGroups | None = None) -> DataFrame:
    """Rank by the market alone: model scores 0, model weight 0.

    ``hot`` may be found on the raw cards (a superset is fine), which saves
    a pass over the de-duplicated runners.
    """
    def ranked(rows: DataFrame, hot: HotGroups) -> DataFrame:
        df = market_score(rows, keys, hot).withColumns({"ml_score": F.lit(0.0), "dl_score": F.lit(0.0)})
        return rank_runners(blend_scores(df, 0.0), keys, "score_final", tie, hot=hot)

    return per_group(runners, list(keys), hot, ranked)


def top_ranked(ranked: DataFrame, k: int = 3) -> DataFrame:
    return ranked.filter(F.col("race_rank") <= k)


def ranking_report(ranked: DataFrame) -> DataFrame:
    """The ranking table shown to users, score to 3 decimals (half to even)."""
    return ranked.select("race_id", "race_rank", "name", "odds", "draw", "weight",
                         F.bround("score_final", 3).alias("score"))


def score_series(ranked: DataFrame) -> DataFrame:
    """Data of the score-by-rank and weight-versus-score charts."""
    score = "score_final" if "score_final" in ranked.columns else "ml_score"
    return ranked.select("race_id", "runner_id", "name", "race_rank", "weight_kg",
                         F.col(score).alias("score"))
