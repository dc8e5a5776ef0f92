"""Per-race statistics: weights, race type, market counts, odds distribution.

Everything here is a grouped aggregate, so Spark combines partial results
inside each task before the shuffle and an oversized race costs no more than
an ordinary one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.parsing import trim_ws
from furlong.operators.grouping import HotGroups, with_extremes
from furlong.schema import RACE_TYPES

# Race-type detection thresholds on the carried weights of a field.
FLAT_MIN_STD = 2.5          # a spread above this is a handicap: flat race
HARNESS_MIN_MEAN = 65.0     # heavy, even weights: harness race with autostart
HARNESS_MAX_STD = 1.5

FAVOURITE_MAX_ODDS = 5.0    # odds below this: a favourite
OUTSIDER_MIN_ODDS = 15.0    # odds above this: an outsider


def weight_stats(runners: DataFrame, keys: Sequence[str] = ("race_id",)) -> DataFrame:
    """Field size and mean and sample standard deviation of carried weight."""
    return runners.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runners"),
        F.avg("weight_kg").alias("weight_mean"),
        F.stddev_samp("weight_kg").alias("weight_std"))


def detected_type(mean: F.Column, std: F.Column) -> F.Column:
    """Race type from weight level and spread (compared at 9 decimals)."""
    m, s = F.round(mean, 9), F.round(std, 9)
    return (F.when(s.isNull(), F.lit("PLAT"))
            .when(s > FLAT_MIN_STD, F.lit("PLAT"))
            .when((m > HARNESS_MIN_MEAN) & (s < HARNESS_MAX_STD), F.lit("ATTELE_AUTOSTART"))
            .otherwise(F.lit("PLAT")))


def detect_race_type(runners: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """The requested type of each race when it is a known type, else detected.

    ``races`` carries ``race_id`` and the requested ``race_type`` (text such
    as ``AUTO`` or NULL means "detect").
    """
    stats = weight_stats(runners)
    if races is not None:
        requested = races.select("race_id", F.upper(trim_ws(F.col("race_type"))).alias("_asked"))
        stats = stats.join(requested, "race_id", "left")
    else:
        stats = stats.withColumn("_asked", F.lit(None).cast("string"))
    given = F.col("_asked").isin(*RACE_TYPES)
    return stats.select(
        "race_id",
        F.when(given, F.col("_asked"))
        .otherwise(detected_type(F.col("weight_mean"), F.col("weight_std"))).alias("race_type"),
        F.when(given, F.lit("given")).otherwise(F.lit("detected")).alias("source"),
        "n_runners", "weight_mean", "weight_std")


def race_profile(types: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach description and favoured draws of each race's type.

    The profile table has one row per race type (three), so it is broadcast.
    """
    return types.join(F.broadcast(profiles.select("race_type", "description", "optimal_draws")),
                      "race_type", "left")


def market_summary(runners: DataFrame, keys: Sequence[str] = ("race_id",)) -> DataFrame:
    """Runner, favourite (odds < 5) and outsider (odds > 15) counts."""
    return runners.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runners"),
        F.count_if(F.col("odds_numeric") < FAVOURITE_MAX_ODDS).alias("n_favourites"),
        F.count_if(F.col("odds_numeric") > OUTSIDER_MIN_ODDS).alias("n_outsiders"))


def odds_histogram(runners: DataFrame, bins: int = 8, keys: Sequence[str] = ("race_id",),
                   hot: HotGroups | None = None) -> DataFrame:
    """Runner counts in ``bins`` equal-width odds bins over the race's range."""
    keys = list(keys)
    df = with_extremes(runners, keys, "odds_numeric", "_lo", "_hi", hot)
    width = F.floor(F.lit(float(bins)) * (F.col("odds_numeric") - F.col("_lo"))
                    / (F.col("_hi") - F.col("_lo"))) + 1
    binned = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), width.cast("int")))
    return (df.withColumn("bin", binned.cast("int"))
            .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n")))
