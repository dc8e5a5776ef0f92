"""Training data: labels, the training set, feature scaling and the hold-out split.

Global statistics (the largest form score, feature means, the row count)
are single-row aggregates joined back by broadcast; nothing here needs a
window over all rows, and the ordered split numbers rows in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.parsing import placement_label
from furlong.operators.cards import feature_vector
from furlong.operators.grouping import HotGroups, global_row_number, with_group_stats
from furlong.schema import FEATURES
from furlong.session import materialize

MIN_TRAINING_ROWS = 4
PSEUDO_NOISE_SD = 0.02
PSEUDO_SEED = 42
VALIDATION_FRACTION_PERCENT = 15


def label_column(runners: DataFrame) -> str | None:
    """The result column labels come from: placement if present, else rank."""
    for c in ("placement", "rank"):
        if c in runners.columns:
            return c
    return None


def result_labels(runners: DataFrame) -> DataFrame:
    """Valid runners with a numeric official finish and its label ``1/(p + 0.1)``."""
    source = label_column(runners)
    if source is None:
        raise ValueError("runners carry no placement or rank column")
    return (runners.withColumn("label", placement_label(F.col(source)))
            .filter(F.col("label").isNotNull())
            .withColumn("label_source", F.lit(source)))


def _uniform(seed: int, salt: int, keys: list[str]) -> F.Column:
    """A uniform draw in (0, 1) that depends only on the key values and seed."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def gaussian_noise(keys: list[str], seed: int = PSEUDO_SEED, sd: float = PSEUDO_NOISE_SD) -> F.Column:
    """Normal(0, sd) noise per row by Box-Muller on hashed keys: same data, same noise."""
    u1, u2 = _uniform(seed, 1, keys), _uniform(seed, 2, keys)
    return F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _advance_label(top: F.Column) -> F.Column:
    """A label from odds and form, given the largest form score."""
    return (F.lit(0.7) / (F.col("odds_numeric") + F.lit(0.1))
            + F.lit(0.3) * F.col("recent_weighted") / (top + F.lit(1e-6)))


def race_labels(runners: DataFrame, race: list[str], hot: HotGroups | None = None) -> DataFrame:
    """Labels without noise, from odds and form within the race: no other race changes them."""
    return (with_group_stats(runners, race, {"_m": F.max("recent_weighted")}, hot)
            .withColumns({"label": _advance_label(F.col("_m")), "label_source": F.lit("race")}).drop("_m"))


def pseudo_labels(runners: DataFrame, keys: list[str], noise_sd: float = PSEUDO_NOISE_SD,
                  seed: int = PSEUDO_SEED) -> DataFrame:
    """Labels for cards without results, from odds and form plus seeded noise.

    The form term is scaled by the largest form score over *all* rows.
    """
    top = runners.agg(F.max("recent_weighted").alias("_m"))
    df = runners.crossJoin(F.broadcast(top))   # a single row
    return (df.withColumn("label_clean", _advance_label(F.col("_m")))
            .withColumn("label", F.col("label_clean") + gaussian_noise(keys, seed, noise_sd))
            .withColumn("label_source", F.lit("pseudo"))
            .drop("_m"))


def has_results(runners: DataFrame) -> bool:
    """True when some row carries a result value (only then real labels exist)."""
    cols = [c for c in ("placement", "rank") if c in runners.columns]
    if not cols:
        return False
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return bool(runners.filter(cond).limit(1).count())


def training_set(runners: DataFrame, keys: list[str], results: bool | None = None,
                 min_rows: int = MIN_TRAINING_ROWS, fallback: DataFrame | None = None) -> DataFrame:
    """Features and label of every labelled valid runner.

    Below ``min_rows`` the set is empty, or made from the runners in ``fallback``, such as
    those of the race at hand: with their results if they have any, else with labels
    from odds and form without noise.

    Results label the rows when the input has any (``results``; checking the
    raw cards is cheaper than checking de-duplicated runners); otherwise
    pseudo-labels do. The set is written once to the checkpoint folder, since
    every model reads it again.
    """
    results = has_results(runners) if results is None else results
    labelled = result_labels(runners) if results else pseudo_labels(runners, keys)
    labelled = materialize(labelled.withColumn("features", feature_vector(labelled)))
    if labelled.count() >= min_rows:
        return labelled
    if fallback is None:
        return labelled.limit(0)
    own = result_labels(fallback) if has_results(fallback) else pseudo_labels(fallback, keys, noise_sd=0.0)
    return materialize(own.withColumn("features", feature_vector(own)))


def standardize_stats(train: DataFrame) -> DataFrame:
    """Per-feature mean and population standard deviation (0 becomes 1)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, name in enumerate(FEATURES):
        aggs += [F.avg(F.col("features")[i]).alias(f"m{i}"),
                 F.stddev_pop(F.col("features")[i]).alias(f"s{i}")]
    row = train.agg(*aggs).filter(F.col("_n") > 0)
    entries = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, name in enumerate(FEATURES)])
    return row.select(F.inline(entries))


def standardized(df: DataFrame, stats: list[tuple[float, float]]) -> F.Column:
    """Features as ``(x - mean) / scale`` with the given per-feature statistics."""
    return F.array(*[(F.col("features")[i] - F.lit(m)) / F.lit(s)
                     for i, (m, s) in enumerate(stats)])


def validation_split(train: DataFrame, order: list[str],
                     percent: int = VALIDATION_FRACTION_PERCENT) -> DataFrame:
    """Number rows in ``order``; the first ``floor((100 - percent)% of n)`` train.

    The remaining last rows validate; nothing is shuffled.
    """
    numbered = global_row_number(train, [F.col(c).asc() for c in order], "pos")
    n = numbered.agg(F.coalesce(F.max("pos"), F.lit(0)).alias("_n"))
    cut = F.expr(f"_n * {100 - percent} div 100")
    return (numbered.crossJoin(F.broadcast(n))     # a single row
            .withColumn("split", F.when(F.col("pos") <= cut, F.lit("train"))
                        .otherwise(F.lit("validation")))
            .drop("_n"))
