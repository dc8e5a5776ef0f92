"""Mixing sources to target weights by fitting token budgets exactly.

Every source gets a target number of tokens. Whole repeats of the source
cover as much of it as they can. For the rest, documents are counted by their
exact length; a share of each length is taken, and a bounded knapsack over
the lengths left finds the counts whose tokens add up to the remaining budget.
The documents of each length are then picked by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.llm.text import documents
from furlong.session import materialize, ship_package

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SEED = 17
# The knapsack fits budgets of up to this many tokens; larger rests are first reduced by whole documents.
KNAPSACK = 1 << 16
# Documents of one source and length are ranked in groups of about this size.
RANKED_TOGETHER = 20_000


def source_targets(sizes: Sequence[float], weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Targets of the sources, in order: shares by the repeating weights, none above ``max_repeats`` times its size."""
    caps = np.asarray(sizes, dtype=float) * max_repeats
    weight = np.resize(np.asarray(weights, dtype=float), len(caps))
    targets, open_ = np.zeros(len(caps)), np.ones(len(caps), dtype=bool)
    left = float(np.sum(sizes)) * total_share
    while open_.any():
        share = left * weight / weight[open_].sum()
        over = open_ & (share > caps)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return targets.tolist()


def _knapsack(budget: int, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many items of each size come closest to the budget from below."""
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    size_of, number_of = np.zeros(budget + 1, dtype=np.int64), np.zeros(budget + 1, dtype=np.int64)
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        left, bundle = min(int(counts[i]), budget // int(sizes[i])), 1
        while left and not reached[budget]:
            n = min(bundle, left)
            step = n * int(sizes[i])
            if step <= budget:
                new = np.flatnonzero(reached[:-step] & ~reached[step:]) + step
                reached[new], size_of[new], number_of[new] = True, i, n
            left, bundle = left - n, 2 * bundle
    taken, at = np.zeros(len(sizes), dtype=np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        taken[size_of[at]] += number_of[at]
        at -= int(number_of[at] * sizes[size_of[at]])
    return taken


def fit_budget(budget: int, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Documents to take of each length so that their tokens add up to the budget, or come as close as they can."""
    total = int((sizes * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(sizes), dtype=np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if left <= KNAPSACK:
            break
        if sizes[i]:
            more = min(int(counts[i] - taken[i]), -(-(left - KNAPSACK) // int(sizes[i])), left // int(sizes[i]))
            taken[i] += more
            left -= more * int(sizes[i])
    return taken + _knapsack(min(left, KNAPSACK), sizes, counts - taken)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = SEED, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of each document, and the ``carried`` columns.

    ``size`` counts the text's words (runs without white space; 0 for null),
    ``taken`` the words the mix takes of the document, repeats included.
    Sources are weighed in code point order, a null source comes last and
    counts as one source. Documents without words are never taken. Rows that
    repeat a doc_id each count; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size"), *carried))
    # One row per source, weighed in order.
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r["size"] for r in sources], weights, total_share, max_repeats)
    plan = [(i, r.source, r["size"], t, min(int(t // r["size"]), max_repeats) if r["size"] else 0)
            for i, (r, t) in enumerate(zip(sources, targets))]
    plan = spark.createDataFrame(plan, "source_no int, name string, source_size long, target double, repeats int")
    lengths = (sized.groupBy("source", "size").agg(F.count("*").alias("n"))
               .join(plan, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "size", "n", "source_size", "target", "repeats"))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")
        one = part.iloc[0]
        budget = int(round(one.target - one.repeats * one.source_size))
        part["extra"] = fit_budget(budget, part["size"].to_numpy(), part["n"].to_numpy())
        return part[["source_no", "size", "n", "extra"]]

    # A source has fewer lengths than the square root of twice its tokens.
    chosen = materialize(lengths.groupBy("source_no").applyInPandas(fit, "source_no int, size long, n long, extra long"))
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .join(chosen, ["source_no", "size"])
            .withColumn("draw", drawn)
            .withColumn("slice", F.pmod(F.xxhash64("draw"), F.ceil(F.col("n") / RANKED_TOGETHER))))
    # Slices of a length are taken whole, in order, until the count is met; only the last one is ranked inside.
    slices = rows.groupBy("source_no", "size", "slice").agg(F.count("*").alias("here"), F.first("extra").alias("extra"))
    before = F.sum("here").over(Window.partitionBy("source_no", "size").orderBy("slice")) - F.col("here")
    quotas = slices.select("source_no", "size", "slice", (F.col("extra") - before).alias("quota"))
    place = F.row_number().over(Window.partitionBy("source_no", "size", "slice").orderBy("draw", "doc_id"))
    return (rows.drop("extra").join(quotas, ["source_no", "size", "slice"]).withColumn("place", place)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * (F.col("repeats") + (F.col("place") <= F.col("quota")).cast("int"))).alias("taken"), *carried))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training mix takes of every document."""
    return mix_sources(documents(spark, tables_dir))
