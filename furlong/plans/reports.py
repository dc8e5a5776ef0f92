"""The full analysis report of races that come in as card files or web pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import race_stats as RS
from furlong.operators import trios as TR
from furlong.operators.grouping import find_hot_groups
from furlong.plans.scoring import SCORED_COLUMNS, ScoringState, score_sourced_cards, take_in_pages, take_in_uploads
from furlong.session import run_folder
from furlong.sources import exports as X
from furlong.sources import uploads as U
from furlong.sources.tables import read_table

RACE = ["source", "source_id", "race_id"]
CARD_FIELDS = ["name", "draw", "odds", "weight", "form", "age_sex"]
RESULTS = ["placement", "rank", "jockey"]


def _from_source(cards: DataFrame, source: str, source_id: str) -> DataFrame:
    """Cards under common columns. Race ids may be NULL or repeat in other files, so each race gets a key of its own."""
    file_key = F.concat(F.lit(f"{source}:"), F.col(source_id))
    return cards.select(F.lit(source).alias("source"), F.col(source_id).alias("source_id"), "race_id", "runner_id", *CARD_FIELDS,
                        *[c for c in RESULTS if c in cards.columns], file_key.alias("file_key"),
                        F.concat_ws(":", file_key, "race_id").alias("race_key"))


def race_reports(ranked: DataFrame, profiles: DataFrame, n_trios: int = TR.DEFAULT_TRIOS) -> DataFrame:
    """One row per race of ranked runners: type, market counts, the three best runners and the best trios."""
    key = ["race_key"]
    best = F.array(*[F.max(F.when(F.col("race_rank") == i, F.col("name"))) for i in (1, 2, 3)])
    races = ranked.groupBy(*key, *RACE).agg(best.alias("best"), F.avg("weight_kg").alias("mean"), F.stddev_samp("weight_kg").alias("std"))
    races = races.join(RS.market_summary(ranked, key), key).withColumn("race_type", RS.detected_type(F.col("mean"), F.col("std")))
    trios = TR.race_trios(ranked.select(*key, "runner_id", "name", "odds_numeric"), n_trios, key, find_hot_groups(ranked, key))
    listed = F.sort_array(F.collect_list(F.struct("trio_rank", F.array("name_1", "name_2", "name_3").alias("names"))))  # n_trios at most
    lists = trios.groupBy(*key).agg(F.transform(listed, lambda t: t["names"]).alias("trios"))
    return (RS.race_profile(races, profiles).join(lists, key, "left")
            .select(*RACE, "race_type", "description", "n_runners", "n_favourites", "n_outsiders",
                    F.slice("best", F.lit(1), F.least(F.lit(3), F.col("n_runners")).cast("int")).alias("top_names"),
                    F.coalesce("trios", F.array().cast("array<array<string>>")).alias("trios")))


def report_intake(spark: SparkSession, uploads: DataFrame, pages: DataFrame, base: DataFrame, profiles: DataFrame,
                  state: ScoringState) -> DataFrame:
    """Take in card files and pages, score their races, export the ranked runners and report every race.

    Rejected files are quarantined and each page's outcome is recorded. Accepted cards join the history as one
    batch per file or page, and the models are retrained once for all of them.
    """
    cards = _from_source(take_in_uploads(spark, U.parse_uploads(uploads), state), "upload", "upload_id").unionByName(
        _from_source(take_in_pages(spark, pages, state), "page", "page_id"), allowMissingColumns=True)
    ranked = score_sourced_cards(spark, cards, "file_key", "runner_id", base, state, ["race_key"])
    table = ranked.select(*RACE, "race_rank", "runner_id", *CARD_FIELDS, *SCORED_COLUMNS[:-1])
    now = dt.datetime.now()
    X.export_csv(table, f"{state.root}/exports", now, RACE)
    X.export_records(table, f"{state.root}/exports", now, RACE)
    return race_reports(ranked, profiles)


def intake_race_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis report of every uploaded or scraped race."""
    names = ("card_uploads", "race_pages", "card_history", "race_profiles")
    return report_intake(spark, *(read_table(spark, tables_dir, n) for n in names), ScoringState(run_folder(spark, "reports")))
