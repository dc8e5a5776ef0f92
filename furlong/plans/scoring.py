"""The full analysis: add cards to history, retrain, blend with the market, rank.

``score_cards`` is the pipeline a service runs for each arrival of cards:

1. The cards' distinct rows are appended to the history as a batch
   (written once; a replay of the batch adds nothing).
2. The batch is prepared for training and stored; earlier batches already are.
   Forest, boosted trees and network are retrained on all history (labels
   from results, or seeded pseudo-labels when the history has none). The
   network continues from the newest model set saved *before* this batch.
   The model set is saved as version ``batch_id`` and one training-log row
   is appended.
3. Each new runner gets a market score, a tree score (mean of both trees,
   min-max scaled in its race; constant races keep the raw value) and a
   network score (scaled the same way; constant races get 0). An untrained
   or failed model scores 0.
4. ``score_final = (1 - w) * market + w * (0.5 * ml + 0.5 * dl)`` and runners
   are ranked within their race, ties by runner order.

State lives under one folder: appended and prepared history batches, model versions,
the training log and the ranked output (partitioned by batch).
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.ml import network as NN
from furlong.ml import race_networks as RN
from furlong.ml import store as S
from furlong.ml import trees as TR
from furlong.operators import cards as C
from furlong.operators import labels as L
from furlong.operators import market as M
from furlong.operators.grouping import find_hot_groups, per_group
from furlong.schema import HISTORY_ROW_KEY, NEW_CARD_ROW_KEY
from furlong.session import materialize, run_folder
from furlong.sources import card_files as CF
from furlong.sources import exports as X
from furlong.sources import history as H
from furlong.sources import pages as PG
from furlong.sources import prepared as PR
from furlong.sources import uploads as U
from furlong.sources.tables import read_table

logger = logging.getLogger(__name__)

TRAINING_ORDER = ["source_ts", "batch_id", "runner_id"]
SCORED_COLUMNS = ["market_score", "ml_score", "dl_score", "score_final", "race_rank"]


@dataclass(frozen=True)
class ScoringState:
    """Folders of one scoring service."""
    root: str

    @property
    def batches(self) -> str:
        return f"{self.root}/history_batches"

    @property
    def prepared(self) -> str:
        return f"{self.root}/history_prepared"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def log(self) -> str:
        return f"{self.root}/training_log"

    @property
    def ranked(self) -> str:
        return f"{self.root}/ranked"


@dataclass
class TrainedModels:
    forest: object = None
    boosted: object = None
    network: NN.NetworkModel | None = None
    version_path: str | None = None
    n_rows: int = 0
    # By model: trained, skipped or failed, and the cause of a failure.
    outcomes: dict[str, tuple[str, str | None]] = field(
        default_factory=lambda: dict.fromkeys(("forest", "boosted", "network"), ("skipped", None)))


TRAINING_SET = [*HISTORY_ROW_KEY, "race_id", "source_ts", "features", "label"]


def training_rows(history: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """The training set of a history, written once to the checkpoint folder.

    ``fallback`` are stamped cards (see ``sources.history``) to learn from if the history has too few results.
    """
    def prepared(cards: DataFrame) -> DataFrame:
        return C.prepare_runners(cards.select(*[c for c in PR.RAW_COLUMNS if c in cards.columns]), HISTORY_ROW_KEY)

    train = L.training_set(prepared(history), HISTORY_ROW_KEY, results=L.has_results(history),
                           fallback=None if fallback is None else prepared(fallback))
    return train.select(*TRAINING_SET)


def scaling_of(train: DataFrame) -> list[tuple[float, float]]:
    """Per-feature (mean, scale); eight rows reach the driver."""
    return [(r.mean, r.scale) for r in L.standardize_stats(train).orderBy("position").collect()]


def fit_network_on(train: DataFrame, init: NN.NetworkModel | None, epochs: int,
                   batch_size: int, scaling: list[tuple[float, float]] | None = None) -> NN.NetworkModel:
    split = L.validation_split(train, TRAINING_ORDER)
    return NN.fit_network(split, scaling or scaling_of(train), HISTORY_ROW_KEY, init, epochs, batch_size)


def fit_models(train: DataFrame, init: NN.NetworkModel | None = None, enable_network: bool = True,
               epochs: int = NN.DEFAULT_EPOCHS, batch_size: int = NN.DEFAULT_BATCH, trees: bool = True,
               scaling: list[tuple[float, float]] | None = None) -> TrainedModels:
    """Fit all models (or the network alone) on the training rows; below four rows they are skipped.

    ``scaling`` is the rows' ``scaling_of``, if it is known already.

    A model whose training raises an error, or a network that predicts anything but finite
    numbers on its training rows, is left out and reported as failed; the others stay.
    """
    out = TrainedModels(n_rows=train.count())
    if out.n_rows < L.MIN_TRAINING_ROWS:
        return out
    fits = {"forest": (TR.fit_forest, train), "boosted": (TR.fit_boosted, train)} if trees else {}
    if enable_network:
        fits["network"] = (fit_network_on, train, init, epochs, batch_size, scaling)
    # The fits are independent Spark jobs; submitted together, the
    # boosted trees' many small stages leave room for the other two.
    with ThreadPoolExecutor(max_workers=3) as pool:
        running = {name: pool.submit(*call) for name, call in fits.items()}
    for name, fit in running.items():
        try:
            model = fit.result()
            # Trees predict sums of mean labels, which are finite; a network may diverge.
            # NULL and NaN fail the comparison too.
            if name != "network" or train.filter(~F.coalesce(
                    F.abs(NN.predict_column(train.sparkSession, model)) < float("inf"), F.lit(False))).isEmpty():
                setattr(out, name, model)
                out.outcomes[name] = ("trained", None)
            else:
                out.outcomes[name] = ("failed", "predictions are not finite numbers")
        except Exception as error:
            out.outcomes[name] = ("failed", f"{type(error).__name__}: {error}"[:500])
        if out.outcomes[name][0] == "failed":
            logger.warning("training of the %s failed, it scores 0: %s", name, out.outcomes[name][1])
    return out


def train_models(spark: SparkSession, history: DataFrame | PR.PreparedHistory, state: ScoringState, batch_id: int,
                 enable_network: bool = True, epochs: int = NN.DEFAULT_EPOCHS,
                 batch_size: int = NN.DEFAULT_BATCH, fallback: DataFrame | None = None) -> TrainedModels:
    """Retrain all models on the history and save them as version ``batch_id``.

    The history is a table of raw cards, or already prepared.

    With a history too short to learn from, the network learns from the stamped cards in ``fallback``, if
    given, and the trees are skipped.
    """
    init = None
    if enable_network:
        previous = S.latest_version(spark, state.models, before=batch_id, needs=("network", "scaler"))
        init = S.load_network(spark, S.version_path(state.models, previous)) if previous is not None else None
    prepared = isinstance(history, PR.PreparedHistory)
    train = history.training_set().select(*TRAINING_SET) if prepared else training_rows(history)
    scaling, trees = history.scaling() if prepared and enable_network else None, True
    if fallback is not None and train.isEmpty():
        train, scaling, trees = training_rows(fallback.limit(0), fallback), None, False
    out = fit_models(train, init, enable_network, epochs, batch_size, trees, scaling)
    if out.n_rows >= L.MIN_TRAINING_ROWS:
        out.version_path = S.save_model_set(spark, state.models, batch_id, out.network, out.forest, out.boosted,
                                            out.n_rows)
    if out.network is not None:
        S.append_training_log(spark, state.log, batch_id, out.n_rows, out.network.last_loss, out.version_path)
    return out


def score_runners(runners: DataFrame, models: TrainedModels, race: list[str], tie: list[str],
                  ml_weight: float = M.DEFAULT_ML_WEIGHT, hot=None) -> DataFrame:
    """Market, tree and network scores of valid runners, blended and ranked per race.

    The tree score is the mean of both trees' predictions; a missing model counts as 0.
    """
    def scored(rows: DataFrame, hot) -> DataFrame:
        df = C.favourite_score(C.assemble_features(rows))
        scores = {"market_score": ("fav_score", "keep"), "ml_score": ("_trees", "keep"), "dl_score": ("_network", "zero")}
        trees = F.lit(0.0)
        for name in ("forest", "boosted"):
            if getattr(models, name) is not None:
                df = TR.predict(getattr(models, name), df, f"_{name}")
                trees = trees + F.lit(0.5) * F.col(f"_{name}")
        network = F.lit(0.0) if models.network is None else NN.predict_column(rows.sparkSession, models.network)
        df = df.withColumns({"_trees": trees, "_network": network}).drop("_forest", "_boosted")
        if hot:     # an oversized race's rows are read twice below
            df = materialize(df)
        df = M.scale_scores(df, scores, race, hot).drop("_trees", "_network")
        return M.rank_runners(M.blend_scores(df, ml_weight), race, "score_final", tie, hot=hot)

    return per_group(runners, race, hot, scored)


def saved_models(spark: SparkSession, state: ScoringState, before: int, enable_network: bool = True) -> TrainedModels:
    """The newest model set saved before batch ``before`` that has the models asked for (empty if none)."""
    needs = S.PARTS if enable_network else ("boosted", "forest")
    version = S.latest_version(spark, state.models, before=before, needs=needs)
    if version is None:
        return TrainedModels()
    path = S.version_path(state.models, version)
    forest, boosted = S.load_trees(spark, path)
    return TrainedModels(forest, boosted, S.load_network(spark, path) if enable_network else None, path)


def write_ranked(spark: SparkSession, ranked: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the ranked runners of one batch (a rerun replaces the same batch)."""
    (ranked.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))
    schema = ranked.withColumn("batch_id", F.lit(batch_id).cast("long")).schema     # a batch may have no runner
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") == batch_id).drop("batch_id")


def score_cards(spark: SparkSession, cards: DataFrame, base_history: DataFrame | None,
                state: ScoringState, ml_weight: float = M.DEFAULT_ML_WEIGHT,
                enable_network: bool = True, epochs: int = NN.DEFAULT_EPOCHS,
                batch_size: int = NN.DEFAULT_BATCH, batch_id: int | None = None,
                ts: dt.datetime | None = None, row_key: list[str] | None = None,
                race: list[str] | None = None, tie: list[str] | None = None,
                retrain: bool = True) -> DataFrame:
    """Append ``cards`` as one batch, retrain, and return the batch's ranked runners.

    With ``retrain=False`` the batch is scored with the newest saved model set
    instead (no training, no log row).
    """
    row_key = row_key or NEW_CARD_ROW_KEY
    race = race or ["race_id"]
    tie = tie or ["runner_id"]
    distinct = C.distinct_rows(cards, row_key)
    history = H.read_history(spark, base_history, state.batches)
    if batch_id is None:
        batch_id = H.claim_batch_ids(spark, state.batches, H.next_batch_id(history))
    H.append_batch(spark, distinct, history, state.batches, batch_id, ts or H.ingest_time())
    history = H.read_history(spark, base_history, state.batches)
    if retrain:
        prepared = PR.prepared_history(spark, base_history, state.batches, state.prepared)
        models = train_models(spark, prepared, state, batch_id, enable_network, epochs, batch_size)
    else:
        models = saved_models(spark, state, batch_id, enable_network)
    # The batch as written, so the cards aren't read and de-duplicated again.
    runners = C.valid(C.with_features(history.filter(F.col("batch_id") == batch_id).select(*cards.columns)))
    ranked = score_runners(runners, models, race, tie, ml_weight)
    return write_ranked(spark, ranked, state.ranked, batch_id)


# --- jobs over a tables folder -----------------------------------------------

RACE_OUTPUT = ["race_id", "runner_id", "name", "odds", *SCORED_COLUMNS[:-1], "race_rank"]


def ranked_races(spark: SparkSession, tables_dir: str, state: ScoringState) -> DataFrame:
    return score_cards(spark, read_table(spark, tables_dir, "race_cards"),
                       read_table(spark, tables_dir, "card_history"), state)


def score_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every new race card against a fresh service state."""
    return ranked_races(spark, tables_dir, ScoringState(run_folder(spark, "scoring"))).select(*RACE_OUTPUT)


REPORT_COLUMNS = ["race_id", "race_rank", "runner_id", "name", "odds", "draw", "weight", "weight_kg",
                  "market_score", "ml_score", "dl_score", "score"]


def scored_race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every new race and report it: rank, raw card fields, and the scores behind the rank.

    The report is exported as CSV and as JSON records next to the service state.
    """
    state = ScoringState(run_folder(spark, "scoring"))
    report = (ranked_races(spark, tables_dir, state)
              .withColumn("score", F.bround("score_final", 3)).select(*REPORT_COLUMNS))
    X.export_csv(report, f"{state.root}/exports")
    X.export_records(report, f"{state.root}/exports")
    return report


def score_alone(cards: DataFrame, race: list[str], order: str = "runner_id",
                ml_weight: float = M.DEFAULT_ML_WEIGHT, **training) -> DataFrame:
    """Rank each race by the market and by a network trained on that race alone; trees need a history and score 0."""
    hot = find_hot_groups(cards, race)
    runners = C.favourite_score(C.assemble_features(C.valid(C.with_features(C.distinct_rows(cards)))))
    predicted = RN.race_predictions(L.race_labels(runners, race, hot), race, order, "_network", hot, **training)

    def scored(rows: DataFrame, hot) -> DataFrame:
        scores = {"market_score": ("fav_score", "keep"), "dl_score": ("_network", "zero")}
        df = M.scale_scores(rows, scores, race, hot).withColumn("ml_score", F.lit(0.0)).drop("_network")
        return M.rank_runners(M.blend_scores(df, ml_weight), race, "score_final", [order], hot=hot)

    return per_group(materialize(predicted), race, hot, scored)


def score_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyse every new race on its own, as for a user who has no past cards."""
    cards = read_table(spark, tables_dir, "race_cards")
    return score_alone(cards, ["race_id"]).select("race_id", "runner_id", "name", "label", *SCORED_COLUMNS)


def score_sourced_cards(spark: SparkSession, cards: DataFrame, source: str, order: str,
                        base: DataFrame, state: ScoringState, race: list[str] | None = None) -> DataFrame:
    """Score cards that came in as uploads, pages or files; a race lies within one of them."""
    if cards.isEmpty():
        empty = C.valid(C.with_features(cards))
        return (empty.withColumns({c: F.lit(None).cast("double") for c in SCORED_COLUMNS[:-1]})
                .withColumn("race_rank", F.lit(None).cast("int")))
    last = H.append_per_source(spark, cards, source, base, state.batches, H.ingest_time())
    models = train_models(spark, PR.prepared_history(spark, base, state.batches, state.prepared), state, last)
    runners = C.valid(C.with_features(cards))
    return write_ranked(spark, score_runners(runners, models, race or [source, "race_id"], [order]), state.ranked, last)


def take_in_uploads(spark: SparkSession, parsed: DataFrame, state: ScoringState) -> DataFrame:
    """The cards of parsed files; unreadable files go to the quarantine table of the service, with the reason."""
    parsed.write.mode("overwrite").parquet(f"{state.root}/uploads_parsed")
    parsed = spark.read.parquet(f"{state.root}/uploads_parsed")
    (U.upload_status(parsed).filter(F.col("status") == "rejected")
     .write.mode("overwrite").parquet(f"{state.root}/quarantine"))
    return U.upload_cards(parsed).withColumn("runner_id", F.col("line_no").cast("long"))


def take_in_pages(spark: SparkSession, pages: DataFrame, state: ScoringState) -> DataFrame:
    """The cards on stored pages; every page's outcome is recorded."""
    PG.extract_pages(pages).write.parquet(f"{state.root}/pages")
    extracted = spark.read.parquet(f"{state.root}/pages")
    PG.page_status(extracted).write.parquet(f"{state.root}/page_status")
    return (PG.page_cards(extracted)
            .withColumns({"race_id": F.col("page_id"), "runner_id": F.col("row_no").cast("long")}))


def score_parsed_uploads(spark: SparkSession, parsed: DataFrame, base: DataFrame, state: ScoringState) -> DataFrame:
    """Full analysis of parsed card files (see ``sources.uploads``): one history batch per file."""
    return score_sourced_cards(spark, take_in_uploads(spark, parsed, state), "upload_id", "line_no", base, state)


def score_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full analysis of uploaded CSV cards: one history batch per upload."""
    ranked = score_parsed_uploads(spark, U.parse_uploads(read_table(spark, tables_dir, "card_uploads")),
                                  read_table(spark, tables_dir, "card_history"),
                                  ScoringState(run_folder(spark, "scoring")))
    return ranked.select("upload_id", "race_id", "line_no", "name", "odds", *SCORED_COLUMNS)


def score_card_files(spark: SparkSession, folder: str, base: DataFrame, state: ScoringState) -> DataFrame:
    """Full analysis of the CSV card files in a folder: one history batch per file.

    ``file`` is the file's name; ``race_id`` is NULL where the file has no such column.
    """
    files = CF.card_files(spark, folder)
    ranked = score_parsed_uploads(spark, U.parse_uploads(files), base, state)
    names = files.select("upload_id", F.element_at(F.split("file_path", "/"), -1).alias("file"))
    # A file without race ids is keyed by its own id while it is scored.
    race_id = F.nullif("race_id", "upload_id").alias("race_id")
    return (ranked.join(names, "upload_id")
            .select(F.url_decode("file").alias("file"), "line_no", race_id, "name", "odds", *SCORED_COLUMNS))


def score_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full analysis of cards scraped from stored pages: one history batch per page."""
    state = ScoringState(run_folder(spark, "scoring"))
    cards = take_in_pages(spark, read_table(spark, tables_dir, "race_pages"), state)
    ranked = score_sourced_cards(spark, cards, "page_id", "row_no", read_table(spark, tables_dir, "card_history"), state)
    return ranked.select("page_id", "row_no", "name", "odds", *SCORED_COLUMNS)
