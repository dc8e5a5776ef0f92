"""Jobs that take cards in (uploads, pages, the history) and write exports.

Jobs that must leave data behind write it under a fresh folder of the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.parsing import trim_ws
from furlong.operators import cards as C
from furlong.plans.market import RANKED_COLUMNS, ranked_by_market
from furlong.schema import NEW_CARD_ROW_KEY
from furlong.session import run_folder
from furlong.sources import exports as X
from furlong.sources import history as H
from furlong.sources import pages as PG
from furlong.sources import uploads as U
from furlong.sources.tables import read_table

APPENDED_COLUMNS = [*H.HISTORY_COLUMNS, "arrival_ts"]


def parse_uploads_once(spark: SparkSession, uploads: DataFrame, folder: str) -> DataFrame:
    """Parse every upload in one pass and keep the result (cards and statuses)."""
    U.parse_uploads(uploads).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    U.upload_status(parsed).filter(F.col("status") == "rejected").write.parquet(f"{folder}/quarantine")
    return parsed


def load_card_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV files as runner rows; unreadable files go to a quarantine table."""
    folder = run_folder(spark, "uploads")
    parsed = parse_uploads_once(spark, read_table(spark, tables_dir, "card_uploads"), folder)
    return U.upload_cards(parsed)


def extract_pages_once(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    PG.extract_pages(pages).write.parquet(f"{folder}/extracted")
    return spark.read.parquet(f"{folder}/extracted")


def extract_page_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "pages")
    return PG.page_cards(extract_pages_once(spark, read_table(spark, tables_dir, "race_pages"), folder))


def page_extraction_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "pages")
    return PG.page_status(extract_pages_once(spark, read_table(spark, tables_dir, "race_pages"), folder))


def intake_failures(uploads: DataFrame, pages: DataFrame) -> DataFrame:
    """Every upload that can't be read and every page without runner rows, with the reason."""
    rejected = (U.upload_status(U.parse_uploads(uploads)).filter(F.col("status") == "rejected")
                .join(uploads, "upload_id"))
    blank = trim_ws(F.replace("content", F.lit("\ufeff"), F.lit(""))) == ""
    missing = F.regexp_extract("reason", f"^{U.MISSING_COLUMNS}(.*)$", 1)
    from_uploads = rejected.select(
        F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"), F.col("file_name").alias("name"),
        F.col("uploaded_ts").alias("received_ts"),
        F.when(F.coalesce(blank, F.lit(True)), "empty").when(missing != "", "missing_columns").otherwise("unreadable").alias("reason"),
        F.when(~blank, F.nullif(missing, F.lit(""))).alias("detail"))
    failed = PG.page_status(PG.extract_pages(pages)).filter(F.col("status") != "ok").join(pages, "page_id")
    from_pages = failed.select(
        F.lit("page").alias("source"), F.col("page_id").alias("source_id"), F.col("url").alias("name"),
        F.col("fetched_ts").alias("received_ts"), F.col("status").alias("reason"),
        F.when(F.col("status") == "http_error", F.col("http_status").cast("string")).alias("detail"))
    return from_uploads.unionByName(from_pages)


def quarantine_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Take in all uploads and pages, and report what failed under a run id of its own.

    With a ``folder``, the report joins those of earlier runs there; all are returned.
    """
    folder = folder or f"{run_folder(spark, 'intake')}/quarantine"
    failures = intake_failures(read_table(spark, tables_dir, "card_uploads"), read_table(spark, tables_dir, "race_pages"))
    report = failures.select(F.lit(f"run-{uuid.uuid4().hex}").alias("run_id"), "*")
    report.write.mode("append").parquet(folder)
    return spark.read.schema(report.schema).parquet(folder)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without copies that repeated uploads left, written as a new table.

    Rows that agree in all but ingest time and batch are copies. The earliest stays, with the
    number of ``copies``. Rows are dealt out by content first, so no task holds a whole input split.
    """
    history = read_table(spark, tables_dir, "card_history")
    content = [c for c in history.columns if c not in ("source_ts", "batch_id")]
    compacted = (history.repartition(*content).groupBy(*content)
                 .agg(F.min(F.struct("source_ts", "batch_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
                 .select(*content, "_first.*", "copies"))
    path = f"{run_folder(spark, 'history')}/compacted"
    compacted.write.parquet(path)
    return spark.read.parquet(path)


COMPACT_HISTORY_SQL = """
SELECT race_id, runner_id, name, draw, odds, weight, form, age_sex, placement, rank, jockey,
       min({'ts': source_ts, 'b': batch_id}).ts AS source_ts, min({'ts': source_ts, 'b': batch_id}).b AS batch_id,
       CAST(count(*) AS BIGINT) AS copies
FROM card_history GROUP BY ALL"""


def append_history(spark: SparkSession, tables_dir: str, batch_id: int | None = None,
                   ts=None) -> DataFrame:
    """Append the new cards to the history as one batch; returns the whole history.

    The base history is never rewritten; the batch goes to its own folder.
    """
    base = read_table(spark, tables_dir, "card_history")
    batches = f"{run_folder(spark, 'history')}/batches"
    history = H.read_history(spark, base, batches)
    batch_id = H.next_batch_id(history) if batch_id is None else batch_id
    cards = C.distinct_rows(read_table(spark, tables_dir, "race_cards"), NEW_CARD_ROW_KEY)
    H.append_batch(spark, cards, history, batches, batch_id, ts or H.ingest_time())
    return H.read_history(spark, base, batches).select(*APPENDED_COLUMNS)


def export_ranked_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the market ranking as CSV and return the files read back."""
    ranked = ranked_by_market(spark, tables_dir).select(*RANKED_COLUMNS)
    path = X.export_csv(ranked, run_folder(spark, "exports"))
    return X.read_csv_export(spark, path, ranked.schema)


def export_ranked_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON array per race and return the lines read back."""
    ranked = ranked_by_market(spark, tables_dir)
    path = X.export_json(ranked, RANKED_COLUMNS, run_folder(spark, "exports"))
    return X.read_json_export(spark, path)
