"""Writing ranked races as CSV and JSON for download.

CSV: every ranked column with a header and no index, one race's rows
together in rank order. Output is range-partitioned by race and rank and sorted
within files, so the files in order of their names hold all races in order.

JSON: one compact array of runner records per race and line, in rank order,
NULL written as ``null``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def file_stamp(now: dt.datetime | None = None) -> str:
    """The ``yyyyMMdd_HHmmss`` stamp put in export names."""
    return (now or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def _in_rank_order(ranked: DataFrame, race: Sequence[str]) -> DataFrame:
    """Races one after the other over all partitions, so a huge race is spread over several."""
    return ranked.repartitionByRange(*race, "race_rank").sortWithinPartitions(*race, "race_rank")


def export_records(ranked: DataFrame, folder: str, now: dt.datetime | None = None, race: Sequence[str] = ("race_id",)) -> str:
    """Write one JSON record per runner and line under ``folder/ranking_<stamp>.json``."""
    path = f"{folder.rstrip('/')}/ranking_{file_stamp(now)}.json"
    _in_rank_order(ranked, race).write.option("ignoreNullFields", "false").mode("errorifexists").json(path)
    return path


def export_csv(ranked: DataFrame, folder: str, now: dt.datetime | None = None, race: Sequence[str] = ("race_id",)) -> str:
    """Write the ranking under ``folder/ranking_<stamp>.csv``; returns the path."""
    path = f"{folder.rstrip('/')}/ranking_{file_stamp(now)}.csv"
    (_in_rank_order(ranked, race)
     .write.options(**CSV_OPTIONS).mode("errorifexists").csv(path))
    return path


# Reading: an unquoted empty field is NULL and a quoted one ("") the empty
# string. The reader only tells them apart when its NULL marker is text that
# never occurs, so it gets a control character as marker.
CSV_READ_NULL = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", CSV_READ_NULL)
            .schema(schema).csv(path))


def race_records(ranked: DataFrame, fields: list[str]) -> DataFrame:
    """One row per race: its runners as a JSON array in rank order."""
    entries = F.sort_array(F.collect_list(F.struct(
        F.col("race_rank").alias("_rank"), *[F.col(c) for c in fields])))
    ordered = F.transform(entries, lambda e: F.struct(*[e[c].alias(c) for c in fields]))
    return (ranked.groupBy("race_id")
            .agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias("records")))


def export_json(ranked: DataFrame, fields: list[str], folder: str,
                now: dt.datetime | None = None) -> str:
    """Write one JSON line per race under ``folder/ranking_<stamp>.json``."""
    path = f"{folder.rstrip('/')}/ranking_{file_stamp(now)}.json"
    race_records(ranked, fields).select("records").write.mode("errorifexists").text(path)
    return path


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$[0].race_id").cast("long").alias("race_id"),
                        F.col("value").alias("records"))
