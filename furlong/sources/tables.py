"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.session import shuffle_short_rows

CARD_TABLES = ("card_history", "race_cards")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``card_history`` or ``race_cards``."""
    if name in CARD_TABLES:
        shuffle_short_rows(spark)
    return spark.read.parquet(table_path(tables_dir, name))
