"""Race cards from CSV files in a folder, as users export them.

Files differ in column order and may carry a ``race_id`` column or not, so
each file is read whole (one row per file) and parsed by its own header with
the upload parser; Spark's CSV reader would bind columns by position. A file
without ``race_id`` is one race, keyed by a hash of its path; runner order is
the record order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.sources import uploads as U


def card_files(spark: SparkSession, path: str) -> DataFrame:
    """(upload_id, file_path, content) of every CSV file under ``path``; Spark skips files of zero bytes."""
    return (spark.read.text(path, wholetext=True)
            .select(F.xxhash64("_metadata.file_path").alias("upload_id"),
                    F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))


def read_cards(spark: SparkSession, path: str) -> DataFrame:
    """Runner rows of the card files: project column names, text kept as typed."""
    files = card_files(spark, path)
    return (U.upload_cards(U.parse_uploads(files))
            .join(files.select("upload_id", "file_path"), "upload_id")
            .withColumn("runner_id", F.col("line_no").cast("long")))
