"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor never costs
more than one stage. All stages but the last return the columns they were given.
A null, an empty text or a repeated row never stops a stage; each operator's
docstring says what it does with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import decontamination, language, line_dedup, mixing, near_duplicates
from furlong.llm.text import documents
from furlong.session import materialize, run_folder
from furlong.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of id and text, and its name: ids can be missing or repeated."""
    key = "row" + "_" * max(map(len, docs.columns))
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    return language.keep_identified(docs, language.fit_language_filter(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    mark = "repeats" + "_" * max(map(len, docs.columns))
    cut = line_dedup.remove_repeated_lines(docs, mark)
    left = cut.filter((F.col(mark) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(mark)
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return left if length is None else left.withColumn("n_chars", length)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of near-duplicates."""
    keyed, key = _keyed(docs)
    rows = keyed.select(F.col(key).alias("key"), F.col("doc_id").alias("id"))
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col(key).alias("doc_id"), "text"))
    kept = (classes.join(rows, F.col("doc_id") == F.col("key")).groupBy("class_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).select(F.col("first.key").alias(key)))
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    keyed, key = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``: their words in the mix, repeats included."""
    # Ids can be missing or repeated, so rows get a key, which has to be written to stay the same.
    key = "row" + "_" * max(map(len, docs.columns))
    keyed = materialize(docs.drop("taken").withColumn(key, F.monotonically_increasing_id()))
    taken = mixing.mix_sources(keyed, carried=[key]).filter("taken > 0").select(key, "taken")
    return keyed.join(taken, key).drop(key)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_each_text),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training mix."""
    folder, docs = run_folder(spark, "corpus"), documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
