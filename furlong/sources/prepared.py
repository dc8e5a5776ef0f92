"""History rows that are ready for training, prepared once per write.

Parsing the raw text of a history takes longer with every batch, although old
batches never change. So each part of the history (the base table, and each
write of appended batches) is de-duplicated and parsed once and stored. Copies
share their batch, so preparing the parts one by one gives the same rows as
preparing all at once. Next to the rows, each part keeps the count, mean and
squared deviation of its features. Those of all parts combine into the
scaling of the whole training set without another pass over it.

A part counts as prepared when its statistics are there, and they are written last. A
crash before that repeats the part. One service at a time may prepare parts in a folder.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.parsing import placement_label
from furlong.operators import cards as C
from furlong.operators import labels as L
from furlong.schema import FEATURES, HISTORY_ROW_KEY
from furlong.sources import history as H

RAW_COLUMNS = ["batch_id", "runner_id", "race_id", "source_ts", "odds", "draw", "weight", "form", "age_sex", "placement", "rank"]
KEPT_COLUMNS = ["batch_id", "runner_id", "race_id", "source_ts", "placement", "rank", *FEATURES]
ROWS = ("batch_id long, runner_id long, race_id long, source_ts timestamp_ntz, placement string, rank string, "
        + ", ".join(f"{c} double" for c in FEATURES) + ", part string")
_MOMENTS = "struct<n: long, means: array<double>, deviations: array<double>, lows: array<double>, highs: array<double>>"
STATS = f"results boolean, runners {_MOMENTS}, labelled {_MOMENTS}, part string"


@dataclass(frozen=True)
class PreparedHistory:
    """Valid and other runners of a history with their features, and the statistics of its parts."""
    rows: DataFrame
    stats: DataFrame

    def has_results(self) -> bool:
        return bool(self.stats.agg(F.max("results")).first()[0])

    def training_set(self) -> DataFrame:
        """What ``labels.training_set`` makes of the whole raw history."""
        return L.training_set(C.valid(self.rows), HISTORY_ROW_KEY, results=self.has_results())

    def scaling(self) -> list[tuple[float, float]]:
        """Mean and scale of each feature over the training set."""
        group = "labelled" if self.has_results() else "runners"
        return [(r.mean, r.scale) for r in merged_moments(self.stats.select(f"{group}.*")).orderBy("position").collect()]


def feature_moments(condition: F.Column) -> F.Column:
    """Count, means, summed squared deviations and extremes of the features where the condition holds."""
    values = [F.when(condition, F.coalesce(F.col(c).cast("double"), F.lit(0.0))) for c in FEATURES]
    n = F.count(F.when(condition, 1))
    return F.struct(n.alias("n"), F.array(*[F.avg(v) for v in values]).alias("means"),
                    F.array(*[F.var_pop(v) * n for v in values]).alias("deviations"),
                    F.array(*[F.min(v) for v in values]).alias("lows"), F.array(*[F.max(v) for v in values]).alias("highs"))


def merged_moments(parts: DataFrame) -> DataFrame:
    """(position, n, mean, scale) over all parts from rows of ``feature_moments``.

    ``scale`` is the population standard deviation, or 1 for a constant feature (rounding of the
    means may leave it a tiny deviation). Parts without rows add nothing.
    """
    each = (parts.filter("n > 0").select("n", F.posexplode(F.arrays_zip("means", "deviations", "lows", "highs")))
            .select("n", (F.col("pos") + 1).alias("position"), "col.*"))
    whole = each.groupBy("position").agg(F.sum("n").alias("total"), (F.sum(F.col("n") * F.col("means")) / F.sum("n")).alias("mean"))
    # One row per feature, so it is small whatever the number of parts.
    spread = F.sqrt(F.sum(F.col("deviations") + F.col("n") * (F.col("means") - F.col("mean")) ** 2) / F.first("total"))
    return (each.join(F.broadcast(whole), "position").groupBy("position")
            .agg(F.first("total").alias("n"), F.first("mean").alias("mean"),
                 F.when(F.min("lows") == F.max("highs"), F.lit(1.0)).otherwise(spread).alias("scale")))


def base_name(base: DataFrame) -> str:
    """A name for the content of a base table: its files and what is selected from them.

    Files of a base table are never rewritten in place. Rows that don't come from files are hashed.
    """
    plan = re.sub(r"#\d+L?", "", base._jdf.queryExecution().optimizedPlan().toString())
    files = base.inputFiles()
    if not files or "LogicalRDD" in plan or "LocalRelation" in plan:
        plan = str(base.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*base.columns).cast("decimal(38,0)"))).first())
    return "base-" + hashlib.sha1("\n".join([plan, *sorted(files)]).encode()).hexdigest()[:16]


def _prepare(raw: DataFrame) -> DataFrame:
    for name in ("placement", "rank"):
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("string"))
    rows = C.distinct_rows(raw.select("part", *[c for c in RAW_COLUMNS if c in raw.columns]))
    return C.with_features(rows).select("part", *KEPT_COLUMNS)


def _write(df: DataFrame, path: str) -> None:
    # Each part's rows meet in few files; large parts are split again.
    (df.hint("rebalance", F.col("part")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))


def prepared_history(spark: SparkSession, base: DataFrame | None, batches_path: str, folder: str) -> PreparedHistory:
    """The prepared rows of the base table and all appended batches; only parts new to ``folder`` are parsed."""
    known = H.partitions(spark, f"{folder}/stats", "part")
    parts = {f"write-{i}": i for i in H.partitions(spark, batches_path, "ingest")}
    new = [i for name, i in parts.items() if name not in known]
    raw = []
    if base is not None:
        name = base_name(base)
        parts[name] = None
        if name not in known:
            raw.append(base.withColumn("part", F.lit(name)))
    if new:
        written = spark.read.option("basePath", batches_path).option("mergeSchema", "true").parquet(
            *[f"{batches_path}/ingest={i}" for i in new])
        raw.append(written.withColumn("part", F.concat(F.lit("write-"), F.col("ingest").cast("string"))))
    for rows in raw:
        _write(_prepare(rows), f"{folder}/rows")
    if raw:
        added = [name for name in parts if name not in known]
        rows = _read(spark, f"{folder}/rows", added, ROWS)
        runner = F.col("odds_numeric") > 0
        label = placement_label(F.col("placement")).isNotNull()
        _write(rows.groupBy("part").agg(
            F.max(F.col("placement").isNotNull() | F.col("rank").isNotNull()).alias("results"),
            feature_moments(runner).alias("runners"), feature_moments(runner & label).alias("labelled")), f"{folder}/stats")
    return PreparedHistory(_read(spark, f"{folder}/rows", list(parts), ROWS).drop("part"),
                           _read(spark, f"{folder}/stats", list(parts), STATS))


def _read(spark: SparkSession, path: str, parts: list[str], schema: str) -> DataFrame:
    found = H.partitions(spark, path, "part")       # a part without rows has no folder
    paths = [f"{path}/part={p}" for p in parts if p in found]
    return spark.read.option("basePath", path).parquet(*paths) if paths else spark.createDataFrame([], schema)
