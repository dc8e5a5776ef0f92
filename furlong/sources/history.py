"""The append-only card history.

History is an immutable base table (a snapshot such as ``card_history``)
plus a folder of appended batches, partitioned by write (``ingest``, the first batch
id of the write), so a write of many small batches makes one folder. A batch is
written exactly once: appending a batch id that already exists adds nothing,
and a retried write replaces only its own partition (dynamic partition
overwrite), so a half-written attempt never leaves extra rows behind. Raw
card text is stored as received; nothing is parsed on the way in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.grouping import global_row_number
from furlong.schema import HISTORY_SCHEMA

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a finished write left files; a crash in the first one leaves a folder without any."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, name)) for name in ("*=*", "part-*"))


def partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """The values of a partition column that have a folder under ``path`` (none if nothing was written yet)."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, f"{column}=*"))
    return {f.getPath().getName().partition("=")[2] for f in found or []}


def read_batches(spark: SparkSession, batches_path: str) -> DataFrame | None:
    """Appended batches, or None before the first append. Unreadable data raises."""
    if not has_data(spark, batches_path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(batches_path).drop("ingest")


def merge_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """All rows of both, matched by column name; a column missing on one side is NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def read_history(spark: SparkSession, base: DataFrame | None, batches_path: str | None) -> DataFrame:
    """Base snapshot and appended batches, matched by column name."""
    parts = [p for p in (base, read_batches(spark, batches_path) if batches_path else None) if p is not None]
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = merge_history(out, p)
    return out


def next_batch_id(history: DataFrame) -> int:
    top = history.agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


def _publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its content at once; False if there is one already, whoever made it."""
    local = local_path(path)
    draft = f"{path}.{uuid.uuid4().hex}.tmp"
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local_path(draft), "x") as out:
            out.write(text)
        try:
            os.link(local_path(draft), local)       # unlike a rename, never replaces a file
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(local_path(draft))
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(source, False)
    out.writeBytes(text)
    out.close()
    if not fs.exists(target) and fs.rename(source, target):     # the rename fails if a file came in between
        return True
    fs.delete(source, False)
    return False


def _read_small(spark: SparkSession, path: str) -> str | None:
    if not _exists(spark, path):
        return None
    rows = spark.read.text(path).collect()
    return rows[0].value if rows else ""


def claim_batch_ids(spark: SparkSession, batches_path: str, first: int, n: int = 1) -> int:
    """Reserve ``n`` consecutive batch ids from ``first`` on; returns the first one.

    A claim is a file named after its first id that holds the number of ids. Only one writer
    can create it, so writers that append at once never share an id. The file system must
    refuse to rename onto an existing file, as HDFS does.
    """
    folder = f"{batches_path.rstrip('/')}_claims"
    while not _publish(spark, f"{folder}/{first}", str(n)):
        first += int(_read_small(spark, f"{folder}/{first}"))
    return first


def batch_id_of(spark: SparkSession, batches_path: str, first: int, task: str) -> int:
    """The batch id of a task that may be repeated, such as a stream's micro-batch.

    It is claimed the first time and remembered under the task's name.
    """
    known = f"{batches_path.rstrip('/')}_tasks/{task}"
    found = _read_small(spark, known)
    if found is None:
        claimed = str(claim_batch_ids(spark, batches_path, first))
        found = claimed if _publish(spark, known, claimed) else _read_small(spark, known)
    return int(found)


def has_batch(history: DataFrame, batch_id: int) -> bool:
    return bool(history.filter(F.col("batch_id") == F.lit(batch_id)).limit(1).count())


def ingest_time() -> dt.datetime:
    """The time stamped on a batch: now, in UTC, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stamp_batch(cards: DataFrame, batch_id: int, ts: dt.datetime) -> DataFrame:
    """Raw cards with one ingest time and batch id; results are not known yet."""
    out = cards
    for c in ("placement", "rank"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.withColumns({"source_ts": F.lit(ts).cast("timestamp_ntz"),
                            "batch_id": F.lit(batch_id).cast("long")})


def append_batch(spark: SparkSession, cards: DataFrame, history: DataFrame, batches_path: str,
                 batch_id: int, ts: dt.datetime) -> bool:
    """Write ``cards`` as batch ``batch_id`` once. Returns False if it already exists."""
    if has_batch(history, batch_id):
        return False
    write_batches(stamp_batch(cards, batch_id, ts), batches_path, batch_id)
    return True


def append_cards(spark: SparkSession, cards: DataFrame, base: DataFrame | None, batches_path: str, ts: dt.datetime) -> int:
    """Append the cards as a new batch and return its id, also while others append to the same history."""
    batch_id = claim_batch_ids(spark, batches_path, next_batch_id(read_history(spark, base, batches_path)))
    write_batches(stamp_batch(cards, batch_id, ts), batches_path, batch_id)
    return batch_id


def write_batches(rows: DataFrame, batches_path: str, first: int) -> None:
    """Store stamped rows whose batch ids start at ``first``; a repeated write replaces them."""
    (rows.withColumn("ingest", F.lit(first).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest").parquet(batches_path))


def append_per_source(spark: SparkSession, cards: DataFrame, source: str, base: DataFrame | None,
                      batches_path: str, ts: dt.datetime) -> int:
    """Append the cards of each source (an upload, page or file) as a batch of its own, in one write.

    Sources that the batches already hold are left out, so a repeated call adds
    nothing. Returns the last batch id in use.
    """
    stored = read_batches(spark, batches_path)
    if stored is not None and source in stored.columns:
        cards = cards.join(stored.select(source).distinct(), source, "left_anti")
    first = next_batch_id(read_history(spark, base, batches_path))
    sources = global_row_number(cards.select(source).distinct(), [F.col(source).asc()], "_n")
    n_sources = sources.count()
    if n_sources:
        first = claim_batch_ids(spark, batches_path, first, n_sources)
        stamped = stamp_batch(cards.join(sources, source), 0, ts)
        write_batches(stamped.withColumn("batch_id", F.lit(first - 1) + F.col("_n")).drop("_n"), batches_path, first)
    return first - 1 + n_sources


def local_path(path: str) -> str | None:
    """The local file path behind ``path``, if it is one."""
    if path.startswith("file:"):
        return path[len("file:"):]
    return path if "://" not in path else None


def ensure_folder(path: str) -> None:
    lp = local_path(path)
    if lp is not None:
        os.makedirs(lp, exist_ok=True)
