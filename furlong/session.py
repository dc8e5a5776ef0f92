"""Spark session settings and the shared working folder of a run.

Jobs that write state (history batches, model versions, training logs,
exports, stream checkpoints) put it under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
Only when that setting is missing in local mode (a laptop or a test) does the
library create its own folder and register it as the checkpoint directory. On
a cluster a missing setting is an error, as executors share no local folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against: adaptive execution re-plans joins
# and coalesces small shuffle partitions, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "furlong",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="furlong-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


# Card lines are short and pack well: Spark's usual 64 MB of them in a shuffle take gigabytes of a task's memory once
# they are sorted or grouped. Small shuffle partitions are merged up to this size only.
SHUFFLED_BYTES, SHORT_ROWS_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"


def shuffle_short_rows(spark: SparkSession) -> None:
    """Let adaptive execution keep shuffled partitions of short rows small; a size the user has set stays."""
    if spark.conf.get(SHUFFLED_BYTES, None) is None:
        spark.conf.set(SHUFFLED_BYTES, SHORT_ROWS_BYTES)


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors (``mapInPandas``, pandas UDFs) refer to
    functions of this package; the package is zipped and added with
    ``addPyFile``, which Spark copies to every executor. The rows they get may be
    whole documents or pages, so the batches that carry them are made smaller.
    """
    # Models are fitted side by side, and Spark refuses a second file of the same name.
    with _SHIPPING:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    if spark.conf.get(ARROW_ROWS) == "10000":   # Spark's default; other values are the user's
        spark.conf.set(ARROW_ROWS, "2000")
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="furlong-pyfiles-"), "furlong.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where a result feeds several later steps (self-joins, repeated
    passes), so its upstream work runs once and lineage stays short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
