"""Versioned model sets and the training log.

A model set is one folder per version (named by the history batch that
triggered it) holding the network parameters and optimiser state, the
feature scaling, and the two tree models. A ``manifest`` written last lists
the parts; a set without it, or one that lost a part since, is never loaded,
so a crash half-way through saving leaves the previous version in charge.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.ml import trees as TR
from furlong.ml.network import NetworkModel

_ARRAYS = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

PARTS = ("boosted", "forest", "network", "scaler")

VERSIONS_SCHEMA = ("batch_id long, version string, saved_ts timestamp_ntz, parts array<string>, "
                   "complete boolean, n_rows long")

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:015d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose manifest exists, ascending."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and exists(spark, f"{status.getPath().toString()}/manifest"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def parts_found(spark: SparkSession, path: str) -> list[str]:
    """The parts of a set whose files exist."""
    return [part for part in PARTS if exists(spark, f"{path}/{part}")]


def latest_version(spark: SparkSession, root: str, before: int | None = None,
                   needs: tuple[str, ...] = ()) -> int | None:
    """The newest version that lost no part and has those in ``needs``, optionally only one older than ``before``."""
    for version in reversed(complete_versions(spark, root)):
        if before is None or version < before:
            path = version_path(root, version)
            found = set(parts_found(spark, path))
            if found.issuperset(needs) and found.issuperset(read_manifest(spark, path)["parts"]):
                return version
    return None


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per saved set; ``complete`` means that all four parts are there."""
    rows = []
    for version in complete_versions(spark, root):      # one small file per training run
        path = version_path(root, version)
        manifest, parts = read_manifest(spark, path), parts_found(spark, path)
        saved = dt.datetime.fromisoformat(manifest["saved"]).replace(tzinfo=None)
        rows.append((version, path.rsplit("/", 1)[1], saved, parts, len(parts) == len(PARTS), manifest["n_rows"]))
    return spark.createDataFrame(rows, VERSIONS_SCHEMA)


def _network_frame(spark: SparkSession, model: NetworkModel) -> DataFrame:
    rows = []
    for group, arrays in (("params", model.params), ("adam", model.adam)):
        for name, arr in arrays.items():
            rows.append((group, name, list(arr.shape), [float(v) for v in arr.ravel()]))
    return spark.createDataFrame(rows, _ARRAYS)


def save_model_set(spark: SparkSession, root: str, version: int, network: NetworkModel | None,
                   forest=None, boosted=None, n_rows: int | None = None) -> str:
    """Write every part, then the manifest. Re-saving a version replaces it."""
    path = version_path(root, version)
    parts = []
    if network is not None:
        _network_frame(spark, network).coalesce(1).write.mode("overwrite").parquet(f"{path}/network")
        spark.createDataFrame([(i, float(m), float(s)) for i, (m, s) in enumerate(network.scaling)],
                              "position int, mean double, scale double") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
        parts += ["network", "scaler"]
    if forest is not None:
        forest.save(spark, f"{path}/forest")
        parts.append("forest")
    if boosted is not None:
        boosted.save(spark, f"{path}/boosted")
        parts.append("boosted")
    manifest = {"version": version, "parts": parts,
                "saved": dt.datetime.now(dt.timezone.utc).isoformat(),
                "n_rows": n_rows if n_rows is not None or network is None else network.n_rows}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/manifest")
    return path


def read_manifest(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/manifest").first().value)


def load_network(spark: SparkSession, path: str) -> NetworkModel | None:
    if "network" not in read_manifest(spark, path)["parts"]:
        return None
    groups: dict[str, dict[str, np.ndarray]] = {"params": {}, "adam": {}}
    for r in spark.read.parquet(f"{path}/network").collect():   # one row per weight array
        groups[r.group][r.name] = np.array(r["values"], dtype=float).reshape(r.shape)
    scaling = [(r.mean, r.scale) for r in spark.read.parquet(f"{path}/scaler").orderBy("position").collect()]
    return NetworkModel(groups["params"], groups["adam"], scaling)


def load_trees(spark: SparkSession, path: str):
    parts = read_manifest(spark, path)["parts"]
    forest = TR.load(spark, f"{path}/forest") if "forest" in parts else None
    boosted = TR.load(spark, f"{path}/boosted") if "boosted" in parts else None
    return forest, boosted


def append_training_log(spark: SparkSession, log_path: str, batch_id: int, n_rows: int,
                        loss: float, model_path: str, run_ts: dt.datetime | None = None) -> bool:
    """Add one row for a successful run; a batch already logged adds nothing."""
    if exists(spark, log_path):
        seen = spark.read.parquet(log_path).filter(F.col("batch_id") == batch_id).limit(1).count()
        if seen:
            return False
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(batch_id, ts, n_rows, round(float(loss), 6), model_path)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(log_path)
    return True


def read_training_log(spark: SparkSession, log_path: str) -> DataFrame:
    if not exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(log_path).select(*[f.name for f in LOG_SCHEMA.fields])
