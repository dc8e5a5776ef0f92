"""Random-forest and gradient-boosted tree regressors that grow from histograms.

Both train on the unscaled eight-feature vectors. Features are cut at their
quantiles and packed into blocks of one byte a value. Each level of a tree takes one
pass: tasks add up the labels by node, feature and bin, Spark adds these histograms up by
tree, and the tree's best splits are chosen where its histogram ends up. The driver
only receives the splits. The forest grows a level of all its trees in one pass.

Labels are rounded to a fixed unit so small that sums are exact in any order, and a row's
weight in the forest's bootstrap follows from the row. So the same rows give the same trees on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import checkpoint_root, materialize, ship_package

# Labels are heavy-tailed (a recorded finish of 0 gives label 10), and leaves
# of a handful of rows memorise those outliers. A leaf that holds at least this
# share of the rows keeps both models below the predict-the-mean error on
# held-out rows, at any size of history.
# Boosting adds up many trees and needs larger leaves.
FOREST_LEAF_SHARE = 0.005
BOOSTED_LEAF_SHARE = 0.01
FOREST_PARAMS = {"numTrees": 100, "seed": 42, "maxDepth": 10, "maxBins": 64, "minWeightFractionPerNode": FOREST_LEAF_SHARE}
BOOSTED_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "maxBins": 64, "minWeightFractionPerNode": BOOSTED_LEAF_SHARE}

BLOCK_ROWS = 1 << 16            # a block's bins fit the processor's cache
# A training set of fewer rows is one task's work. Boosting takes many short passes, so its tasks are larger.
FOREST_TASK_ROWS, BOOSTED_TASK_ROWS = 50_000, 250_000
CHECKPOINT_STAGES = 20
# So many trees of the forest grow at a time. Each keeps a byte for every row.
TREES_AT_ONCE = 50
_NODES = "tree int, node int, feature int, threshold double, child int, value double"

# The bootstrap draws each row a Poisson(1) number of times; looked up by 16 random bits.
_POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                           (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


class Tree:
    """Nodes in arrays. A row goes to ``child`` or, if its feature lies above the cut, to the node after it.

    Leaves are their own child and nothing lies above their cut.
    """

    def __init__(self):
        self.feature, self.cut, self.child, self.value = [0], [255], [0], [0.0]
        self.depth, self.active = 0, [0]        # nodes that may still be split
        # For each node split last: its place among the nodes active then, and which of its two children has fewer rows.
        self.parents, self.smaller = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def split(self, splits: list[tuple[int, int, float, float, int] | None]) -> None:
        """Apply (feature, cut, left value, right value, smaller child) to the active nodes; None leaves a node as it is."""
        grown = []
        for node, found in zip(self.active, splits):
            if found is not None:
                self.feature[node], self.cut[node], self.child[node] = found[0], found[1], len(self.child)
                for value in found[2:4]:
                    grown.append(len(self.child))
                    self.child.append(len(self.child))
                    self.feature.append(0)
                    self.cut.append(255)
                    self.value.append(value)
        self.parents = np.array([i for i, found in enumerate(splits) if found is not None], dtype=np.int64)
        self.smaller = np.array([found[4] for found in splits if found is not None], dtype=np.int64)
        self.depth, self.active = self.depth + 1, grown

    def counted(self) -> np.ndarray:
        """Places of the active nodes whose rows have to be added up: the root, later the smaller child of each pair."""
        return 2 * np.arange(len(self.smaller)) + self.smaller if self.depth else np.zeros(1, dtype=np.int64)

    def complete(self, histogram: np.ndarray, before: np.ndarray, n_bins: int) -> np.ndarray:
        """The histogram of all active nodes; a larger child has what the smaller one leaves of its parent's."""
        small = histogram.reshape(*histogram.shape[:2], -1, n_bins)
        large = before.reshape(*before.shape[:2], -1, n_bins)[:, :, self.parents] - small
        pairs = np.where(self.smaller[:, None, None] == np.arange(2)[:, None], small[:, :, :, None], large[:, :, :, None])
        return pairs.reshape(*histogram.shape[:2], -1)

    def find(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row (a column of ``bins``) ends up in."""
        n = bins.shape[1]
        offset, cut, child = np.array(self.feature) * n, np.array(self.cut, dtype=np.uint8), np.array(self.child)
        flat, rows, node = bins.ravel(), np.arange(n), np.zeros(n, dtype=np.int64)
        for _ in range(self.depth):
            node = child.take(node) + (flat.take(offset.take(node) + rows) > cut.take(node))
        return node


def _weights(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    z = keys + np.uint64((0x9E3779B97F4A7C15 * (tree + 1 + 1000 * seed)) % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return _POISSON.take(((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(48))


def _histogram(bins: np.ndarray, labels: np.ndarray, place: np.ndarray, weights: np.ndarray | None, size: int, n_bins: int) -> np.ndarray:
    """Number and label sum of rows by place (below ``size``), feature and bin."""
    place, size = place * n_bins, size * n_bins
    out = np.empty((2, len(bins), size))
    for f, column in enumerate(bins):
        index = place + column
        out[0, f] = np.bincount(index, weights, size)
        out[1, f] = np.bincount(index, labels, size)
    return out


def _best_splits(histogram: np.ndarray, n_bins: int, least: float) -> list[tuple[int, int, float, float, int] | None]:
    """For each node the split that lowers the squared error most, with at least ``least`` rows on both sides."""
    n, total = np.cumsum(histogram.reshape(2, histogram.shape[1], -1, n_bins), axis=3).transpose(0, 2, 1, 3)
    rest, others = n[..., -1:] - n, total[..., -1:] - total
    fine = (n >= max(least, 1)) & (rest >= max(least, 1))
    gain = total ** 2 / np.maximum(n, 1) + others ** 2 / np.maximum(rest, 1)
    whole = total[:, 0, -1] ** 2 / np.maximum(n[:, 0, -1], 1)
    gain = np.where(fine, gain, -1.0).reshape(len(n), -1)
    out = []
    for node, best in enumerate(gain.argmax(axis=1)):
        f, cut = divmod(int(best), n_bins)
        better = gain[node, best] > whole[node] * (1 + 1e-12)
        out.append((f, cut, total[node, f, cut] / n[node, f, cut], others[node, f, cut] / rest[node, f, cut],
                    int(rest[node, f, cut] < n[node, f, cut])) if better else None)
    return out


class _Rows:
    """Blocks of (bins, labels, keys) in one task, or over the tasks of an RDD."""

    def __init__(self, blocks: list | RDD):
        self.blocks = blocks

    def map(self, change: Callable[[tuple], tuple], checkpoint: bool = False) -> _Rows:
        if isinstance(self.blocks, list):
            return _Rows([change(b) for b in self.blocks])
        blocks = self.blocks.map(change).persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            blocks.checkpoint()
        return _Rows(blocks)

    def add_up(self, histograms: Callable[[tuple], Iterable[tuple[int, np.ndarray]]], tasks: int) -> dict[int, np.ndarray] | RDD:
        """The sum of all blocks' histograms for each tree."""
        def sums(blocks: Iterable[tuple]) -> Iterable[tuple[int, np.ndarray]]:
            total: dict[int, np.ndarray] = {}
            for block in blocks:
                for i, part in histograms(block):
                    total[i] = total[i] + part if i in total else part
            return total.items()

        if isinstance(self.blocks, list):
            return dict(sums(self.blocks))
        return self.blocks.mapPartitions(sums).reduceByKey(np.add, min(tasks, self.blocks.getNumPartitions()))

    def release(self) -> None:
        if not isinstance(self.blocks, list):
            self.blocks.unpersist()


def _draw(numbers: list[int], seed: int, places: np.dtype) -> Callable[[tuple], tuple]:
    """Start each tree at its root with the rows that it draws. No node has the largest place, which marks all other rows."""
    def change(block: tuple) -> tuple:
        bins, labels, keys = block
        drawn = np.array([_weights(keys, i, seed) > 0 for i in numbers])
        return bins, labels, keys, np.where(drawn, 0, np.iinfo(places).max).astype(places)
    return change


def _descend(trees: dict[int, Tree], before: dict[int, list[int]], first: int) -> Callable[[tuple], tuple]:
    """Move the rows from the nodes active before to the children that these were split into."""
    def change(block: tuple) -> tuple:
        bins, labels, keys, places = block
        n, flat, none, places = bins.shape[1], bins.ravel(), np.iinfo(places.dtype).max, places.copy()
        for i, tree in trees.items():
            nodes = np.array(before[i])
            offset, cut = np.array(tree.feature)[nodes] * n, np.array(tree.cut)[nodes].astype(np.uint8)
            child = np.full((len(nodes), 2), none, dtype=places.dtype)
            child[tree.parents] = np.arange(len(tree.active)).reshape(-1, 2)
            own = places[i - first]
            rows = np.flatnonzero(own != none)
            node = own.take(rows).astype(np.int64)
            above = flat.take(offset.take(node) + rows) > cut.take(node)
            own[rows] = child.ravel().take(2 * node + above)
        return bins, labels, keys, places
    return change


def _drawn_histograms(trees: dict[int, Tree], first: int, n_bins: int, seed: int) -> Callable[[tuple], Iterable[tuple[int, np.ndarray]]]:
    def histograms(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
        bins, labels, keys, places = block
        for i, tree in trees.items():
            counted = tree.counted()
            order = np.full(np.iinfo(places.dtype).max + 1, -1)
            order[counted] = np.arange(len(counted))
            place = order.take(places[i - first])
            rows = np.flatnonzero(place >= 0)
            weights = _weights(keys.take(rows), i, seed).astype(np.float64)
            yield i, _histogram(bins.take(rows, axis=1), labels.take(rows) * weights, place.take(rows), weights, len(counted), n_bins)
    return histograms


def _grow_together(rows: _Rows, numbers: list[int], least: float, mean: float, params: dict) -> list[Tree]:
    """Grow some of the forest's trees. Rows keep their place in each tree, so a level takes one step down."""
    trees, first, n_bins = {i: Tree() for i in numbers}, numbers[0], params["maxBins"]
    for tree in trees.values():
        tree.value[0] = mean
    # Every active node holds its share of the rows, which limits their number, as does the depth.
    most = min(1 / max(params["minWeightFractionPerNode"], 1e-9), 2 ** params["maxDepth"])
    rows = rows.map(_draw(numbers, params["seed"], np.dtype(np.uint8 if most < 255 else np.uint16 if most < 65535 else np.int32)))
    growing, sums = trees, None
    for level in range(params["maxDepth"]):
        before, parts = sums, rows.add_up(_drawn_histograms(growing, first, n_bins, params["seed"]), len(trees))
        if isinstance(parts, dict):
            sums = parts if before is None else {i: growing[i].complete(h, before[i], n_bins) for i, h in parts.items()}
            found = {i: _best_splits(h, n_bins, least) for i, h in sums.items()}
        else:
            if before is not None:
                parts = parts.join(before, parts.getNumPartitions()).map(
                    lambda row, trees=growing: (row[0], trees[row[0]].complete(*row[1], n_bins)), preservesPartitioning=True)
            sums = parts.persist(StorageLevel.MEMORY_AND_DISK)
            found = dict(sums.mapValues(lambda h: _best_splits(h, n_bins, least)).collect())
            if before is not None:
                before.unpersist()
                above.release()
        active = {i: tree.active for i, tree in growing.items()}
        for i, splits in found.items():
            trees[i].split(splits)
        growing = {i: tree for i, tree in growing.items() if tree.active}
        if not growing or level + 1 == params["maxDepth"]:
            break
        above, rows = rows, rows.map(_descend(growing, active, first))
    if not isinstance(sums, dict):
        sums.unpersist()
        if level:
            above.release()
        rows.release()
    return list(trees.values())


def _grow_forest(rows: _Rows, n: int, unit: float, mean: float, params: dict) -> list[Tree]:
    numbers, least = list(range(params["numTrees"])), n * params["minWeightFractionPerNode"]
    return [tree for i in range(0, len(numbers), TREES_AT_ONCE)
            for tree in _grow_together(rows, numbers[i:i + TREES_AT_ONCE], least, mean, params)]


def _rest(tree: Tree) -> Callable[[tuple], tuple]:
    """Take the tree's values off the labels."""
    def change(block: tuple) -> tuple:
        bins, labels, _ = block
        return bins, labels - np.array(tree.value).take(tree.find(bins)), None      # only the forest draws rows by their keys
    return change


def _all_histograms(tree: Tree, n_bins: int) -> Callable[[tuple], Iterable[tuple[int, np.ndarray]]]:
    def histograms(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
        bins, labels, _ = block
        counted = np.array(tree.active)[tree.counted()]
        if tree.depth:
            order = np.full(len(tree.child), -1)
            order[counted] = np.arange(len(counted))
            place = order.take(tree.find(bins))
            rows = np.flatnonzero(place >= 0)
            bins, labels, place = bins.take(rows, axis=1), labels.take(rows), place.take(rows)
        else:
            place = np.zeros(len(labels), dtype=np.int64)
        yield 0, _histogram(bins, labels, place, None, len(counted), n_bins)
    return histograms


def _grow_boosted(rows: _Rows, n: int, unit: float, mean: float, params: dict) -> list[Tree]:
    first, n_bins, least = Tree(), params["maxBins"], n * params["minWeightFractionPerNode"]
    first.value[0] = round(mean / unit) * unit
    trees = [first]
    for stage in range(1, params["maxIter"] + 1):
        before, rows = rows, rows.map(_rest(trees[-1]), checkpoint=stage % CHECKPOINT_STAGES == 0)
        tree = Tree()
        for level in range(params["maxDepth"]):
            if tree.active:
                parts = rows.add_up(_all_histograms(tree, n_bins), 1)
                part = (parts if isinstance(parts, dict) else dict(parts.collect()))[0]     # a few nodes of one tree
                sums = tree.complete(part, sums, n_bins) if level else part
                tree.split(_best_splits(sums, n_bins, least))
            if not level:
                before.release()
        tree.value = [round(v * params["stepSize"] / unit) * unit for v in tree.value]
        trees.append(tree)
    rows.release()
    return trees


@dataclass
class TreeModel:
    """Nodes of all trees, one row each (see ``Tree``), with cuts as feature values. ``share`` weighs each tree's value."""
    nodes: pd.DataFrame
    share: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        total, flat, rows = np.zeros(len(x)), np.ascontiguousarray(x.T).ravel(), np.arange(len(x))
        for _, tree in self.nodes.groupby("tree"):
            offset, cut, child = tree.feature.to_numpy() * len(x), tree.threshold.to_numpy(), tree.child.to_numpy()
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                below = child.take(node) + (flat.take(offset.take(node) + rows) > cut.take(node))
                if (below == node).all():
                    break
                node = below
            total += tree.value.to_numpy().take(node)
        return total * self.share

    def save(self, spark: SparkSession, path: str) -> None:
        (spark.createDataFrame(self.nodes, _NODES).withColumn("share", F.lit(self.share))
         .coalesce(1).write.mode("overwrite").parquet(path))


def load(spark: SparkSession, path: str) -> TreeModel:
    nodes = spark.read.parquet(path).orderBy("tree", "node").toPandas()     # a few hundred nodes a tree
    return TreeModel(nodes.drop(columns="share"), float(nodes.share.iloc[0]))


def _fit(train: DataFrame, grow: Callable[..., list[Tree]], params: dict, share: float, task_rows: int, fineness: int) -> TreeModel:
    spark, n_bins = train.sparkSession, params["maxBins"]
    ship_package(spark)
    width = len(train.select("features").filter("features is not null").first()[0])
    values = [F.col("features")[i] for i in range(width)]
    steps = F.lit([i / n_bins for i in range(1, n_bins)])
    stats = train.agg(F.count("label").alias("n"), F.avg("label").alias("mean"), F.max(F.abs("label")).alias("top"),
                      *[F.percentile_approx(v, steps, F.lit(fineness)).alias(f"q{i}") for i, v in enumerate(values)]).first()
    cuts = [np.unique(stats[f"q{i}"]) for i in range(width)]
    # All sums stay below 2^53 units, also with rows drawn several times.
    unit = 2.0 ** (math.ceil(math.log2(max(stats.top, 1e-9) * stats.n)) - 50)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def block() -> pd.DataFrame:
            rows = pd.concat(waiting)
            bins = np.array([np.searchsorted(cuts[i], rows[f"x{i}"].to_numpy()) for i in range(width)], dtype=np.uint8)
            labels = np.round(rows["label"].to_numpy() / unit) * unit
            return pd.DataFrame({"bins": [bins.tobytes()], "labels": [labels.tobytes()], "keys": [rows["key"].to_numpy().tobytes()]})

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield block()
                waiting = []
        if sum(map(len, waiting)):
            yield block()

    def arrays(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = np.frombuffer(row.labels)
        return np.frombuffer(row.bins, dtype=np.uint8).reshape(width, len(labels)), labels, np.frombuffer(row.keys, dtype=np.uint64)

    tasks = min(spark.sparkContext.defaultParallelism, -(-stats.n // task_rows))
    rows = train.filter("label is not null").select("label", F.xxhash64(*train.columns).alias("key"), *[v.alias(f"x{i}") for i, v in enumerate(values)])
    packed = materialize(rows.coalesce(max(tasks, 1)).mapInPandas(pack, "bins binary, labels binary, keys binary"))
    blocks = packed.rdd.map(arrays)
    arguments = (stats.n, unit, stats.mean, params)
    if tasks <= 1:
        trees = blocks.mapPartitions(lambda part: [grow(_Rows(list(part)), *arguments)]).collect()[0]
    else:
        checkpoint_root(spark)
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        trees = grow(_Rows(blocks), *arguments)
        blocks.unpersist()
    nodes = [(i, k, f, np.inf if child == k else float(cuts[f][cut]), child, float(value)) for i, t in enumerate(trees)
             for k, (f, cut, child, value) in enumerate(zip(t.feature, t.cut, t.child, t.value))]
    return TreeModel(pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "child", "value"]), share)


def fit_forest(train: DataFrame, **overrides) -> TreeModel:
    """The mean of many deep trees, each grown on rows drawn with replacement; every split may use every feature."""
    params = {**FOREST_PARAMS, **overrides}
    return _fit(train, _grow_forest, params, 1 / params["numTrees"], FOREST_TASK_ROWS, 10_000)


def fit_boosted(train: DataFrame, **overrides) -> TreeModel:
    """The mean label and many shallow trees, each grown on what the ones before left of the labels."""
    # Boosting follows a few large labels, so it reacts to small shifts of the cuts and needs finer quantiles.
    return _fit(train, _grow_boosted, {**BOOSTED_PARAMS, **overrides}, 1.0, BOOSTED_TASK_ROWS, 100_000)


def predict(model: TreeModel, df: DataFrame, out: str) -> DataFrame:
    """Add the model's prediction from the ``features`` column."""
    ship_package(df.sparkSession)

    @F.pandas_udf("double")
    def tree_prediction(features: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.stack(features.to_numpy())) if len(features) else [], dtype=float)

    return df.withColumn(out, tree_prediction(F.col("features")))
