"""Training and applying the neural regressor on Spark.

Training is data-parallel (parameter averaging, as in Zinkevich et al. 2010
and McMahan et al. 2017): the standardised training rows are hash-sharded by
key, packed into one sorted block per shard and round, and checkpointed once. Each row
belongs to one synchronisation round of an epoch. A round broadcasts the
current parameters, every shard (several side by side in a task) runs mini-batch Adam over its rows of that round
inside ``mapInPandas``, and the shards' parameters, batch-norm statistics and
Adam moments are averaged by row count, also in tasks, so the driver receives one
set of parameters. Shards and rounds follow from the number of rows alone: the
same data gives the same network on any cluster. Validation loss is a Spark
aggregate over the held-out rows.

Prediction is an Arrow-batched pandas UDF over broadcast parameters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.ml import mlp
from furlong.session import materialize, ship_package

DEFAULT_EPOCHS, MIN_EPOCHS, MAX_EPOCHS = 8, 2, 500
DEFAULT_BATCH, MIN_BATCH, MAX_BATCH = 8, 2, 128
PATIENCE = 6
SEED = 42
# Shards hold about this many rows. Averaging many small shards once per
# epoch slows convergence, so small training sets use few shards.
ROWS_PER_SHARD = 50_000
# With several shards, parameters are averaged after at most this many local
# mini-batch steps (several synchronisation rounds per epoch), which keeps
# averaged training close to sequential training as shards multiply.
LOCAL_STEPS = 1_000
# A task trains up to this many of its shards at once. It changes no result.
SIDE_BY_SIDE = 8


@dataclass
class NetworkModel:
    """Parameters, optimiser state and the feature scaling they expect."""
    params: dict[str, np.ndarray]
    adam: dict[str, np.ndarray]
    scaling: list[tuple[float, float]]          # (mean, scale) per feature
    history: list[tuple[int, float, float]] = field(default_factory=list)
    n_rows: int = 0

    @property
    def last_loss(self) -> float:
        return self.history[-1][1] if self.history else float("nan")


_BLOCK_SCHEMA = "shard int, split string, round int, n int, x binary, y binary"


def shard_rows(split: DataFrame, scaling, keys: list[str], shards: int, rounds: int, seed: int, tasks: int) -> DataFrame:
    """Standardised rows of each shard and round in one block, in key order, written once to the checkpoint folder.

    Each epoch reads all blocks several times; as plain arrays they need no decoding row by row.
    """
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*keys, "label"], kind="stable")
        x = rows[features].to_numpy(dtype=np.float32)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1].to_numpy(), "split": rows["split"].iloc[:1].to_numpy(),
                             "round": rows["round"].iloc[:1].to_numpy(), "n": [len(rows)], "x": [x.tobytes()],
                             "y": [rows["label"].to_numpy(dtype=np.float32).tobytes()]})

    features = [f"_x{i}" for i in range(len(scaling))]
    rows = split.select(*keys, "label", "split", F.pmod(F.hash(*keys), F.lit(shards)).alias("shard"),
                        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(rounds)).cast("int").alias("round"),
                        *[((F.col("features")[i] - F.lit(m)) / F.lit(s)).alias(features[i]) for i, (m, s) in enumerate(scaling)])
    blocks = rows.groupBy("shard", "split", "round").applyInPandas(pack, _BLOCK_SCHEMA)     # at most a shard's rows in a group
    return materialize(blocks.repartitionById(tasks, F.col("shard") % tasks))


_STEP_SCHEMA = "shard int, n long, loss_sum double, state binary"
_EVAL_SCHEMA = "n long, sse double"


def _arrays(block) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block.x, dtype=np.float32).reshape(block.n, -1), np.frombuffer(block.y, dtype=np.float32)


def _train_round(flat_bc, like, epoch: int, rnd: int, batch_size: int, seed: int):
    """Train on the shards' rows of a round; ``state`` and the mean weights come back times the number of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = sorted((b for f in batches for b in f.itertuples(index=False)), key=lambda b: b.shard)
        for first in range(0, len(blocks), SIDE_BY_SIDE):
            group, nets = blocks[first:first + SIDE_BY_SIDE], []
            for _ in group:
                state = mlp.unpack(np.asarray(flat_bc.value), like)
                params = {k: state[k] for k in mlp.TRAINABLE + mlp.STATISTICS}
                nets.append((params, {k: v for k, v in state.items() if k not in params}))
            trained = mlp.train_shards(nets, [_arrays(b) for b in group], batch_size,
                                       [np.random.default_rng([seed, epoch, b.shard, rnd + 1]) for b in group])
            for block, (params, adam), (loss_sum, n, mean) in zip(group, nets, trained):
                out = (n * np.concatenate((mlp.pack({**params, **adam}), mean)).astype(np.float64)).tobytes()
                yield pd.DataFrame({"shard": [block.shard], "n": [n], "loss_sum": [loss_sum], "state": [out]})
    return run


def _add_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard, n, loss_sum, total = None, 0, 0.0, None
    for b in batches:
        for row in b.itertuples(index=False):
            state = np.frombuffer(row.state, dtype=np.float64)
            total = state.copy() if total is None else total + state
            shard, n, loss_sum = row.shard, n + row.n, loss_sum + row.loss_sum
    if total is not None:
        yield pd.DataFrame({"shard": [shard], "n": [n], "loss_sum": [loss_sum], "state": [total.tobytes()]})


def _average(steps: DataFrame, shards: int) -> tuple[np.ndarray, float, int] | None:
    """Mean state by row count, loss sum and rows; tasks add the shards up in a fixed order."""
    for tasks in ([math.isqrt(shards), 1] if shards > 1 else []):
        steps = (steps.repartition(tasks, "shard").sortWithinPartitions("shard")
                 .mapInPandas(_add_states, _STEP_SCHEMA))
    rows = steps.collect()      # one row, or none without rows in this round
    if not rows:
        return None
    row = rows[0]
    return np.frombuffer(row.state, dtype=np.float64) / row.n, row.loss_sum, row.n


def _evaluate(flat_bc, like):
    """Squared error over the held-out rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                x, y = _arrays(block)
                error = mlp.predict(mlp.unpack(np.asarray(flat_bc.value), like), x) - y
                yield pd.DataFrame({"n": [len(y)], "sse": [float(np.sum(error ** 2))]})
    return run


def fit_network(split: DataFrame, scaling, keys: list[str], init: NetworkModel | None = None,
                epochs: int = DEFAULT_EPOCHS, batch_size: int = DEFAULT_BATCH,
                patience: int = PATIENCE, seed: int = SEED, shards: int | None = None,
                rounds_per_epoch: int | None = None) -> NetworkModel:
    """Train (or continue training) on rows with ``features``, ``label`` and ``split``.

    An epoch is judged by the mean of its weights over all steps: that mean's validation
    loss is recorded in ``history``, watched by early stopping with ``patience``, and
    the best one is kept. Training itself goes on from the last step.
    """
    if not MIN_EPOCHS <= epochs <= MAX_EPOCHS:
        raise ValueError(f"epochs must lie in [{MIN_EPOCHS}, {MAX_EPOCHS}]")
    if not MIN_BATCH <= batch_size <= MAX_BATCH:
        raise ValueError(f"batch_size must lie in [{MIN_BATCH}, {MAX_BATCH}]")
    spark: SparkSession = split.sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    n_total = split.count()
    if not shards:
        shards = max(1, -(-n_total // ROWS_PER_SHARD))
    if rounds_per_epoch is None:
        per_shard = -(-n_total // shards)
        rounds_per_epoch = 1 if shards == 1 else max(1, -(-per_shard // (batch_size * LOCAL_STEPS)))
    # Enough tasks for every core, and no more shards in one task than train side by side.
    tasks = max(min(shards, sc.defaultParallelism), -(-shards // SIDE_BY_SIDE))
    data = shard_rows(split, scaling, keys, shards, rounds_per_epoch, seed, tasks)
    if init is None:
        params = mlp.init_params(len(scaling), seed)
        mlp.start_at(params, split.filter(F.col("split") == "train").agg(F.avg("label")).first()[0] or 0.0)
        adam = mlp.init_adam(params)
    else:
        params, adam = dict(init.params), dict(init.adam)
    flat = mlp.pack({**params, **adam})
    like = mlp.shapes({**params, **adam})
    history, best, best_flat, wait = [], np.inf, flat, 0
    for epoch in range(1, epochs + 1):
        loss_sum, n_seen, weights = 0.0, 0, 0.0
        for rnd in range(rounds_per_epoch):
            bc = sc.broadcast(flat)
            rows = data.filter((F.col("split") == "train") & (F.col("round") == rnd))
            step = _average(rows.mapInPandas(_train_round(bc, like, epoch, rnd, batch_size, seed),
                                             _STEP_SCHEMA), shards)
            bc.unpersist()
            if step is not None:
                flat, mean = np.split(step[0], [len(flat)])
                loss_sum, n_seen, weights = loss_sum + step[1], n_seen + step[2], weights + step[2] * mean
        if not n_seen:
            raise ValueError("no training rows")
        judged = mlp.pack(mlp.with_weights(mlp.unpack(flat, like), weights / n_seen))
        bc = sc.broadcast(judged)
        ev = data.filter("split = 'validation'").mapInPandas(_evaluate(bc, like), _EVAL_SCHEMA).agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse")).first()
        bc.unpersist()
        val_loss = float(ev.sse / ev.n) if ev.n else float("nan")
        history.append((epoch, loss_sum / n_seen, val_loss))
        if val_loss < best:
            best, wait, best_flat = val_loss, 0, judged
        else:
            wait += 1
            if wait >= patience:
                break
    state = mlp.unpack(best_flat, like)
    params = {k: state[k] for k in mlp.TRAINABLE + mlp.STATISTICS}
    adam = {k: v for k, v in state.items() if k not in params}
    return NetworkModel(params, adam, list(scaling), history, n_total)


def predict_column(spark: SparkSession, model: NetworkModel) -> Column:
    """Network prediction from the ``features`` column (raw, unscaled features)."""
    ship_package(spark)
    like = mlp.shapes(model.params)
    bc = spark.sparkContext.broadcast(mlp.pack(model.params))
    mean = np.array([m for m, _ in model.scaling])
    scale = np.array([s for _, s in model.scaling])

    @F.pandas_udf("double")
    def network_prediction(features: pd.Series) -> pd.Series:
        params = mlp.unpack(np.asarray(bc.value), like)
        x = (np.stack(features.to_numpy()) - mean) / scale
        return pd.Series(mlp.predict(params, x))

    return network_prediction(F.col("features"))
