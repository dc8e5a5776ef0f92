"""The neural regressor's arithmetic, in NumPy, for one shard of rows.

Network: 8 inputs -> dense 128 ReLU -> batch normalisation -> dropout 0.25
-> dense 64 ReLU -> dropout 0.2 -> dense 1 linear, trained by Adam
(learning rate 0.001) on mean squared error. Weights start Glorot-uniform;
batch normalisation keeps moving statistics (momentum 0.99, epsilon 1e-3)
for prediction.

This module only does the per-shard work; ``network`` spreads it over a
Spark job and averages the shards' parameters after each synchronisation.
"""

from __future__ import annotations

import numpy as np

HIDDEN_1, HIDDEN_2 = 128, 64
DROPOUT_1, DROPOUT_2 = 0.25, 0.2
BN_MOMENTUM, BN_EPSILON = 0.99, 1e-3
LEARNING_RATE, BETA_1, BETA_2, ADAM_EPSILON = 0.001, 0.9, 0.999, 1e-7

TRAINABLE = ["W1", "b1", "gamma", "beta", "W2", "b2", "W3", "b3"]
STATISTICS = ["moving_mean", "moving_var"]


def init_params(n_inputs: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def glorot(fan_in, fan_out):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out))

    return {
        "W1": glorot(n_inputs, HIDDEN_1), "b1": np.zeros(HIDDEN_1),
        "gamma": np.ones(HIDDEN_1), "beta": np.zeros(HIDDEN_1),
        "moving_mean": np.zeros(HIDDEN_1), "moving_var": np.ones(HIDDEN_1),
        "W2": glorot(HIDDEN_1, HIDDEN_2), "b2": np.zeros(HIDDEN_2),
        "W3": glorot(HIDDEN_2, 1), "b3": np.zeros(1),
    }


def start_at(params: dict[str, np.ndarray], value: float) -> None:
    """Let the network predict ``value`` for every row, so that training only has to learn how rows differ."""
    params["W3"], params["b3"] = np.zeros_like(params["W3"]), np.array([float(value)])


def init_adam(params: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    state = {}
    for k in TRAINABLE:
        state[f"m_{k}"] = np.zeros_like(params[k])
        state[f"v_{k}"] = np.zeros_like(params[k])
    state["t"] = np.zeros(1)
    return state


def predict(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Inference: moving batch statistics, no dropout."""
    a1 = np.maximum(x @ params["W1"] + params["b1"], 0.0)
    y1 = (params["gamma"] * (a1 - params["moving_mean"])
          / np.sqrt(params["moving_var"] + BN_EPSILON) + params["beta"])
    a2 = np.maximum(y1 @ params["W2"] + params["b2"], 0.0)
    return (a2 @ params["W3"] + params["b3"])[:, 0]


def loss_and_grads(params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray,
                   mask1: np.ndarray, mask2: np.ndarray):
    """Training-mode MSE, its gradients and the batch statistics of one batch.

    ``mask1``/``mask2`` are dropout keep masks already scaled by 1/keep. All arrays may have
    a leading axis of networks, which are then computed side by side.
    """
    b = x.shape[-2]
    a1 = x @ params["W1"]
    a1 += params["b1"][..., None, :]
    np.maximum(a1, 0.0, out=a1)
    mu = a1.sum(axis=-2) / b
    xhat = a1 - mu[..., None, :]
    var = (xhat * xhat).sum(axis=-2) / b
    inv_std = 1.0 / np.sqrt(var + BN_EPSILON)
    xhat *= inv_std[..., None, :]
    d1 = params["gamma"][..., None, :] * xhat
    d1 += params["beta"][..., None, :]
    d1 *= mask1
    a2 = d1 @ params["W2"]
    a2 += params["b2"][..., None, :]
    np.maximum(a2, 0.0, out=a2)
    d2 = a2 * mask2
    err = (d2 @ params["W3"])[..., 0] + params["b3"] - y
    loss = (err * err).sum(axis=-1) / b

    dout = err[..., None] * (2.0 / b)
    g = {"W3": np.swapaxes(d2, -1, -2) @ dout, "b3": dout.sum(axis=-2)}
    dz2 = dout * np.swapaxes(params["W3"], -1, -2)
    dz2 *= mask2
    dz2 *= a2 > 0
    g["W2"] = np.swapaxes(d1, -1, -2) @ dz2
    g["b2"] = dz2.sum(axis=-2)
    dbn = dz2 @ np.swapaxes(params["W2"], -1, -2)
    dbn *= mask1
    g["gamma"] = (dbn * xhat).sum(axis=-2)
    g["beta"] = dbn.sum(axis=-2)
    # Through the batch statistics: gamma is the same for all rows, so its sums are at hand.
    dz1 = dbn - (g["beta"] / b)[..., None, :]
    dz1 -= xhat * (g["gamma"] / b)[..., None, :]
    dz1 *= (inv_std * params["gamma"])[..., None, :]
    dz1 *= a1 > 0
    g["W1"] = np.swapaxes(x, -1, -2) @ dz1
    g["b1"] = dz1.sum(axis=-2)
    return loss, g, mu, var


def dropout_masks(rng: np.random.Generator, b: int):
    m1 = (rng.random((b, HIDDEN_1)) >= DROPOUT_1) * np.float32(1.0 / (1.0 - DROPOUT_1))
    m2 = (rng.random((b, HIDDEN_2)) >= DROPOUT_2) * np.float32(1.0 / (1.0 - DROPOUT_2))
    return m1, m2


# Weights are added up in single precision for this many steps, then in double precision.
_STEPS_ADDED = 256
# Moments below this move no weight. They are set to 0, as arithmetic on the tiniest numbers is very slow.
_NO_MOMENT = 1e-25


class FlatAdam:
    """Adam for several networks in single precision, one flat vector for each.

    ``params`` are views into the vectors, so five updates of a vector move every layer. The
    moments are kept without their constant factors, which the learning rate and epsilon take up.
    """

    def __init__(self, nets: list[tuple[dict[str, np.ndarray], dict[str, np.ndarray]]]):
        def flat(arrays: dict[str, np.ndarray], prefix: str = "") -> np.ndarray:
            return np.concatenate([arrays[prefix + k].ravel() for k in TRAINABLE])

        self.shapes = [(k, nets[0][0][k].shape) for k in TRAINABLE]
        self.theta = np.array([flat(p) for p, _ in nets], dtype=np.float32)
        self.m = np.array([flat(s, "m_") / (1.0 - BETA_1) for _, s in nets], dtype=np.float32)
        self.v = np.array([flat(s, "v_") / (1.0 - BETA_2) for _, s in nets], dtype=np.float32)
        self.t = [float(s["t"][0]) for _, s in nets]
        self.steps = [0] * len(nets)
        self.recent, self.total = np.zeros_like(self.theta), np.zeros(self.theta.shape)
        self._work = np.empty(self.theta.shape[1], dtype=np.float32)
        self._grad = np.empty_like(self.theta)
        self.params, self._grads = self._layers(self.theta), self._layers(self._grad)
        for k in STATISTICS:
            self.params[k] = np.array([p[k] for p, _ in nets], dtype=np.float32)

    def _layers(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, pos = {}, 0
        for k, shape in self.shapes:
            size = int(np.prod(shape))
            out[k] = flat[:, pos:pos + size].reshape(len(flat), *shape)
            pos += size
        return out

    def step(self, nets: slice, grads: dict[str, np.ndarray]) -> None:
        for k, g in grads.items():
            self._grads[k][nets] = g
        work = self._work
        for i in range(nets.start, nets.stop):      # one by one, as a network fits the processor's cache
            theta, m, v, g = self.theta[i], self.m[i], self.v[i], self._grad[i]
            self.t[i] += 1.0
            self.steps[i] += 1
            alpha = LEARNING_RATE * np.sqrt(1.0 - BETA_2 ** self.t[i]) / (1.0 - BETA_1 ** self.t[i])
            m *= np.float32(BETA_1)
            m += g
            g *= g
            v *= np.float32(BETA_2)
            v += g
            np.sqrt(v, out=work)
            work += np.float32(ADAM_EPSILON / np.sqrt(1.0 - BETA_2))
            np.divide(m, work, out=work)
            work *= np.float32(alpha * (1.0 - BETA_1) / np.sqrt(1.0 - BETA_2))
            theta -= work
            self.recent[i] += theta
            if self.steps[i] % _STEPS_ADDED == 0:
                self._settle(i)

    def _settle(self, i: int) -> None:
        self.total[i] += self.recent[i]
        self.recent[i] = 0.0
        for moment in (self.m[i], self.v[i]):
            moment[np.abs(moment) < _NO_MOMENT] = 0.0

    def finish(self, i: int, params: dict[str, np.ndarray], state: dict[str, np.ndarray]) -> np.ndarray:
        """Copy a network's parameters and moments back, and give the mean of its weights after each step."""
        self._settle(i)
        for k, value in self.params.items():
            params[k] = value[i].astype(np.float64)
        for name, moments, factor in (("m", self.m, 1.0 - BETA_1), ("v", self.v, 1.0 - BETA_2)):
            for k, value in self._layers(moments).items():
                state[f"{name}_{k}"] = value[i].astype(np.float64) * factor
        state["t"] = np.array([self.t[i]])
        return self.total[i] / max(self.steps[i], 1)


def train_shards(nets: list[tuple[dict[str, np.ndarray], dict[str, np.ndarray]]], rows: list[tuple[np.ndarray, np.ndarray]],
                 batch_size: int, rngs: list[np.random.Generator]) -> list[tuple[float, int, np.ndarray]]:
    """One pass of mini-batch Adam for each network over its own shuffled rows; (loss sum, rows, mean weights) of each.

    ``nets`` are (parameters, optimiser state), both updated. The networks are independent of
    each other. They take their steps side by side, since one small batch alone keeps numpy busy with
    little but its calls.

    The mean is that of the weights after each step. It is steadier than the last
    step's weights, which small batches keep pushing about.
    """
    # Longest first: those that still have a full batch are always the first ones.
    order = sorted(range(len(nets)), key=lambda i: -len(rows[i][1]))
    sizes = [len(rows[i][1]) for i in order]
    shape = (len(nets), sizes[0])
    xs, ys = np.zeros((*shape, rows[0][0].shape[1]), dtype=np.float32), np.zeros(shape, dtype=np.float32)
    keep1, keep2 = np.zeros((*shape, HIDDEN_1), dtype=np.float32), np.zeros((*shape, HIDDEN_2), dtype=np.float32)
    for place, (i, n) in enumerate(zip(order, sizes)):
        shuffled = rngs[i].permutation(n)
        xs[place, :n], ys[place, :n] = rows[i][0][shuffled], rows[i][1][shuffled]
        keep1[place, :n], keep2[place, :n] = dropout_masks(rngs[i], n)
    adam, totals = FlatAdam([nets[i] for i in order]), np.zeros(len(nets))
    momentum = np.float32(BN_MOMENTUM)

    def step(group: slice, start: int, stop: int) -> None:
        params, part = {k: v[group] for k, v in adam.params.items()}, slice(start, stop)
        loss, grads, mu, var = loss_and_grads(params, xs[group, part], ys[group, part], keep1[group, part], keep2[group, part])
        for k, now in (("moving_mean", mu), ("moving_var", var)):
            params[k] *= momentum
            params[k] += (1 - momentum) * now
        adam.step(group, grads)
        totals[group] += loss * (stop - start)

    full = len(nets)
    for start in range(0, sizes[0], batch_size):
        while full and sizes[full - 1] < start + batch_size:
            full -= 1
            if sizes[full] > start:
                step(slice(full, full + 1), start, sizes[full])
        if full:
            step(slice(0, full), start, start + batch_size)
    out: list = [None] * len(nets)
    for place, i in enumerate(order):
        out[i] = (float(totals[place]), sizes[place], adam.finish(place, *nets[i]))
    return out


def train_shard(params, state, x: np.ndarray, y: np.ndarray, batch_size: int,
                rng: np.random.Generator) -> tuple[float, int, np.ndarray]:
    """``train_shards`` for a single network."""
    return train_shards([(params, state)], [(x, y)], batch_size, [rng])[0]


def with_weights(params: dict[str, np.ndarray], weights: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters with the trainable ones taken from a vector such as ``train_shard`` returns."""
    sizes = np.cumsum([params[k].size for k in TRAINABLE])
    return {**params, **{k: w.reshape(params[k].shape) for k, w in zip(TRAINABLE, np.split(weights, sizes[:-1]))}}


# --- flat encoding, so parameters travel as one array -----------------------

def pack(arrays: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([arrays[k].ravel() for k in sorted(arrays)])


def shapes(arrays: dict[str, np.ndarray]) -> dict[str, tuple]:
    return {k: v.shape for k, v in arrays.items()}


def unpack(flat: np.ndarray, like: dict[str, tuple]) -> dict[str, np.ndarray]:
    """Inverse of ``pack`` given each array's shape."""
    out, pos = {}, 0
    for k in sorted(like):
        size = int(np.prod(like[k]))
        out[k] = flat[pos:pos + size].reshape(like[k]).copy()
        pos += size
    return out
