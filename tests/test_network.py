"""How networks learn, on made-up rows."""

import numpy as np

from furlong.ml import mlp


def test_networks_trained_side_by_side_equal_those_trained_alone():
    rng = np.random.default_rng(3)
    rows = [(rng.normal(size=(n, 8)), rng.normal(size=n)) for n in (50, 83, 8, 83, 3)]

    def fresh():
        params = mlp.init_params(8, 1)
        return params, mlp.init_adam(params)

    nets = [fresh() for _ in rows]
    together = mlp.train_shards(nets, rows, 8, [np.random.default_rng(i) for i in range(len(rows))])
    for i, (x, y) in enumerate(rows):
        params, state = fresh()
        loss, n, mean = mlp.train_shard(params, state, x, y, 8, np.random.default_rng(i))
        assert n == len(y) == together[i][1] and np.isclose(loss, together[i][0], rtol=1e-4)
        assert np.allclose(mean, together[i][2], atol=1e-5)
        assert state["t"] == nets[i][1]["t"] == -(-len(y) // 8)
        assert all(np.allclose(params[k], nets[i][0][k], atol=1e-5) for k in params)
