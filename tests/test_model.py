import math
import time

import numpy as np
import pytest
from clipframe.kernels import mlp
from clipframe.operators import scale as sc
from clipframe.operators import scoring
from clipframe.operators.losses import batch_losses


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    z = rng.normal(size=(5, 4))
    y = np.array([0, 1, 3, 3, 2])
    w = np.array([1.2, 0.8, 1.0, 1.5])
    loss, g = mlp.weighted_smoothed_loss(z, y, w, 0.1)
    eps = 1e-6
    for i in range(5):
        for c in range(4):
            zp = z.copy()
            zp[i, c] += eps
            zm = z.copy()
            zm[i, c] -= eps
            num = (mlp.weighted_smoothed_loss(zp, y, w, 0.1)[0] - mlp.weighted_smoothed_loss(zm, y, w, 0.1)[0]) / (2 * eps)
            assert abs(num - g[i, c]) < 1e-6


def test_loss_known_value():
    # uniform logits: every -log p is log K; with weights 1..4 and truths 0, 1, 2 the weighted,
    # smoothed sum is (0.9 * 6 + 0.025 * 10 * 3) log K over sum w_y = 6
    z, y = np.zeros((3, 4)), np.array([0, 1, 2])
    loss, _ = mlp.weighted_smoothed_loss(z, y, np.array([1.0, 2.0, 3.0, 4.0]), 0.1)
    assert loss == pytest.approx(1.025 * math.log(4))
    assert mlp.weighted_smoothed_loss(z, y, np.ones(4), 0.1)[0] == pytest.approx(math.log(4))


def test_parameter_count_of_served_network():
    assert mlp.parameter_count(10080, (1024, 512, 256, 128), 4) == 11012484


def test_batch_norm_folds_into_dense_layer():
    rng = np.random.default_rng(1)
    p = mlp.init_params(6, (5,), 3, seed=2)
    p.update({"g0": rng.random(5) + 0.5, "beta0": rng.normal(size=5), "mean0": rng.normal(size=5), "var0": rng.random(5) + 0.1})
    x = rng.normal(size=(4, 6)).astype(np.float32)
    h = x @ p["w0"] + p["b0"]
    h = (h - p["mean0"]) / np.sqrt(p["var0"] + mlp.BN_EPS) * p["g0"] + p["beta0"]
    expected = np.maximum(h, 0) @ p["w1"] + p["b1"]
    assert np.allclose(mlp.logits(mlp.fold_batch_norm(p), x), expected, atol=1e-4)


def _separable(spark, n, d=12, seed=3):
    # made-up vectors: class c has its mean shifted along dimension c
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = i % 3
        v = rng.normal(size=d) * 0.3
        v[c] += 3.0
        rows.append((f"clip{i:04d}", c, v.astype(np.float32).tolist()))
    return spark.createDataFrame(rows, "path string, label_id int, features array<float>")


def test_a_step_goes_down_the_gradient_of_every_layer():
    # Without decay and clipping, Adam's first step moves each weight by the rate, against its gradient's sign.
    p = mlp.init_params(6, (6, 6, 6), 3, seed=3)
    x, y = np.random.default_rng(2).normal(size=(16, 6)).astype(np.float32), np.arange(16) % 3
    old = {n: a.astype(np.float64) for n, a in p.items()}
    settings = {"weight_decay": 0.0, "clip_norm": 1e9, "smoothing": 0.1, "dropout": [0.0] * 3, "lr": 1e-3}

    def loss(params):
        h = x.astype(np.float64)
        for i in range(4):
            h = h @ params[f"w{i}"] + params[f"b{i}"]
            h = np.maximum(h, 0) if i < 3 else h
        return mlp.weighted_smoothed_loss(h, y, np.ones(3), 0.1)[0]

    mlp.train_step(p, {}, x, y, np.ones(3), settings, None)
    for name in ("w0", "w1", "w2", "w3"):
        assert p[name].flags.f_contiguous
        for at in np.ndindex(old[name].shape):
            up, down = ({**old, name: old[name].copy()} for _ in range(2))
            up[name][at] += 1e-6
            down[name][at] -= 1e-6
            slope = (loss(up) - loss(down)) / 2e-6
            if abs(slope) > 1e-3:
                assert p[name][at] - old[name][at] == pytest.approx(-1e-3 * np.sign(slope), rel=1e-2)


def test_scoring_matches_numpy_forward(spark):
    p = mlp.init_params(12, (8,), 3, seed=4)
    rows = _separable(spark, 20)
    vectors = {r.path: r.features for r in rows.collect()}
    out = scoring.score_dense(rows, p, ["a", "b", "c"]).collect()
    assert len(out) == 20
    for r in out:
        z = mlp.logits(p, np.array([vectors[r.path]], dtype=np.float32))[0]
        e = np.exp(z - z.max())
        assert np.allclose(r.probabilities, e / e.sum(), atol=1e-9)
        assert r.label == ["a", "b", "c"][int(np.argmax(z))]
        assert abs(sum(r.distribution.values()) - 1) < 1e-9


def test_scaler_matches_numpy_and_ignores_row_order(spark):
    rows = _separable(spark, 40)
    scaler = {r.dim: r for r in sc.scaler_fit(rows).collect()}
    x = np.array([r.features for r in rows.collect()], dtype=np.float64)
    assert np.allclose([scaler[i].mean for i in range(12)], x.mean(axis=0), atol=1e-9)
    sd = x.std(axis=0)
    assert np.allclose([scaler[i].scale for i in range(12)], np.where(sd == 0, 1, sd), atol=1e-9)
    again = {r.dim: r.mean for r in sc.scaler_fit(rows.repartition(7)).collect()}
    assert all(abs(again[i] - scaler[i].mean) < 1e-12 for i in range(12))


def test_scaler_merges_groups_and_keeps_constants(spark):
    # made-up vectors: one constant dimension, one far from zero; some partitions hold a single row or none
    x = np.column_stack([np.full(23, 0.1), 1e6 + np.arange(23) * 0.5])
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(12)
    fitted = sc.scaler_fit(rows)
    got = {r.dim: r for r in fitted.collect()}
    assert got[0].scale == 1.0 and got[0].mean == pytest.approx(0.1) and got[0]["count"] == 23
    assert got[1].scale == pytest.approx(x[:, 1].std(), rel=1e-9) and got[1].mean == pytest.approx(x[:, 1].mean())
    assert "SinglePartition" not in fitted._jdf.queryExecution().executedPlan().toString()


def test_normalize_safe_pads_cuts_and_cleans(spark):
    scaler = spark.createDataFrame([(0, 1.0, 2.0, 1), (1, 0.0, 1.0, 1), (2, 0.0, 1.0, 1)], "dim int, mean double, scale double, count bigint")
    # made-up vectors: too short, too long, with NaN and infinities, and a null
    rows = spark.createDataFrame(
        [("a", [3.0]), ("b", [1.0, 2.0, 3.0, 4.0]), ("c", [float("nan"), float("inf"), float("-inf")]), ("d", None)],
        "path string, features array<float>",
    )
    got = {r.path: r.features for r in sc.normalize_safe(rows, scaler).collect()}
    assert got["a"] == [1.0, 0.0, 0.0] and got["b"] == [0.0, 2.0, 3.0]
    assert got["c"] == [0.0, 1.0, -1.0] and got["d"] is None


def test_batch_losses_match_kernel(spark):
    rng = np.random.default_rng(7)
    z = rng.normal(size=(6, 3))
    y = np.array([0, 2, 1, 1, 0, 2])
    w = {"a": 1.5, "b": 0.5, "c": 1.0}
    rows = spark.createDataFrame(
        [(1, "train", 0, 0, int(y[i]), z[i].tolist()) for i in range(6)],
        "epoch int, phase string, shard int, batch int, label_id int, logits array<double>",
    )
    got = batch_losses(rows, ["a", "b", "c"], w, 0.1).first()
    exp, _ = mlp.weighted_smoothed_loss(z, y, np.array([1.5, 0.5, 1.0]), 0.1)
    assert got["loss"] == pytest.approx(exp, rel=1e-9) and got["rows"] == 6


def test_clip_then_adam_with_decay_matches_plain_formulas():
    rng = np.random.default_rng(3)
    shapes = {"w0": (6, 5), "b0": (5,), "w1": (5, 5), "b1": (5,)}
    p = {k: rng.standard_normal(s).astype(np.float32) for k, s in shapes.items()}
    ref = {k: v.astype(np.float64) for k, v in p.items()}
    m = {k: np.zeros(s) for k, s in shapes.items()}
    v = {k: np.zeros(s) for k, s in shapes.items()}
    state = {}
    lr, wd, clip = 1e-2, 2.5e-4, 0.9
    for t in range(1, 5):
        grads = {k: (rng.standard_normal(s) * 3).astype(np.float32) for k, s in shapes.items()}
        g64 = {k: g.astype(np.float64) for k, g in grads.items()}
        # The norm is taken over the raw gradients; decay is added afterwards, inside the optimizer.
        norm = np.sqrt(sum((g ** 2).sum() for g in g64.values()))
        coef = min(1.0, clip / (norm + 1e-6))
        for k in shapes:
            g = g64[k] * coef + wd * ref[k]
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            denom = np.sqrt(v[k]) / np.sqrt(1 - 0.999 ** t) + 1e-8
            ref[k] = ref[k] - lr / (1 - 0.9 ** t) * m[k] / denom
        got_norm = mlp.clip_grad_norm(grads, clip)
        mlp.adam_update(p, state, grads, lr, wd)
        assert got_norm == pytest.approx(norm, rel=1e-5)
        assert state["t"] == t
    for k in shapes:
        np.testing.assert_allclose(p[k], ref[k], rtol=1e-4, atol=1e-5)
