"""A dense ReLU classifier in NumPy: forward pass, class-weighted smoothed loss, backward pass and Adam.

The network is d -> h1 -> ... -> K with ReLU after each hidden layer and
inverted dropout while training. Parameters are a flat dict of float32
arrays named ``w0, b0, w1, b1, ...``; optional batch-norm layers (``g{i},
beta{i}, mean{i}, var{i}``) are folded into the preceding dense layer for
scoring.

While training, weights are in column-major order: a mini-batch is small, and its
product with a large matrix then takes less than half the time.
"""

from __future__ import annotations

import numpy as np

BN_EPS = 1e-5


def init_params(input_dim: int, hidden: tuple, classes: int, seed: int) -> dict:
    """He-uniform weights and zero biases, seeded."""
    rng = np.random.default_rng(seed)
    sizes = [input_dim, *hidden, classes]
    p = {}
    for i in range(len(sizes) - 1):
        bound = np.sqrt(6.0 / sizes[i]) if i < len(sizes) - 2 else np.sqrt(1.0 / sizes[i])
        p[f"w{i}"] = rng.uniform(-bound, bound, size=(sizes[i], sizes[i + 1])).astype(np.float32)
        p[f"b{i}"] = np.zeros(sizes[i + 1], dtype=np.float32)
    return p


def param_shapes(input_dim: int, hidden: tuple, classes: int) -> dict:
    """The shape of every array of ``init_params``, in its order."""
    sizes = [input_dim, *hidden, classes]
    return {n: s for i in range(len(sizes) - 1) for n, s in ((f"w{i}", (sizes[i], sizes[i + 1])), (f"b{i}", (sizes[i + 1],)))}


def n_layers(p: dict) -> int:
    return sum(1 for k in p if k.startswith("w"))


def fold_batch_norm(p: dict) -> dict:
    """Fold running batch-norm statistics into the dense layers (for scoring)."""
    out = {}
    for i in range(n_layers(p)):
        if f"g{i}" not in p:
            # No batch norm on this layer: the weights are used as they are (no copy of a large matrix).
            out[f"w{i}"], out[f"b{i}"] = np.asarray(p[f"w{i}"], np.float32), np.asarray(p[f"b{i}"], np.float32)
            continue
        w, b = p[f"w{i}"].astype(np.float64), p[f"b{i}"].astype(np.float64)
        s = p[f"g{i}"] / np.sqrt(p[f"var{i}"] + BN_EPS)
        w = w * s[None, :]
        b = (b - p[f"mean{i}"]) * s + p[f"beta{i}"]
        out[f"w{i}"], out[f"b{i}"] = w.astype(np.float32), b.astype(np.float32)
    return out


def logits(p: dict, x: np.ndarray) -> np.ndarray:
    """Scoring forward pass (no dropout) for a (batch, d) array."""
    h = x.astype(np.float32)
    last = n_layers(p) - 1
    for i in range(last + 1):
        h = h @ p[f"w{i}"] + p[f"b{i}"]
        if i < last:
            np.maximum(h, 0, out=h)
    return h.astype(np.float64)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def weighted_smoothed_loss(z: np.ndarray, y: np.ndarray, w: np.ndarray, eps: float):
    """Batch loss sum_i[(1-e) w_yi L_iyi + (e/K) sum_c w_c L_ic] / sum_i w_yi, and d loss / d logits."""
    k = z.shape[1]
    shifted = z - z.max(axis=1, keepdims=True)
    logp = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    nll = -logp
    wy = w[y]
    denom = wy.sum()
    per_row = (1 - eps) * wy * nll[np.arange(len(y)), y] + (eps / k) * (nll * w[None, :]).sum(axis=1)
    loss = per_row.sum() / denom
    p = np.exp(logp)
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y] = 1.0
    grad = (1 - eps) * wy[:, None] * (p - onehot) + (eps / k) * (w.sum() * p - w[None, :])
    return loss, grad / denom


def train_step(p: dict, state: dict, x: np.ndarray, y: np.ndarray, w: np.ndarray, cfg: dict, rng) -> tuple:
    """One Adam step on a batch with dropout, weight decay and global-norm clipping; returns (loss, logits)."""
    last = n_layers(p) - 1
    acts, masks = [x.astype(np.float32)], []
    h = acts[0]
    for i in range(last + 1):
        p[f"w{i}"] = np.asfortranarray(p[f"w{i}"])
        h = h @ p[f"w{i}"] + p[f"b{i}"]
        if i < last:
            h = np.maximum(h, 0)
            rate = cfg["dropout"][i]
            if rate > 0:
                keep = (rng.random(h.shape) >= rate).astype(np.float32) / (1.0 - rate)
                h = h * keep
                masks.append(keep)
            else:
                masks.append(None)
            acts.append(h)
    z = h.astype(np.float64)
    loss, g = weighted_smoothed_loss(z, y, w, cfg["smoothing"])
    grads = {}
    g = g.astype(np.float32)
    for i in range(last, -1, -1):
        grads[f"w{i}"] = np.matmul(g.T, acts[i], out=_scratch(f"w{i}", (g.shape[1], acts[i].shape[1]))).T
        grads[f"b{i}"] = g.sum(axis=0)
        if i > 0:
            g = g @ p[f"w{i}"].T
            if masks[i - 1] is not None:
                g = g * masks[i - 1]
            g = g * (acts[i] > 0)
    clip_grad_norm(grads, cfg["clip_norm"])
    adam_update(p, state, grads, cfg["lr"], cfg["weight_decay"])
    return loss, z


# One scratch array per use and shape, reused across steps in a worker.
_SCRATCH: dict = {}
# Elements per chunk of the optimizer update (128 KiB of float32).
_CHUNK = 1 << 15


def _scratch(use: str, shape: tuple) -> np.ndarray:
    buf = _SCRATCH.get((use, shape))
    if buf is None:
        buf = _SCRATCH[use, shape] = np.empty(shape, np.float32)
    return buf


def clip_grad_norm(grads: dict, max_norm: float) -> float:
    """Scale all gradients in place so their global 2-norm is at most ``max_norm``; returns the norm."""
    flat = [g.ravel(order="K") for g in grads.values()]
    norm = float(np.sqrt(sum(float(np.dot(f, f)) for f in flat)))
    coef = max_norm / (norm + 1e-6)
    if coef < 1.0:
        for g in grads.values():
            g *= np.float32(coef)
    return norm


def adam_update(p: dict, state: dict, grads: dict, lr: float, weight_decay: float,
                b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8) -> None:
    """Adam with the decay added to the gradient, updating parameters and moments in place.

    ``state`` holds ``t`` and, per parameter, ``m_{name}`` and ``v_{name}``: the first moment divided by 1 - b1
    and the second by 1 - b2, which saves two passes over the weights.
    """
    state["t"] = state.get("t", 0) + 1
    t = state["t"]
    # With the moments' true values, p -= lr / bc1 * m / (sqrt(v) / sqrt(bc2) + eps).
    root = float(np.sqrt((1 - b2 ** t) / (1 - b2)))
    step = np.float32(lr * root * (1 - b1) / (1 - b1 ** t))
    eps_hat = np.float32(eps * root)
    for k, g in grads.items():
        # Contiguous arrays of one order, so the flat chunks below are views that update in place.
        pk = p[k] = np.asfortranarray(p[k])
        m, v = (np.zeros_like(pk) if a is None else np.asfortranarray(a) for a in (state.get(f"m_{k}"), state.get(f"v_{k}")))
        state[f"m_{k}"], state[f"v_{k}"] = m, v
        fp, fg, fm, fv = (a.reshape(-1, order="F") for a in (pk, np.asfortranarray(g), m, v))
        # Cache-sized chunks: the dozen element-wise passes stay in cache instead of memory.
        for a in range(0, fp.size, _CHUNK):
            cp, cg, cm, cv = fp[a:a + _CHUNK], fg[a:a + _CHUNK], fm[a:a + _CHUNK], fv[a:a + _CHUNK]
            buf = _scratch("chunk", cp.shape)
            if weight_decay:
                np.multiply(cp, np.float32(weight_decay), out=buf)
                cg += buf
            cm *= np.float32(b1)
            cm += cg
            cv *= np.float32(b2)
            np.multiply(cg, cg, out=buf)
            cv += buf
            np.sqrt(cv, out=buf)
            buf += eps_hat
            np.divide(cm, buf, out=buf)
            buf *= step
            cp -= buf


def parameter_count(input_dim: int, hidden: tuple, classes: int) -> int:
    sizes = [input_dim, *hidden, classes]
    return sum(sizes[i] * sizes[i + 1] + sizes[i + 1] for i in range(len(sizes) - 1))


def to_bytes(arrays: dict) -> bytes:
    import io

    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def from_bytes(blob: bytes) -> dict:
    import io

    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}
