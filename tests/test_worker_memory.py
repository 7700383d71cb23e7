"""Kernels work on runs of bounded size, whatever the size of the batches that reach them. All rows are made up."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from clipframe.config import SERVING
from clipframe.kernels import arrow as A
from clipframe.kernels import mlp
from clipframe.kernels.wav import encode_pcm16
from clipframe.operators import features as fx
from clipframe.operators import scale as sc
from clipframe.operators import scoring


def vectors(rows, size, name="features"):
    """One batch of random vectors, among them a null."""
    rng = np.random.default_rng(3)
    values = [rng.normal(size=size) for _ in range(rows - 1)] + [None]
    return pa.RecordBatch.from_pydict({"path": [f"p{i:03d}" for i in range(rows)], name: A.list_of_floats(values)})


def joined_in_runs(kernel, batch):
    """The kernel's rows, which must come in several batches and be those of single-row input."""
    out = list(kernel(iter([batch])))
    assert len(out) > 1 and max(b.num_rows for b in out) <= batch.num_rows // 2
    single = kernel(batch.slice(i, 1) for i in range(batch.num_rows))
    assert pa.Table.from_batches(out).to_pylist() == pa.Table.from_batches(single).to_pylist()


def test_runs_keep_every_row_in_order():
    batch = vectors(50, 1000)
    parts = list(A.runs(iter([batch, batch.slice(0, 0), batch.slice(7, 3)]), 40_000))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch, batch.slice(7, 3)])
    assert len(parts) > 5 and max(p.nbytes for p in parts) < 50_000


def test_features_are_computed_in_runs():
    rng = np.random.default_rng(4)
    clips = [encode_pcm16(rng.uniform(-0.5, 0.5, 100_000), 16_000) for _ in range(48)]
    batch = pa.RecordBatch.from_pydict({"path": [f"p{i}" for i in range(48)], "content": clips})
    joined_in_runs(fx._kernel(SERVING, ["features", "error"], True, True, None), batch)


def shared(value):
    """Stands in for a broadcast."""
    return SimpleNamespace(value=value)


def test_vectors_are_scaled_in_runs():
    for safe in (False, True):
        joined_in_runs(sc._apply_batches(shared(np.ones(50_000)), shared(np.full(50_000, 2.0)), "features", "scaled", safe), vectors(60, 50_000))


def test_vectors_are_scored_in_runs():
    # zero weights, so that the order of a sum cannot matter
    params = {n: np.zeros_like(v) for n, v in mlp.init_params(50_000, (4,), 3, 1).items()} | {"b1": np.arange(3, dtype=np.float32)}
    scaler = shared(np.ones(50_000)), shared(np.full(50_000, 2.0))
    joined_in_runs(scoring._logit_batches(shared(params), "features"), vectors(60, 50_000))
    joined_in_runs(scoring._safe_logit_batches(*scaler, shared(params), "features"), vectors(60, 50_000))
