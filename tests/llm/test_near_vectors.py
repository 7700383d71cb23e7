"""Links between vectors against a comparison of all pairs, with vectors made up for the tests."""

import numpy as np
import pytest

from clipframe.llm.near_vectors import choose_hashing, near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, ball string"


def all_pairs(rows, cosine):
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    ids = {r[0]: [0, r[0]] for r in rows}
    for label in {r[2] for r in usable}:
        own = [r for r in usable if r[2] == label]
        x = np.array([r[1] for r in own], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= cosine
        root = np.array([r[0] for r in own])
        while True:
            low = np.where(linked, root, np.iinfo(np.int64).max).min(1)
            if (low == root).all():
                break
            root = low
        for r, n, c in zip(own, linked.sum(1) - 1, root):
            ids[r[0]] = [int(n), int(c)]
    return {k: tuple(v) for k, v in ids.items()}


def made_up_vectors(dim, seed):
    rng = np.random.default_rng(seed)
    rows = [rng.normal(size=dim) for _ in range(400)]
    for spread, n in ((0.1, 150), (0.25, 80), (0.35, 60)):  # tight groups, and loose ones at the edge of the threshold
        centre = rng.normal(size=dim)
        rows += [(centre + spread * rng.normal(size=dim)) * rng.choice([1, 10]) for _ in range(n)]
    rows += [rows[0]] * 90 + [rows[450] * 2] * 5
    rows = [(i, np.float32(x).tolist(), int(i % 5 == 0)) for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * dim, [None] * dim, [float("nan")] * dim, [float("inf")] * dim]
    rows += [(10_000 + i, v, 1) for i, v in enumerate(odd)] + [(20_000 + i, rows[0][1], None) for i in range(2)]
    return [rows[i] for i in rng.permutation(len(rows))]


@pytest.mark.parametrize("dim", [64, 20])
def test_links_equal_a_comparison_of_all_pairs(spark, dim):
    rows = made_up_vectors(dim, dim)
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(docs).collect()}
    want = all_pairs(rows, 0.93)
    assert got.keys() == want.keys()
    assert all(kept == (component == i) for i, (_, component, kept) in got.items())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.995 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) >= 0.995


def test_vectors_without_partners(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, 1, "", ""), (2, [1.0, 0.0], None, "", ""), (3, [1.0, 0.0], 1, "", ""), (3, [1.0, 0.0], 1, "", "")]
    got = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == [(1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (3, 1, 3, True)]


def test_more_vectors_get_finer_buckets():
    small, large = (choose_hashing(64, n, 0.93) for n in (10_000, 10_000_000))
    assert small.names < large.names and small.tables < large.tables <= 20
