import math

import numpy as np
import pytest
from table_checks import data_dir

from clipframe.config import TrainConfig
from clipframe.operators import catalog as cat
from clipframe.operators import scoring
from clipframe.operators.augment import augment_features
from clipframe.plans import lifecycle, model
from clipframe.plans.curation import manifest
from clipframe.sources.published import CurrentModel


def _vectors(n=40, d=24, seed=5):
    rng = np.random.default_rng(seed)
    return [(f"file:/lake/clip{i:03d}.wav", int(i % 4), rng.standard_normal(d).astype(np.float32).tolist())
            for i in range(n)]


def _as_dict(df):
    return {r["path"]: (r["kind"], np.array(r["features"], dtype=np.float32)) for r in df.collect()}


def test_augmentation_ignores_partitions_and_shards(spark):
    rows = spark.createDataFrame(_vectors(), "path string, label_id int, features array<float>")
    one = _as_dict(augment_features(rows.repartition(1), 2, TrainConfig(), 1))
    many = _as_dict(augment_features(rows.repartition(7), 2, TrainConfig(shard_rows=16, batch_size=8), 1))
    other = _as_dict(augment_features(rows, 3, TrainConfig(), 1))
    assert one.keys() == many.keys() and len(one) == 40
    for p in one:
        assert one[p][0] == many[p][0]
        np.testing.assert_array_equal(one[p][1], many[p][1])
    assert any(one[p][0] != other[p][0] for p in one)


def test_mixup_partners_come_from_all_rows(spark):
    data = _vectors(600)
    rows = spark.createDataFrame(data, "path string, label_id int, features array<float>")
    cfg = TrainConfig(shard_rows=32)
    got = _as_dict(augment_features(rows, 1, cfg, None))
    shares = {k: sum(kind == k for kind, _ in got.values()) / 600 for k in (None, "mixup", "noise", "stretch", "shift", "mask")}
    for kind, share in {None: 0.4, "mixup": 0.18, "noise": 0.12, "stretch": 0.12, "shift": 0.12, "mask": 0.06}.items():
        assert abs(shares[kind] - share) < 0.06
    x = np.array([t[2] for t in data])
    partners = set()
    for i, (path, _, v) in enumerate(data):
        kind, out = got[path]
        step, others = out - x[i], x - x[i]
        length = (others**2).sum(1)
        if kind == "mixup" and np.abs(step).max() > 0.01:  # out lies between the row and one other row
            share = np.divide(others @ step, length, out=np.zeros(600), where=length > 0)
            off = np.abs(others * share[:, None] - step).max(1)
            assert off.min() < 1e-5
            partners.add(int(off.argmin()))
    assert len(partners) > 30 and np.ptp(list(partners)) > 400


SMALL = TrainConfig(epochs=3, hidden=(16,))


def test_published_model_reproduces_its_metrics(spark, tmp_path):
    folder, out = data_dir("sf0.1"), str(tmp_path)
    (row,) = lifecycle.publish_model(spark, folder, SMALL, out).collect()
    assert all(value is not None for value in row)
    versions, history = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("model_versions", "epoch_history"))
    assert row.version > versions.agg({"version": "max"}).first()[0]
    assert row.run_id > max(t.agg({"run_id": "max"}).first()[0] for t in (versions, history))
    current = CurrentModel(spark, folder, f"{out}/registry").get()
    assert current.version == row.version and current.labels == sorted(row.label_map, key=row.label_map.get)

    clips = manifest(spark, folder)
    fold = cat.split_by_fold(clips).select("filename", "split")
    truth = {r.source_path: (r.split, r.label) for r in clips.join(fold, "filename").collect()}
    scored = scoring.predict_clips(spark.read.parquet(f"{folder}/clip_files.parquet"), current.params, current.labels, current.scaler)
    pairs = [(truth[r.path][1], r.label) for r in scored.where("error is null").collect() if truth.get(r.path, "-")[0] == "test"]
    f1, support = {}, {}
    for c in {x for p in pairs for x in p}:
        hit = sum(p == (c, c) for p in pairs)
        support[c] = sum(p[0] == c for p in pairs)
        f1[c] = 2 * hit / (support[c] + sum(p[1] == c for p in pairs))
    assert row.test_samples == len(pairs)
    assert row.test_accuracy == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))
    assert row.best_f1 == pytest.approx(sum(f1.values()) / len(f1))
    assert row.weighted_f1 == pytest.approx(sum(f1[c] * support[c] for c in f1) / len(pairs))
    train = [label for split, label in truth.values() if split == "train"]
    assert sum(train.count(c) > 0 for c in row.label_map) == len(row.class_weights)


def test_a_stopped_publication_leaves_the_old_model_current(spark, tmp_path, monkeypatch):
    folder, out = data_dir("sf0.1"), str(tmp_path)
    before = CurrentModel(spark, folder, f"{out}/registry").get().version

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(lifecycle, "append_version", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            lifecycle.publish_model(spark, folder, SMALL, out)
    assert CurrentModel(spark, folder, f"{out}/registry").get().version == before
    (row,) = lifecycle.publish_model(spark, folder, SMALL, out).collect()
    assert spark.read.parquet(f"{out}/registry").count() == 1
    assert CurrentModel(spark, folder, f"{out}/registry").get().version == row.version


def test_prepare_with_uploads_splits_and_scales(spark):
    folder = data_dir("sf0.01")
    rows = lifecycle.prepare_with_uploads(spark, folder).collect()
    paths = [r.path for r in rows]
    assert len(paths) == len(set(paths)) and {r.split for r in rows} <= {"train", "test"}
    assert sum(r.split == "test" for r in rows) == math.ceil(0.2 * len(rows))
    assert {r.origin for r in rows} == {"corpus", "upload"}
    train = np.array([r.scaled for r in rows if r.split == "train"], dtype=np.float64)
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-4)
    sd = train.std(axis=0)
    assert np.allclose(sd[sd > 1e-3], 1.0, atol=1e-3)


def test_scaler_apply_matches_numpy(spark):
    from clipframe.operators import catalog as cat
    from clipframe.plans.curation import manifest

    folder = data_dir("sf0.01")
    split = {r.filename: r.split for r in cat.split_by_fold(manifest(spark, folder)).collect()}
    feats = {r.source_path: (split[r.filename], np.array(r.features, dtype=np.float64))
             for r in model.curated_features(spark, folder).collect() if split[r.filename] in ("train", "test")}
    train = np.stack([v for s, v in feats.values() if s == "train"])
    mean, sd = train.mean(axis=0), train.std(axis=0)
    sd[sd == 0] = 1.0
    got = {r.source_path: (r.split, np.array(r.scaled, dtype=np.float64)) for r in model.scaler_apply(spark, folder).collect()}
    assert got.keys() == feats.keys()
    for p, (s, v) in feats.items():
        assert got[p][0] == s
        np.testing.assert_allclose(got[p][1], (v - mean) / sd, rtol=1e-4, atol=1e-4)


def test_retraining_on_demand_takes_each_upload_in_once(spark, tmp_path):
    first = lifecycle.stream_retrain(spark, data_dir("sf0.01"), SMALL, str(tmp_path)).collect()
    again = lifecycle.stream_retrain(spark, data_dir("sf0.01"), SMALL, str(tmp_path)).collect()
    assert len(first) == 1 and [r.version for r in again] == [first[0].version]
    assert len(list((tmp_path / "out" / "taken").glob("batch=*"))) == 1
