"""Scoring with the registry's current model, against a plain forward pass."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from clipframe.config import DEFAULT_ROOT
from clipframe.operators.features import serving_features
from clipframe.plans import serving
from clipframe.sources.published import CurrentModel


def plain_scores(spark, folder):
    """Version, and per path the probabilities by label, worked out layer by layer from the stored table."""
    versions = spark.read.parquet(f"{folder}/model_versions.parquet").collect()
    row = max(versions, key=lambda v: (v.published_at, v.version))
    stored = spark.read.parquet(f"{folder}/model_weights.parquet").where(F.col("version") == row.version).first()
    labels = sorted(row.label_map, key=row.label_map.get)
    mean, scale = np.array(stored.scaler_mean), np.array(stored.scaler_scale)
    out = {}
    for clip in serving_features(spark.read.parquet(f"{folder}/clip_files.parquet"), native_only=False).collect():
        if clip.features is None:
            out[clip.path] = None
            continue
        x = np.zeros(len(mean))
        x[: len(clip.features)] = clip.features[: len(mean)]
        with np.errstate(divide="ignore", invalid="ignore"):
            x = np.nan_to_num((x - mean) / scale, nan=0, posinf=1, neginf=-1)
        for i, layer in enumerate(stored.layers):
            x = np.array(layer.weights) @ x + layer.bias
            if layer.norm_mean is not None:
                x = (x - layer.norm_mean) / np.sqrt(np.array(layer.norm_variance) + 1e-5) * layer.norm_scale + layer.norm_shift
            if i < len(stored.layers) - 1:
                x = np.maximum(x, 0)
        p = np.exp(x - x.max())
        out[clip.path] = dict(zip(labels, p / p.sum()))
    return row.version, out


@pytest.fixture(params=["sf0.01", "sf0.1"], scope="module")
def folder(request):
    return data_dir(request.param)


def test_scores_equal_a_plain_forward_pass(spark, folder):
    _, want = plain_scores(spark, folder)
    got = serving.score_clips(spark, folder).collect()
    assert len(got) >= len(want)
    for r in got:
        if want.get(r.path) is None:
            assert r.label == "unknown" and r.confidence == 0 and r.error and not r.distribution
        else:
            assert r.error is None and r.distribution == pytest.approx(want[r.path], abs=1e-4)
            assert r.label == max(r.distribution, key=r.distribution.get) and r.confidence == max(r.distribution.values())
    dense = {r.path: r.label for r in serving.score_dense(spark, folder).collect()}
    assert dense == {r.path: r.label for r in got if r.error is None}


def test_held_out_clips_and_uploads_get_the_same_scores(spark, folder, tmp_path):
    scores = {r.path: r for r in serving.score_clips(spark, folder).collect()}
    rows = serving.test_current_model(spark, folder, str(tmp_path)).collect()
    for r in rows:
        path = next(p for p in scores if p.endswith("/" + r.filename) and "/corpus/" in p)
        assert (r.predicted, r.confidence) == (scores[path].label, pytest.approx(scores[path].confidence, abs=1e-5))
        assert r.correct == (r.predicted == r.expected)
        assert r.accuracy == pytest.approx(sum(x.correct for x in rows) / len(rows)) and 0 <= r.macro_f1 <= 1
    if rows:
        (doc,) = spark.read.text(f"{tmp_path}/confusion").collect()
        assert sum(map(sum, json.loads(doc.value)["confusion_matrix"])) == sum(r.predicted != "unknown" for r in rows)
    for r in serving.review_uploads(spark, folder).collect():
        score = scores[f"{DEFAULT_ROOT}/uploads/{r.label}/{r.name}"]
        assert r.predicted == score.label and r.agrees == (r.predicted == r.label)
        assert r.label_probability is None if score.error else r.label_probability == pytest.approx(score.distribution[r.label], abs=1e-5)


def test_a_model_published_between_two_batches_scores_the_second(spark, tmp_path, monkeypatch):
    source, lake = data_dir("sf0.1"), str(tmp_path / "lake")
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    versions = read("model_versions").orderBy("published_at").collect()
    table = spark.createDataFrame(versions, read("model_versions").schema)
    table.where(F.col("version") == versions[0].version).write.parquet(f"{lake}/model_versions.parquet")
    read("model_weights").write.parquet(f"{lake}/model_weights.parquet")
    clips = read("clip_files").orderBy("path").limit(12)
    clips.repartition(1).write.parquet(f"{lake}/clip_files.parquet")

    out = str(tmp_path / "out")
    loads = []
    look_up = CurrentModel.get

    def publish_after_first_use(self):
        model = look_up(self)
        loads.append(model.version)
        if len(loads) == 1:
            table.where(F.col("version") == versions[-1].version).write.mode("append").parquet(f"{lake}/model_versions.parquet")
        return model

    monkeypatch.setattr(CurrentModel, "get", publish_after_first_use)
    clips.withColumn("path", F.concat("path", F.lit(".second.wav"))).repartition(1).write.mode("append").parquet(f"{lake}/clip_files.parquet")
    got = serving.stream_predictions(spark, lake, out, max_files=1).collect()
    assert loads == [versions[0].version, versions[-1].version]
    assert {r.version for r in got} == set(loads)
    again = serving.stream_predictions(spark, lake, out, max_files=1).collect()
    assert len(again) == len(got) and len(loads) == 2  # nothing new has landed
