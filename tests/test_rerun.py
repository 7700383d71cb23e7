"""Stores keep every row once when jobs run again, and streams read tables stored as folders."""

import json

from table_checks import data_dir

from clipframe.config import TrainConfig
from clipframe.operators import uploads as up
from clipframe.plans import audio, lifecycle, reports
from clipframe.sources import report_files, sinks
from clipframe.sources.tables import Tables
from clipframe.streaming import streams

ROOT = "file:/lake"


def test_quarantine_and_uploaded_files_grow_without_repeats(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    verdicts = up.ingest_uploads(t.upload_requests).checkpoint()
    accepted = verdicts.where("accepted").select("label", "stored_path").distinct()
    files = accepted.selectExpr(f"concat('{ROOT}/', stored_path) path", "4L length", "binary('RIFF') content")
    odd, even = verdicts.where("upload_id % 2 = 1"), verdicts.where("upload_id % 2 = 0")
    for batch in (odd, even, odd):
        sinks.append_quarantine(up.quarantine_rows(batch), f"{tmp_path}/quarantine")
        sinks.store_uploaded_files(batch.where("accepted"), files, ROOT, f"{tmp_path}/files")
    ids = [r.upload_id for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()]
    assert sorted(ids) == sorted(r.upload_id for r in verdicts.where("not accepted").collect())
    stored = [r.stored_path for r in spark.read.parquet(f"{tmp_path}/files").collect()]
    assert sorted(stored) == sorted(r.stored_path for r in accepted.select("stored_path").distinct().collect())


def test_an_empty_batch_makes_an_empty_curated_store(spark, tmp_path):
    none = spark.createDataFrame([], "filename string, filepath string, label string, source_path string")
    files = Tables(spark, data_dir("sf0.001")).clip_files
    assert sinks.store_curated(none, files, f"{tmp_path}/store").count() == 0


def test_serving_features_are_stored_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = audio.serving_features(spark, folder, f"{tmp_path}/features").count()
    assert first > 0 and audio.serving_features(spark, folder, f"{tmp_path}/features").count() == first


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    table = Tables(spark, data_dir("sf0.01")).upload_requests
    table.repartition(3).write.parquet(f"{tmp_path}/in/upload_requests.parquet")
    for _ in range(2):
        streams.stream_uploads(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert streams.read_parts(spark, f"{tmp_path}/out", "verdicts").count() == table.count()


def test_retraining_goes_on_from_its_own_stores(spark, tmp_path):
    folder = data_dir("sf0.1")
    cfg = TrainConfig(epochs=2, hidden=(16,))
    rows = lifecycle.retrain_after_uploads(spark, folder, cfg).orderBy("round").collect()
    assert [r.start_version for r in rows] == [None, rows[0].version]
    assert rows[1].version == rows[0].version + 1 and rows[1].run_id == rows[0].run_id + 1
    assert [r.start_lr for r in rows] == [3e-4, 1.5e-4]


def test_a_published_model_scores_every_wav_file(spark):
    folder = data_dir("sf0.1")
    got = lifecycle.train_publish_score(spark, folder, TrainConfig(epochs=2, hidden=(16,))).collect()
    wav = [r.path for r in Tables(spark, folder).clip_files.select("path").collect() if r.path.lower().endswith(".wav")]
    assert sorted(r.path for r in got) == sorted(wav)
    assert all((r.error is None) == (r.label != "unknown") for r in got)
    assert all(abs(sum(r.distribution.values()) - 1) < 1e-5 for r in got if r.error is None)


def test_report_files_equal_their_json(spark):
    folder = data_dir("sf0.1")
    training, evaluation = {}, {}
    for r in report_files.read_report_files(spark, folder).collect():
        try:
            doc = json.loads(r.content)
        except ValueError:
            continue
        for e in doc.get("history") or []:
            training[r.path, e["epoch"]] = (str(e.get("train_loss")), e.get("val_f1"), e.get("val_recall"))
        for i, e in enumerate(doc.get("results") or []):
            evaluation[r.path, i] = (e["file"], float(e["confidence"]), e.get("correct"), e["expected"] == e["predicted"])
    got = {(r.path, r.epoch): (str(r.train_loss), r.val_f1, r.val_recall) for r in report_files.read_training_reports(spark, folder).collect()}
    assert got == training and any(v[0] == "nan" for v in got.values())
    got = {(r.path, r.position): (r.file, r.confidence, r.stated, r.correct) for r in report_files.read_evaluation_reports(spark, folder).collect()}
    assert got == evaluation


def test_retraining_effect_balances(spark):
    rows = reports.retraining_effect(spark, data_dir("sf0.1")).collect()
    t = Tables(spark, data_dir("sf0.1"))
    times = {r.version: r.published_at for r in t.model_versions.collect()}
    sent = [r.received_at for r in up.validate_uploads(t.upload_requests).where("accepted").collect()]
    assert len(rows) == len(times) - 1
    for r in rows:
        assert r.mended - r.broken == r.correct - r.previous_correct
        assert r.new_uploads == sum(times[r.previous_version] < s <= times[r.version] for s in sent)
