from table_checks import data_dir, rows_of
from pyspark.sql import functions as F

from clipframe.plans import audio, curation, model, reports
from clipframe.sources import sinks
from clipframe.sources.reports import read_confusion


def test_manifest_csv_and_store_round_trip(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path)
    m = curation.curate_manifest(spark, folder, out)
    back = sinks.read_manifest_csv(spark, f"{out}/manifest_csv")
    assert sorted(rows_of(back)) == sorted(rows_of(m))
    stored = spark.read.parquet(f"{out}/curated")
    assert stored.count() == m.count()
    assert stored.select("label").distinct().count() == m.select("label").distinct().count()


def test_quarantine_and_upload_log(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path)
    bad = curation.validate_catalog(spark, folder, out)
    assert spark.read.parquet(f"{out}/catalog_quarantine").count() == bad.count()
    ing = curation.ingest_uploads(spark, folder, out)
    log = spark.read.parquet(f"{out}/upload_log")
    assert log.count() == ing.where("accepted").count()
    assert spark.read.parquet(f"{out}/upload_quarantine").count() == ing.where("NOT accepted").count()
    # logging the same attempts again adds nothing
    curation.ingest_uploads(spark, folder, out)
    assert spark.read.parquet(f"{out}/upload_log").count() == log.count()


def test_split_copies_are_laid_out_by_split_and_label(spark, tmp_path):
    folder = data_dir("sf0.1")
    out = str(tmp_path)
    s = curation.split_by_fold(spark, folder, out)
    copies = spark.read.parquet(f"{out}/fold_splits")
    assert set(copies.columns) >= {"split", "label", "content"}
    assert copies.count() == s.where("split IN ('train', 'test')").count()
    st = curation.split_stratified(spark, folder, out=out)
    train_csv = sinks.read_manifest_csv(spark, f"{out}/train_manifest")
    assert train_csv.count() == st.where("split = 'train'").count()


def test_feature_store_keeps_the_preset(spark, tmp_path):
    folder = data_dir("odd")
    feats = audio.serving_features(spark, folder, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path))
    assert stored.select("preset").distinct().collect()[0][0] == "serving_features"
    assert stored.count() == feats.count()


def test_scaler_saved_with_label_map(spark, tmp_path):
    folder = data_dir("sf0.1")
    scaler = model.scaler_fit(spark, folder, str(tmp_path))
    assert scaler.count() == 10080 and scaler.where("scale <= 0").count() == 0
    labels = spark.read.parquet(f"{tmp_path}/label_map").orderBy("label_id").collect()
    assert [r.label_id for r in labels] == list(range(len(labels)))


def test_confusion_json_round_trip(spark, tmp_path):
    folder = data_dir("sf0.01")
    matrix = reports.confusion_matrix(spark, folder, str(tmp_path))
    back = read_confusion(spark, f"{tmp_path}/confusion")
    want = matrix.select(F.col("model_version").alias("version"), "actual", "predicted", "n")
    assert sorted(rows_of(back)) == sorted(rows_of(want))


def test_upload_log_json_array(spark, tmp_path):
    # A made-up upload log in the JSON-array layout, with an extra field and a missing one.
    log = tmp_path / "uploads.json"
    log.write_text(
        '[\n {"label": "fluid_leak", "filepath": "uploads/fluid_leak/a.wav", "extra": 1},\n'
        ' {"label": "normal_operation", "filepath": "uploads/normal_operation/b.wav"},\n'
        ' {"label": "fluid_leak"}\n]\n'
    )
    got = sorted(rows_of(sinks.read_upload_log_json(spark, str(log))), key=str)
    assert got == sorted([
        ("fluid_leak", "uploads/fluid_leak/a.wav"), ("normal_operation", "uploads/normal_operation/b.wav"),
        ("fluid_leak", None),
    ], key=str)
    missing = sinks.read_upload_log_json(spark, str(tmp_path / "absent.json"))
    assert missing.count() == 0 and missing.columns == ["label", "filepath"]


def test_run_params_are_logged_once(spark, tmp_path):
    from clipframe.config import TrainConfig
    from clipframe.sources.history_store import append_run_params, run_params_frame

    path = str(tmp_path / "run_params")
    cfg = TrainConfig(epochs=7)
    append_run_params(run_params_frame(spark, 3, cfg), path)
    append_run_params(run_params_frame(spark, 3, cfg), path)
    rows = {r["key"]: r["value"] for r in spark.read.parquet(path).where("run_id = 3").collect()}
    assert spark.read.parquet(path).count() == len(rows)
    assert rows["epochs"] == "7" and rows["lr"] == str(cfg.lr)


def test_feature_store_refeaturises_rewritten_files(spark):
    import datetime as dt

    from clipframe.sources.feature_store import current_features, missing_from_store

    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    # Made-up store rows: a.wav unchanged, b.wav rewritten at the same path since, c.wav new.
    stored = spark.createDataFrame([("a.wav", t1, [1.0]), ("b.wav", t1, [2.0])],
                                   "path string, modification_time timestamp, features array<float>")
    files = spark.createDataFrame([("a.wav", t1), ("b.wav", t2), ("c.wav", t1)], "path string, modification_time timestamp")
    assert sorted((r.path, r.modification_time) for r in missing_from_store(files, stored).collect()) == [
        ("b.wav", t2), ("c.wav", t1)]
    assert [r.path for r in current_features(stored, files).collect()] == ["a.wav"]
    assert missing_from_store(files, None).count() == 3
