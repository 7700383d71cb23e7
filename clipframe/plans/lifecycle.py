"""Model lifecycle jobs: publish to the registry, prepare data with uploads, retrain, stream."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.config import CLASSES, DEFAULT_ROOT, SERVING, TrainConfig
from clipframe.functions.partitioning import keep_listed
from clipframe.operators import catalog as cat
from clipframe.operators import features as fx
from clipframe.operators import registry as reg
from clipframe.operators import scale as sc
from clipframe.operators import scoring
from clipframe.operators import train as tr
from clipframe.operators import uploads as up
from clipframe.plans.curation import manifest
from clipframe.session import work_dir
from clipframe.sources import artifacts, feature_store, published
from clipframe.sources.sinks import read_stored
from clipframe.sources.tables import MODEL_VERSIONS, Tables

MODEL_TYPE = "dense_v1"


def _next_ids(versions: DataFrame, history: DataFrame) -> tuple[int, int]:
    """The next registry version, and the next run id after those of the registry and the history."""
    version, published = versions.agg(F.max("version"), F.max("run_id")).first()
    logged = history.agg(F.max("run_id")).first()[0]
    return (version or 0) + 1, max(published or 0, logged or 0) + 1


def _evaluate(rows: DataFrame, params: dict, k: int) -> dict:
    """Accuracy, macro and weighted F1 of ``params`` on (label_id, features) rows; only K x K counts reach the driver."""
    from clipframe.operators.scoring import dense_logits

    scored = dense_logits(rows.select("label_id", "features"), params)
    pred = F.array_position("logits", F.array_max("logits")) - 1
    counts = scored.groupBy("label_id", pred.alias("p")).count().collect()
    conf = np.zeros((k, k))
    for r in counts:
        conf[int(r.label_id), int(r.p)] += r["count"]
    from clipframe.operators.train import _macro

    acc, _, _, macro = _macro(conf)
    support = conf.sum(axis=1)
    tp = np.diag(conf)
    pred_n = conf.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        p = np.where(pred_n > 0, tp / pred_n, 0)
        r_ = np.where(support > 0, tp / support, 0)
        f = np.where(p + r_ > 0, 2 * p * r_ / (p + r_), 0)
    weighted = float((f * support).sum() / support.sum()) if support.sum() else 0.0
    return {"accuracy": acc, "macro_f1": macro, "weighted_f1": weighted}


def publish_result(
    spark: SparkSession, result: tr.TrainResult, run_id: int, version: int, metrics: dict, samples: tuple[int, int],
    models_store: str, registry_store: str | None, scaler: DataFrame,
) -> DataFrame:
    """Save everything that ``version`` needs to serve, then append its registry row; returns that row.

    Until the row is there, no reader finds the files, so a run that stops before it has published nothing."""
    path = published.save_model(spark, models_store, version, result.best_params, result.labels, scaler, SERVING)
    row = [(
        version, None, run_id, path, MODEL_TYPE, result.input_dim, len(result.labels), SERVING.name,
        {label: i for i, label in enumerate(result.labels)}, {c: w for c, w in result.extra["class_weights"].items() if w is not None},
        float(metrics["macro_f1"]), float(metrics["weighted_f1"]), float(metrics["accuracy"]), None, None, *samples, None,
    )]
    # Saved, so that the returned row and the stored one bear the same time.
    df = spark.createDataFrame(row, MODEL_VERSIONS).withColumn("published_at", F.current_timestamp()).checkpoint()
    df = df.select(*MODEL_VERSIONS.fieldNames())
    if registry_store is not None:
        append_version(df, registry_store)
    return df


def append_version(row: DataFrame, registry_store: str) -> None:
    """The last step of publishing: from here on the version is there for all readers."""
    row.write.mode("append").parquet(registry_store)


def _train_and_publish(spark: SparkSession, folder: str, cfg: TrainConfig | None, models_store: str, registry_store: str) -> DataFrame:
    """Train on the curated clips and publish the best epoch's weights as a new version; returns its registry row."""
    from clipframe.plans.model import fit

    result = fit(spark, folder, cfg)
    metrics = _evaluate(result.extra["val"], result.best_params, len(result.labels))
    version, run_id = _next_ids(published.registry(spark, folder, registry_store), Tables(spark, folder).epoch_history)
    samples = (result.extra["train_rows"], result.extra["val_rows"])
    return publish_result(spark, result, run_id, version, metrics, samples, models_store, registry_store, result.extra["scaler"])


def publish_model(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, out: str | None = None) -> DataFrame:
    """Train a new run and publish it; returns the new registry row.

    Models go below ``{out}/models`` and the row to ``{out}/registry`` (a fresh folder unless given)."""
    out = out or work_dir(spark, "published")
    row = _train_and_publish(spark, folder, cfg, f"{out}/models", f"{out}/registry")
    return row.drop("cv_avg_f1", "cv_avg_accuracy", "cross_validation_folds").select(
        "version", "published_at", "run_id", "best_model", "model_type", "feature_type", "input_dim", "label_map", "num_classes",
        "class_weights", "best_f1", "weighted_f1", "test_accuracy", "training_samples", "test_samples",
    )


def train_publish_score(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, out: str | None = None) -> DataFrame:
    """Train on the curated clips, publish a new version, load it back and score every stored WAV clip with it."""
    out = out or work_dir(spark, "published")
    row = _train_and_publish(spark, folder, cfg, f"{out}/models", f"{out}/registry").first()
    model = published.load_model(spark, folder, row)
    scored = scoring.predict_clips(Tables(spark, folder).clip_files, model.params, model.labels, model.scaler, model.model_type)
    return scored.select("path", F.lit(model.version).cast("long").alias("version"), "label", "confidence", "distribution", "error")


def merged_clips(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Curated corpus clips plus stored uploads; per (label, name) only the latest upload is kept."""
    t = Tables(spark, folder)
    corpus = manifest(spark, folder).select(
        "filename", F.col("source_path").alias("path"), "label", "fold", F.lit("corpus").alias("origin")
    )
    latest = up.latest_uploads(t.upload_requests, t.clip_files, root)
    uploads = latest.select(
        F.col("name").alias("filename"), F.concat(F.lit(root + "/"), F.col("stored_path")).alias("path"), "label",
        F.lit(0).alias("fold"), F.lit("upload").alias("origin"),
    )
    return corpus.unionByName(uploads)


def prepare_with_uploads(
    spark: SparkSession, folder: str, store: str | None = None, seed: int = 42, test_share: float = 0.2,
    uploads: bool = True, scaler_path: str | None = None,
) -> DataFrame:
    """Scaled train/test rows over corpus plus uploads; only clips missing from the feature store are decoded.

    ``uploads=False`` leaves the uploads out. The scaler is saved at ``scaler_path``, if given, and read back."""
    store = store or f"{work_dir(spark, 'features')}/store"
    clips = merged_clips(spark, folder)
    if not uploads:
        clips = clips.where("origin = 'corpus'")
    stored = feature_store.load_features(spark, store, SERVING.name)
    listing = Tables(spark, folder).clip_files
    # Which clips (at their listed version) still need features is worked out on narrow rows alone.
    versions = listing.select("path", "modification_time").join(clips.select("path").distinct(), "path", "left_semi")
    wanted = feature_store.missing_from_store(versions, stored)
    todo = keep_listed(listing, wanted)
    fresh = fx.serving_features(todo, native_only=False, carry=("modification_time",))
    fresh = fresh.where(F.col("features").isNotNull()).select("path", "modification_time", "features")
    if todo is listing:
        # Too many new clips to broadcast their paths: all were featurised, keep only the new ones.
        fresh = fresh.join(wanted, ["path", "modification_time"], "left_semi")
    feature_store.save_features(fresh, store, SERVING.name)
    feats = feature_store.current_features(feature_store.load_features(spark, store, SERVING.name), versions)
    rows = clips.join(feats.where("features is not null").select("path", "features"), "path")
    labels = cat.label_index(rows)
    split = cat.split_stratified(rows.select("filename", "label").dropDuplicates(["filename", "label"]), seed, test_share)
    rows = rows.join(labels, "label").join(split.select("filename", "label", "split"), ["filename", "label"])
    scaler = sc.scaler_fit(rows.where(F.col("split") == "train"))
    if scaler_path:
        artifacts.save_artifacts(scaler, labels, scaler_path)
        scaler = artifacts.load_scaler(spark, scaler_path)
    return sc.scaler_apply(rows.select("path", "label", "label_id", "origin", "split", "features"), scaler)


def _fits(current, weights: dict | None, input_dim: int, labels: list, hidden: tuple) -> bool:
    """A warm start needs stored weights of the same shapes and the same label map."""
    if current is None or weights is None:
        return False
    if dict(current.label_map or {}) != {lab: i for i, lab in enumerate(labels)}:
        return False
    sizes = [input_dim, *hidden, len(labels)]
    for i in range(len(sizes) - 1):
        w = weights.get(f"w{i}")
        if w is None or tuple(w.shape) != (sizes[i], sizes[i + 1]):
            return False
    return f"w{len(sizes) - 1}" not in weights


def retrain_model(
    spark: SparkSession, folder: str, models_store: str | None = None, registry_store: str | None = None,
    cfg: TrainConfig | None = None, runs_store: str | None = None, features_store: str | None = None, uploads: bool = True,
) -> DataFrame:
    """Rebuild the data with uploads, warm-start from the current weights if they fit, train, publish.

    The current version, and the next version and run numbers, take the given stores into account as well as
    the tables, so a second call goes on from the first. The run's per-epoch metrics and its settings are appended to ``runs_store`` (``epoch_history`` and
    ``run_params``; a fresh folder below the checkpoint folder unless given).
    """
    from clipframe.sources.history_store import append_history, append_run_params, run_params_frame

    cfg = cfg or TrainConfig()
    t = Tables(spark, folder)
    models_store = models_store or work_dir(spark, "models")
    runs_store = runs_store or work_dir(spark, "runs")
    # Saved once: the label list, class weights, row counts and every training epoch read these rows.
    scaler_path = f"{work_dir(spark, 'scaler')}/parts"
    rows = prepare_with_uploads(spark, folder, features_store, uploads=uploads, scaler_path=scaler_path)
    rows = rows.withColumnRenamed("scaled", "features").checkpoint()
    labels = [r.label for r in rows.select("label", "label_id").distinct().orderBy("label_id").collect()]
    train = rows.where("split = 'train'")
    test = rows.where("split = 'test'")
    weights = {r.label: r.weight for r in cat.class_weights(rows, rows.select("label", "split")).collect()}
    versions = published.registry(spark, folder, registry_store)
    current = reg.current_version(versions).first()
    served = published.load_model(spark, folder, current) if current.version is not None else None
    stored = served.params if served else None
    input_dim = len(train.select("features").first()[0])
    init = None
    if _fits(current, stored, input_dim, labels, tuple(cfg.hidden)):
        init = stored
        from dataclasses import replace

        cfg = replace(cfg, lr=cfg.lr / 2, epochs=min(cfg.epochs, 40))
    result = tr.train_classifier(train, test, labels, weights, cfg, init_params=init)
    result.extra["class_weights"] = weights
    metrics = _evaluate(test, result.best_params, len(labels))
    runs = t.epoch_history.select("run_id").union(read_stored(spark, f"{runs_store}/epoch_history", "run_id long"))
    version, run_id = _next_ids(versions, runs)
    append_history(tr.history_frame(spark, result, run_id), f"{runs_store}/epoch_history")
    append_run_params(run_params_frame(spark, run_id, cfg), f"{runs_store}/run_params")
    out = publish_result(
        spark, result, run_id, version, metrics, (train.count(), test.count()), models_store,
        registry_store, artifacts.load_scaler(spark, scaler_path),
    )
    return out.withColumns({
        "warm_start": F.lit(init is not None),
        "start_version": F.lit(current.version if init is not None else None).cast("long"),
        "epochs": F.lit(len(result.history)),
        "start_lr": F.lit(float(cfg.lr)),
    })


def retrain_after_uploads(spark: SparkSession, folder: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train and publish on the corpus, then retrain with the uploads from that version; one row per round."""
    base = work_dir(spark, "rounds")
    stores = {"models_store": f"{base}/models", "registry_store": f"{base}/registry", "runs_store": f"{base}/runs", "features_store": f"{base}/features"}
    columns = ["version", "run_id", "start_version", "epochs", "start_lr", "training_samples", "test_samples", "best_f1"]
    first = retrain_model(spark, folder, cfg=cfg, uploads=False, **stores).select(F.lit(1).alias("round"), *columns)
    second = retrain_model(spark, folder, cfg=cfg, **stores).select(F.lit(2).alias("round"), *columns)
    return first.union(second)


def stream_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Upload verdicts produced by the streaming ingest (checkpointed, replay-safe)."""
    from clipframe.streaming import streams

    base = work_dir(spark, "stream-uploads")
    streams.stream_uploads(spark, folder, f"{base}/out", f"{base}/checkpoint")
    return streams.read_parts(spark, f"{base}/out", "verdicts").select(
        "upload_id", "batch_id", "received_at", "label", "filename", "accepted", "reject_reason", "stored_path"
    )


def stream_request_stats(spark: SparkSession, folder: str) -> DataFrame:
    from clipframe.streaming import streams

    base = work_dir(spark, "stream-requests")
    streams.stream_request_stats(spark, folder, f"{base}/out", f"{base}/checkpoint")
    return streams.request_stats_table(spark, f"{base}/out")


def stream_retrain(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, store: str | None = None) -> DataFrame:
    """Take in pending uploads once and, if any were accepted and stored, retrain once and publish.

    Returns every version published so. ``store`` keeps what was taken in and published: a later call with it
    goes on from there, and does nothing without new uploads. By default it is a fresh folder."""
    from clipframe.streaming import streams

    base = store or work_dir(spark, "stream-retrain")

    def retrain(accepted: DataFrame) -> DataFrame | None:
        present = accepted.withColumn("_p", F.concat(F.lit(DEFAULT_ROOT + "/"), F.col("stored_path")))
        present = present.join(Tables(spark, folder).clip_files.select(F.col("path").alias("_p")), "_p", "left_semi")
        if present.limit(1).count() == 0:
            return None
        return retrain_model(spark, folder, f"{base}/models", f"{base}/registry", cfg)

    streams.stream_retrain(spark, folder, f"{base}/out", f"{base}/checkpoint", retrain)
    try:
        return spark.read.parquet(f"{base}/out/published").drop("batch")
    except Exception:
        return spark.createDataFrame([], MODEL_VERSIONS)

