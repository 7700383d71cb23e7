"""Dataset preparation, scaling, training and evaluation jobs over an audio-lake folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipframe.config import SERVING, TRAINING, FeaturePreset, TrainConfig
from clipframe.functions.partitioning import keep_listed
from clipframe.operators import catalog as cat
from clipframe.operators import features as fx
from clipframe.operators import scale as sc
from clipframe.operators import train as tr
from clipframe.operators.epochs import Layout, epoch_batches
from clipframe.plans.curation import manifest
from clipframe.session import work_dir
from clipframe.sources.tables import Tables


def _features_for(
    spark: SparkSession, folder: str, preset: FeaturePreset, native_only: bool, paths: DataFrame | None = None
) -> DataFrame:
    files = Tables(spark, folder).clip_files
    if paths is not None:
        files = keep_listed(files, paths)
    if preset.name == TRAINING.name:
        return fx.training_features(files).select("path", "features", "error")
    return fx.serving_features(files, native_only=native_only).select("path", "features", "error")


def curated_features(
    spark: SparkSession, folder: str, preset: FeaturePreset = SERVING, native_only: bool = True
) -> DataFrame:
    """Manifest rows joined with their clips' feature vectors (undecodable clips dropped).

    native_only keeps clips recorded at the preset's rate; otherwise others are resampled.
    """
    m = manifest(spark, folder)
    wanted = m.select(F.col("source_path").alias("path"))
    feats = _features_for(spark, folder, preset, native_only, wanted).where(F.col("features").isNotNull())
    return m.join(feats.withColumnRenamed("path", "source_path"), "source_path")


def scaler_fit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scaler over the fold-split training rows' serving vectors, saved with the label map (in a fresh
    folder below the checkpoint folder unless ``out`` is given) and read back."""
    rows = curated_features(spark, folder)
    split = cat.split_by_fold(manifest(spark, folder)).select("filename", "split")
    train = rows.join(split, "filename").where(F.col("split") == "train")
    scaler = sc.scaler_fit(train)
    out = out or work_dir(spark, "scaler")
    from clipframe.sources.artifacts import load_scaler, save_artifacts

    save_artifacts(scaler, cat.label_index(manifest(spark, folder)), out)
    return load_scaler(spark, out)


def scaler_apply(spark: SparkSession, folder: str) -> DataFrame:
    rows = curated_features(spark, folder)
    split = cat.split_by_fold(manifest(spark, folder)).select("filename", "split")
    rows = rows.join(split, "filename").where(F.col("split").isin("train", "test"))
    scaler = sc.scaler_fit(rows.where(F.col("split") == "train"))
    return sc.scaler_apply(rows.select("source_path", "split", "features"), scaler).select("source_path", "split", "scaled")


def normalize_safe(spark: SparkSession, folder: str) -> DataFrame:
    feats = fx.serving_features(Tables(spark, folder).clip_files)
    scaler = scaler_fit(spark, folder)
    return sc.normalize_safe(feats.select("path", "features"), scaler).select("path", "features")


def prepare_dataset(
    spark: SparkSession, folder: str, preset: FeaturePreset = TRAINING, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Manifest -> label ids -> features -> stratified split -> scaler on train rows -> scaled vectors."""
    m = manifest(spark, folder)
    labels = cat.label_index(m)
    split = cat.split_stratified(m, seed=seed).select("filename", "split")
    rows = curated_features(spark, folder, preset).join(labels, "label").join(split, "filename")
    rows = rows.select("filename", "source_path", "label", "label_id", "split", "features").checkpoint()
    scaler = sc.scaler_fit(rows.where(F.col("split") == "train"))
    scaled = sc.scaler_apply(rows.select("filename", "source_path", "label", "label_id", "split", "features"), scaler)
    out = out or work_dir(spark, "prepare-dataset")
    from clipframe.sources import sinks

    full = m.join(split, "filename").join(labels, "label")
    sinks.write_manifest_csv(full.where("split = 'train'").drop("split"), f"{out}/train_manifest")
    sinks.write_manifest_csv(full.where("split = 'test'").drop("split"), f"{out}/test_manifest")
    scaled.write.mode("overwrite").partitionBy("split", "label").parquet(f"{out}/splits")
    from clipframe.sources.artifacts import save_artifacts

    save_artifacts(scaler, labels, out)
    return scaled.select("filename", "source_path", "label", "label_id", "split", "scaled")


def _fold_split(m: DataFrame) -> DataFrame:
    """Folds 1-4 train, fold 5 validation (clips of other folds take no part)."""
    return cat.split_by_fold(m).where(F.col("split").isin("train", "test")).select("filename", "split")


def training_split(spark: SparkSession, folder: str, preset: FeaturePreset = SERVING, seed: int = 42):
    """Scaled training (folds 1-4) and validation (fold 5) rows, label order, class weights and scaler."""
    m = manifest(spark, folder)
    labels = [r.label for r in cat.label_index(m).orderBy("label_id").collect()]
    ids = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, label_id int")
    split = _fold_split(m)
    # Features are the costly step: computed once and saved, then the scaler is fitted on them and applied.
    rows = curated_features(spark, folder, preset, native_only=False).join(ids, "label").join(split, "filename")
    rows = rows.select(F.col("source_path").alias("path"), "label", "label_id", "split", "features").checkpoint()
    scaler = sc.scaler_fit(rows.where(F.col("split") == "train"))
    # Written once to the checkpoint folder: training reads these rows every epoch.
    scaled = sc.scaler_apply(rows, scaler, out="features").checkpoint()
    weights = {r.label: r.weight for r in cat.class_weights(m, split.join(m.select("filename", "label"), "filename")).collect()}
    return scaled.where("split = 'train'"), scaled.where("split = 'test'"), labels, weights, scaler


def class_batches(
    spark: SparkSession, folder: str, epochs=(1, 2, 3), cfg: TrainConfig | None = None, at_least_one: bool = False
) -> DataFrame:
    """Batch layout of the training and validation rows for the first epochs.

    ``at_least_one`` makes one batch of a training set that is smaller than a batch, as the trainer does."""
    cfg = cfg or TrainConfig()
    m = manifest(spark, folder)
    split = _fold_split(m)
    train = split.where("split = 'train'").select(F.col("filename").alias("key"))
    test = split.where("split = 'test'").select(F.col("filename").alias("key"))
    n = train.count()
    size = min(cfg.batch_size, max(1, n)) if at_least_one else cfg.batch_size
    a = epoch_batches(train, "key", "train", epochs, Layout.of(n, size, cfg.shard_rows), cfg.seed)
    kept = Layout.of(test.count(), cfg.batch_size, cfg.shard_rows, drop_last=False)
    b = epoch_batches(test, "key", "validation", epochs, kept, cfg.seed)
    return a.unionByName(b).withColumnRenamed("key", "filename")


def augment_features(spark: SparkSession, folder: str, epoch: int = 1, cfg: TrainConfig | None = None) -> DataFrame:
    """One epoch of augmented standardised training vectors, drawn as the trainer draws them."""
    from clipframe.operators.augment import augment_features as augment

    cfg = cfg or TrainConfig()
    train, _, labels, _, _ = training_split(spark, folder, seed=cfg.seed)
    boosted = labels.index(cfg.boosted_class) if cfg.boosted_class in labels else None
    return augment(train, epoch, cfg, boosted)


def _first_epoch_rows(spark: SparkSession, folder: str, cfg: TrainConfig):
    """Training and validation rows of the first epoch, scored by the initial network and placed in
    their batches; the scored rows are saved once, since losses and predictions both read them."""
    from clipframe.kernels import mlp
    from clipframe.operators.scoring import dense_logits

    train, val, labels, weights, _ = training_split(spark, folder, seed=cfg.seed)
    rows = train.withColumn("phase", F.lit("train")).unionByName(val.withColumn("phase", F.lit("validation")))
    dim = len(rows.select("features").first()[0])
    params = mlp.init_params(dim, tuple(cfg.hidden), len(labels), cfg.seed)
    scored = dense_logits(rows.select("path", "label_id", "phase", "features"), params)
    layout = class_batches(spark, folder, epochs=(1,), cfg=cfg, at_least_one=True).withColumnRenamed("split", "phase")
    keyed = scored.join(manifest(spark, folder).select("filename", F.col("source_path").alias("path")), "path")
    return keyed.join(layout, ["filename", "phase"]).checkpoint(), labels, weights


def weighted_loss(spark: SparkSession, folder: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Per batch of the first epoch: class-weighted, label-smoothed cross-entropy of the initial network."""
    from clipframe.operators.losses import batch_losses

    cfg = cfg or TrainConfig()
    joined, labels, weights = _first_epoch_rows(spark, folder, cfg)
    return batch_losses(joined, labels, weights, cfg.label_smoothing)


def epoch_metrics(spark: SparkSession, folder: str, cfg: TrainConfig | None = None) -> DataFrame:
    """The history row of the initial network's first epoch, computed relationally: the mean batch loss,
    accuracy and macro precision, recall and F1 per phase, from per-batch losses and per-row predictions."""
    from clipframe.operators.losses import batch_losses
    from clipframe.operators.losses import epoch_metrics as metrics

    cfg = cfg or TrainConfig()
    joined, labels, weights = _first_epoch_rows(spark, folder, cfg)
    losses = batch_losses(joined, labels, weights, cfg.label_smoothing)
    predicted = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    return metrics(losses, joined.select("epoch", "phase", "label_id", predicted.alias("predicted")))


def train_classifier(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, run_id: int = 1) -> DataFrame:
    """Train the served dense network on the curated clips and return its per-epoch history."""
    cfg = cfg or TrainConfig()
    train, val, labels, weights, _ = training_split(spark, folder, seed=cfg.seed)
    result = tr.train_classifier(train, val, labels, weights, cfg)
    return tr.history_frame(spark, result, run_id)


def fit(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, init_params: dict | None = None):
    """Train and return the full result (weights, history, labels, scaler) for publishing."""
    cfg = cfg or TrainConfig()
    train, val, labels, weights, scaler = training_split(spark, folder, seed=cfg.seed)
    result = tr.train_classifier(train, val, labels, weights, cfg, init_params=init_params)
    result.extra.update({"scaler": scaler, "class_weights": weights, "val": val, "train_rows": train.count(), "val_rows": val.count()})
    return result


def trained_model_confusion(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, out: str | None = None) -> DataFrame:
    """Confusion matrix of a newly trained model on its validation clips, by the weights of its best epoch.

    The matrix is also written as a JSON report (under ``out``, or a fresh folder below the checkpoint folder)."""
    from clipframe.operators.scoring import dense_logits
    from clipframe.sources.reports import write_confusion_json

    result = fit(spark, folder, cfg)
    scored = dense_logits(result.extra["val"].select("label_id", "features"), result.best_params)
    predicted = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    counts = scored.groupBy(F.col("label_id").alias("actual_id"), predicted.alias("predicted_id")).agg(F.count(F.lit(1)).alias("n"))
    cells = [(a, p, i, j) for i, a in enumerate(result.labels) for j, p in enumerate(result.labels)]
    pairs = spark.createDataFrame(cells, "actual string, predicted string, actual_id int, predicted_id int")
    matrix = pairs.join(counts, ["actual_id", "predicted_id"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long")).checkpoint()
    write_confusion_json(matrix.withColumn("model_version", F.lit(None).cast("long")), out or f"{work_dir(spark, 'confusion')}/json")
    return matrix.select(
        "actual", "predicted", "actual_id", "predicted_id", "n",
        F.sum("n").over(Window.partitionBy("actual_id")).alias("support"), F.lit(float(result.best_f1)).alias("best_val_f1"),
    )


def cross_validate(spark: SparkSession, folder: str, cfg: TrainConfig | None = None, folds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Per catalog fold: train on the other folds, validate on it; plus the mean macro F1 and accuracy."""
    cfg = cfg or TrainConfig()
    m = manifest(spark, folder)
    labels = [r.label for r in cat.label_index(m).orderBy("label_id").collect()]
    ids = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, label_id int")
    rows = curated_features(spark, folder, native_only=False).join(ids, "label").withColumnRenamed("source_path", "path")
    # Every fold reads the same vectors: featurise once.
    rows = rows.select("path", "label", "label_id", "fold", "features").checkpoint()

    def validate(f: int) -> tuple | None:
        held = rows.where(F.col("fold") == f)
        rest = rows.where(F.col("fold").isin(*[x for x in folds if x != f]))
        if held.isEmpty() or rest.isEmpty():
            return None
        scaler = sc.scaler_fit(rest)
        a = sc.scaler_apply(rest.select("path", "label_id", "features"), scaler, out="features")
        b = sc.scaler_apply(held.select("path", "label_id", "features"), scaler, out="features")
        weights = {r.label: r.weight for r in cat.class_weights(rest, rest.select("label", F.lit("train").alias("split"))).collect()}
        res = tr.train_classifier(a, b, labels, weights, cfg)
        best = max(res.history, key=lambda h: (h["val_f1"], -h["epoch"]))
        return f, best["val_f1"], best["val_accuracy"], res.best_epoch

    # The folds' networks are independent: their jobs share the cluster.
    with ThreadPoolExecutor(len(folds)) as pool:
        out = [row for row in pool.map(validate, folds) if row]
    df = spark.createDataFrame(out, "fold int, macro_f1 double, accuracy double, best_epoch int")
    mean = df.agg(F.lit(None).cast("int").alias("fold"), F.avg("macro_f1").alias("macro_f1"),
                  F.avg("accuracy").alias("accuracy"), F.lit(None).cast("int").alias("best_epoch"))
    return df.unionByName(mean)

