"""Jobs that score clips with the registry's current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.config import DEFAULT_ROOT
from clipframe.functions.partitioning import keep_listed
from clipframe.operators import catalog as cat
from clipframe.operators import evaluation as ev
from clipframe.operators import features as fx
from clipframe.operators import scoring
from clipframe.operators import uploads as up
from clipframe.plans.curation import manifest
from clipframe.session import work_dir
from clipframe.sources.published import CurrentModel, ServedModel
from clipframe.sources.reports import write_confusion_json
from clipframe.sources.tables import Tables


def _predict(clip_files: DataFrame, model: ServedModel) -> DataFrame:
    return scoring.predict_clips(clip_files, model.params, model.labels, model.scaler, model.model_type)


def score_clips(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction or error row for every WAV clip."""
    return _predict(Tables(spark, folder).clip_files, CurrentModel(spark, folder).get())


def score_dense(spark: SparkSession, folder: str) -> DataFrame:
    """The network's raw outputs, probabilities and winning label for the serving vector of every decodable clip."""
    model = CurrentModel(spark, folder).get()
    vectors = fx.serving_features(Tables(spark, folder).clip_files, native_only=False).where(F.col("features").isNotNull())
    scored = scoring.classify(scoring.safe_dense_logits(vectors.select("path", "features"), model.scaler, model.params), model.labels)
    return scored.select("path", "logits", "probabilities", "label", "confidence")


def stream_predictions(spark: SparkSession, folder: str, out: str | None = None, registry_store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score clips as they land, each batch with the model that is current then; returns all predictions so far.

    Predictions and the stream's progress lie below ``out`` (a fresh folder unless given); a second call with the
    same folder scores only clips that have landed since."""
    from clipframe.streaming import streams

    out = out or work_dir(spark, "stream-predictions")
    current = CurrentModel(spark, folder, registry_store)

    def score(batch: DataFrame) -> DataFrame:
        model = current.get()
        return _predict(batch, model).withColumn("version", F.lit(model.version).cast("long"))

    streams.stream_predictions(spark, folder, f"{out}/out", f"{out}/checkpoint", score, max_files)
    return streams.read_parts(spark, f"{out}/out", "predictions")


def _scores_of(spark: SparkSession, folder: str, paths: DataFrame, model: ServedModel) -> DataFrame:
    """Predictions for the listed ``path`` values (and perhaps others)."""
    return _predict(keep_listed(Tables(spark, folder).clip_files, paths), model)


def test_current_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each held-out clip with what the current model makes of it, and the accuracy and macro F1 over all of them.

    The rows, and the confusion matrix with its labels, are also written as JSON below ``out`` (a fresh folder
    unless given)."""
    out = out or work_dir(spark, "model-test")
    model = CurrentModel(spark, folder).get()
    clips = manifest(spark, folder)
    held = cat.split_by_fold(clips).where("split = 'test'").select("filename")
    held = clips.join(held, "filename").select("filename", F.col("source_path").alias("path"), F.col("label").alias("expected"))
    scores = _scores_of(spark, folder, held, model).select("path", F.col("label").alias("predicted"), "confidence", F.isnotnull("error").alias("failed"))
    rows = held.join(scores, "path").withColumn("model_version", F.lit(model.version).cast("long")).checkpoint()
    cells = ev.evaluation_cells(rows).checkpoint()
    total = ev.evaluate_from_cells(cells).select("accuracy", "macro_f1").first()  # the same on the few rows of the report
    accuracy, macro_f1 = total or (None, None)
    result = rows.select(
        "filename", F.col("model_version").alias("version"), "expected", "predicted", "confidence", (F.col("predicted") == F.col("expected")).alias("correct"),
        F.lit(accuracy).cast("double").alias("accuracy"), F.lit(macro_f1).cast("double").alias("macro_f1"),
    )
    result.write.mode("overwrite").json(f"{out}/evaluation")
    write_confusion_json(ev.confusion_from_cells(cells), f"{out}/confusion")
    return result


def review_uploads(spark: SparkSession, folder: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The latest upload of each stored file, with the label its uploader gave and the one the current model hears."""
    t = Tables(spark, folder)
    model = CurrentModel(spark, folder).get()
    latest = up.latest_uploads(t.upload_requests, t.clip_files, root).withColumn("path", F.concat(F.lit(f"{root}/"), "stored_path")).checkpoint()
    scores = _scores_of(spark, folder, latest, model).select("path", F.col("label").alias("predicted"), "confidence", "distribution")
    return latest.join(scores, "path").select(
        "label", "name", "upload_id", F.lit(model.version).cast("long").alias("version"), "predicted", "confidence",
        F.try_element_at("distribution", F.col("label")).alias("label_probability"), (F.col("predicted") == F.col("label")).alias("agrees"),
    )
