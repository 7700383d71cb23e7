"""Report jobs over an audio-lake folder: training history, registry, evaluation, service log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators import evaluation as ev
from clipframe.operators import history as hist
from clipframe.operators import registry as reg
from clipframe.operators import service_log as svc
from clipframe.session import work_dir
from clipframe.sources.tables import Tables


def record_epoch_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store de-duplicated history keyed by (run_id, epoch); rerunning adds nothing."""
    from clipframe.sources.history_store import append_history

    store = store or f"{work_dir(spark, 'epoch-history')}/history"
    append_history(hist.dedupe_history(Tables(spark, folder).epoch_history), store)
    return spark.read.parquet(store).select(*hist.HISTORY_COLUMNS)


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    return hist.best_epoch(Tables(spark, folder).epoch_history)


def early_stopping_trace(spark: SparkSession, folder: str) -> DataFrame:
    return hist.early_stopping_trace(Tables(spark, folder).epoch_history)


def plateau_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return hist.plateau_schedule(Tables(spark, folder).epoch_history)


def generalization_gap(spark: SparkSession, folder: str) -> DataFrame:
    return hist.generalization_gap(Tables(spark, folder).epoch_history)


def metric_table(spark: SparkSession, folder: str) -> DataFrame:
    return hist.metric_table(Tables(spark, folder).epoch_history)


def recent_epochs(spark: SparkSession, folder: str) -> DataFrame:
    return hist.recent_epochs(Tables(spark, folder).epoch_history)


def training_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hist.training_run_summary(t.epoch_history, t.model_versions)


def current_model(spark: SparkSession, folder: str) -> DataFrame:
    return reg.current_model(Tables(spark, folder).model_versions)


def label_map_check(spark: SparkSession, folder: str) -> DataFrame:
    return reg.label_map_check(Tables(spark, folder).model_versions)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reg.model_leaderboard(t.model_versions, t.epoch_history)


def needs_retraining(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reg.needs_retraining(t.model_versions, t.epoch_history)


def _evaluated(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.evaluation_results(t.clip_scores, t.sound_catalog, t.category_map)


def evaluation_results(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluated(spark, folder)


def evaluate_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-class report per version; the report and one confusion JSON per version are also written
    (under ``out``, or a fresh folder below the checkpoint folder)."""
    # One pass over the scores; the small cell table is saved and both outputs derive from it.
    cells = ev.evaluation_cells(_evaluated(spark, folder)).checkpoint()
    report = ev.evaluate_from_cells(cells)
    out = out or work_dir(spark, "evaluation")
    from clipframe.sources.reports import write_confusion_json

    report.write.mode("overwrite").parquet(f"{out}/evaluation_report")
    write_confusion_json(ev.confusion_from_cells(cells), f"{out}/confusion")
    return spark.read.parquet(f"{out}/evaluation_report")


def report_from_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classification report per model version, read back from the stored confusion documents.

    The confusion matrices of the served predictions are written as JSON documents (under ``out``,
    or a fresh folder below the checkpoint folder) and the report is computed from what is read back,
    as for matrices that were stored earlier.
    """
    from clipframe.sources.reports import read_confusion, write_confusion_json

    out = out or work_dir(spark, "report-from-matrix")
    cells = ev.evaluation_cells(_evaluated(spark, folder)).checkpoint()
    write_confusion_json(ev.confusion_from_cells(cells), f"{out}/confusion")
    stored = read_confusion(spark, f"{out}/confusion").withColumnRenamed("version", "model_version")
    return ev.classification_report(stored, ["model_version"])


def confusion_matrix(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    m = ev.confusion_from_cells(ev.evaluation_cells(_evaluated(spark, folder)).checkpoint())
    out = out or work_dir(spark, "confusion")
    from clipframe.sources.reports import write_confusion_json

    write_confusion_json(m, f"{out}/confusion")
    return m


def top_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_confusion(ev.confusion_matrix(_evaluated(spark, folder)))


def class_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return ev.class_confidence(_evaluated(spark, folder))


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confidence_histogram(_evaluated(spark, folder))


def score_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return ev.score_consistency(Tables(spark, folder).clip_scores)


def top_k_labels(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return ev.top_k_labels(t.clip_scores, t.model_versions, k)


def format_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return ev.format_prediction(Tables(spark, folder).clip_scores)


def rescore_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.rescore_backlog(t.clip_files, t.clip_scores, t.model_versions)


def version_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ev.version_agreement(t.clip_scores, t.model_versions)


def retraining_effect(spark: SparkSession, folder: str) -> DataFrame:
    from clipframe.operators.uploads import validate_uploads

    t = Tables(spark, folder)
    accepted = validate_uploads(t.upload_requests).where("accepted").select("received_at")
    return ev.retraining_effect(_evaluated(spark, folder), t.model_versions, accepted)


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ev.prediction_drift(Tables(spark, folder).clip_scores)


def scoring_failures(spark: SparkSession, folder: str) -> DataFrame:
    return ev.scoring_failures(Tables(spark, folder).clip_scores)


def load_test_report(spark: SparkSession, folder: str) -> DataFrame:
    return svc.load_test_report(Tables(spark, folder).request_log)


def latency_history(spark: SparkSession, folder: str) -> DataFrame:
    return svc.latency_history(Tables(spark, folder).request_log)


def running_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Latency percentiles over all requests up to each minute, as a monitoring page shows them."""
    return svc.running_latency(Tables(spark, folder).request_log)


def endpoint_errors(spark: SparkSession, folder: str) -> DataFrame:
    return svc.endpoint_errors(Tables(spark, folder).request_log)


def client_usage(spark: SparkSession, folder: str) -> DataFrame:
    return svc.client_usage(Tables(spark, folder).request_log)


def slowest_requests(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return svc.slowest_requests(Tables(spark, folder).request_log, k)


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON training report per run, with registry facts, history and an epoch-second timestamp."""
    from clipframe.sources.reports import training_report_docs

    t = Tables(spark, folder)
    return training_report_docs(t.epoch_history, t.model_versions)
