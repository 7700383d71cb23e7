"""Structured Streaming jobs: uploads, request statistics, predictions and on-demand retraining.

Sources are file streams over a table's Parquet files. Progress lives in a
checkpoint folder, and every ``foreachBatch`` sink writes into a folder named
by the micro-batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it: a restart neither loses nor
duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import uploads as up
from clipframe.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table in ``folder``, stored as files or as folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _batch_writer(out: str, split: Callable[[DataFrame], dict] | None = None):
    """foreachBatch sink: overwrite out/<part>/batch=<id> for each named part of the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = split(batch) if split else {"rows": batch}
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(f"{out}/{part}/batch={batch_id}")

    return write


def run_until_caught_up(stream_writer, checkpoint: str):
    """Start with availableNow (process everything present, then stop) and wait."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_uploads(spark: SparkSession, folder: str, out: str, checkpoint: str, max_files: int | None = None):
    """Validate uploads as they arrive; accepted rows go to the upload log, rejected rows to quarantine."""
    verdicts = up.ingest_uploads(table_stream(spark, folder, "upload_requests", max_files))

    def split(batch: DataFrame) -> dict:
        return {
            "upload_log": up.upload_log_rows(batch),
            "quarantine": up.quarantine_rows(batch),
            "verdicts": batch,
        }

    w = verdicts.writeStream.foreachBatch(_batch_writer(out, split))
    return run_until_caught_up(w, checkpoint)


def read_parts(spark: SparkSession, out: str, part: str, schema=None) -> DataFrame:
    """All micro-batch outputs of one part, as a batch DataFrame (the batch id dropped)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{out}/{part}").drop("batch")


def stream_request_stats(
    spark: SparkSession, folder: str, out: str, checkpoint: str, lateness: str = "6 hours 5 minutes",
    max_files: int | None = None,
):
    """Per endpoint and minute window: requests, failures, mean and max latency, updated as lines arrive.

    The watermark keeps state for late lines up to ``lateness`` behind the
    latest event time seen; repeated lines are dropped within that horizon.
    Each micro-batch writes the windows it updated; ``request_stats_table``
    keeps the latest version of each window.
    """
    log = table_stream(spark, folder, "request_log", max_files).withWatermark("ts", lateness)
    log = log.dropDuplicatesWithinWatermark(["request_id"])
    lat = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    agg = log.groupBy(F.window("ts", "1 minute").alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failures"),
        F.avg(lat).alias("mean_ms"),
        F.max(lat).alias("max_ms"),
    )
    agg = agg.select("endpoint", F.col("w.start").alias("window_start"), "requests", "failures", "mean_ms", "max_ms")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")

    w = agg.writeStream.outputMode("update").foreachBatch(add_batch)
    return run_until_caught_up(w, checkpoint)


def request_stats_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every (endpoint, window) written by ``stream_request_stats``.

    ``batch`` comes from the batch=<id> folder names.
    """
    rows = spark.read.parquet(f"{out}/windows")
    latest = F.max_by(F.struct("requests", "failures", "mean_ms", "max_ms"), "batch")
    return rows.groupBy("endpoint", "window_start").agg(latest.alias("v")).select(
        "endpoint", "window_start", "v.requests", "v.failures", "v.mean_ms", "v.max_ms"
    )


def stream_predictions(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    score: Callable[[DataFrame], DataFrame],
    max_files: int | None = None,
):
    """Score clips as they land in storage; ``score`` maps a batch of clip_files rows to predictions
    (it looks up the current registry model when called, so a newly published model is used)."""
    files = table_stream(spark, folder, "clip_files", max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        score(batch).write.mode("overwrite").parquet(f"{out}/predictions/batch={batch_id}")

    w = files.writeStream.foreachBatch(write)
    return run_until_caught_up(w, checkpoint)


def stream_retrain(
    spark: SparkSession,
    folder: str,
    out: str,
    checkpoint: str,
    retrain: Callable[[DataFrame], DataFrame | None],
):
    """On demand: take in the upload attempts not seen before, and if any accepted upload is stored,
    call ``retrain`` once with them and record what it published."""
    requests = table_stream(spark, folder, "upload_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = up.validate_uploads(batch).where("accepted")
        batch.write.mode("overwrite").parquet(f"{out}/taken/batch={batch_id}")
        if accepted.limit(1).count() == 0:
            return
        published = retrain(accepted)
        if published is not None:
            published.write.mode("overwrite").parquet(f"{out}/published/batch={batch_id}")

    w = requests.writeStream.foreachBatch(write)
    return run_until_caught_up(w, checkpoint)
