"""Flat tables from JSON reports as they lie in a reports folder, one document per file.

Documents that are not complete JSON are set aside with their path and give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.session import work_dir

METRICS = [f"{phase}_{m}" for phase in ("train", "val") for m in ("loss", "accuracy", "precision", "recall", "f1")]
EPOCH = "epoch: int, " + ", ".join(f"{m}: double" for m in METRICS) + ", lr: double"
CONFUSION = "labels array<string>, confusion_matrix array<array<bigint>>, matrix array<array<bigint>>"
RESULT = "file: string, expected: string, predicted: string, confidence: double, correct: boolean"


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("path string, content string").parquet(f"{folder.rstrip('/')}/report_files.parquet")


def _parsed(files: DataFrame, fields: str, broken: str) -> DataFrame:
    """``path`` and the top-level ``fields`` of each sound document; writes the other paths to ``broken``."""
    schema = f"{fields}, _broken string"
    parsed = files.select("path", F.from_json("content", schema, {"columnNameOfCorruptRecord": "_broken"}).alias("doc"))
    unsound = F.col("doc").isNull() | F.col("doc._broken").isNotNull()
    parsed.where(unsound).select("path").write.mode("overwrite").parquet(broken)
    return parsed.where(~unsound).select("path", "doc.*").drop("_broken")


def read_training_reports(spark: SparkSession, folder: str, broken: str | None = None) -> DataFrame:
    """One row per report and epoch with the logged metrics, as stored."""
    docs = _parsed(read_report_files(spark, folder), f"history array<struct<{EPOCH}>>", broken or f"{work_dir(spark, 'reports')}/broken")
    return docs.select("path", F.inline("history"))


def read_evaluation_reports(spark: SparkSession, folder: str, broken: str | None = None) -> DataFrame:
    """One row per tested clip, with what the report states and whether the prediction is right."""
    docs = _parsed(read_report_files(spark, folder), f"results array<struct<{RESULT}>>", broken or f"{work_dir(spark, 'reports')}/broken")
    rows = docs.select("path", F.posexplode("results").alias("position", "r"))
    return rows.select(
        "path", "position", "r.file", "r.expected", "r.predicted", "r.confidence", F.col("r.correct").alias("stated"),
        F.coalesce(F.col("r.predicted") == F.col("r.expected"), F.lit(False)).alias("correct"),
    )


def read_confusion_reports(spark: SparkSession, folder: str, broken: str | None = None) -> DataFrame:
    """One row per cell of each stored confusion matrix, with its classes by position and name.

    A matrix lies in ``confusion_matrix`` or else in ``matrix``, its rows are the actual classes. A document
    without labels or matrix gives no rows."""
    docs = _parsed(read_report_files(spark, folder), CONFUSION, broken or f"{work_dir(spark, 'reports')}/broken")
    rows = docs.select("path", "labels", F.posexplode(F.coalesce("confusion_matrix", "matrix")).alias("actual_id", "row"))
    cells = rows.where("labels is not null").select("path", "labels", "actual_id", F.posexplode("row").alias("predicted_id", "n"))
    return cells.select(
        "path", "actual_id", "predicted_id", F.get("labels", F.col("actual_id")).alias("actual"),
        F.get("labels", F.col("predicted_id")).alias("predicted"), "n",
    )


def scan_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flatten every stored report; one row per document: ``path, kind, n_rows``.

    Training reports, evaluation reports and confusion matrices become the tables ``training``, ``evaluation`` and
    ``confusion`` below ``out`` (a fresh folder unless given). ``kind`` names the table, or is ``broken`` for a
    document that is not complete JSON and ``other`` for one without such content."""
    out = out or work_dir(spark, "report-tables")
    readers = {"training": read_training_reports, "evaluation": read_evaluation_reports, "confusion": read_confusion_reports}
    kinds = []
    for kind, read in readers.items():
        read(spark, folder, f"{out}/broken").write.mode("overwrite").parquet(f"{out}/{kind}")
        kinds.append(spark.read.parquet(f"{out}/{kind}").groupBy("path").agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n_rows")))
    kinds.append(spark.read.schema("path string").parquet(f"{out}/broken").select("path", F.lit("broken").alias("kind"), F.lit(0).cast("long").alias("n_rows")))
    found = kinds[0].union(kinds[1]).union(kinds[2]).union(kinds[3])
    rows = read_report_files(spark, folder).select("path").join(found, "path", "left")
    return rows.select("path", F.coalesce("kind", F.lit("other")).alias("kind"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
