"""JSON reports: training reports and confusion matrices, written and read back as flat tables.

A training report holds a run's registry facts, its best epoch and its whole
per-epoch history (at most one entry per epoch), stamped in epoch seconds. A
confusion document holds the sorted labels and the K x K matrix (row = true
class). Readers accept either a ``confusion_matrix`` or a ``matrix`` key; the
former wins when both are present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.operators.history import HISTORY_COLUMNS, best_epoch_rows, dedupe_history

METRIC_COLUMNS = [c for c in HISTORY_COLUMNS if c not in ("run_id", "epoch", "logged_at")]

HISTORY_ENTRY = T.StructType(
    [T.StructField("epoch", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
)

TRAINING_REPORT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("best_model", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("label_map", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("best_f1", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("history", T.ArrayType(HISTORY_ENTRY)),
])

CONFUSION_DOC = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("matrix", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType()))),
])


def training_report_docs(history: DataFrame, versions: DataFrame) -> DataFrame:
    """One JSON training report per run: registry facts, best epoch, history, epoch-second timestamp."""
    h = dedupe_history(history)
    entries = h.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("epoch", *METRIC_COLUMNS))).alias("history"),
        F.unix_seconds(F.max("logged_at")).alias("timestamp"),
    )
    best = best_epoch_rows(history).select("run_id", F.col("epoch").alias("best_epoch"), F.col("val_f1").alias("best_f1"))
    reg = versions.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.max_by(F.struct("version", "best_model", "label_map"), "version").alias("r")
    )
    docs = entries.join(best, "run_id").join(reg, "run_id", "left").select(
        "run_id", F.col("r.best_model").alias("best_model"), F.col("r.version").alias("version"),
        F.col("r.label_map").alias("label_map"), "best_epoch", "best_f1", "timestamp", "history",
    )
    return docs.select("run_id", F.to_json(F.struct(*docs.columns)).alias("json"))


def confusion_docs(matrix: DataFrame) -> DataFrame:
    """One JSON confusion document per version from long (version, actual, predicted, ids, n) cells."""
    rows = matrix.groupBy("model_version", "actual_id", "actual").agg(
        F.array_sort(F.collect_list(F.struct("predicted_id", "n"))).alias("_cells")
    )
    rows = rows.withColumn("_row", F.transform("_cells", lambda c: c["n"]))
    docs = rows.groupBy("model_version").agg(F.array_sort(F.collect_list(F.struct("actual_id", "actual", "_row"))).alias("_rows"))
    docs = docs.select(
        F.col("model_version").alias("version"),
        F.transform("_rows", lambda r: r["actual"]).alias("labels"),
        F.transform("_rows", lambda r: r["_row"]).alias("confusion_matrix"),
    )
    return docs.select("version", F.to_json(F.struct("version", "labels", "confusion_matrix")).alias("json"))


def write_json_docs(docs: DataFrame, path: str) -> None:
    """Write documents as JSON Lines (one document per line)."""
    docs.select("json").write.mode("overwrite").text(path)


def write_confusion_json(matrix: DataFrame, path: str) -> None:
    write_json_docs(confusion_docs(matrix), path)


def read_training_reports(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Flatten training reports into (run_id, version, best_epoch, report_time, epoch, metrics...) rows."""
    docs = spark.read.schema(TRAINING_REPORT).option("multiLine", multiline).json(path)
    return docs.select(
        "run_id", "version", "best_epoch", F.timestamp_seconds("timestamp").alias("report_time"), F.inline("history")
    )


def read_confusion(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Flatten confusion documents into (version, actual, predicted, n); ``confusion_matrix`` wins over ``matrix``."""
    docs = spark.read.schema(CONFUSION_DOC).option("multiLine", multiline).json(path)
    docs = docs.select("version", "labels", F.coalesce("confusion_matrix", "matrix").alias("m"))
    rows = docs.select("version", "labels", F.posexplode("m").alias("i", "row"))
    cells = rows.select("version", "labels", "i", F.posexplode("row").alias("j", "n"))
    return cells.select(
        "version", F.element_at("labels", F.col("i") + 1).alias("actual"),
        F.element_at("labels", F.col("j") + 1).alias("predicted"), "n",
    )


EVALUATION_DOC = T.StructType([
    T.StructField("summary", T.StructType([
        T.StructField("total", T.IntegerType()), T.StructField("correct", T.IntegerType()),
        T.StructField("accuracy", T.DoubleType()), T.StructField("model_type", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("file", T.StringType()), T.StructField("expected", T.StringType()),
        T.StructField("predicted", T.StringType()), T.StructField("confidence", T.DoubleType()),
        T.StructField("correct", T.BooleanType()),
    ]))),
])


def read_evaluation(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Flatten evaluation documents (summary plus results) into one row per result."""
    docs = spark.read.schema(EVALUATION_DOC).option("multiLine", multiline).json(path)
    return docs.select(F.col("summary.model_version").alias("model_version"), F.inline("results"))
