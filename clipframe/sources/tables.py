"""Declared schemas of the audio-lake tables and readers that apply them.

Every read names its schema so a drifting file fails loudly instead of
silently changing types, and so Catalyst can prune columns (the binary
``content`` of ``clip_files`` is only read by jobs that decode audio).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY_MAP = T.StructType([
    T.StructField("map_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("label", T.StringType()),
])

SOUND_CATALOG = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("src_file", T.LongType()),
    T.StructField("take", T.StringType()),
    T.StructField("is_core", T.BooleanType()),
])

CLIP_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

UPLOAD_REQUESTS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

_METRICS = ["loss", "accuracy", "precision", "recall", "f1"]

EPOCH_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
    + [T.StructField(f"train_{m}", T.DoubleType()) for m in _METRICS]
    + [T.StructField(f"val_{m}", T.DoubleType()) for m in _METRICS]
    + [T.StructField("lr", T.DoubleType())]
)

MODEL_VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("best_model", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("input_dim", T.IntegerType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("feature_type", T.StringType()),
    T.StructField("label_map", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("class_weights", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("best_f1", T.DoubleType()),
    T.StructField("weighted_f1", T.DoubleType()),
    T.StructField("test_accuracy", T.DoubleType()),
    T.StructField("cv_avg_f1", T.DoubleType()),
    T.StructField("cv_avg_accuracy", T.DoubleType()),
    T.StructField("training_samples", T.IntegerType()),
    T.StructField("test_samples", T.IntegerType()),
    T.StructField("cross_validation_folds", T.IntegerType()),
])

CLIP_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("distribution", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_type", T.StringType()),
    T.StructField("error", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

# Downloaded archives and audio files are listed alike.
CORPUS_ARCHIVES = CLIP_FILES

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

_VALUES = T.ArrayType(T.FloatType())

MODEL_WEIGHTS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("scaler_mean", _VALUES),
    T.StructField("scaler_scale", _VALUES),
    T.StructField("layers", T.ArrayType(T.StructType(
        [T.StructField("weights", T.ArrayType(_VALUES)), T.StructField("bias", _VALUES)]
        + [T.StructField(f"norm_{n}", _VALUES) for n in ("mean", "variance", "scale", "shift")]
    ))),
])

SCHEMAS = {
    "category_map": CATEGORY_MAP,
    "sound_catalog": SOUND_CATALOG,
    "clip_files": CLIP_FILES,
    "upload_requests": UPLOAD_REQUESTS,
    "epoch_history": EPOCH_HISTORY,
    "model_versions": MODEL_VERSIONS,
    "clip_scores": CLIP_SCORES,
    "request_log": REQUEST_LOG,
    "corpus_archives": CORPUS_ARCHIVES,
    "report_files": REPORT_FILES,
    "model_weights": MODEL_WEIGHTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one audio-lake table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, d).clip_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
