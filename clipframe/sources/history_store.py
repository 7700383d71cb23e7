"""Idempotent Parquet stores of training runs: per-epoch metrics keyed by (run_id, epoch), and run
parameters keyed by (run_id, key)."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession


def append_history(rows: DataFrame, path: str) -> None:
    """Append rows whose (run_id, epoch) is not stored yet; a rerun leaves the table unchanged."""
    spark = rows.sparkSession
    try:
        stored = spark.read.parquet(path).select("run_id", "epoch")
        rows = rows.join(stored, ["run_id", "epoch"], "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    rows.write.mode("append").parquet(path)


RUN_PARAMS_SCHEMA = "run_id long, key string, value string"


def run_params_frame(spark: SparkSession, run_id: int, config) -> DataFrame:
    """A run's settings as (run_id, key, value) rows; ``config`` is a dataclass or a dict."""
    items = dataclasses.asdict(config) if dataclasses.is_dataclass(config) else dict(config)
    rows = [(int(run_id), str(k), None if v is None else str(v)) for k, v in sorted(items.items())]
    return spark.createDataFrame(rows, RUN_PARAMS_SCHEMA)


def append_run_params(rows: DataFrame, path: str) -> None:
    """Append parameters whose (run_id, key) is not stored yet; a rerun leaves the table unchanged."""
    spark = rows.sparkSession
    try:
        stored = spark.read.parquet(path).select("run_id", "key")
        rows = rows.join(stored, ["run_id", "key"], "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    rows.write.mode("append").parquet(path)
