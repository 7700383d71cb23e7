"""A Parquet feature store keyed by clip path, file version and preset name.

Features are expensive (a decode and several FFTs per clip), so they are
saved with the preset that made them and the listing's ``modification_time``
of the file they came from; later jobs decode only the clips whose (path,
modification_time, preset) is not stored yet, so a file rewritten at the same
path is featurised again and its old vector is no longer used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_features(features: DataFrame, path: str, preset: str, mode: str = "append") -> None:
    """Write features partitioned by preset name."""
    features.withColumn("preset", F.lit(preset)).write.mode(mode).partitionBy("preset").parquet(path)


def load_features(spark: SparkSession, path: str, preset: str) -> DataFrame | None:
    """Stored features of one preset (partition-pruned), or None if nothing is stored."""
    try:
        return spark.read.parquet(path).where(F.col("preset") == preset).drop("preset")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def missing_from_store(files: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The (path, modification_time) rows whose features are not stored yet (so only they are decoded).

    Works on these two columns alone, so finding new clips never shuffles audio bytes.
    """
    keys = files.select("path", "modification_time")
    if stored is None:
        return keys
    return keys.join(stored.select("path", "modification_time"), ["path", "modification_time"], "left_anti")


def current_features(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Stored features of the listed version of each file (older versions are ignored)."""
    return stored.join(files.select("path", "modification_time"), ["path", "modification_time"])
