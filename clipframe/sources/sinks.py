"""Writers for manifests, curated clip stores, split copies and logs.

Stores are Parquet folders partitioned by label (and split), so readers that
filter on a label or split read only those folders. Appends first anti-join
against what is already stored, so rerunning a job after a failure adds
nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.functions.columns import last_segment

MANIFEST_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("fold", T.IntegerType()),
])

CURATED_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("label", T.StringType()),
])


def write_manifest_csv(manifest: DataFrame, path: str) -> None:
    """Write a manifest as CSV with a header row."""
    manifest.write.mode("overwrite").option("header", True).csv(path)


def read_manifest_csv(spark: SparkSession, path: str, schema: T.StructType = MANIFEST_SCHEMA) -> DataFrame:
    """Read a manifest CSV with a declared schema, selecting columns by name."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def read_stored(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a store, without rows if nothing was ever written there."""
    names = [field.name for field in T.StructType.fromDDL(schema)]
    try:
        return spark.read.parquet(store).select(*names)
    except Exception as exc:  # an empty store has no files yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def store_curated(manifest: DataFrame, clip_files: DataFrame, store: str) -> DataFrame:
    """Append manifest clips to the per-label store, skipping (label, filename) already there.

    Returns the rows it added (read back from what this call wrote).
    """
    spark = manifest.sparkSession
    rows = manifest.select("filename", "filepath", "label", "source_path").dropDuplicates(["label", "filename"])
    rows = rows.join(read_stored(spark, store, "label string, filename string"), ["label", "filename"], "left_anti")
    files = clip_files.select(F.col("path").alias("source_path"), "length", "content")
    added = rows.join(files, "source_path").select("filename", "filepath", "length", "content", "label")
    token = uuid.uuid4().hex
    added.withColumn("_batch", F.lit(token)).write.mode("append").partitionBy("label", "_batch").parquet(store)
    schema = T.StructType([*CURATED_SCHEMA, T.StructField("_batch", T.StringType())])
    return spark.read.schema(schema).parquet(store).where(F.col("_batch") == token).drop("_batch")


def store_splits(splits: DataFrame, clips: DataFrame, path: str) -> None:
    """Replace the train and test copies, laid out by split and label."""
    rows = splits.where(F.col("split").isin("train", "test")).join(clips, "filename")
    rows.write.mode("overwrite").partitionBy("split", "label").parquet(path)


def append_upload_log(log_rows: DataFrame, path: str) -> None:
    """Append accepted uploads (label, filepath, upload_id), skipping ids already logged."""
    done = read_stored(log_rows.sparkSession, path, "upload_id long")
    log_rows.join(done, "upload_id", "left_anti").write.mode("append").partitionBy("label").parquet(path)


UPLOAD_LOG_JSON = T.StructType([T.StructField("label", T.StringType()), T.StructField("filepath", T.StringType())])


def read_upload_log_json(spark: SparkSession, path: str) -> DataFrame:
    """An upload log kept as one JSON array of ``{label, filepath}`` objects, one row per object.

    A log that does not exist yet has no rows. Fields other than label and filepath are ignored.
    """
    try:
        return spark.read.schema(UPLOAD_LOG_JSON).option("multiLine", True).json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], UPLOAD_LOG_JSON)
        raise


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write the rejected rows of a whole table with their reasons, in place of an earlier report."""
    rows.write.mode("overwrite").parquet(path)


def append_quarantine(rows: DataFrame, path: str) -> None:
    """Append rejected uploads with their reasons, skipping ids already there."""
    done = read_stored(rows.sparkSession, path, "upload_id long")
    rows.join(done, "upload_id", "left_anti").write.mode("append").parquet(path)


def store_uploaded_files(accepted: DataFrame, clip_files: DataFrame, root: str, store: str) -> None:
    """Copy the bytes of accepted, present uploads under their label folder, skipping those stored before."""
    accepted = accepted.join(read_stored(accepted.sparkSession, store, "stored_path string"), "stored_path", "left_anti")
    files = clip_files.select(F.col("path").alias("_full"), "length", "content")
    rows = accepted.withColumn("_full", F.concat(F.lit(root + "/"), F.col("stored_path")))
    rows = rows.join(files, "_full").select(
        "label", last_segment("stored_path").alias("filename"), "stored_path", "length", "content"
    ).dropDuplicates(["stored_path"])
    rows.write.mode("append").partitionBy("label").parquet(store)
