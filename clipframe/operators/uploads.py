"""Validation and bookkeeping of labelled clip uploads.

Each upload attempt is judged on its own row (a bad file never spoils its
batch). Accepted files live at ``uploads/{label}/{base name}``; the base name
drops any folder part, so names like ``../x.wav`` cannot escape the label
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.config import CLASSES, DEFAULT_ROOT
from clipframe.functions.columns import base_name, is_wav


def validate_uploads(requests: DataFrame) -> DataFrame:
    """Accept or reject every attempt: invalid_label first, then not_wav."""
    valid_label = F.col("label").isNotNull() & F.col("label").isin(*CLASSES)
    reason = F.when(~valid_label | F.col("label").isNull(), F.lit("invalid_label")).when(
        ~F.coalesce(is_wav("filename"), F.lit(False)), F.lit("not_wav")
    )
    out = requests.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    stored = F.when(
        F.col("accepted"), F.concat(F.lit("uploads/"), F.col("label"), F.lit("/"), base_name("filename"))
    )
    return out.withColumn("stored_path", stored)


def ingest_uploads(requests: DataFrame) -> DataFrame:
    """One row per upload attempt with its verdict and stored path."""
    return validate_uploads(requests).select(
        "upload_id", "batch_id", "received_at", "label", "filename", "accepted", "reject_reason", "stored_path"
    )


def present_uploads(requests: DataFrame, clip_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Accepted attempts whose stored file is in the storage listing."""
    accepted = validate_uploads(requests).where("accepted")
    accepted = accepted.withColumn("_full", F.concat(F.lit(root + "/"), F.col("stored_path")))
    listing = clip_files.select(F.col("path").alias("_full"))
    return accepted.join(listing, "_full", "left_semi").drop("_full")


def merge_uploads(manifest: DataFrame, requests: DataFrame, clip_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Curated manifest plus stored uploads (category uploaded, fold 0); repeats kept."""
    corpus = manifest.select("filepath", "label", "category", "fold", F.lit("corpus").alias("origin"))
    ups = present_uploads(requests, clip_files, root).select(
        F.concat(F.lit("curated/"), F.col("label"), F.lit("/"), base_name("filename")).alias("filepath"),
        "label",
        F.lit("uploaded").alias("category"),
        F.lit(0).alias("fold"),
        F.lit("upload").alias("origin"),
    )
    return corpus.unionByName(ups)


def latest_uploads(requests: DataFrame, clip_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """The latest stored upload per (label, base name), ties to the larger upload_id."""
    rows = present_uploads(requests, clip_files, root).withColumn("name", base_name("filename"))
    order = F.struct("received_at", "upload_id")
    latest = F.max_by(F.struct("upload_id", "received_at", "stored_path"), order)
    out = rows.groupBy("label", "name").agg(latest.alias("_l"), F.count(F.lit(1)).alias("uploads"))
    return out.select("label", "name", "_l.upload_id", "_l.received_at", "_l.stored_path", "uploads")


def upload_counts(requests: DataFrame) -> DataFrame:
    """Accepted attempts and distinct batches per label, plus a total row (label null)."""
    accepted = validate_uploads(requests).where("accepted")
    return accepted.rollup("label").agg(
        F.count(F.lit(1)).alias("uploads"), F.countDistinct("batch_id").alias("batches")
    )


def upload_batch_report(requests: DataFrame) -> DataFrame:
    """Per request batch: files, verdict counts, accepted bytes and whether all passed."""
    rows = validate_uploads(requests)
    out = rows.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("reject_reason") == "invalid_label").alias("invalid_label"),
        F.count_if(F.col("reject_reason") == "not_wav").alias("not_wav"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"),
    )
    return out.withColumn("all_accepted", F.col("accepted") == F.col("files"))


def repeated_uploads(requests: DataFrame) -> DataFrame:
    """Stored paths accepted two or more times, and which attempt holds the file."""
    rows = validate_uploads(requests).where("accepted")
    out = rows.groupBy("stored_path").agg(
        F.first("label").alias("label"),
        F.first(base_name("filename")).alias("name"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("upload_id").alias("first_upload_id"),
        F.max("upload_id").alias("last_upload_id"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.max_by("upload_id", F.struct("received_at", "upload_id")).alias("kept_upload_id"),
    )
    return out.where(F.col("attempts") >= 2)


def upload_log_rows(ingested: DataFrame) -> DataFrame:
    """The upload-log form of accepted attempts: (label, filepath)."""
    return ingested.where("accepted").select("label", F.col("stored_path").alias("filepath"), "upload_id")


def quarantine_rows(ingested: DataFrame) -> DataFrame:
    """Rejected attempts with their reason."""
    return ingested.where(~F.col("accepted"))


# Reference SQL (DuckDB, tables registered as views under their names).
_LABELS = ", ".join(f"'{c}'" for c in CLASSES)
_BASE = "regexp_extract(filename, '([^/\\\\]*)$', 1)"

INGESTED_CTE = f"""
ing AS (SELECT upload_id, batch_id, received_at, label, filename, size_bytes,
          CASE WHEN label IS NULL OR label NOT IN ({_LABELS}) THEN 'invalid_label'
               WHEN NOT suffix(lower(filename), '.wav') THEN 'not_wav' END AS reject_reason
        FROM upload_requests),
ingested AS (SELECT upload_id, batch_id, received_at, label, filename, size_bytes,
               reject_reason IS NULL AS accepted, reject_reason,
               CASE WHEN reject_reason IS NULL THEN 'uploads/' || label || '/' || {_BASE} END AS stored_path,
               {_BASE} AS name
             FROM ing),
present AS (SELECT * FROM ingested WHERE accepted
            AND '{DEFAULT_ROOT}/' || stored_path IN (SELECT path FROM clip_files))
"""

INGEST_UPLOADS_SQL = f"""
WITH {INGESTED_CTE}
SELECT upload_id, batch_id, received_at, label, filename, accepted, reject_reason, stored_path FROM ingested
"""

LATEST_UPLOADS_SQL = f"""
WITH {INGESTED_CTE}
SELECT label, name, arg_max(upload_id, (received_at, upload_id)) AS upload_id, max(received_at) AS received_at,
       arg_max(stored_path, (received_at, upload_id)) AS stored_path, count(*) AS uploads
FROM present GROUP BY label, name
"""

UPLOAD_COUNTS_SQL = f"""
WITH {INGESTED_CTE}
SELECT label, count(*) AS uploads, count(DISTINCT batch_id) AS batches FROM ingested WHERE accepted GROUP BY label
UNION ALL
SELECT NULL, count(*), count(DISTINCT batch_id) FROM ingested WHERE accepted
"""

UPLOAD_BATCH_REPORT_SQL = f"""
WITH {INGESTED_CTE}
SELECT batch_id, min(received_at) AS received_at, count(*) AS files, count_if(accepted) AS accepted,
       count(*) FILTER (WHERE reject_reason = 'invalid_label') AS invalid_label,
       count(*) FILTER (WHERE reject_reason = 'not_wav') AS not_wav,
       coalesce(sum(CASE WHEN accepted THEN size_bytes END), 0)::BIGINT AS bytes,
       count_if(accepted) = count(*) AS all_accepted
FROM ingested GROUP BY batch_id
"""

REPEATED_UPLOADS_SQL = f"""
WITH {INGESTED_CTE}
SELECT stored_path, any_value(label) AS label, any_value(name) AS name, count(*) AS attempts,
       min(upload_id) AS first_upload_id, max(upload_id) AS last_upload_id,
       min(received_at) AS first_at, max(received_at) AS last_at,
       arg_max(upload_id, (received_at, upload_id)) AS kept_upload_id
FROM ingested WHERE accepted GROUP BY stored_path HAVING count(*) >= 2
"""
