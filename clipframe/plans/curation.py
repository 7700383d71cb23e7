"""Curation jobs over an audio-lake folder: catalog checks, manifest, splits, uploads.

Each job takes a session and the folder holding the lake's tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.config import DEFAULT_ROOT
from clipframe.operators import catalog as cat
from clipframe.operators import uploads as up
from clipframe.session import work_dir
from clipframe.sources import sinks
from clipframe.sources.tables import Tables


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.curate_manifest(t.sound_catalog, t.category_map, t.clip_files)


def curate_manifest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The curated manifest, also written as CSV with a header and stored per label (under ``out``, or a
    fresh folder below the checkpoint folder)."""
    m = manifest(spark, folder)
    out = out or work_dir(spark, "curate-manifest")
    sinks.write_manifest_csv(m, f"{out}/manifest_csv")
    sinks.store_curated(m, Tables(spark, folder).clip_files, f"{out}/curated")
    return m


def store_curated_clips(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add manifest clips to a per-label store (a fresh one unless given) and return what was added."""
    store = store or f"{work_dir(spark, 'curated-store')}/curated"
    added = sinks.store_curated(manifest(spark, folder), Tables(spark, folder).clip_files, store)
    return added.select("filepath", "label", "length", "content")


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.clean_catalog(t.sound_catalog, t.category_map)


def validate_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalog rows with problems, also written to a quarantine folder."""
    t = Tables(spark, folder)
    bad = cat.validate_catalog(t.sound_catalog, t.category_map)
    out = out or work_dir(spark, "validate-catalog")
    sinks.write_quarantine(bad, f"{out}/catalog_quarantine")
    return bad


def mapped_catalog(spark: SparkSession, folder: str, map_name: str = "primary") -> DataFrame:
    t = Tables(spark, folder)
    return cat.mapped_catalog(t.sound_catalog, t.category_map, map_name)


def category_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.category_map_conflicts(Tables(spark, folder).category_map)


def list_audio_files(spark: SparkSession, folder: str) -> DataFrame:
    return cat.list_audio_files(Tables(spark, folder).clip_files)


def missing_clips(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.missing_clips(t.sound_catalog, t.category_map, t.clip_files)


def orphan_clips(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.orphan_clips(t.clip_files, t.sound_catalog)


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    return cat.label_index(manifest(spark, folder))


def split_by_fold(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    m = manifest(spark, folder)
    s = cat.split_by_fold(m)
    out = out or work_dir(spark, "split-by-fold")
    clips = m.select("filename", "source_path").join(
        Tables(spark, folder).clip_files.select(F.col("path").alias("source_path"), "content"), "source_path"
    )
    sinks.store_splits(s, clips, f"{out}/fold_splits")
    return s


def split_stratified(spark: SparkSession, folder: str, seed: int = 42, out: str | None = None) -> DataFrame:
    m = manifest(spark, folder)
    s = cat.split_stratified(m, seed=seed)
    out = out or work_dir(spark, "split-stratified")
    full = m.join(s.select("filename", "split"), "filename")
    sinks.write_manifest_csv(full.where("split = 'train'").drop("split"), f"{out}/train_manifest")
    sinks.write_manifest_csv(full.where("split = 'test'").drop("split"), f"{out}/test_manifest")
    clips = m.select("filename", "source_path").join(
        Tables(spark, folder).clip_files.select(F.col("path").alias("source_path"), "content"), "source_path"
    )
    sinks.store_splits(s, clips, f"{out}/splits")
    return s


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    m = manifest(spark, folder)
    return cat.class_weights(m, cat.split_stratified(m))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return cat.class_distribution(manifest(spark, folder))


def split_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return cat.split_distribution(cat.split_by_fold(manifest(spark, folder)))


def fold_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return cat.fold_distribution(manifest(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.dataset_overview(manifest(spark, folder), up.present_uploads(t.upload_requests, t.clip_files))


def ingest_uploads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upload verdicts; accepted rows are appended to the upload log and their files stored under their
    label, rejected rows quarantined (under ``out``, or a fresh folder below the checkpoint folder)."""
    t = Tables(spark, folder)
    ingested = up.ingest_uploads(t.upload_requests)
    out = out or work_dir(spark, "ingest-uploads")
    sinks.append_upload_log(up.upload_log_rows(ingested), f"{out}/upload_log")
    sinks.append_quarantine(up.quarantine_rows(ingested), f"{out}/upload_quarantine")
    sinks.store_uploaded_files(ingested.where("accepted"), t.clip_files, DEFAULT_ROOT, f"{out}/uploads")
    return ingested


def merge_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return up.merge_uploads(manifest(spark, folder), t.upload_requests, t.clip_files)


def latest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return up.latest_uploads(t.upload_requests, t.clip_files)


def upload_counts(spark: SparkSession, folder: str) -> DataFrame:
    return up.upload_counts(Tables(spark, folder).upload_requests)


def upload_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    return up.upload_batch_report(Tables(spark, folder).upload_requests)


def repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return up.repeated_uploads(Tables(spark, folder).upload_requests)
