"""Jobs that take in clips from outside the lake: downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.operators import archive
from clipframe.session import ensure_checkpoint_dir, work_dir
from clipframe.sources import sinks
from clipframe.sources.tables import Tables


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archive member, or per unreadable archive, with what is wrong with its archive."""
    index = archive.index_archives(Tables(spark, folder).corpus_archives)
    problems = archive.archive_problems(index).select("archive", "reason")
    return index.join(problems, "archive").select("archive", "member", "size", "packed_size", "reason")


def import_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The clips of all usable archives, with their audio.

    Below ``out`` (a fresh folder unless given) it keeps the store of clips by label, to which only clips are
    added that are not there yet, the manifest as CSV with a header, and what was set aside with the reason:
    whole archives, and clips whose packed bytes are damaged. Such clips are not returned.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, folder)
    out = out or work_dir(spark, "import-archives")
    index = archive.index_archives(t.corpus_archives).checkpoint()
    clips = archive.archived_clips(t.corpus_archives, index, t.category_map).checkpoint()
    new = clips.join(sinks.read_stored(spark, f"{out}/curated", "label string, filename string"), ["label", "filename"], "left_anti")
    # Damaged clips are known only once unpacked, so unpacked clips are saved before they go to the store.
    source = F.concat_ws("!", "archive", "member").alias("source_path")
    unpacked = work_dir(spark, "unpacked")
    archive.extract_members(t.corpus_archives, new).select(source, "length", "content", "error").write.parquet(unpacked)
    files = spark.read.parquet(unpacked)
    manifest = clips.select("filename", source, F.concat_ws("/", F.lit("curated"), "label", "filename").alias("filepath"), "label", "category", "fold", "archive")
    sinks.store_curated(manifest, files.where("error is null").withColumnRenamed("source_path", "path"), f"{out}/curated")
    rejected = archive.archive_problems(index).where("reason is not null").select("archive", F.lit(None).cast("string").alias("filename"), "reason")
    damaged = manifest.join(files.where("error is not null"), "source_path").select("archive", "filename", F.concat(F.lit("damaged: "), "error").alias("reason"))
    sinks.write_quarantine(rejected.union(damaged), f"{out}/rejected")
    stored = spark.read.schema(sinks.CURATED_SCHEMA).parquet(f"{out}/curated").select("label", "filename", "length", "content")
    kept = manifest.join(stored.select("label", "filename"), ["label", "filename"], "left_semi")
    sinks.write_manifest_csv(kept.drop("archive"), f"{out}/manifest")
    return manifest.join(stored, ["label", "filename"]).select("filename", "label", "category", "fold", "archive", "length", "content")
