"""Curation of the source catalog into a labelled clip manifest, and its splits.

The catalog names clips and their source category; a category map turns
categories into the four machine conditions; the storage listing says which
audio exists. All steps are joins and aggregates on metadata only, so the
audio bytes of ``clip_files`` are never read here (Parquet prunes them).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.config import BOOSTED_CLASS, CLASS_BOOST, DEFAULT_ROOT
from clipframe.functions.columns import is_wav, keyed_hash32, last_segment, normalise_category
from clipframe.operators.ranking import mark_smallest


def _map(category_map: DataFrame, map_name: str) -> DataFrame:
    return category_map.where(F.col("map_name") == map_name).select("category", "label")


def clean_catalog(catalog: DataFrame, category_map: DataFrame) -> DataFrame:
    """One tidy row per clip with the normalised category and its primary class."""
    rows = catalog.distinct().withColumn("category", normalise_category("category"))
    return rows.join(_map(category_map, "primary"), "category", "left").select(
        "filename", "fold", "target", "category", "src_file", "take", "is_core", "label"
    )


def validate_catalog(catalog: DataFrame, category_map: DataFrame) -> DataFrame:
    """Distinct catalog rows with at least one problem, and the sorted list of problems."""
    rows = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("_norm", normalise_category("category"))
    primary = _map(category_map, "primary").select(F.col("category").alias("_norm"), F.lit(True).alias("_mapped"))
    rows = rows.join(primary, "_norm", "left")
    lead = F.regexp_extract("filename", r"^([^-]*)-", 1)
    issues = F.array(
        F.when(F.col("fold").isNull() | ~F.col("fold").between(1, 5), F.lit("bad_fold")),
        F.when(F.col("fold").isNotNull() & (F.col("fold").cast("string") != lead), F.lit("fold_mismatch")),
        F.when(F.col("category").isNull(), F.lit("null_category")),
        F.when(F.col("category").isNotNull() & F.col("_mapped").isNull(), F.lit("unmapped")),
        F.when(F.col("category").isNotNull() & (F.col("category") != F.col("_norm")), F.lit("not_normalised")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    rows = rows.withColumn("issues", F.array_sort(F.array_compact(issues)))
    return rows.where(F.size("issues") > 0).select("filename", "fold", "category", "copies", "issues")


def mapped_catalog(catalog: DataFrame, category_map: DataFrame, map_name: str = "primary") -> DataFrame:
    """Catalog rows (repeats kept) whose normalised category is in the chosen map."""
    m = _map(category_map, map_name).withColumnRenamed("category", "_norm")
    rows = catalog.withColumn("_norm", normalise_category("category"))
    return rows.join(m, "_norm").select("filename", "fold", "target", "category", "label")


def category_map_conflicts(category_map: DataFrame) -> DataFrame:
    """Categories that the primary and secondary maps send to different classes."""
    p = _map(category_map, "primary").withColumnRenamed("label", "primary_label")
    s = _map(category_map, "secondary").withColumnRenamed("label", "secondary_label")
    return p.join(s, "category").where(F.col("primary_label") != F.col("secondary_label")).select(
        "category", "primary_label", "secondary_label"
    )


def _fold_dirs(listing: DataFrame, root: str) -> DataFrame:
    """Distinct first-level folders below root/corpus/ that hold at least one file."""
    prefix = f"{root}/corpus/"
    rest = F.expr(f"substr(path, {len(prefix) + 1})")
    return (
        listing.where(F.col("path").startswith(prefix))
        .select(rest.alias("_rest"))
        .where(F.instr("_rest", "/") > 0)
        .select(F.substring_index("_rest", "/", 1).alias("_dir"))
        .distinct()
    )


def _with_source_path(rows: DataFrame, listing: DataFrame, root: str, out: str) -> DataFrame:
    """Add the expected storage path: the fold folder if it exists, else the flat folder."""
    dirs = _fold_dirs(listing, root)
    rows = rows.withColumn("_dir", F.concat(F.lit("fold"), F.col("fold").cast("string")))
    rows = rows.join(dirs.withColumn("_has", F.lit(True)), "_dir", "left")
    prefix = f"{root}/corpus/"
    path = F.when(
        F.col("_has"), F.concat(F.lit(prefix), F.col("_dir"), F.lit("/"), F.col("filename"))
    ).otherwise(F.concat(F.lit(prefix + "audio/"), F.col("filename")))
    return rows.withColumn(out, path).drop("_dir", "_has")


def _mapped_candidates(catalog: DataFrame, category_map: DataFrame, map_name: str) -> DataFrame:
    rows = catalog.select("filename", "fold", "category").distinct()
    rows = rows.withColumn("category", normalise_category("category"))
    return rows.join(_map(category_map, map_name), "category")


def curate_manifest(
    catalog: DataFrame,
    category_map: DataFrame,
    clip_files: DataFrame,
    map_name: str = "primary",
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """Mapped catalog clips whose audio exists, with label, category, fold and paths."""
    listing = clip_files.select("path")
    rows = _with_source_path(_mapped_candidates(catalog, category_map, map_name), listing, root, "source_path")
    rows = rows.join(listing.withColumnRenamed("path", "source_path"), "source_path", "left_semi")
    return rows.select(
        "filename",
        "source_path",
        F.concat(F.lit("curated/"), F.col("label"), F.lit("/"), F.col("filename")).alias("filepath"),
        "label",
        "category",
        "fold",
    )


def missing_clips(
    catalog: DataFrame, category_map: DataFrame, clip_files: DataFrame, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Mapped catalog clips whose expected audio file is not in storage."""
    listing = clip_files.select("path")
    rows = _with_source_path(_mapped_candidates(catalog, category_map, "primary"), listing, root, "expected_path")
    rows = rows.join(listing.withColumnRenamed("path", "expected_path"), "expected_path", "left_anti")
    return rows.select("filename", "expected_path", "label", "fold")


def list_audio_files(clip_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """WAV files in storage (empty ones included) with their area, fold, label and name."""
    files = clip_files.select("path", "length", "modification_time").where(is_wav("path"))
    corpus = f"{root}/corpus/"
    fold_n = F.regexp_extract("path", "^" + _quote(corpus) + r"fold([0-9]+)/", 1)
    upload_label = F.regexp_extract("path", "^" + _quote(f"{root}/uploads/") + r"([^/]+)/", 1)
    area = (
        F.when(fold_n != "", F.lit("corpus_fold"))
        .when(F.col("path").startswith(corpus + "audio/"), F.lit("corpus_flat"))
        .when(upload_label != "", F.lit("uploads"))
        .otherwise(F.lit("other"))
    )
    files = files.withColumn("area", area)
    return files.select(
        "path",
        "area",
        F.when(F.col("area") == "corpus_fold", fold_n.cast("int")).alias("fold"),
        F.when(F.col("area") == "uploads", upload_label).alias("label"),
        last_segment("path").alias("name"),
        "length",
        "modification_time",
    )


def orphan_clips(clip_files: DataFrame, catalog: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Corpus WAV files whose name no catalog row carries."""
    files = clip_files.select("path", "length").where(F.col("path").startswith(f"{root}/corpus/") & is_wav("path"))
    files = files.withColumn("name", last_segment("path"))
    names = catalog.select(F.col("filename").alias("name"))
    return files.join(names, "name", "left_anti").select("path", "name", "length")


def label_index(manifest: DataFrame) -> DataFrame:
    """Sorted distinct labels numbered from 0."""
    labels = manifest.select("label").distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"))


def split_by_fold(manifest: DataFrame) -> DataFrame:
    """Folds 1-4 train, fold 5 test, anything else (0, 6, null) none."""
    split = F.when(F.col("fold").between(1, 4), "train").when(F.col("fold") == 5, "test").otherwise("none")
    return manifest.select("filename", "label", "fold", split.alias("split"))


def stratified_quota(manifest: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Per label: class size and its test quota (largest remainder of ceil(share x N))."""
    share = Fraction(str(test_share))
    counts = manifest.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy()
    counts = counts.withColumn("_N", F.sum("n").over(whole))
    counts = counts.withColumn("_T", F.expr(f"(_N * {share.numerator} + {share.denominator - 1}) div {share.denominator}"))
    counts = counts.withColumn("_floor", F.expr("(_T * n) div _N")).withColumn("_rem", F.expr("(_T * n) % _N"))
    counts = counts.withColumn("_left", F.col("_T") - F.sum("_floor").over(whole))
    order = Window.orderBy(F.desc("_rem"), "label")
    counts = counts.withColumn("_extra", (F.row_number().over(order) <= F.col("_left")).cast("long"))
    checked = F.when(
        F.col("n") == 1, F.raise_error(F.concat(F.lit("class with a single row: "), F.col("label")))
    ).otherwise(F.col("_floor") + F.col("_extra"))
    return counts.select("label", "n", checked.cast("long").alias("quota"))


def split_stratified(manifest: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded, exact stratified train/test split that keeps class proportions.

    Rows are ordered within their class by a keyed hash of (seed, filename),
    so the choice depends only on the seed and the rows. A class with a single row cannot be split:
    that is an error, raised before anything is returned.
    """
    alone = manifest.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where("n = 1").orderBy("label").first()
    if alone:
        raise ValueError(f"class with a single row: {alone['label']}")
    rows = manifest.select("filename", "label").withColumn("_h", keyed_hash32(F.lit(seed), F.lit("split"), "filename"))
    marked = mark_smallest(rows, "label", "_h", "filename", stratified_quota(manifest, test_share))
    split = F.when(F.col("selected"), "test").otherwise("train")
    return marked.select("filename", "label", split.alias("split"))


def class_weights(
    manifest: DataFrame,
    split: DataFrame,
    boosted: str = BOOSTED_CLASS,
    boost: float = CLASS_BOOST,
) -> DataFrame:
    """N / (K x n_c) over the training rows, the boosted class multiplied by ``boost``."""
    labels = label_index(manifest)
    train = split.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("train_count"))
    rows = labels.join(train, "label", "left").withColumn("train_count", F.coalesce("train_count", F.lit(0)).cast("long"))
    whole = Window.partitionBy()
    n_total = F.sum("train_count").over(whole)
    k = F.count(F.lit(1)).over(whole)
    base = F.try_divide(n_total.cast("double"), (k * F.col("train_count")).cast("double"))
    factor = F.when((F.col("label") == boosted) & F.lit(boost > 1.0), F.lit(float(boost))).otherwise(F.lit(1.0))
    weight = F.when(F.col("train_count") > 0, base * factor)
    return rows.select("label", "label_id", "train_count", weight.alias("weight"))


def class_distribution(manifest: DataFrame) -> DataFrame:
    counts = manifest.groupBy("label").agg(F.count(F.lit(1)).alias("clips"))
    return counts.withColumn("share", F.col("clips") / F.sum("clips").over(Window.partitionBy()))


def split_distribution(splits: DataFrame) -> DataFrame:
    counts = splits.groupBy("split", "label").agg(F.count(F.lit(1)).alias("clips"))
    return counts.withColumn("share", F.col("clips") / F.sum("clips").over(Window.partitionBy("split")))


def fold_distribution(manifest: DataFrame) -> DataFrame:
    out = manifest.groupBy("fold").agg(F.count(F.lit(1)).alias("clips"), F.countDistinct("label").alias("labels"))
    return out.orderBy(F.asc_nulls_first("fold"))


def dataset_overview(manifest: DataFrame, present_uploads: DataFrame) -> DataFrame:
    """Totals of the curated set and its fold split, plus stored accepted uploads.

    One aggregate over the union of manifest rows and upload rows, so no join.
    """
    split = split_by_fold(manifest)
    rows = split.select(F.lit("clip").alias("_kind"), "label", "split").unionByName(
        present_uploads.select(F.lit("upload").alias("_kind"), F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("split"))
    )
    clip = F.col("_kind") == "clip"
    agg = rows.agg(
        F.count_if(clip).alias("total_clips"),
        F.countDistinct(F.when(clip, F.col("label"))).alias("classes"),
        F.count_if(clip & (F.col("split") == "train")).alias("train_clips"),
        F.count_if(clip & (F.col("split") == "test")).alias("test_clips"),
        F.count_if(clip & (F.col("split") == "none")).alias("other_clips"),
        F.count_if(F.col("_kind") == "upload").alias("uploads"),
    )
    total = F.col("total_clips").cast("double")
    return agg.select(
        "total_clips", "classes", "train_clips", "test_clips", "other_clips",
        F.try_divide(F.col("train_clips").cast("double"), total).alias("train_share"),
        F.try_divide(F.col("test_clips").cast("double"), total).alias("test_share"),
        "uploads",
    )


def _quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + s + "\\E"


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the curation queries return with the default root and primary map.
_CORPUS = f"{DEFAULT_ROOT}/corpus/"
_NORM = "replace(lower(trim(category)), ' ', '_')"

MANIFEST_CTE = f"""
cat AS (SELECT DISTINCT filename, fold, {_NORM} AS category FROM sound_catalog),
pm AS (SELECT category, label FROM category_map WHERE map_name = 'primary'),
dirs AS (SELECT DISTINCT split_part(substr(path, {len(_CORPUS) + 1}), '/', 1) AS d FROM clip_files
         WHERE starts_with(path, '{_CORPUS}') AND strpos(substr(path, {len(_CORPUS) + 1}), '/') > 0),
cand AS (SELECT c.filename, c.fold, c.category, pm.label,
           CASE WHEN dd.d IS NOT NULL THEN '{_CORPUS}fold' || c.fold::VARCHAR || '/' || c.filename
                ELSE '{_CORPUS}audio/' || c.filename END AS source_path
         FROM cat c JOIN pm USING (category) LEFT JOIN dirs dd ON dd.d = 'fold' || c.fold::VARCHAR),
manifest AS (SELECT filename, source_path, 'curated/' || label || '/' || filename AS filepath, label, category, fold
             FROM cand WHERE source_path IN (SELECT path FROM clip_files))
"""

CURATE_MANIFEST_SQL = f"WITH {MANIFEST_CTE} SELECT * FROM manifest"

CLEAN_CATALOG_SQL = f"""
SELECT s.filename, s.fold, s.target, s.category, s.src_file, s.take, s.is_core, pm.label
FROM (SELECT DISTINCT filename, fold, target, {_NORM} AS category, src_file, take, is_core FROM sound_catalog) s
LEFT JOIN (SELECT category, label FROM category_map WHERE map_name = 'primary') pm USING (category)
"""

VALIDATE_CATALOG_SQL = f"""
WITH g AS (SELECT filename, fold, target, category, src_file, take, is_core, count(*) AS copies
           FROM sound_catalog GROUP BY ALL),
pm AS (SELECT category AS norm FROM category_map WHERE map_name = 'primary'),
i AS (SELECT g.*, list_sort(list_filter([
        CASE WHEN fold IS NULL OR fold < 1 OR fold > 5 THEN 'bad_fold' END,
        CASE WHEN fold IS NOT NULL AND fold::VARCHAR <> regexp_extract(filename, '^([^-]*)-', 1) THEN 'fold_mismatch' END,
        CASE WHEN category IS NULL THEN 'null_category' END,
        CASE WHEN category IS NOT NULL AND {_NORM} NOT IN (SELECT norm FROM pm) THEN 'unmapped' END,
        CASE WHEN category IS NOT NULL AND category <> {_NORM} THEN 'not_normalised' END,
        CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS issues FROM g)
SELECT filename, fold, category, copies, issues FROM i WHERE len(issues) > 0
"""

MAPPED_CATALOG_SQL = f"""
SELECT s.filename, s.fold, s.target, s.category, pm.label FROM sound_catalog s
JOIN (SELECT category, label FROM category_map WHERE map_name = 'primary') pm
  ON replace(lower(trim(s.category)), ' ', '_') = pm.category
"""

CATEGORY_MAP_CONFLICTS_SQL = """
SELECT p.category, p.label AS primary_label, s.label AS secondary_label
FROM category_map p JOIN category_map s ON p.category = s.category
WHERE p.map_name = 'primary' AND s.map_name = 'secondary' AND p.label <> s.label
"""

LIST_AUDIO_FILES_SQL = f"""
WITH f AS (SELECT path, length, modification_time,
             regexp_extract(path, '^{_CORPUS}fold([0-9]+)/', 1) AS fn,
             regexp_extract(path, '^{DEFAULT_ROOT}/uploads/([^/]+)/', 1) AS ul
           FROM clip_files WHERE suffix(lower(path), '.wav')),
a AS (SELECT *, CASE WHEN fn <> '' THEN 'corpus_fold'
                     WHEN starts_with(path, '{_CORPUS}audio/') THEN 'corpus_flat'
                     WHEN ul <> '' THEN 'uploads' ELSE 'other' END AS area FROM f)
SELECT path, area, CASE WHEN area = 'corpus_fold' THEN fn::INTEGER END AS fold,
       CASE WHEN area = 'uploads' THEN ul END AS label,
       regexp_extract(path, '([^/]*)$', 1) AS name, length, modification_time
FROM a
"""

MISSING_CLIPS_SQL = f"""
WITH {MANIFEST_CTE}
SELECT filename, source_path AS expected_path, label, fold FROM cand
WHERE source_path NOT IN (SELECT path FROM clip_files)
"""

ORPHAN_CLIPS_SQL = f"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, length FROM clip_files
WHERE starts_with(path, '{_CORPUS}') AND suffix(lower(path), '.wav')
  AND regexp_extract(path, '([^/]*)$', 1) NOT IN (SELECT filename FROM sound_catalog)
"""

LABEL_INDEX_SQL = f"""
WITH {MANIFEST_CTE}
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
FROM (SELECT DISTINCT label FROM manifest)
"""

SPLIT_BY_FOLD_SQL = f"""
WITH {MANIFEST_CTE}
SELECT filename, label, fold,
       CASE WHEN fold BETWEEN 1 AND 4 THEN 'train' WHEN fold = 5 THEN 'test' ELSE 'none' END AS split
FROM manifest
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {MANIFEST_CTE}
SELECT label, count(*) AS clips, count(*) / sum(count(*)) OVER () AS share FROM manifest GROUP BY label
"""

SPLIT_DISTRIBUTION_SQL = f"""
WITH {MANIFEST_CTE},
s AS (SELECT label, CASE WHEN fold BETWEEN 1 AND 4 THEN 'train' WHEN fold = 5 THEN 'test' ELSE 'none' END AS split
      FROM manifest)
SELECT split, label, count(*) AS clips, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s GROUP BY split, label
"""

FOLD_DISTRIBUTION_SQL = f"""
WITH {MANIFEST_CTE}
SELECT fold, count(*) AS clips, count(DISTINCT label) AS labels FROM manifest GROUP BY fold
ORDER BY fold NULLS FIRST
"""

_UPLOAD_LABELS = "'electrical_fault', 'fluid_leak', 'mechanical_fault', 'normal_operation'"
_UPLOAD_BASE = "regexp_extract(filename, '([^/\\\\]*)$', 1)"
_PRESENT_CTE = f"""
acc AS (SELECT * FROM upload_requests WHERE label IN ({_UPLOAD_LABELS}) AND suffix(lower(filename), '.wav')),
present AS (SELECT * FROM acc
            WHERE '{DEFAULT_ROOT}/uploads/' || label || '/' || {_UPLOAD_BASE} IN (SELECT path FROM clip_files))
"""

DATASET_OVERVIEW_SQL = f"""
WITH {MANIFEST_CTE}, {_PRESENT_CTE},
s AS (SELECT label, CASE WHEN fold BETWEEN 1 AND 4 THEN 'train' WHEN fold = 5 THEN 'test' ELSE 'none' END AS split
      FROM manifest)
SELECT count(*) AS total_clips, count(DISTINCT label) AS classes,
       count(*) FILTER (WHERE split = 'train') AS train_clips, count(*) FILTER (WHERE split = 'test') AS test_clips,
       count(*) FILTER (WHERE split = 'none') AS other_clips,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE split = 'train')) / count(*) END AS train_share,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE split = 'test')) / count(*) END AS test_share,
       (SELECT count(*) FROM present) AS uploads
FROM s
"""

MERGE_UPLOADS_SQL = f"""
WITH {MANIFEST_CTE}, {_PRESENT_CTE}
SELECT filepath, label, category, fold, 'corpus' AS origin FROM manifest
UNION ALL
SELECT 'curated/' || label || '/' || {_UPLOAD_BASE}, label, 'uploaded', 0, 'upload' FROM present
"""
