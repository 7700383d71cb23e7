import pytest
from table_checks import assert_matches_sql, data_dir, rows_of
from pyspark.sql import functions as F

from clipframe.operators import catalog as cat
from clipframe.operators import uploads as up
from clipframe.plans import curation as job

CASES = [
    (job.curate_manifest, cat.CURATE_MANIFEST_SQL),
    (job.clean_catalog, cat.CLEAN_CATALOG_SQL),
    (job.validate_catalog, cat.VALIDATE_CATALOG_SQL),
    (job.mapped_catalog, cat.MAPPED_CATALOG_SQL),
    (job.category_map_conflicts, cat.CATEGORY_MAP_CONFLICTS_SQL),
    (job.list_audio_files, cat.LIST_AUDIO_FILES_SQL),
    (job.missing_clips, cat.MISSING_CLIPS_SQL),
    (job.orphan_clips, cat.ORPHAN_CLIPS_SQL),
    (job.label_index, cat.LABEL_INDEX_SQL),
    (job.split_by_fold, cat.SPLIT_BY_FOLD_SQL),
    (job.class_distribution, cat.CLASS_DISTRIBUTION_SQL),
    (job.split_distribution, cat.SPLIT_DISTRIBUTION_SQL),
    (job.ingest_uploads, up.INGEST_UPLOADS_SQL),
    (job.latest_uploads, up.LATEST_UPLOADS_SQL),
    (job.upload_counts, up.UPLOAD_COUNTS_SQL),
    (job.upload_batch_report, up.UPLOAD_BATCH_REPORT_SQL),
    (job.repeated_uploads, up.REPEATED_UPLOADS_SQL),
    (job.dataset_overview, cat.DATASET_OVERVIEW_SQL),
    (job.merge_uploads, cat.MERGE_UPLOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


def test_fold_distribution_in_fold_order(spark, folder):
    assert_matches_sql(job.fold_distribution(spark, folder), folder, cat.FOLD_DISTRIBUTION_SQL, ordered=True)


def test_stratified_split_quotas(spark):
    rows = [(f"c{i}.wav", lab) for lab, n in (("a", 80), ("b", 120), ("c", 80), ("d", 120)) for i in range(n)]
    rows = [(f"{lab}-{f}", lab) for f, lab in rows]
    m = spark.createDataFrame(rows, "filename string, label string")
    s = cat.split_stratified(m)
    counts = dict(rows_of(s.where("split = 'test'").groupBy("label").count()))
    assert counts == {"a": 16, "b": 24, "c": 16, "d": 24}
    assert s.count() == 400
    # the choice depends only on the rows, not on how they are partitioned
    again = cat.split_stratified(m.repartition(7))
    assert sorted(rows_of(s)) == sorted(rows_of(again))


def test_stratified_remainder_ties_go_to_first_label(spark):
    rows = [(f"{lab}{i}", lab) for lab, n in (("b", 2), ("a", 2), ("c", 3)) for i in range(n)]
    s = cat.split_stratified(spark.createDataFrame(rows, "filename string, label string"))
    test = dict(rows_of(s.where("split = 'test'").groupBy("label").count()))
    # ceil(0.2 * 7) = 2 test rows; remainders 4/7, 4/7, 6/7 -> c then a
    assert test == {"a": 1, "c": 1}


def test_single_row_class_fails(spark):
    m = spark.createDataFrame([("x1", "a"), ("x2", "a"), ("y1", "b")], "filename string, label string")
    with pytest.raises(Exception):
        cat.split_stratified(m).collect()


def test_class_weights_known_answer(spark):
    rows = [(f"{lab}{i}", lab) for lab, n in (("electrical_fault", 64), ("fluid_leak", 96),
                                                ("mechanical_fault", 64), ("normal_operation", 96)) for i in range(n)]
    m = spark.createDataFrame(rows, "filename string, label string")
    split = m.withColumn("split", F.lit("train"))
    w = {r[0]: r[3] for r in cat.class_weights(m, split, boost=1.0).collect()}
    assert w == pytest.approx({"electrical_fault": 1.25, "fluid_leak": 0.833333, "mechanical_fault": 1.25,
                               "normal_operation": 0.833333}, rel=1e-5)
    boosted = {r[0]: r[3] for r in cat.class_weights(m, split).collect()}
    assert boosted["fluid_leak"] == pytest.approx(0.833333 * 1.33, rel=1e-5)


def test_store_curated_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.01")
    store = str(tmp_path / "curated")
    first = job.store_curated_clips(spark, folder, store)
    n = first.count()
    assert n == job.curate_manifest(spark, folder).count()
    second = job.store_curated_clips(spark, folder, store)
    assert second.count() == 0
