"""The model registry: which model is current, label-map checks, leaderboard.

The registry is append-only; the current model is the latest published row
(larger version on a tie), found with one ``max_by`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.ordering import global_row_number
from clipframe.operators.history import best_epoch_rows, dedupe_history


def current_version(versions: DataFrame) -> DataFrame:
    """A single row: the registry row with the latest published_at, ties to the larger version.

    Every column is null when the registry is empty.
    """
    latest = F.max_by(F.struct(*versions.columns), F.struct("published_at", "version"))
    return versions.agg(latest.alias("m")).select("m.*")


def current_model(versions: DataFrame) -> DataFrame:
    """The current model's architecture fields, one row per label-map entry."""
    cur = current_version(versions).where(F.col("version").isNotNull())
    return cur.select(
        "version", "best_model", "model_type", "input_dim", "num_classes", "feature_type", "best_f1",
        F.explode_outer("label_map").alias("label", "label_id"),
    )


def label_map_check(versions: DataFrame) -> DataFrame:
    """Per version and label-map entry: whether ids are dense and in sorted label order."""
    by_id = F.array_sort(F.transform(F.map_entries("label_map"), lambda e: F.struct(e["value"].alias("id"), e["key"].alias("label"))))
    v = versions.where(F.size("label_map") > 0).withColumn("_by_id", by_id)
    ids = F.transform("_by_id", lambda x: x["id"])
    labels = F.transform("_by_id", lambda x: x["label"])
    dense = F.when(
        F.col("num_classes") > 0, ids == F.sequence(F.lit(0), F.col("num_classes") - 1)
    ).otherwise(F.size(ids) == 0)
    v = v.select(
        "version", "label_map",
        dense.alias("dense"),
        (labels == F.array_sort(labels)).alias("sorted_order"),
        (F.size("label_map") == F.col("num_classes")).alias("matches_classes"),
    )
    return v.select(
        "version", F.explode("label_map").alias("label", "label_id"), "dense", "sorted_order", "matches_classes"
    ).select("version", "label_id", "label", "dense", "sorted_order", "matches_classes")


def model_leaderboard(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Versions ranked by best F1 (then later publication, then larger version)."""
    runs = dedupe_history(history).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"), F.min_by("lr", "epoch").alias("_first_lr")
    )
    v = versions.join(runs, "run_id", "left")
    # The registry grows with every published model: rank it with a distributed sort, not one window.
    v = global_row_number(v, [F.desc("best_f1"), F.desc("published_at"), F.desc("version")], "_rank")
    return v.select(
        "version", "published_at", "run_id", "best_f1", "weighted_f1", "test_accuracy", "cv_avg_f1",
        "training_samples", F.coalesce("epochs", F.lit(0)).alias("epochs"),
        (F.col("_first_lr") < F.lit(3e-4)).alias("warm_start"), F.col("_rank").cast("int").alias("rank"),
    )


def needs_retraining(versions: DataFrame, history: DataFrame, min_accuracy: float = 0.70) -> DataFrame:
    """One row: retrain when there is no model or its best-F1 epoch is below ``min_accuracy``."""
    cur = current_version(versions).select("version", "run_id")
    best = best_epoch_rows(history).select("run_id", F.col("val_accuracy").alias("best_val_accuracy"))
    row = cur.join(best, "run_id", "left")
    low = F.coalesce(F.col("best_val_accuracy") < F.lit(min_accuracy), F.lit(False))
    retrain = F.col("version").isNull() | low
    reason = F.when(F.col("version").isNull(), "no_model").when(low, "low_accuracy").otherwise("none")
    return row.select("version", "run_id", "best_val_accuracy", retrain.alias("retrain"), reason.alias("reason"))


# Reference SQL (DuckDB, tables registered as views under their names).
CURRENT_CTE = """cur AS (SELECT * FROM model_versions ORDER BY published_at DESC, version DESC LIMIT 1)"""

CURRENT_MODEL_SQL = f"""
WITH {CURRENT_CTE}, e AS (SELECT cur.*, unnest(map_keys(label_map)) AS label, unnest(map_values(label_map)) AS label_id FROM cur)
SELECT version, best_model, model_type, input_dim, num_classes, feature_type, best_f1, label, label_id FROM e
"""

LABEL_MAP_CHECK_SQL = """
WITH e AS (SELECT version, num_classes, unnest(map_keys(label_map)) AS label, unnest(map_values(label_map)) AS label_id
           FROM model_versions WHERE cardinality(label_map) > 0),
v AS (SELECT version, any_value(num_classes) AS k, list(label_id ORDER BY label_id) AS ids,
             list(label ORDER BY label_id, label) AS labels, count(*) AS n FROM e GROUP BY version)
SELECT e.version, e.label_id, e.label,
       v.ids = CASE WHEN v.k > 0 THEN range(0, v.k) ELSE [] END AS dense,
       v.labels = list_sort(v.labels) AS sorted_order, v.n = v.k AS matches_classes
FROM e JOIN v USING (version)
"""

MODEL_LEADERBOARD_SQL = """
WITH h AS (SELECT DISTINCT * FROM epoch_history),
r AS (SELECT run_id, count(*) AS epochs, arg_min(lr, epoch) AS first_lr FROM h GROUP BY run_id)
SELECT v.version, v.published_at, v.run_id, v.best_f1, v.weighted_f1, v.test_accuracy, v.cv_avg_f1,
       v.training_samples, coalesce(r.epochs, 0) AS epochs, r.first_lr < 3e-4 AS warm_start,
       (row_number() OVER (ORDER BY v.best_f1 DESC, v.published_at DESC, v.version DESC))::INTEGER AS rank
FROM model_versions v LEFT JOIN r USING (run_id)
"""

NEEDS_RETRAINING_SQL = f"""
WITH {CURRENT_CTE}, h AS (SELECT DISTINCT * FROM epoch_history),
b AS (SELECT run_id, arg_max(val_accuracy, (val_f1, -epoch)) AS best_val_accuracy FROM h GROUP BY run_id),
one AS (SELECT 1 AS k),
c AS (SELECT cur.version, cur.run_id FROM one LEFT JOIN cur ON true)
SELECT c.version, c.run_id, b.best_val_accuracy,
       c.version IS NULL OR coalesce(b.best_val_accuracy < 0.70, false) AS retrain,
       CASE WHEN c.version IS NULL THEN 'no_model' WHEN b.best_val_accuracy < 0.70 THEN 'low_accuracy' ELSE 'none' END AS reason
FROM c LEFT JOIN b USING (run_id)
"""
