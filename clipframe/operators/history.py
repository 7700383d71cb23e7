"""Training-history analytics: best epochs, stop and plateau replays, long form.

History lines can be re-sent; rows alike in (run_id, epoch) are the same line,
so every operator starts from ``dedupe_history``. Per-run work is keyed by
run_id, which spreads evenly (a run holds at most 100 epochs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("loss", "accuracy", "precision", "recall", "f1")

HISTORY_COLUMNS = [
    "run_id", "epoch", "logged_at",
    "train_loss", "train_accuracy", "train_precision", "train_recall", "train_f1",
    "val_loss", "val_accuracy", "val_precision", "val_recall", "val_f1", "lr",
]


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch); exact re-sent lines appear once."""
    return history.dropDuplicates(["run_id", "epoch"]).select(*HISTORY_COLUMNS)


def _run_order() -> Window:
    return Window.partitionBy("run_id").orderBy("epoch")


def best_epoch_rows(history: DataFrame) -> DataFrame:
    """Per run, the row with the highest val_f1, the earliest epoch on a tie (an aggregate, no sort)."""
    h = dedupe_history(history)
    best = F.max_by(F.struct(*[c for c in HISTORY_COLUMNS if c != "run_id"]), F.struct("val_f1", -F.col("epoch")))
    return h.groupBy("run_id").agg(best.alias("b")).select("run_id", "b.*")


def best_epoch(history: DataFrame) -> DataFrame:
    b = best_epoch_rows(history)
    return b.select(
        "run_id", "epoch", "val_f1", "val_accuracy", "val_precision", "val_recall", "val_loss",
        "train_accuracy", "train_f1", "train_loss", "lr",
    )


def generalization_gap(history: DataFrame) -> DataFrame:
    """Train minus validation accuracy at the best epoch, graded."""
    b = best_epoch_rows(history).withColumn("gap", F.col("train_accuracy") - F.col("val_accuracy"))
    grade = F.when(F.col("gap") < 0.1, "excellent").when(F.col("gap") < 0.2, "good").otherwise("possible_overfitting")
    return b.select("run_id", "epoch", "train_accuracy", "val_accuracy", "gap", grade.alias("grade"))


def early_stopping_trace(history: DataFrame, patience: int = 12) -> DataFrame:
    """Replay checkpoint-on-strict-improvement and the patience stop rule per run."""
    h = dedupe_history(history).select("run_id", "epoch", "val_f1")
    before = _run_order().rowsBetween(Window.unboundedPreceding, -1)
    upto = _run_order().rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("_prev", F.coalesce(F.max("val_f1").over(before), F.lit(-1.0)))
    h = h.withColumn("improved", F.col("val_f1") > F.col("_prev"))
    h = h.withColumn("_rn", F.row_number().over(_run_order()))
    h = h.withColumn("_last", F.coalesce(F.max(F.when(F.col("improved"), F.col("_rn"))).over(upto), F.lit(0)))
    since = (F.col("_rn") - F.col("_last")).cast("int")
    best = F.when(F.col("improved"), F.col("val_f1")).otherwise(F.col("_prev"))
    return h.select(
        "run_id", "epoch", "improved", best.alias("best_so_far"), since.alias("epochs_since_best"),
        (since == patience).alias("stop_due"),
    )


def plateau_schedule(history: DataFrame, factor: float = 0.5, patience: int = 5, threshold: float = 1e-4) -> DataFrame:
    """Replay the reduce-on-plateau rule (mode max, relative threshold) and compare with the logged rate.

    The rule carries state (best, bad-epoch count, current rate) from epoch to
    epoch, so each run's sorted epochs are folded with ``aggregate``.
    """
    h = dedupe_history(history).select("run_id", "epoch", "val_f1", "lr")
    runs = h.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", "val_f1", "lr"))).alias("e"))
    init = F.struct(
        F.col("e")[0]["lr"].alias("rate"),
        F.lit(float("-inf")).alias("best"),
        F.lit(0).alias("bad"),
        F.array().cast("array<struct<epoch:int,expected_lr:double,lr:double,halved:boolean>>").alias("out"),
    )

    def step(acc, x):
        better = x["val_f1"] > acc["best"] * F.lit(1.0 + threshold)
        bad = F.when(better, F.lit(0)).otherwise(acc["bad"] + 1)
        new_rate = acc["rate"] * F.lit(factor)
        halve = ~better & (bad > patience) & ((acc["rate"] - new_rate) > F.lit(1e-8))
        reset = ~better & (bad > patience)
        rate = F.when(halve, new_rate).otherwise(acc["rate"])
        row = F.struct(x["epoch"].alias("epoch"), rate.alias("expected_lr"), x["lr"].alias("lr"), halve.alias("halved"))
        return F.struct(
            rate.alias("rate"),
            F.when(better, x["val_f1"]).otherwise(acc["best"]).alias("best"),
            F.when(reset, F.lit(0)).otherwise(bad).alias("bad"),
            F.concat(acc["out"], F.array(row)).alias("out"),
        )

    out = runs.select("run_id", F.inline(F.aggregate("e", init, step)["out"]))
    matches = F.abs(F.col("expected_lr") - F.col("lr")) <= F.lit(1e-12) * F.abs(F.col("lr"))
    return out.select("run_id", "epoch", "expected_lr", "lr", "halved", matches.alias("matches"))


def metric_table(history: DataFrame) -> DataFrame:
    """Long form: one row per (run_id, epoch, metric) with train and validation values."""
    h = dedupe_history(history)
    pairs = ", ".join(f"'{m}', train_{m}, val_{m}" for m in METRICS)
    return h.select("run_id", "epoch", F.expr(f"stack({len(METRICS)}, {pairs}) AS (metric, train, validation)"))


def recent_epochs(history: DataFrame, n: int = 5) -> DataFrame:
    """The n largest epochs of each run, newest last."""
    h = dedupe_history(history)
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("epoch")))
    return h.withColumn("_r", rank).where(F.col("_r") <= n).select(
        "run_id", "epoch", "logged_at", "train_loss", "train_accuracy", "train_f1",
        "val_loss", "val_accuracy", "val_f1", "lr",
    )


def training_run_summary(history: DataFrame, versions: DataFrame, patience: int = 12) -> DataFrame:
    """Epochs, best epoch, final rate, stop rule and published version per run."""
    h = dedupe_history(history).select("run_id", "epoch", "val_f1", "lr")
    before = _run_order().rowsBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("_improved", F.col("val_f1") > F.coalesce(F.max("val_f1").over(before), F.lit(float("-inf"))))
    per_run = h.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.max_by(F.struct("epoch", "val_f1"), F.struct("val_f1", -F.col("epoch"))).alias("_b"),
        F.max_by("lr", "epoch").alias("final_lr"),
        F.collect_list(F.when(F.col("_improved"), F.col("epoch"))).alias("_imp"),
    )
    recent = F.exists("_imp", lambda e: e >= F.col("last_epoch") - (patience - 1))
    hit = (F.col("epochs") >= patience + 1) & ~recent
    pub = versions.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.max("version").alias("published_version"))
    return per_run.join(pub, "run_id", "left").select(
        "run_id", "epochs", "last_epoch", F.col("_b.epoch").alias("best_epoch"), F.col("_b.val_f1").alias("best_val_f1"),
        "final_lr", hit.alias("patience_hit"), "published_version",
    )


# Reference SQL (DuckDB, tables registered as views under their names).
HISTORY_CTE = "h AS (SELECT DISTINCT * FROM epoch_history)"

BEST_CTE = f"""{HISTORY_CTE},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, epoch) AS rn FROM h)
      WHERE rn = 1)"""

BEST_EPOCH_SQL = f"""
WITH {BEST_CTE}
SELECT run_id, epoch, val_f1, val_accuracy, val_precision, val_recall, val_loss,
       train_accuracy, train_f1, train_loss, lr FROM b
"""

GENERALIZATION_GAP_SQL = f"""
WITH {BEST_CTE}
SELECT run_id, epoch, train_accuracy, val_accuracy, train_accuracy - val_accuracy AS gap,
       CASE WHEN train_accuracy - val_accuracy < 0.1 THEN 'excellent'
            WHEN train_accuracy - val_accuracy < 0.2 THEN 'good' ELSE 'possible_overfitting' END AS grade
FROM b
"""

EARLY_STOPPING_TRACE_SQL = f"""
WITH {HISTORY_CTE},
p AS (SELECT run_id, epoch, val_f1,
        coalesce(max(val_f1) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS prev,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn FROM h),
q AS (SELECT *, val_f1 > prev AS improved FROM p),
r AS (SELECT *, coalesce(max(CASE WHEN improved THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last FROM q)
SELECT run_id, epoch, improved, CASE WHEN improved THEN val_f1 ELSE prev END AS best_so_far,
       (rn - last)::INTEGER AS epochs_since_best, rn - last = 12 AS stop_due FROM r
"""

METRIC_TABLE_SQL = f"""
WITH {HISTORY_CTE}
SELECT run_id, epoch, 'loss' AS metric, train_loss AS train, val_loss AS validation FROM h
UNION ALL SELECT run_id, epoch, 'accuracy', train_accuracy, val_accuracy FROM h
UNION ALL SELECT run_id, epoch, 'precision', train_precision, val_precision FROM h
UNION ALL SELECT run_id, epoch, 'recall', train_recall, val_recall FROM h
UNION ALL SELECT run_id, epoch, 'f1', train_f1, val_f1 FROM h
"""

RECENT_EPOCHS_SQL = f"""
WITH {HISTORY_CTE}
SELECT run_id, epoch, logged_at, train_loss, train_accuracy, train_f1, val_loss, val_accuracy, val_f1, lr
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS r FROM h) WHERE r <= 5
"""

RECORD_EPOCH_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM h"

TRAINING_RUN_SUMMARY_SQL = f"""
WITH {BEST_CTE},
i AS (SELECT run_id, epoch, val_f1 > coalesce(max(val_f1) OVER (PARTITION BY run_id ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-infinity'::DOUBLE) AS improved FROM h),
s AS (SELECT run_id, count(*)::INTEGER AS epochs, max(epoch) AS last_epoch, arg_max(lr, epoch) AS final_lr
      FROM h GROUP BY run_id),
t AS (SELECT s.*, NOT EXISTS (SELECT 1 FROM i WHERE i.run_id = s.run_id AND i.improved AND i.epoch >= s.last_epoch - 11)
        AS quiet FROM s)
SELECT t.run_id, t.epochs, t.last_epoch, b.epoch AS best_epoch, b.val_f1 AS best_val_f1, t.final_lr,
       t.epochs >= 13 AND t.quiet AS patience_hit,
       (SELECT max(version) FROM model_versions v WHERE v.run_id = t.run_id) AS published_version
FROM t JOIN b USING (run_id)
"""
