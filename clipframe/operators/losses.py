"""Class-weighted, label-smoothed cross-entropy per batch, as Spark aggregates.

Per row: L = -log softmax(logits) through a log-sum-exp; numerator
(1-e) w[y] L[y] + (e/K) sum_c w[c] L[c] and denominator w[y]. A batch's loss is
the ratio of the two sums over its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_losses(rows: DataFrame, labels: Sequence[str], weights: dict, smoothing: float = 0.1) -> DataFrame:
    """rows: (epoch, phase, shard, batch, label_id, logits) -> one loss per batch."""
    k = len(labels)
    w = F.array(*[F.lit(float(weights.get(lab) or 1.0)) for lab in labels])
    top = F.array_max("logits")
    lse = top + F.log(F.aggregate("logits", F.lit(0.0), lambda a, z: a + F.exp(z - top)))
    nll = F.transform("logits", lambda z: lse - z)
    r = rows.withColumn("_nll", nll).withColumn("_w", w)
    wy = F.element_at("_w", F.col("label_id") + 1)
    smooth = F.aggregate(F.zip_with("_nll", "_w", lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    num = (1 - smoothing) * wy * F.element_at("_nll", F.col("label_id") + 1) + (smoothing / k) * smooth
    r = r.withColumn("_num", num).withColumn("_den", wy)
    return r.groupBy("epoch", "phase", "shard", "batch").agg(
        F.count(F.lit(1)).alias("rows"), (F.sum("_num") / F.sum("_den")).alias("loss")
    )


def epoch_metrics(losses: DataFrame, predictions: DataFrame) -> DataFrame:
    """One history row per epoch from per-batch losses and per-row predictions.

    losses: (epoch, phase, ..., loss), one row per batch; predictions: (epoch, phase, label_id,
    predicted). Per (epoch, phase): the unweighted mean of the batch losses, accuracy, and macro
    precision, recall and F1 over the labels seen in the truth or the predictions (0 on a zero
    denominator). Phases ``train`` and ``validation`` become the ``train_*`` and ``val_*`` columns.
    """
    loss = losses.groupBy("epoch", "phase").agg(F.avg("loss").alias("loss"))
    cells = predictions.groupBy("epoch", "phase", "label_id", "predicted").agg(F.count(F.lit(1)).alias("n"))
    keys = ["epoch", "phase"]
    true = cells.groupBy(*keys, F.col("label_id").alias("c")).agg(
        F.sum("n").alias("_true"), F.sum(F.when(F.col("label_id") == F.col("predicted"), F.col("n"))).alias("_tp")
    )
    pred = cells.groupBy(*keys, F.col("predicted").alias("c")).agg(F.sum("n").alias("_pred"))
    per = true.join(pred, [*keys, "c"], "full")
    tp = F.coalesce("_tp", F.lit(0)).cast("double")
    p = F.coalesce(F.try_divide(tp, F.col("_pred").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp, F.col("_true").cast("double")), F.lit(0.0))
    per = per.select(*keys, tp.alias("_tp"), F.coalesce("_true", F.lit(0)).alias("_true"), p.alias("p"), r.alias("r"))
    per = per.withColumn("f", F.coalesce(F.try_divide(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r")), F.lit(0.0)))
    stats = per.groupBy(*keys).agg(
        (F.sum("_tp") / F.sum("_true")).alias("accuracy"), F.avg("p").alias("precision"),
        F.avg("r").alias("recall"), F.avg("f").alias("f1"),
    ).join(loss, keys)
    names = {"train": "train", "validation": "val"}
    metrics = ["loss", "accuracy", "precision", "recall", "f1"]
    wide = stats.groupBy("epoch").pivot("phase", list(names)).agg(*[F.first(m).alias(m) for m in metrics])
    return wide.select("epoch", *[F.col(f"{ph}_{m}").alias(f"{short}_{m}") for ph, short in names.items() for m in metrics])
