"""Exact per-group selection and ranking that stay parallel under heavy skew.

``Window.partitionBy(label)`` over clip rows runs one task per class; with four
classes and one class holding a third of all rows that is a single huge sort.
``mark_smallest`` instead finds, per group, the hash bucket where the quota
runs out from a small (group, bucket) count table, and ranks only the rows of
that one boundary bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipframe.functions.partitioning import small_side

# 2^20 buckets of a 32-bit key: about 400 rows per bucket for a class of 4e8 rows.
_BUCKET_SHIFT = 12


def mark_smallest(
    rows: DataFrame,
    group: str,
    key: str,
    tiebreak: str,
    quota: DataFrame,
    quota_col: str = "quota",
    out: str = "selected",
) -> DataFrame:
    """Mark, per ``group``, the ``quota`` rows with the smallest ``(key, tiebreak)``.

    ``key`` must be a non-negative 32-bit integer (``keyed_hash32``); ``quota``
    holds one row per group. The result is exact and does not depend on how
    ``rows`` is partitioned.
    """
    rows = rows.withColumn("_bucket", F.shiftright(F.col(key), _BUCKET_SHIFT))
    counts = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    boundary = (
        counts.join(quota.select(group, F.col(quota_col).alias("_quota")), group)
        .where((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") >= F.col("_quota")))
        .select(group, F.col("_bucket").alias("_edge"), (F.col("_quota") - F.col("_before")).alias("_need"))
    )
    # One row per group at most; the groups hold most of the rows each, so those stay where they are.
    tagged = rows.join(small_side(boundary), group, "left")
    inner = tagged.where(F.col("_edge").isNull() | (F.col("_bucket") != F.col("_edge")))
    inner = inner.withColumn(out, F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False)))
    edge = tagged.where(F.col("_bucket") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(key, tiebreak))
    edge = edge.withColumn(out, rank <= F.col("_need"))
    return inner.unionByName(edge).drop("_bucket", "_edge", "_need")
