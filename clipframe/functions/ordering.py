"""Global positions in a total order, without a single-partition window.

``Window.orderBy(...)`` with no partition key sorts every row in one task.
Tables that grow with the data (registry versions, training runs) are
instead sorted by Spark's range-partitioned sort and saved, so partitions
and their order are fixed; each row's position is then its partition's
offset (a running sum over one count per partition, a table bounded by the
partition count) plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order``, which must break every tie."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted table: a size bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn(name, (F.col("_off") + within + 1).cast("long")).drop("_pid", "_mid", "_off")


def running_total(df: DataFrame, order: str, value: str, name: str = "total") -> DataFrame:
    """``df`` with ``name`` = sum of ``value`` up to and with the row, in the order of the unique column ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(order).checkpoint().withColumn("_pid", F.spark_partition_id())
    sums = tagged.groupBy("_pid").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_off"))
    within = F.sum(value).over(Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(name, within + F.col("_off")).drop("_pid", "_off")
