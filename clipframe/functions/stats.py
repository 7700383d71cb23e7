"""Exact order statistics computed as distributed Spark jobs.

``exact_percentiles`` returns, per group, the value at 1-based position
ceil(p/100 x n) of the group's n ascending values (a discrete percentile).

One group may hold a large share of all rows (a load generator, or the
overall row of a report), so no step ranks a whole group in one task.
Instead each (group, percentile) target keeps a value range that is known to
hold its rank, and the range is narrowed until it is small:

1. one aggregate gives each group's count, minimum and maximum;
2. while a target's range still holds more than ``final_rows`` values, the
   values inside it are counted in ``buckets`` equal-width sub-ranges
   (map-side partial aggregation, so only counts move) and the target moves
   to the sub-range holding its rank, with the rank made relative to it;
3. a range that shrank to one value gives the answer directly; the others
   hold at most ``final_rows`` values, whose distinct values are ranked
   exactly, one partition per target.

Each pass shrinks a range at least ``buckets``-fold, so a handful of passes
suffice for real latencies. The target table is small (groups x percentiles)
and is checkpointed between passes; the values are checkpointed once, and
only when a pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.session import ensure_checkpoint_dir

# Equal-width sub-ranges per narrowing pass.
SELECT_BUCKETS = 4096
# A target whose range holds at most this many values is ranked directly.
SELECT_FINAL_ROWS = 1_000_000
# Narrowing passes before ranking anyway; a double range needs far fewer.
SELECT_MAX_PASSES = 200


def non_nan(c: str) -> Column:
    """The column with NaN turned into null, so averages skip it."""
    return F.when(~F.isnan(c), F.col(c))


def _join_in_range(vals: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Values joined to the targets of their group whose [_lo, _hi] range contains them."""
    t = targets.select(*[F.col(k).alias(f"_t_{k}") for k in keys], "_p", "_r", "_lo", "_hi")
    cond = [vals[k].eqNullSafe(t[f"_t_{k}"]) for k in keys]
    cond.append(vals["_v"].between(t["_lo"], t["_hi"]))
    return vals.join(t, cond).drop(*[f"_t_{k}" for k in keys])


def _narrow(vals: DataFrame, targets: DataFrame, keys: list[str], open_: Column, buckets: int) -> DataFrame:
    """One pass: move every open target to the sub-range of its range that holds its rank."""
    wide = targets.where(open_)
    done = targets.where(~open_)
    rows = _join_in_range(vals, wide, keys)
    # hi - lo > 0 whenever lo < hi (subnormals make double subtraction exact near
    # zero); only if it overflows are both ends halved, which is exact for values
    # that large. Every step is monotonic in _v, so a bucket is a contiguous range.
    span = F.col("_hi") - F.col("_lo")
    half = F.when(F.isnan(span) | (F.abs(span) == F.lit(float("inf"))), F.lit(0.5)).otherwise(F.lit(1.0))
    width = F.col("_hi") * half - F.col("_lo") * half
    pos = F.floor((F.col("_v") * half - F.col("_lo") * half) / width * F.lit(float(buckets)))
    bucket = F.least(F.greatest(pos, F.lit(0)), F.lit(buckets - 1)).cast("int")
    counts = rows.groupBy(*keys, "_p", "_r", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_bn"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi")
    )
    running = Window.partitionBy(*keys, "_p").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    c = counts.withColumn("_below", F.sum("_bn").over(running) - F.col("_bn"))
    pick = c.where((F.col("_below") < F.col("_r")) & (F.col("_r") <= F.col("_below") + F.col("_bn")))
    moved = pick.select(
        *keys, "_p", (F.col("_r") - F.col("_below")).alias("_r"),
        F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"), F.col("_bn").alias("_c"),
    )
    return done.unionByName(moved)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    prefix: str = "p",
    buckets: int = SELECT_BUCKETS,
    final_rows: int = SELECT_FINAL_ROWS,
) -> DataFrame:
    """Per group of ``keys``, ``{prefix}{p}`` = the value at position ceil(p/100 x n).

    Null and NaN values are skipped; a group with no value has no row.
    """
    keys = list(keys)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        *keys, F.col(value).cast("double").alias("_v")
    )
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    ranks = F.array(*[
        F.struct(F.lit(int(p)).alias("_p"), F.expr(f"(_n * {int(p)} + 99) div 100").alias("_r")) for p in percents
    ])
    targets = stats.select(*keys, "_lo", "_hi", F.col("_n").alias("_c"), F.explode(ranks).alias("_t")).select(
        *keys, "_t._p", "_t._r", "_lo", "_hi", "_c"
    )
    targets = targets.checkpoint()
    open_ = (F.col("_c") > F.lit(final_rows)) & (F.col("_lo") < F.col("_hi"))
    if not targets.where(open_).isEmpty():
        vals = vals.checkpoint()
        for _ in range(SELECT_MAX_PASSES):
            targets = _narrow(vals, targets, keys, open_, buckets).checkpoint()
            if targets.where(open_).isEmpty():
                break
    single = targets.where(F.col("_lo") == F.col("_hi")).select(*keys, "_p", F.col("_lo").alias("_val"))
    ranged = _join_in_range(vals, targets.where(F.col("_lo") < F.col("_hi")), keys)
    counts = ranged.groupBy(*keys, "_p", "_r", "_v").agg(F.count(F.lit(1)).alias("_vn"))
    running = Window.partitionBy(*keys, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    hit = counts.withColumn("_cum", F.sum("_vn").over(running)).where(
        (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_vn") < F.col("_r"))
    )
    found = single.unionByName(hit.select(*keys, "_p", F.col("_v").alias("_val")))
    return found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_p") == int(p), F.col("_val"))).alias(f"{prefix}{p}") for p in percents]
    )
