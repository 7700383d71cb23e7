"""Per-dimension standardisation of feature vectors.

The scaler is fitted in two levels: a Spark ML ``Summarizer`` aggregate per
group of input partitions, at most ``GROUPS`` of them, then one merge of those
groups' moments per dimension. No task receives a buffer from every input
task, and vectors are never exploded into one row per value. The fitted scaler is d rows (d = vector
length), bounded by the feature width rather than the data, and is shipped
to tasks as a broadcast NumPy pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.session import ship_package


GROUPS = 512


def _moments(n: Column, mean: Column, m2: Column) -> Column:
    return F.struct(n.cast("long").alias("n"), mean.cast("double").alias("mean"), m2.cast("double").alias("m2"))


def _merged(a: Column, b: Column) -> Column:
    """Count, mean and squared deviations of two groups together; equal constants keep a deviation of exactly 0."""
    n, gap = a["n"] + b["n"], b["mean"] - a["mean"]
    mean = F.when(a["n"] == 0, b["mean"]).otherwise(a["mean"] + gap * b["n"] / n)
    return _moments(n, mean, a["m2"] + b["m2"] + gap * gap * a["n"] * b["n"] / n)


def scaler_fit(train: DataFrame, features: str = "features") -> DataFrame:
    """Per dimension: mean, population deviation (zero replaced by 1.0) and the row count."""
    group = (F.spark_partition_id() % GROUPS).alias("part")
    vec = train.where(F.col(features).isNotNull()).select(group, array_to_vector(features).alias("_v"))
    stats = vec.groupBy("part").agg(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s"))
    stats = stats.select(
        "part", F.col("s.count").alias("n"), vector_to_array("s.mean").alias("m"), vector_to_array("s.variance").alias("var")
    )
    moments = stats.select("part", "n", F.posexplode(F.arrays_zip("m", "var")).alias("dim", "z")).select(
        "dim", F.struct("part", "n", F.col("z.m").alias("mean"), (F.col("z.var") * (F.col("n") - 1)).alias("m2")).alias("g")
    )
    rows = moments.groupBy("dim").agg(F.array_sort(F.collect_list("g")).alias("g"))
    rows = rows.select("dim", F.aggregate("g", _moments(F.lit(0), F.lit(0.0), F.lit(0.0)), _merged).alias("z"))
    rows = rows.select("dim", F.col("z.n").alias("n"), F.col("z.mean").alias("mean"), F.col("z.m2").alias("m2"))
    pop_sd = F.sqrt(F.greatest(F.col("m2") / F.col("n"), F.lit(0.0)))
    return rows.select(
        F.col("dim").cast("int"), "mean",
        F.when(pop_sd == 0, F.lit(1.0)).otherwise(pop_sd).alias("scale"), F.col("n").alias("count"),
    )


def scaler_arrays(scaler: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The scaler as (mean, scale) arrays on the driver; d values each, bounded by the feature width."""
    rows = scaler.select("dim", "mean", "scale").orderBy("dim").collect()
    return np.array([r.mean for r in rows]), np.array([r.scale for r in rows])


def identity_scaler(spark, dim: int) -> DataFrame:
    """A scaler that leaves vectors unchanged (mean 0, scale 1), for an explicit opt-in fallback."""
    return spark.range(dim).select(
        F.col("id").cast("int").alias("dim"), F.lit(0.0).alias("mean"), F.lit(1.0).alias("scale"),
        F.lit(0).cast("long").alias("count"),
    )


def _apply_batches(bmean, bscale, column: str, out: str, safe: bool):
    def run(batches):
        import pyarrow as pa

        from clipframe.kernels import arrow as A

        mean, scale = bmean.value, bscale.value
        d = len(mean)
        for b in A.runs(batches):
            vals = b.column(column)
            res = []
            for i in range(len(b)):
                if not vals[i].is_valid:
                    res.append(None)
                    continue
                x = vals[i].values.to_numpy(zero_copy_only=False).astype(np.float64)
                if safe:
                    fitted = np.zeros(d)
                    k = min(d, len(x))
                    fitted[:k] = x[:k]
                    x = fitted
                v = (x - mean) / scale
                if safe:
                    v = np.nan_to_num(v, nan=0.0, posinf=1.0, neginf=-1.0)
                res.append(v)
            cols = {name: b.column(name) for name in b.schema.names if name != column}
            cols[out] = A.list_of_floats(res)
            fields = [f for f in b.schema if f.name != column] + [pa.field(out, pa.list_(pa.float32()))]
            yield A.batch(cols, pa.schema(fields))

    return run


def _transform(rows: DataFrame, scaler: DataFrame, column: str, out: str, safe: bool) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    mean, scale = scaler_arrays(scaler)
    sc = spark.sparkContext
    bmean, bscale = sc.broadcast(mean), sc.broadcast(scale)
    keep = [f for f in rows.schema.fields if f.name != column]
    from pyspark.sql import types as T

    schema = T.StructType(keep + [T.StructField(out, T.ArrayType(T.FloatType()))])
    return rows.mapInArrow(_apply_batches(bmean, bscale, column, out, safe), schema)


def scaler_apply(rows: DataFrame, scaler: DataFrame, column: str = "features", out: str = "scaled") -> DataFrame:
    """(x - mean) / scale per position with the training statistics, on any split."""
    return _transform(rows, scaler, column, out, safe=False)


def normalize_safe(rows: DataFrame, scaler: DataFrame, column: str = "features", out: str = "features") -> DataFrame:
    """Fit each vector to the scaler length (cut or zero-pad), standardise, then NaN -> 0, +inf -> 1, -inf -> -1."""
    return _transform(rows, scaler, column, out, safe=True)
