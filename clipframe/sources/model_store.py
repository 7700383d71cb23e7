"""Model weights as a Parquet table: one row per tensor row, keyed by (version, name, row).

A model is bounded by its architecture (the full serving network is about
11 M parameters, 44 MB), not by the data, so loading a version collects it to
the driver once and scoring ships it to tasks as a broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cols", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.FloatType())),
])


def weights_frame(spark: SparkSession, version: int, params: dict) -> DataFrame:
    """A DataFrame of the tensors in ``params`` (1-D tensors are one row with cols = -1)."""
    recs = []
    for name, arr in params.items():
        a = np.asarray(arr, dtype=np.float32)
        if a.ndim == 1:
            recs.append((version, name, 0, -1, a))
        else:
            for i in range(a.shape[0]):
                recs.append((version, name, i, a.shape[1], a[i]))
    import pyarrow as pa

    from clipframe.kernels.arrow import list_of_floats

    table = pa.table({
        "version": pa.array([r[0] for r in recs], pa.int64()),
        "name": pa.array([r[1] for r in recs], pa.string()),
        "row": pa.array([r[2] for r in recs], pa.int32()),
        "cols": pa.array([r[3] for r in recs], pa.int32()),
        "values": list_of_floats([r[4] for r in recs]),
    })
    return spark.createDataFrame(table)


def save_weights(spark: SparkSession, path: str, version: int, params: dict) -> None:
    weights_frame(spark, version, params).write.mode("append").partitionBy("version").parquet(path)


def load_weights(spark: SparkSession, path: str, version: int) -> dict:
    """The tensors of one version as NumPy arrays (read through Arrow, no per-value Python objects)."""
    table = (
        spark.read.parquet(path).where(F.col("version") == version).select("name", "row", "cols", "values").toArrow()
    )
    if table.num_rows == 0:
        raise LookupError(f"no weights stored for model version {version}")
    names = table.column("name").to_pylist()
    rows = table.column("row").to_numpy()
    cols = table.column("cols").to_numpy()
    values = table.column("values").combine_chunks()
    offsets = values.offsets.to_numpy()
    flat = values.values.to_numpy(zero_copy_only=False)
    grouped: dict = {}
    for i, name in enumerate(names):
        grouped.setdefault(name, []).append((int(rows[i]), int(cols[i]), flat[offsets[i]:offsets[i + 1]]))
    out = {}
    for name, parts in grouped.items():
        parts.sort(key=lambda p: p[0])
        if parts[0][1] == -1:
            out[name] = np.asarray(parts[0][2], dtype=np.float32)
        else:
            out[name] = np.stack([p[2] for p in parts]).astype(np.float32)
    return out
