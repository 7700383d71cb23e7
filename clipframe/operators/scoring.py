"""Scoring standardised feature vectors with a dense network, and classifying the logits.

The network's weights are a broadcast (bounded by the architecture); each
Arrow batch becomes one matrix product per layer. Softmax, the winning label
and the label -> probability map are JVM-side array expressions. Scoring
never shuffles: one output row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipframe.config import MAX_CLIP_BYTES, SERVING
from clipframe.operators.features import serving_features
from clipframe.session import ship_package


def _logit_batches(bparams, column: str):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from clipframe.kernels import arrow as A
        from clipframe.kernels import mlp

        params = mlp.fold_batch_norm(bparams.value)
        d = params["w0"].shape[0]
        for b in A.runs(batches):
            vals = b.column(column)
            ok = [i for i in range(len(b)) if vals[i].is_valid and len(vals[i]) == d]
            out = [None] * len(b)
            if ok:
                x = np.stack([vals[i].values.to_numpy(zero_copy_only=False) for i in ok]).astype(np.float32)
                z = mlp.logits(params, x)
                for j, i in enumerate(ok):
                    out[i] = z[j].tolist()
            fields = [f for f in b.schema if f.name != column] + [pa.field("logits", pa.list_(pa.float64()))]
            arrays = [b.column(f.name) for f in b.schema if f.name != column] + [pa.array(out, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return run


def dense_logits(rows: DataFrame, params: dict, column: str = "features") -> DataFrame:
    """Add ``logits`` (array<double>) from the dense ReLU network; batch norm is folded in if present."""
    spark = rows.sparkSession
    ship_package(spark)
    bparams = spark.sparkContext.broadcast(params)
    keep = [f for f in rows.schema.fields if f.name != column]
    schema = T.StructType(keep + [T.StructField("logits", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(_logit_batches(bparams, column), schema)


def classify(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Softmax of ``logits``; the first label with the top probability wins; label -> probability map."""
    names = F.array(*[F.lit(x) for x in labels])
    top = F.array_max("logits")
    rows = rows.withColumn("_e", F.transform("logits", lambda z: F.exp(z - top)))
    total = F.aggregate("_e", F.lit(0.0), lambda a, v: a + v)
    rows = rows.withColumn("probabilities", F.transform("_e", lambda v: v / total))
    best = F.array_position("probabilities", F.array_max("probabilities"))
    return rows.drop("_e").withColumn("label", F.element_at(names, best.cast("int"))).withColumn(
        "confidence", F.array_max("probabilities")
    ).withColumn("distribution", F.map_from_arrays(names, "probabilities"))


def _safe_logit_batches(bmean, bscale, bparams, column: str):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from clipframe.kernels import arrow as A
        from clipframe.kernels import mlp

        mean, scale = bmean.value, bscale.value
        params = mlp.fold_batch_norm(bparams.value)
        d = len(mean)
        for b in A.runs(batches):
            vals = b.column(column)
            ok = [i for i in range(len(b)) if vals[i].is_valid]
            out = [None] * len(b)
            if ok:
                x = np.zeros((len(ok), d))
                for j, i in enumerate(ok):
                    v = vals[i].values.to_numpy(zero_copy_only=False)[:d]
                    x[j, :len(v)] = v
                with np.errstate(divide="ignore", invalid="ignore"):  # a scale of 0 gives infinities, replaced here
                    x = (x - mean) / scale
                x = np.nan_to_num(x, nan=0.0, posinf=1.0, neginf=-1.0)
                z = mlp.logits(params, x.astype(np.float32))
                for j, i in enumerate(ok):
                    out[i] = z[j].tolist()
            fields = [f for f in b.schema if f.name != column] + [pa.field("logits", pa.list_(pa.float64()))]
            arrays = [b.column(f.name) for f in b.schema if f.name != column] + [pa.array(out, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return run


def safe_dense_logits(rows: DataFrame, scaler: DataFrame | tuple, params: dict | Broadcast, column: str = "features") -> DataFrame:
    """``normalize_safe`` and ``dense_logits`` in one Python pass, so each vector crosses to Python once.

    The scaler is a table or the pair of its means and scales; both and the weights may be broadcast already."""
    from clipframe.operators.scale import scaler_arrays

    spark = rows.sparkSession
    ship_package(spark)
    mean, scale = scaler if isinstance(scaler, tuple) else scaler_arrays(scaler)
    bmean, bscale, bparams = (x if isinstance(x, Broadcast) else spark.sparkContext.broadcast(x) for x in (mean, scale, params))
    keep = [f for f in rows.schema.fields if f.name != column]
    schema = T.StructType(keep + [T.StructField("logits", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(_safe_logit_batches(bmean, bscale, bparams, column), schema)


def score_dense(rows: DataFrame, params: dict, labels: Sequence[str], column: str = "features") -> DataFrame:
    """Logits, softmax and winning label for standardised vectors."""
    return classify(dense_logits(rows, params, column), labels)


def predict_clips(
    clip_files: DataFrame,
    params: dict | Broadcast,
    labels: Sequence[str],
    scaler: DataFrame | tuple,
    model_type: str | None = None,
    max_bytes: int = MAX_CLIP_BYTES,
) -> DataFrame:
    """One prediction or error row per WAV file: size check, serving features, safe scaling, network, softmax.

    A failure gives label ``unknown``, confidence 0, an empty map and the error text.
    """
    from clipframe.operators.audio import wav_files

    files = wav_files(clip_files, with_content=False).select("path", "length")
    # The size check is a filter on the listing itself (pushed to the scan), not a join.
    admitted = clip_files.where(F.col("length").isNull() | (F.col("length") <= max_bytes))
    feats = serving_features(admitted, native_only=False)
    scored = classify(safe_dense_logits(feats, scaler, params), labels)
    ok = F.col("error").isNull() & F.col("logits").isNotNull()
    empty = F.create_map().cast("map<string,double>")
    scored = scored.select(
        "path",
        F.when(ok, F.col("label")).otherwise(F.lit("unknown")).alias("label"),
        F.when(ok, F.col("confidence")).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(ok, F.col("distribution")).otherwise(empty).alias("distribution"),
        F.lit(model_type).cast("string").alias("model_type"),
        F.when(ok, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.concat(F.lit("Audio decode failed: "), F.col("error")), F.lit("Feature extraction failed"))
        ).alias("error"),
    )
    too_big = files.where(F.col("length") > max_bytes).select(
        "path", F.lit("unknown").alias("label"), F.lit(0.0).alias("confidence"), empty.alias("distribution"),
        F.lit(model_type).cast("string").alias("model_type"),
        F.lit(f"not scored: larger than {max_bytes} bytes").alias("error"),
    )
    return scored.unionByName(too_big)


SERVING_PRESET = SERVING.name
