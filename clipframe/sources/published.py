"""Published models: what a registry row needs to serve, written before the row and found through it.

A model lies in a folder of its own that its registry row names. The row is appended last, and readers come
through the registry alone, so a run that stops half-way leaves nothing that anyone would load, and repeating
it writes to another folder. Models of the lake's own registry lie in the ``model_weights`` table instead.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clipframe.config import FeaturePreset
from clipframe.operators import registry as reg
from clipframe.operators.scale import scaler_arrays
from clipframe.sources import artifacts, model_store
from clipframe.sources.sinks import read_stored
from clipframe.sources.tables import MODEL_VERSIONS, MODEL_WEIGHTS, Tables, table_path

NORMS = {"norm_scale": "g", "norm_shift": "beta", "norm_mean": "mean", "norm_variance": "var"}


class ServedModel(NamedTuple):
    version: int
    model_type: str | None
    labels: list[str]
    params: dict
    scaler: tuple[np.ndarray, np.ndarray]


def save_model(spark: SparkSession, store: str, version: int, params: dict, labels: list[str], scaler: DataFrame, preset: FeaturePreset) -> str:
    """Write weights, label map, scaler and feature recipe to a new folder below ``store``; returns the folder."""
    path = f"{store.rstrip('/')}/{version}-{uuid.uuid4().hex[:12]}"
    model_store.save_weights(spark, f"{path}/weights", version, params)
    artifacts.save_artifacts(scaler, spark.createDataFrame(list(zip(labels, range(len(labels)))), "label string, label_id int"), path)
    spark.createDataFrame([(json.dumps(dataclasses.asdict(preset)),)], "value string").write.text(f"{path}/recipe")
    return path


def registry(spark: SparkSession, folder: str, own: str | None = None) -> DataFrame:
    """The lake's registry together with the versions published into the store ``own``."""
    versions = Tables(spark, folder).model_versions
    if own is None:
        return versions
    return versions.unionByName(read_stored(spark, own, _ddl(MODEL_VERSIONS)))


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _matrix(rows: pa.ListScalar) -> np.ndarray:
    flat = rows.values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(rows.values), -1)


def _table_model(spark: SparkSession, folder: str, version: int) -> tuple[dict, tuple[np.ndarray, np.ndarray]] | None:
    """Weights and scaler of a version from the table of stored networks, if it is there."""
    stored = read_stored(spark, table_path(folder, "model_weights"), _ddl(MODEL_WEIGHTS)).where(F.col("version") == version).limit(1).toArrow()
    if not stored.num_rows:
        return None
    row = {name: stored.column(name)[0] for name in stored.column_names}
    params = {}
    for i, layer in enumerate(row["layers"]):
        params[f"w{i}"] = np.ascontiguousarray(_matrix(layer["weights"]).T)
        params[f"b{i}"] = layer["bias"].values.to_numpy(zero_copy_only=False)
        if layer["norm_mean"].is_valid:
            params |= {f"{short}{i}": layer[name].values.to_numpy(zero_copy_only=False) for name, short in NORMS.items()}
    mean, scale = (row[f"scaler_{c}"].values.to_numpy(zero_copy_only=False).astype(np.float64) for c in ("mean", "scale"))
    return params, (mean, scale)


def load_model(spark: SparkSession, folder: str, row: Row) -> ServedModel | None:
    """The model of a registry row; None if nothing is stored for it. Its size depends on the network alone."""
    found = _table_model(spark, folder, row.version)
    if found is None:
        weights = read_stored(spark, f"{row.best_model}/weights", _ddl(model_store.WEIGHTS_SCHEMA))
        if weights.isEmpty():
            return None
        found = model_store.load_weights(spark, f"{row.best_model}/weights", row.version), scaler_arrays(artifacts.load_scaler(spark, row.best_model))
    return ServedModel(row.version, row.model_type, sorted(row.label_map, key=row.label_map.get), *found)


class CurrentModel:
    """The registry's current model, looked up at every use and loaded only when the version has changed.

    Weights and scaler are broadcast once per version, so executors keep them from batch to batch."""

    def __init__(self, spark: SparkSession, folder: str, own: str | None = None):
        self.spark, self.folder, self.own = spark, folder, own
        self.model: ServedModel | None = None

    def get(self) -> ServedModel:
        row = reg.current_version(registry(self.spark, self.folder, self.own)).first()
        if row.version is None:
            raise LookupError("no model is published")
        if self.model is None or self.model.version != row.version:
            model = load_model(self.spark, self.folder, row)
            if model is None:
                raise LookupError(f"no weights are stored for model version {row.version}")
            share = self.spark.sparkContext.broadcast
            self.model = model._replace(params=share(model.params), scaler=tuple(map(share, model.scaler)))
        return self.model
