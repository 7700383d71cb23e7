"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import text_or_empty
from clipframe.llm.tokens import utf8


MAX_BYTES = 256 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, max_rows: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """``text, label`` (and further ``columns``) of at most ``max_rows`` labelled documents.

    Labels are drawn by a hash of ``doc_id`` among those where ``allowed`` holds and the label is 0 or 1;
    the drawn identifiers, at most ``max_rows`` of them, are small enough to broadcast. The limit holds for
    the rows found by them as well, in case many bear the same identifier."""
    usable = labels.where(allowed & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", text_or_empty().alias("text"), *columns).join(F.broadcast(drawn), "doc_id").drop("doc_id").limit(max_rows)


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table, list[bytes], np.ndarray], bytes]) -> bytes:
    """Run ``fit(table, texts, labels)`` over the whole (bounded) sample in one task; returns the packed model.

    The task stops reading once it holds ``MAX_BYTES``; what follows is not learned from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            if batch.num_rows and held < MAX_BYTES:
                found.append(batch)
                held += batch.nbytes
        if found:
            table = pa.Table.from_batches(found).combine_chunks()
            texts = utf8(table.column("text").chunk(0))
            model = fit(table, texts, table.column("label").to_numpy().astype(np.float64))
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    rows = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return bytes(rows[0]["model"]) if rows else b""


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights (the last one for the constant) of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) / len(y) + ridge * w
        bend = (x.T * (p * (1 - p))) @ x / len(y) + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
