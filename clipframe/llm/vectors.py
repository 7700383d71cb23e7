"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there, and holds neither null nor NaN nor infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def matrix(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column are vectors of ``dim`` finite numbers, and those vectors in double precision."""
    sizes = np.diff(column.offsets.to_numpy())
    whole = column.is_valid().to_numpy(zero_copy_only=False) & (sizes == dim)
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)  # a null number becomes NaN
    starts = column.offsets.to_numpy()[:-1][whole]
    vectors = flat[starts[:, None] + np.arange(dim)]
    finite = np.isfinite(vectors).all(1)
    whole[whole] = finite
    return whole, vectors[finite]
