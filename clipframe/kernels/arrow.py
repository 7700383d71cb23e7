"""Build Arrow record batches from per-clip NumPy results without per-value Python work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of input that a kernel works on at a time.
RUN_BYTES = 1 << 22


def runs(batches: Iterator[pa.RecordBatch], size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, by the mean size of a row.

    Results are several times larger than their input and are held until a batch is complete, so this keeps a
    worker's memory independent of how many rows arrive at once."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_of_floats(values: list, dtype=np.float32) -> pa.Array:
    """list<float> from optional 1-D arrays (None gives a null list)."""
    lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int32)
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    parts = [np.asarray(v, dtype=dtype) for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)
    mask = pa.array([v is None for v in values], type=pa.bool_())
    arrow_type = pa.float32() if dtype == np.float32 else pa.float64()
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=arrow_type), mask=mask)


def list_of_float_rows(values: list) -> pa.Array:
    """list<list<float>> from optional 2-D arrays (rows become the inner lists)."""
    rows = [0 if v is None else v.shape[0] for v in values]
    outer = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum(rows, out=outer[1:])
    inner_lengths = np.concatenate(
        [np.full(v.shape[0], v.shape[1], dtype=np.int32) for v in values if v is not None] or [np.zeros(0, np.int32)]
    )
    inner = np.zeros(len(inner_lengths) + 1, dtype=np.int32)
    np.cumsum(inner_lengths, out=inner[1:])
    parts = [np.asarray(v, dtype=np.float32).ravel() for v in values if v is not None]
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)
    inner_arr = pa.ListArray.from_arrays(pa.array(inner), pa.array(flat, type=pa.float32()))
    mask = pa.array([v is None for v in values], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(outer), inner_arr, mask=mask)


def batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A record batch from columns that are either Arrow arrays or Python lists."""
    arrays = []
    for field in schema:
        col = columns[field.name]
        arrays.append(col if isinstance(col, pa.Array) else pa.array(col, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
