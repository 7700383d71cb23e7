"""Packed arrays of hash keys that blocks of documents exchange with shards of the hash space.

Sending one array per block and shard instead of one row per key keeps shuffles small and leaves the
sorting and adding to vectorised code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, all second bytes, ... Sorted numbers compress well this way."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack_numbers(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def bits_of_shards(docs: DataFrame, rows_per_shard: int) -> int:
    """How many leading bits of a key name its shard: shards grow in number, not in size."""
    return max(4, math.ceil(math.log2(1 + docs.count() / rows_per_shard)))


def shard_slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """The shards that sorted 64-bit keys fall into, each with its slice of the keys."""
    shards = keys >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.concatenate([[len(keys) > 0], shards[1:] != shards[:-1]])).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(shards[a]), a, b


def rows_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block; blocks follow each other but may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if held and held[-1].column("block")[0].as_py() != block[a]:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
