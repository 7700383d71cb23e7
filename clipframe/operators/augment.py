"""Per-epoch augmentation of standardised training vectors, as the trainer sees them.

The result depends only on the seed, the epoch and the rows, never on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.config import TrainConfig
from clipframe.kernels.arrow import batch, list_of_floats
from clipframe.kernels.augment import augmented_rows
from clipframe.operators.epochs import Layout, epoch_rows, numbered
from clipframe.session import ship_package

OUTPUT_ROWS = 256
OUTPUT = pa.schema([("path", pa.string()), ("epoch", pa.int32()), ("label_id", pa.int32()), ("kind", pa.string()), ("features", pa.list_(pa.float32()))])


def augment_features(rows: DataFrame, epoch: int, cfg: TrainConfig, boosted_id: int | None) -> DataFrame:
    """Augmented vectors of (path, label_id, features) rows for one epoch, with the kind of augmentation.

    Every row comes back, also those that the trainer leaves out as the epoch's last partial batch."""
    ship_package(rows.sparkSession)
    indexed = numbered(rows.select(F.col("path").alias("key"), "label_id", F.col("features").cast("array<float>").alias("features")), "key", cfg.seed)
    layout = Layout.of(indexed.count(), cfg.batch_size, cfg.shard_rows, drop_last=False)
    if not layout.rows:
        return rows.select("path", F.lit(epoch).alias("epoch"), "label_id", F.lit(None).cast("string").alias("kind"), "features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []

        def table() -> pa.RecordBatch:
            return batch({
                "path": [r.key for r in found], "epoch": [epoch] * len(found), "label_id": [r.label_id for r in found],
                "kind": [r.kind for r in found], "features": list_of_floats([r.vector for r in found]),
            }, OUTPUT)

        for row in augmented_rows(batches, epoch, boosted_id, cfg):
            found.append(row)
            if len(found) == OUTPUT_ROWS:
                yield table()
                found.clear()
        if found:
            yield table()

    return epoch_rows(indexed, layout, epoch, cfg).mapInArrow(run, "path string, epoch int, label_id int, kind string, features array<float>")
