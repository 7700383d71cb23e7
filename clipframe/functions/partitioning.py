"""Partitioning helpers for CPU-heavy per-clip kernels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipframe.session import ensure_checkpoint_dir, ship_package


def spread(df: DataFrame, key: str = "path") -> DataFrame:
    """Give a per-clip kernel at least one partition per core.

    A lake-sized listing already arrives in thousands of file splits, which
    are used as they are (no shuffle of audio bytes). Only an input with
    fewer splits than the cluster has cores (a small listing packed in one
    Parquet row group) is hash-spread by ``key``.
    """
    ship_package(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


# Largest key set broadcast to filter a listing before a per-clip kernel (about 40 MB of paths).
FILTER_BROADCAST_ROWS = 500_000


def keep_listed(files: DataFrame, keys: DataFrame, key: str = "path", max_rows: int = FILTER_BROADCAST_ROWS) -> DataFrame:
    """``files`` restricted to the ``key`` values in ``keys``, when that costs no shuffle of ``files``.

    A filter cannot move below a Python kernel, so jobs that need a subset of clips filter first.
    The key set is broadcast only after counting it; a larger set would turn the filter into a
    shuffle of the audio bytes, so ``files`` is then returned whole and the caller's join after the
    kernel (on much smaller vectors) does the filtering.
    """
    from pyspark.sql import functions as F

    wanted = keys.select(key).distinct()
    if wanted.count() > max_rows:
        return files
    return files.join(F.broadcast(wanted), key, "left_semi")


def small_side(side: DataFrame, max_rows: int = FILTER_BROADCAST_ROWS) -> DataFrame:
    """``side``, saved and counted, and marked for broadcast if it has at most ``max_rows`` narrow rows.

    For joins on a key that a few values dominate (one model version may hold a third of all scores): a
    broadcast leaves the large side where it is. A larger side goes on as it is, to a join that Spark splits."""
    from pyspark.sql import functions as F

    ensure_checkpoint_dir(side.sparkSession)
    side = side.checkpoint()
    return F.broadcast(side) if side.count() <= max_rows else side
