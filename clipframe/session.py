"""Session settings and the shared working folder.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``. Only when a session
has none (a local run) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the operators rely on: UTC timestamps, AQE for runtime
# coalescing and skew splitting, and small Arrow batches because one clip row
# can hold hundreds of kilobytes of audio or features.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clipframe") -> SparkSession:
    """A local session with the package's settings (for tests and benchmarks)."""
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, read from ``spark.checkpoint.dir``.

    A cluster must name a shared folder there (executors can be lost, and a
    checkpoint on one machine's disk would be lost with it). Only a local-mode
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipframe-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage (HDFS, S3, ...) for this job")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/clipframe/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``clipframe`` importable in local-mode Python workers (once per application).

    Kernels that run in ``mapInArrow`` import the package on executors. On a
    cluster the package is shipped at submit time (``--py-files clipframe.zip``
    or an installed wheel), so nothing is done here; in local mode the
    package is zipped and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="clipframe-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "clipframe"), "zip", os.path.dirname(pkg), "clipframe")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
