"""Audio as plain files: reading a tree of folders, and writing clips out as one file each.

Spark's own file sources leave out empty files and those whose name begins with a dot or an underscore, which a
report of bad clips must see. So executors list the tree folder by folder, one job per level, and read the files
they are dealt. Addresses are local paths or what Arrow's file systems know (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.columns import is_wav
from clipframe.session import ensure_checkpoint_dir, ship_package

TASK_BYTES = 128 << 20
LISTED = "path string, length long, is_folder boolean"


def _list(folders: DataFrame, root: str) -> DataFrame:
    """What lies directly in each folder; paths are relative to ``root``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = storage.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                columns = [
                    pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in found], pa.string()),
                    pa.array([f.size for f in found], pa.int64()),
                    pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "length", "is_folder"])

    return folders.select("path").mapInArrow(run, LISTED)


def list_audio_tree(spark: SparkSession, root: str) -> DataFrame:
    """``path, length`` of every file at any depth below ``root`` whose name ends in ``.wav`` in any case."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    files = spark.createDataFrame([], LISTED)
    folders = spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        found = _list(folders, root).checkpoint()
        files = files.union(found.where(~F.col("is_folder") & is_wav("path")))
        folders = found.where("is_folder").repartition("path")
    return files.select("path", "length")


def read_audio_folders(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, content`` of every WAV file at any depth below ``root``, empty files included.

    Paths are relative to ``root`` and exactly as written, with ``/`` between their parts."""
    files = list_audio_tree(spark, root)
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for path in batch.column("path"):
                with storage.open_input_stream(f"{base}/{path}", compression=None) as file:
                    content = file.read()
                columns = [pa.array([str(path)]), pa.array([len(content)], pa.int64()), pa.array([content], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "length", "content"])

    return files.repartition(tasks, "path").mapInArrow(read, "path string, length long, content binary")


def write_audio_files(clips: DataFrame, root: str) -> int:
    """Write each row of ``path, content`` as a file at ``path`` below ``root``; returns the number of files.

    Executors write the files where they hold the rows, so all of them must reach ``root``. A repeated task
    writes the same files again. A null content gives an empty file."""
    ship_package(clips.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                *folders, name = path.split("/")
                if ".." in folders:
                    raise ValueError(f"{path} leads out of the folder")
                storage.create_dir("/".join([base, *folders]), recursive=True)
                with storage.open_output_stream("/".join([base, *folders, name]), compression=None) as out:
                    out.write(content.as_buffer() or b"")
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["n"])

    return clips.select("path", "content").mapInArrow(write, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
