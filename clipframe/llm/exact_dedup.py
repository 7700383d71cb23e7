"""Exact duplicates by sorting contents.

Sampled splitters deal the normalised texts to ranges, each range is sorted (spilling to disk where
needed), and equal texts then lie next to each other, so one pass that compares neighbours finds every
group. The sort key goes on with the ranking of copies, so splitters also fall inside a large group:
its copies spread over several tasks, in order, and its best copy comes first. Groups that go on in
the next range are joined up through one row per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import saved, spare_name, text_or_empty
from clipframe.llm.tokens import utf8
from clipframe.session import ship_package

RUN_SHIFT = 33
KEPT = ["row_id", "doc_id", "rank"]


def without_spaces(text: Column) -> Column:
    """``text`` without blanks, tabs, line ends, vertical tabs and form feeds."""
    return F.translate(text, " \t\n\x0b\f\r", "")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts of a sorted partition, comparing each text with the one before."""
    run, last, digest = TaskContext.get().partitionId() << RUN_SHIFT, None, ""
    for batch in batches:
        runs, digests = [], []
        for text in utf8(batch.column("normal")):
            if text != last:
                run, last, digest = run + (last is not None), text, hashlib.sha256(text).hexdigest()
            runs.append(run)
            digests.append(digest)
        columns = [batch.column(c) for c in KEPT] + [pa.array(runs, pa.int64()), pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*KEPT, "run", "text_sha256"])


def _joined_runs(rows: DataFrame) -> dict[int, int]:
    """Runs that continue the last run of an earlier range, with the run where their text starts.

    Reads the first and last run of each range: at most two rows per partition reach the driver."""
    ranges = rows.groupBy(F.shiftright("run", RUN_SHIFT).alias("range")).agg(
        F.min(F.struct("run", "text_sha256")).alias("first"), F.max(F.struct("run", "text_sha256")).alias("last")
    )
    joined, before = {}, None
    for r in sorted(ranges.collect(), key=lambda r: r["range"]):
        start = r["first"]["run"]
        if before and before[1] == r["first"]["text_sha256"]:
            joined[start] = start = before[0]
        before = (start if r["last"]["run"] == r["first"]["run"] else r["last"]["run"], r["last"]["text_sha256"])
    return joined


def group_copies(docs: DataFrame, normal: Column | None = None) -> DataFrame:
    """For each row of ``docs``: ``row_id, doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after ``normal`` (by default: without white space). Of equal
    texts the one with the most code points stays, then the smallest ``doc_id`` (null last), then the
    first row. A null text counts as empty. ``row_id`` numbers the rows of ``docs`` as they are read, so
    repeated identifiers stay apart; ``kept`` marks exactly one row of a group. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        (-F.length(text)).alias("rank"),
        (normal if normal is not None else without_spaces(text)).alias("normal"),
    )
    # Splitters are drawn on a short head of the text and a hash of all of it, so that the sample stays small.
    rows = rows.withColumns({"head": F.substring("normal", 1, 32), "hash": F.xxhash64("normal")})
    copies = ["rank", F.col("doc_id").asc_nulls_last(), "row_id"]
    ordered = rows.repartitionByRange("head", "hash", *copies).sortWithinPartitions("head", "hash", "normal", *copies)
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = saved(
        ordered.select(*KEPT, "normal").mapInArrow(_number_runs, f"row_id long, doc_id {kind}, rank int, run long, text_sha256 string"),
        "copies",
    )
    joined = _joined_runs(runs)
    if joined:
        table = docs.sparkSession.createDataFrame(list(joined.items()), "run long, start long")
        runs = runs.join(F.broadcast(table), "run", "left").withColumn("run", F.coalesce("start", "run")).drop("start")
    best = F.struct("rank", F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    groups = runs.groupBy("run").agg(F.count(F.lit(1)).alias("group_size"), F.min(best).alias("best"))
    return runs.join(groups, "run").select(
        "row_id", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``group_copies`` keeps.

    ``docs`` must be a stored table, so that its rows are numbered alike each time they are read."""
    row = spare_name(docs, "_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    dropped = group_copies(docs).where("not kept").select(F.col("row_id").alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)
