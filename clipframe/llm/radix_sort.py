"""A distributed sort of narrow integer rows by least significant digit first.

Each pass is a stable counting sort by one digit of the key. Rows lie in blocks of bounded size. The counts
of every digit in every block give, by running totals over digits and then blocks, the place where each
block's rows with that digit begin; a block then computes the destinations of its rows on its own. After the
pass for the highest digit, a row's place is its rank. A frequent key costs nothing: its rows have places of
their own and spread over as many blocks as they fill.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from clipframe.llm.storage import saved
from clipframe.session import ship_package

DIGIT_BITS = 11
BLOCK_BITS = 17  # 131,072 rows per block


def _starts(counts: DataFrame) -> DataFrame:
    """``of_block, digits, starts``: where the rows of each digit in each block begin."""

    def so_far(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per digit, so at most 2 ** DIGIT_BITS, whatever the data.
    lower = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", so_far(Window.orderBy("digit")).alias("lower"))
    placed = counts.withColumn("earlier", so_far(Window.partitionBy("digit").orderBy("block"))).join(F.broadcast(lower), "digit")
    placed = placed.select("block", "digit", (F.col("lower") + F.col("earlier")).alias("start"))
    return placed.groupBy("block").agg(F.collect_list(F.struct("digit", "start")).alias("found")).select(F.col("block").alias("of_block"), F.col("found.digit").alias("digits"), F.col("found.start").alias("starts"))


def _digits(key: str, low: int, high: int, nulls: bool) -> list[Column]:
    """The digits that tell keys between ``low`` and ``high`` apart, lowest first, then one for null if there are any."""
    if high - low < 1 << 63:
        value, bits = F.col(key).cast("long") - F.lit(low), (high - low).bit_length()
    else:  # the difference would overflow: with the sign bit flipped, keys are in the order of unsigned numbers
        value, bits = F.col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63))), 64
    value = F.coalesce(value, F.lit(0))
    digits = [F.shiftrightunsigned(value, s).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int") for s in range(0, bits, DIGIT_BITS)]
    return digits + [F.isnull(key).cast("int")] * nulls


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 by ``keys`` in ascending order, the first key leading.

    Keys are whole numbers of at most 64 bits, null comes last; other columns are carried along. Rows with
    equal keys get different places. A column ``place`` of ``rows`` is replaced. An empty table stays empty."""
    ship_package(rows.sparkSession)
    columns = [c for c in rows.columns if c != "place"]
    # At first a row's place is its number in its input partition, and a block is a piece of a partition.
    now = saved(rows.select(*columns, F.monotonically_increasing_id().alias("place")), "unsorted")
    digits = []
    for key in reversed(keys):
        low, high, nulls = now.agg(F.min(key), F.max(key), F.count_if(F.isnull(key))).first()
        digits += _digits(key, low or 0, high or 0, nulls > 0)

    def move(table: pa.Table, starts: pa.Table) -> pa.Table:
        """A block's rows with their new places."""
        table = table.sort_by("place")
        digit = table.column("digit").to_numpy()
        order = np.argsort(digit, kind="stable")
        ordered = digit[order]
        begin = np.zeros(1 << DIGIT_BITS, np.int64)
        begin[starts.column("digits")[0].values.to_numpy()] = starts.column("starts")[0].values.to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = begin[ordered] + np.arange(len(order)) - np.searchsorted(ordered, ordered)
        return table.select(columns).append_column("place", pa.array(place))

    for digit in digits:
        dealt = now.withColumns({"digit": digit, "block": F.shiftright("place", BLOCK_BITS)})
        starts = _starts(dealt.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n")))
        now = saved(dealt.groupBy("block").cogroup(starts.groupBy("of_block")).applyInArrow(move, now.schema), "sorted")
    return now
