"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has one coordinate per bin. In each round every shingle of a set is hashed to a bin and
leaves its value there if the bin was still empty after the earlier rounds; after as many rounds as
there are bins, each further round serves one bin alone. So every coordinate is filled whatever the
size of the set, most sets need one or two rounds, and the share of equal coordinates concentrates
around the Jaccard similarity.

Coordinates are cut into bands, and documents that agree on a band are compared on their full
shingle sets. Equal sets are merged first. For a few rounds, a bucket's members are compared with one
pivot each, which joins up nearly all of a large group. Members that are still outside their bucket's
main group are then compared with all others in it, in blocks of bounded size, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.components import connected_components
from clipframe.llm.shingles import mixed, shingle_sets
from clipframe.llm.storage import saved, spare_name, text_or_empty
from clipframe.llm.tokens import text_runs
from clipframe.session import ship_package

BANDS, ROWS = 24, 4
RUN_BYTES = 1 << 21
PIVOT_ROUNDS = 2
CHUNK = 1500


def sketches(sets: np.ndarray, sizes: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each non-empty set (sets lie one after the other)."""
    table = np.full(len(sizes) * bins, np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        value = mixed(sets + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        place = value % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        # The round leads the value, so what an earlier round has left in a bin always wins.
        np.minimum.at(table, owner * bins + place.astype(np.int64), np.uint64(turn) << np.uint64(55) | value >> np.uint64(9))
        open_rows = (table.reshape(-1, bins) == np.iinfo(np.uint64).max).any(1)
        still = open_rows[owner]
        if not still.any():
            break
        sets, owner = sets[still], owner[still]
    return table.reshape(-1, bins)


def band_keys(table: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; the band's number is part of it."""
    bands = table.reshape(len(table), -1, rows)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for r in range(rows):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
    return key


def _sketch_rows(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``row_id, doc_id, n_shingles, set_id, bands`` of every row; equal sets have equal ``set_id``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_runs(batch.column("text"), RUN_BYTES):
                sets, sizes = shingle_sets(texts, width)
                filled = sizes > 0
                keys = np.zeros((b - a, bands), np.uint64)
                ids = np.zeros((b - a, 2), np.uint64)
                if filled.any():
                    keys[filled] = band_keys(sketches(sets, sizes[filled], bands * rows), rows)
                    begin = (np.cumsum(sizes) - sizes)[filled]
                    ids[filled, 0] = np.add.reduceat(mixed(sets), begin)
                    ids[filled, 1] = np.add.reduceat(mixed(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), begin)
                offsets = np.concatenate([[0], np.cumsum(np.where(filled, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_id").slice(a, b - a),
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(sizes),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel().view(np.int64))),
                    ],
                    names=["row_id", "doc_id", "n_shingles", "set_id", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows_read = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", text_or_empty().alias("text"))
    return rows_read.mapInArrow(sketch, f"row_id long, doc_id {kind}, n_shingles long, set_id binary, bands array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``rep, shingles`` of the wanted rows: their sorted sets as packed 64-bit numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_runs(batch.column("text"), RUN_BYTES):
                sets, sizes = shingle_sets(texts, width)
                packed = [x.tobytes() for x in np.split(sets, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column("rep").slice(a, b - a), pa.array(packed, pa.binary())], names=["rep", "shingles"])

    texts = docs.select(F.monotonically_increasing_id().alias("rep"), text_or_empty().alias("text")).join(wanted, "rep", "left_semi")
    return texts.mapInArrow(pack, "rep long, shingles binary")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets share at least ``percent`` hundredths of their union."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = int((x[place] == y).sum())
                good.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    joined = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("x")), "a")
    joined = joined.join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("y")), "b")
    size = F.least(F.length("x"), F.length("y")) * 100 >= F.greatest(F.length("x"), F.length("y")) * percent
    return joined.where(size).select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _pivot_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Each bucket's members that lie in another group than its pivot, paired with that pivot."""
    order = F.struct(F.xxhash64("rep", F.lit(turn)) if turn else F.lit(0), "rep", "root")
    pivots = placed.groupBy("key").agg(F.min(order).alias("pivot")).select("key", F.col("pivot.rep").alias("a"), F.col("pivot.root").alias("a_root"))
    return placed.join(pivots, "key").where("root != a_root").select("a", F.col("rep").alias("b"))


def _blocks(placed: DataFrame) -> DataFrame:
    """Deal each undecided bucket to blocks in which some members ask for links and others answer.

    Members of the bucket's largest group never ask: they are linked with each other already. Both kinds are
    cut into chunks of about ``CHUNK`` members, and every chunk that asks meets every other chunk once."""
    sizes = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    sizes = sizes.agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    sizes = sizes.selectExpr(
        "key", "main.root main", f"int(ceil(main.n / {CHUNK})) answering", f"int(ceil((n - main.n) / {CHUNK})) asking"
    )
    rows = placed.join(sizes, "key").withColumn("hash", F.xxhash64("rep"))
    dealt = rows.selectExpr(
        "key", "rep", "root",
        """explode(if(root = main,
            transform(sequence(0, asking - 1), c -> struct(-1 - int(pmod(hash, answering)) as one, c as other, false as asks, true as answers)),
            concat(
                transform(sequence(0, answering - 1), c -> struct(-1 - c as one, int(pmod(hash, asking)) as other, true as asks, false as answers)),
                transform(sequence(0, asking - 1), c -> struct(
                    least(c, int(pmod(hash, asking))) as one, greatest(c, int(pmod(hash, asking))) as other,
                    pmod(hash, asking) <= c as asks, pmod(hash, asking) >= c as answers))))) as block""",
    )
    return dealt.select("key", "rep", "root", "block.*")


def _answered(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between members of different groups, enough to join all groups of a block that links join."""

    def answer(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        asks, answers = table.column("asks").to_numpy(), np.flatnonzero(table.column("answers").to_numpy())
        links: list[tuple[int, int]] = []
        if len(answers):
            _, root = np.unique(table.column("root").to_numpy(), return_inverse=True)
            sizes = np.array([len(x) for x in sets])
            flat, start = np.concatenate([sets[i] for i in answers]), np.cumsum(sizes[answers]) - sizes[answers]
            for i in np.flatnonzero(asks):
                if (root[answers] == root[i]).all():
                    continue
                place = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
                shared = np.add.reduceat((sets[i][place] == flat).astype(np.int64), start)
                for j in answers[100 * shared >= percent * (sizes[answers] + sizes[i] - shared)]:
                    if root[j] != root[i]:
                        links.append((i, j))
                        root[root == root[j]] = root[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": table.column("rep").take(pa.array(a)), "b": table.column("rep").take(pa.array(b))})

    return blocks.join(sets, "rep").groupBy("key", "one", "other").applyInArrow(answer, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``row_id, doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` that links
    lead to. A text without words (null, empty, white space) has no shingles and is linked with nothing.
    With the default bands, a pair of exactly 0.8 similarity is missed with a probability of 3 in a million.
    Rows without ``doc_id`` are compared with nothing and kept, with a null ``component_id``.

    Rows that repeat a ``doc_id`` are documents of their own, told apart by ``row_id``, which numbers the rows
    as they are read; ``docs`` must be a stored table, so that they are numbered alike each time. ``kept`` marks
    one row of a group: the first of those with the smallest ``doc_id``. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows_table = saved(_sketch_rows(docs, width, bands, rows), "sketches")
    filled = rows_table.where("n_shingles > 0 and doc_id is not null")
    # One node per distinct set: its first row by identifier.
    reps = filled.groupBy("set_id").agg(F.min(F.struct("doc_id", "row_id")).alias("best"), F.first("bands").alias("bands"))
    reps = reps.withColumn("rep", F.col("best.row_id"))
    entries = reps.select("rep", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = saved(entries.join(shared, "key"), "buckets")
    sets = saved(_sets_of(docs, members.select("rep").distinct(), width), "shingle-sets")
    groups = members.select(F.col("rep").alias("node"), F.col("rep").alias("root")).distinct()
    for turn in range(PIVOT_ROUNDS + 1):
        placed = saved(members.join(groups.withColumnRenamed("node", "rep"), "rep"), "placed")
        if turn < PIVOT_ROUNDS:
            pairs = _pivot_pairs(placed, turn).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            found = saved(_linked(pairs, sets, percent), "verified")
        else:
            found = saved(_answered(_blocks(placed), sets, percent), "verified")
        if not found.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
            roots = connected_components(known.union(found))
            groups = saved(groups.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "groups")
    named = reps.select("set_id", "rep", "best").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("set_id", "best", F.coalesce("root", "rep").alias("root"))
    firsts = named.groupBy("root").agg(F.min("best").alias("first"))
    out = rows_table.join(named.join(firsts, "root").select("set_id", "first"), "set_id", "left")
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return out.select(
        "row_id", "doc_id", "n_shingles",
        F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linked, F.col("row_id") == F.col("first.row_id")).otherwise(True).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one that ``near_duplicate_groups`` keeps.

    ``docs`` must be a stored table, so that its rows are numbered alike each time they are read."""
    row = spare_name(docs, "_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    dropped = near_duplicate_groups(docs, width, percent).where("not kept").select(F.col("row_id").alias(row))
    return numbered.join(dropped, row, "left_anti").drop(row)
