"""Near-duplicate vectors of the same label, by cross-polytope hashing and exact comparison.

A fast pseudo-random rotation (three rounds of sign flips and a Hadamard transform) is followed by the name of
the nearest of the 2 * d points on the axes. A bucket joins a few such names, and a vector goes to the buckets
of its best few combinations, so that close vectors meet although one of them lies near a border. The number of
names grows with the table, which keeps buckets small, and the number of tables is derived from the share of
pairs right at the threshold that one table brings together, measured on random pairs.

Equal vectors are merged first. Groups of thousands of close vectors would still make pairs in the square of
their size, so vectors of well-filled buckets join a ball if they lie within half the linking angle of the
bucket's mean: all members of a ball are linked with each other, without being compared. From then on balls
and single vectors are compared by their centres. Only members of balls at a borderline distance are compared
one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.components import connected_components
from clipframe.llm.shingles import ODD, mixed
from clipframe.llm.storage import saved
from clipframe.llm.vectors import is_finite, matrix
from clipframe.session import ship_package

RECALL = 0.999  # of pairs right at the threshold; closer ones are missed even less
CHOICES = 3  # axis points considered for each name
BALL_TABLES = 3
FILLED = 32  # vectors that make a bucket worth a ball
CHUNK = 2000  # members of a bucket that one task compares with the others
MARGIN = 1e-6  # of angles; what lies closer to a bound is compared exactly


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; rows hold a power of two of numbers."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / math.sqrt(width)


def rotated(x: np.ndarray, turn: int) -> np.ndarray:
    signs = np.random.default_rng(turn).choice([-1.0, 1.0], (3, x.shape[1]))
    for flips in signs:
        x = hadamard(x * flips)
    return x


class Hashing(NamedTuple):
    dim: int
    names: int  # axis points that make up a bucket
    tables: int
    differing: int  # bits by which the sketches of a linked pair may differ

    def padded(self, vectors: np.ndarray) -> np.ndarray:
        width = 1 << max(0, self.dim - 1).bit_length()
        return np.pad(vectors, ((0, 0), (0, width - self.dim)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket keys, one row per vector: its own bucket of each table, then the next best ones."""
        x, n = self.padded(vectors), len(vectors)
        found = []
        for table in range(self.tables):
            names, losses = np.full((n, 1), table, np.uint64), np.zeros((n, 1))
            for i in range(self.names):
                turned = rotated(x, table * self.names + i)
                ends = np.concatenate([turned, -turned], axis=1)
                best = np.argsort(-ends, axis=1)[:, :CHOICES]
                height = np.take_along_axis(ends, best, 1)
                names = mixed(names[:, :, None] * ODD + best[:, None, :].astype(np.uint64) + np.uint64(1)).reshape(n, -1)
                losses = (losses[:, :, None] + ((height[:, :1] - height) ** 2)[:, None, :]).reshape(n, -1)
            order = np.argsort(losses, axis=1, kind="stable")[:, : 1 << self.names]
            found.append(np.take_along_axis(names, order, 1))
        return np.stack(found, axis=2).reshape(n, -1)

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """128 bits per vector, as two numbers: on which side of random planes it lies."""
        x = self.padded(vectors)
        turns = -(-128 // x.shape[1])
        sides = np.concatenate([rotated(x, -1 - t & 0xFFFFFFFF) > 0 for t in range(turns)], axis=1)[:, :128]
        return np.packbits(sides, axis=1).view(np.int64)


def choose_hashing(dim: int, count: int, cosine: float, recall: float = RECALL) -> Hashing:
    """Settings that find pairs of the given cosine among ``count`` vectors with probability ``recall``."""
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(2, 4000, dim))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = cosine * x + math.sqrt(1 - cosine**2) * y / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
    trial = Hashing(dim, max(1, math.ceil(math.log(max(2, count)) / math.log(2 << max(1, dim - 1).bit_length()))), 1, 0)
    met = (trial.buckets(x)[:, :, None] == trial.buckets(y)[:, None, :]).any((1, 2)).mean()
    differing = np.unpackbits((trial.sketch(x) ^ trial.sketch(y)).view(np.uint8), axis=1).sum(1)
    tables = math.ceil(math.log(1 - recall) / math.log(1 - min(met, 0.999)))
    return trial._replace(tables=max(tables, BALL_TABLES), differing=math.ceil(differing.mean() + 5 * differing.std()))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))


def _hashed(nodes: DataFrame, plan: Hashing) -> DataFrame:
    """``node, sketch, keys``; vectors of different labels never share a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), plan.dim)[1]
            if len(vectors):
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                lists = [pa.array(list(x.view(np.int64)), pa.list_(pa.int64())) for x in (plan.sketch(vectors), plan.buckets(vectors))]
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("label"), *lists], names=["node", "label", "sketch", "keys"])

    label = nodes.schema["label"].dataType.simpleString()
    hashed = nodes.select("node", "label", "vector").mapInArrow(run, f"node long, label {label}, sketch array<long>, keys array<long>")
    return hashed.select("node", "sketch", F.transform("keys", lambda k: F.xxhash64("label", k)).alias("keys"))


def _compared(pairs: DataFrame, plan: Hashing, cosine: float) -> DataFrame:
    """``pairs`` that are or may be linked, without their vectors ``x`` and ``y``; ``whole`` tells which surely are.

    ``reach`` is the sum of the two radii: a pair of balls is surely linked if even the farthest members are."""
    columns = [c for c in pairs.columns if c not in ("x", "y", "reach")]
    limit = math.acos(cosine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = cosines(*(matrix(batch.column(c), plan.dim)[1] for c in ("x", "y")))
            reach = batch.column("reach").to_numpy()
            angle = np.arccos(np.clip(near, -1, 1))
            whole = np.where(reach > 0, angle + reach <= limit - MARGIN, near >= cosine)
            possible = whole | ((reach > 0) & (angle - reach <= limit + MARGIN))
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(whole)], names=[*columns, "whole"]).filter(pa.array(possible))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema if f.name in columns)
    return pairs.mapInArrow(run, f"{schema}, whole boolean")


def _joined_balls(nodes: DataFrame, hashed: DataFrame, plan: Hashing, cosine: float) -> tuple[DataFrame, DataFrame]:
    """``node, key, angle`` of the vectors that join a ball, and ``key, centre`` of the balls."""
    own = hashed.select("node", F.explode(F.slice("keys", 1, BALL_TABLES)).alias("key"))
    filled = own.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= FILLED)
    members = saved(own.join(filled, "key").join(nodes.select("node", "vector"), "node"), "filled-buckets")
    kind = nodes.schema["vector"].dataType
    mean = Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))
    centres = saved(members.groupBy("key").agg(vector_to_array(mean).cast(kind).alias("centre")), "centres")
    half = math.acos(cosine) / 2 - MARGIN

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angle = np.arccos(np.clip(cosines(*(matrix(batch.column(c), plan.dim)[1] for c in ("vector", "centre"))), -1, 1))
            rows = pa.RecordBatch.from_arrays([*batch.select(["node", "key", "n"]).columns, pa.array(angle)], names=["node", "key", "n", "angle"])
            yield rows.filter(pa.array(angle <= half))

    usable = centres.where(F.exists("centre", lambda x: x != 0))
    inside = members.join(usable, "key").select("node", "key", "n", "vector", "centre").mapInArrow(near, "node long, key long, n long, angle double")
    # A vector inside several balls joins the one of the fullest bucket, so a group ends up in few balls.
    chosen = inside.groupBy("node").agg(F.max(F.struct("n", "key", "angle")).alias("best"))
    return saved(chosen.select("node", "best.key", "best.angle"), "joined"), centres


def _candidates(entries: DataFrame, differing: int) -> DataFrame:
    """Pairs ``a < b`` of balls or single vectors that share a bucket, less single ones whose sketches differ too much."""
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(entries.join(sizes, "key"), "shared-buckets")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    one = shared.select("key", F.pmod(F.xxhash64("ball"), chunks).cast("int").alias("chunk"), F.col("ball").alias("a"), F.col("sketch").alias("s"))
    other = shared.select("key", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), F.col("ball").alias("b"), F.col("sketch").alias("t"))
    differ = sum((F.bit_count(F.col("s")[i].bitwiseXOR(F.col("t")[i])) for i in (0, 1)), F.lit(0))
    close = F.col("s").isNull() | F.col("t").isNull() | (differ <= differing)
    return one.join(other, ["key", "chunk"]).where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _both_ways(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.col(a).alias("from"), F.col(b).alias("to")).union(pairs.select(b, a))


def near_vector_groups(docs: DataFrame, cosine: float = 0.93, vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``docs``.

    Two vectors are linked when they have the same label and a cosine of at least ``cosine``. ``n_links`` counts
    the others a vector is linked with, ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks the vector that bears it. No pair below the threshold is linked; a pair right at it is found
    with a probability of 0.999.

    Rows without a label and vectors that are null, empty, zero or hold null, NaN or infinity are linked with
    nothing, and so are vectors whose length differs from that of the first. Repeated rows are linked with each
    other. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    usable = F.col("label").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0)
    rows = docs.select("vec_id", "label", F.col(vector).alias("vector")).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    first = rows.where(usable).orderBy("vec_id").select(F.size("vector")).limit(1).collect()
    dim = first[0][0] if first else 1
    usable &= F.size("vector") == dim
    same = ["label", "h1", "h2"]
    equal = rows.where(usable).groupBy(same).agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector"))
    nodes = saved(equal.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    plan = choose_hashing(dim, nodes.count(), cosine)
    hashed = saved(_hashed(nodes, plan), "hashed-vectors")

    joined, centres = _joined_balls(nodes, hashed, plan, cosine)
    names = joined.groupBy("key").agg(F.min("node").alias("ball"), F.max("angle").alias("radius"))
    inside = joined.join(names, "key").select("node", "ball")
    placed = nodes.join(inside, "node", "left").withColumn("single", F.isnull("ball")).withColumn("ball", F.coalesce("ball", "node"))
    placed = saved(placed, "placed-vectors")
    weights = placed.groupBy("ball").agg(F.sum("copies").alias("weight"))
    shapes = placed.where("single").select("ball", F.col("vector").alias("centre"), F.lit(0.0).alias("radius"))
    shapes = shapes.union(names.join(centres, "key").select("ball", "centre", F.greatest("radius", F.lit(1e-9)).alias("radius")))

    keys = hashed.join(placed.select("node", "ball", "single"), "node").withColumn("key", F.explode("keys"))
    entries = keys.where("single").select("key", "ball", "sketch")
    entries = entries.union(keys.where("not single").select("key", "ball").distinct().withColumn("sketch", F.lit(None).cast("array<long>")))
    pairs = _candidates(entries, plan.differing)
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(shapes.select(F.col("ball").alias(side), F.col("centre").alias(name), F.col("radius").alias(f"r{side}")), side)
    judged = saved(_compared(pairs.select("a", "b", "x", "y", (F.col("ra") + F.col("rb")).alias("reach")), plan, cosine), "judged")

    single = judged.where("not whole").select("a", "b")
    for side, name, node in (("a", "x", "i"), ("b", "y", "j")):
        single = single.join(placed.select(F.col("ball").alias(side), F.col("vector").alias(name), F.col("node").alias(node)), side)
    single = saved(_compared(single.withColumn("reach", F.lit(0.0)), plan, cosine), "borderline")

    wholes = judged.where("whole")
    by_ball = _both_ways(wholes, "a", "b").join(weights, F.col("to") == F.col("ball")).groupBy(F.col("from").alias("ball")).agg(F.sum("weight").alias("by_ball"))
    copies = nodes.select(F.col("node").alias("to"), "copies")
    by_node = _both_ways(single, "i", "j").join(copies, "to").groupBy(F.col("from").alias("node")).agg(F.sum("copies").alias("by_node"))
    roots = connected_components(wholes.select("a", "b").union(single.select("a", "b"))).select(F.col("node").alias("ball"), "root")
    rooted = placed.join(roots, "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    links = F.col("weight") - 1 + F.coalesce("by_ball", F.lit(0)) + F.coalesce("by_node", F.lit(0))
    found = rooted.join(heads, "root").join(weights, "ball").join(by_ball, "ball", "left").join(by_node, "node", "left")
    found = saved(found.select(*same, links.alias("n_links"), "component_id"), "linked-vectors")
    out = rows.withColumn("label", F.when(usable, F.col("label"))).join(found, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
