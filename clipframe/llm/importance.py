"""Drawing documents that resemble a target corpus, by importance resampling on hashed word runs.

Runs of one and two words are hashed to buckets. A bucket's gain is the logarithm of how much more often the
target has it than the raw corpus; a document's weight is the mean gain of its features. With Gumbel noise
added to the weights, the highest scores are a sample without replacement in proportion to the importance
weights. Gains lie in an array that all tasks share, so a document is scored by looking up its buckets.
Ranks come from a distributed radix sort.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.radix_sort import radix_sort
from clipframe.llm.storage import saved, text_or_empty
from clipframe.llm.tokens import text_runs
from clipframe.session import ship_package

BUCKETS = 10_000
RUN_BYTES = 1 << 21
# Lower case for A-Z; everything in ASCII that is neither letter nor digit separates words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all one-word and two-word runs, the text each belongs to, and each text's number of words."""
    split = pc.ascii_split_whitespace(pa.array([t.translate(WORD_BYTES).strip() for t in texts], pa.binary()).cast(pa.string()))
    words = split.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    filled = np.array([bool(w) for w in distinct], bool)  # splitting an empty text gives one empty word
    place = words.indices.to_numpy().astype(np.int64)  # numbers of pairs go up to the square of the distinct words
    if len(place):
        place, owner = place[filled[place]], owner[filled[place]]
    single = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct))
    opened = np.fromiter((zlib.crc32(b" ", c) for c in single.tolist()), np.uint32, len(distinct))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    # The checksum of "a b" continues that of "a " with b. Each distinct pair is hashed once.
    both, back = np.unique(place[pairs] * len(distinct) + place[pairs + 1], return_inverse=True)
    second = [distinct[i] for i in (both % max(1, len(distinct))).tolist()]
    double = np.fromiter(map(zlib.crc32, second, opened[both // max(1, len(distinct))].tolist()), np.uint32, len(both))
    found = np.concatenate([single[place], double[back]]) % np.uint32(buckets)
    return found.astype(np.int64), np.concatenate([owner, owner[pairs]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, texts in text_runs(batch.column(0), RUN_BYTES):
                total += np.bincount(feature_buckets(texts, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = docs.select(text_or_empty().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():  # one row per bucket, however many texts there are
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the corpus, floored."""
    s_all, t_all, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = [float((t + 1) * (s_all + size)) / float((s + 1) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def noise(identifier: object, seed: int) -> int:
    """Thousandths of a Gumbel draw that depends on the seed and the identifier alone, floored."""
    h = int(hashlib.sha256(f"{seed}:{'' if identifier is None else identifier}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; ``rank`` is null where it is not drawn.

    Drawn are ``percent`` hundredths (floored) of the documents with at least ``least_words`` words, those with
    the highest scores; equal scores go to the smaller ``doc_id``. Words are runs of letters, digits and
    characters beyond ASCII, in lower case for A-Z. A null or empty text has no features and weight 0. Repeated
    rows are documents of their own with the same score. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_runs(batch.column("text"), RUN_BYTES):
                found, owner, words = feature_buckets(texts, buckets)
                features = np.maximum(2 * words - 1, 0)
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, owner, gain[found])
                weight = total // np.maximum(features, 1)
                ids = batch.column("doc_id").slice(a, b - a)
                score = weight + np.array([noise(i, seed) for i in ids.to_pylist()], np.int64)
                columns = [ids, pa.array(features), pa.array(weight), pa.array(score), pa.array(words >= least_words)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_features", "weight", "score", "fit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_features long, weight long, score long, fit boolean"
    scored = saved(docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(weigh, schema), "importance")
    ranked = radix_sort(scored.where("fit").withColumn("falling", -F.col("score")), ["falling", "doc_id"])
    drawn = percent * scored.where("fit").count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    rest = scored.where("not fit").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(rest.select(columns))
