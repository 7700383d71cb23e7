"""Quality scores from a factorisation machine over hashed words, text structure and metadata.

Every document is a sparse vector: one entry per distinct word (hashed), one per structure statistic
(its value's bin) and one per metadata column. The model has a weight and a short factor vector per
entry; the interaction of two entries is the product of their factors. Summed over all pairs that is
half of (square of the sum - sum of the squares), so a score costs time linear in the entries.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.labelled import fit_in_one_task, labelled_sample, sigmoid
from clipframe.llm.storage import spare_name, text_or_empty
from clipframe.llm.tokens import text_runs
from clipframe.session import ship_package

WORD_BINS = 1 << 14
STAT_BINS = 12
FACTORS = 8
MAX_LABELLED = 12_000
REMEMBERED_WORDS = 200_000
RUN_BYTES = 1 << 20

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
BEYOND_ASCII = bytes(range(128, 256))
SPACE = b" \t\n\r\x0b\x0c"
SENTENCE = b".,'"
TRIPLE = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)  # odd factors that mix three word hashes


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = zlib.crc32(word)
        return found


def distinct(hashes: np.ndarray) -> int:
    return int(np.count_nonzero(np.diff(np.sort(hashes)))) + 1 if len(hashes) else 0


def structure(text: bytes, words: np.ndarray) -> list[float]:
    """Statistics of a text's make-up, given the hashes of its words; all 0 for an empty one."""
    size, n = max(1, len(text)), max(1, len(words))
    without = lambda chars: 1 - len(text.translate(None, chars)) / size if text else 0.0
    upper, lower, digits, beyond, space, marks = map(without, (UPPER, LOWER, DIGITS, BEYOND_ASCII, SPACE, SENTENCE))
    lines = text.split(b"\n")
    half = words[len(words) // 2 :]
    return [
        float(np.log1p(len(words))),
        (size - len(words)) / n,
        upper,
        digits,
        beyond,
        1 - upper - lower - digits - beyond - space - marks if text else 0.0,
        marks,
        distinct(words) / n,
        int((words[1:] == words[:-1]).sum()) / n,
        distinct((words[:-2] * TRIPLE[0] + words[1:-1]) * TRIPLE[1] + words[2:]) / n,
        distinct(half) / max(1, len(half)),
        len(set(lines)) / len(lines),
        float(np.log1p(size / len(lines))),
    ]


class Featurizer:
    """Texts and metadata as flat arrays of entries: indices, values, and entries per document."""

    def __init__(self, edges: np.ndarray | None = None):
        self.hashes, self.edges = _WordHashes(), edges

    def read(self, texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
        """The distinct word bins of each text, and its structure statistics."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.hashes.clear()
        found, stats = [], []
        for text in texts:
            words = np.fromiter(map(self.hashes.__getitem__, text.split()), np.uint64)
            stats.append(structure(text, words))
            found.append(np.unique(words % WORD_BINS).astype(np.int64))
        return found, np.array(stats).reshape(len(texts), -1)

    def entries(self, found: list[np.ndarray], stats: np.ndarray, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.edges is None:
            self.edges = np.quantile(stats, np.linspace(0, 1, STAT_BINS + 1)[1:-1], axis=0)
        binned = [WORD_BINS + i * STAT_BINS + np.searchsorted(self.edges[:, i], stats[:, i]) for i in range(stats.shape[1])]
        dense = np.stack(binned + metadata, 1)
        sizes = np.array([len(f) for f in found])
        index = np.concatenate([x for pair in zip(dense, found) for x in pair])
        lengths = np.stack([np.full(len(found), dense.shape[1]), sizes], 1).ravel()
        value = np.repeat(np.stack([np.full(len(found), 0.5), 1 / np.sqrt(np.maximum(1, sizes))], 1).ravel(), lengths)
        return index, value.astype(np.float32), sizes + dense.shape[1]


def metadata_entries(batch: pa.RecordBatch | pa.Table, columns: tuple[str, ...]) -> list[np.ndarray]:
    """Hashed values of metadata columns; numbers count by their order of magnitude, null is a value."""
    out = []
    for name in columns:
        values = batch.column(name).to_pylist()
        keys = [int(np.log2(1 + abs(v))) if isinstance(v, (int, float)) and v == v and abs(v) < 1e300 else v for v in values]
        out.append(np.array([zlib.crc32(f"{name}={k}".encode()) % WORD_BINS for k in keys], np.int64))
    return out


def margins(index: np.ndarray, value: np.ndarray, sizes: np.ndarray, constant: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores before the sigmoid, with the scaled factors of all entries and their sums per document."""
    start = np.cumsum(sizes) - sizes
    scaled = factors[index] * value[:, None]
    sums = np.add.reduceat(scaled, start)
    pairs = (sums**2).sum(1) - np.add.reduceat((scaled**2).sum(1), start)
    return constant + np.add.reduceat(weights[index] * value, start) + pairs / 2, scaled, sums


def train(index: np.ndarray, value: np.ndarray, sizes: np.ndarray, y: np.ndarray, size: int, epochs: int = 12, rate: float = 0.1, batch: int = 128) -> dict[str, np.ndarray]:
    """Minimise the logistic loss with AdaGrad over shuffled batches."""
    rng = np.random.default_rng(0)
    weights, factors = np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    constant = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    seen_w, seen_f = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32)
    start = np.cumsum(sizes) - sizes
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            n = sizes[rows]
            at = np.repeat(start[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            i, x = index[at], value[at]
            margin, scaled, sums = margins(i, x, n, constant, weights, factors)
            error = np.repeat((sigmoid(margin) - y[rows]).astype(np.float32), n) * x
            entries, place = np.unique(i, return_inverse=True)
            slope_f = (np.repeat(sums, n, axis=0) - scaled) * error[:, None]
            slope_w = np.bincount(place, error, len(entries)) / len(rows) + 1e-5 * weights[entries]
            slope_f = np.stack([np.bincount(place, slope_f[:, k], len(entries)) for k in range(FACTORS)], 1) / len(rows) + 1e-5 * factors[entries]
            seen_w[entries] += slope_w**2
            seen_f[entries] += slope_f**2
            weights[entries] -= rate * slope_w / np.sqrt(seen_w[entries])
            factors[entries] -= rate * slope_f / np.sqrt(seen_f[entries])
    return {"constant": np.array(constant), "weights": weights, "factors": factors}


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality", metadata: tuple[str, ...] = (), max_labelled: int = MAX_LABELLED) -> bytes:
    """The packed model, fitted on at most ``max_labelled`` labelled documents where ``allowed`` holds.

    Empty if there is no such document."""

    def fit(table: pa.Table, texts: list[bytes], y: np.ndarray) -> bytes:
        reader = Featurizer()
        index, value, sizes = reader.entries(*reader.read(texts), metadata_entries(table, metadata))
        size = WORD_BINS + STAT_BINS * reader.edges.shape[1]
        packed = io.BytesIO()
        np.savez(packed, edges=reader.edges, **train(index, value, sizes, y, size))
        return packed.getvalue()

    ship_package(docs.sparkSession)
    return fit_in_one_task(labelled_sample(docs, labels, label, allowed, max_labelled, metadata), fit)


def score_quality(docs: DataFrame, model: bytes, metadata: tuple[str, ...] = (), threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` up).

    Whole texts count, null as empty. Without a model (no labelled row) every score is 0.5. Columns named
    like the results are replaced; repeated rows are scored each.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    body = spare_name(docs, "_text")
    rows = docs.select(*kept, text_or_empty().alias(body))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != body] + ["score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.load(io.BytesIO(model)) if model else None
        if parts:
            constant, weights, factors, reader = float(parts["constant"]), parts["weights"], parts["factors"], Featurizer(parts["edges"])
        for whole in batches:
            for start, end, texts in text_runs(whole.column(body), RUN_BYTES):
                batch = whole.slice(start, end - start)
                scores = np.full(batch.num_rows, 0.5)
                if parts:
                    entries = reader.entries(*reader.read(texts), metadata_entries(batch, metadata))
                    scores = sigmoid(margins(*entries, constant, weights, factors)[0].astype(np.float64))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], names=[*kept, "score"])

    return rows.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
