"""Compression of vectors to short codes, exactly, in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of its nearest entry in that
part's codebook. Codebooks are refined by rounds of assigning all parts and averaging them.

The nearest entry is searched among Walsh-Hadamard coefficients. The transform keeps squared distances up
to a known factor, and gathers most of a difference in the coefficients of low sequency (few changes of
sign). So the sum of squared differences over the first coefficients is a lower bound that rules out most
entries early. All numbers are integers, so bounds, ties and sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import saved
from clipframe.llm.vectors import is_finite, matrix
from clipframe.session import ship_package

SCALE = 4096
FIRST = 4  # the share of coefficients summed before the first entries are ruled out is one in FIRST


def sequency_matrix(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, its rows by rising number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(1))]


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` for every number x."""
    scaled = np.floor(vectors * scale)
    if not scaled.size or np.abs(scaled).max() < 2.0**62:
        return fitting(scaled.astype(np.int64))
    return np.array([[int(x) for x in row] for row in scaled], object)


def fitting(numbers: np.ndarray) -> np.ndarray:
    """64-bit integers where all squared distances between such rows fit into them, else Python's unbounded ones."""
    width = padded(numbers.shape[1])
    largest = max(map(int, (numbers.max(), -numbers.min()))) if numbers.size else 0
    # Coefficients differ by at most 2 * width * largest, and the squares of ``width`` differences are added.
    return numbers.astype(np.int64 if 4 * width**3 * largest**2 < 2**63 else object)


def padded(size: int) -> int:
    """The smallest power of two that holds ``size`` numbers."""
    return 1 << max(0, size - 1).bit_length()


class Codebook:
    """The entries of one part of the vectors, with their transform."""

    def __init__(self, entries: np.ndarray):
        self.entries = fitting(entries)
        self.width = padded(entries.shape[1])
        # Padding with zeros is leaving out the columns of the matrix that would meet them.
        self.basis = sequency_matrix(self.width)[:, : entries.shape[1]]
        self.spectra = self._transform(self.entries)

    def _transform(self, rows: np.ndarray) -> np.ndarray:
        """One row per coefficient, one column per row."""
        return self.basis.astype(rows.dtype) @ rows.T

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (the lower number on ties) and its squared distance to it."""
        kind = np.result_type(parts, self.entries)
        spectra, known = self._transform(parts.astype(kind)), self.spectra.astype(kind)
        first = -(-self.width // FIRST)
        partial = sum((spectra[j][:, None] - known[j]) ** 2 for j in range(first))
        # The full distance to the entry that looks best so far bounds the distance to the nearest.
        bound = ((spectra - known[:, partial.argmin(1)]) ** 2).sum(0)
        row, entry = np.nonzero(partial <= bound[:, None])
        total = partial[row, entry]
        for j in range(first, self.width):
            total = total + (spectra[j][row] - known[j][entry]) ** 2
            if j % first == 0:
                near = total <= bound[row]
                row, entry, total = row[near], entry[near], total[near]
        # What is left lies in order of rows and entries, so a stable sort leaves ties to the lower entry.
        by_distance = np.argsort(total, kind="stable")
        order = by_distance[np.argsort(row[by_distance], kind="stable")]
        best = order[np.searchsorted(row, np.arange(len(parts)))]
        return entry[best], total[best] // self.width


def _encoded(vectors: np.ndarray, books: list[Codebook]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Per part position: the parts, the numbers of their nearest entries, and the squared distances."""
    parts = np.split(whole_numbers(vectors), len(books), axis=1)
    found = [book.nearest(part) for book, part in zip(books, parts)]
    return parts, [f[0] for f in found], [f[1] for f in found]


def _refined(vectors: DataFrame, dim: int, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the floored means of the parts assigned to them; unused entries stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(b.entries), np.int64) for b in books]
        totals = [np.zeros(b.entries.shape, object) for b in books]
        for batch in batches:
            parts, entries, _ = _encoded(matrix(batch.column(0), dim)[1], books)
            for count, total, part, entry in zip(counts, totals, parts, entries):
                count += np.bincount(entry, minlength=len(count))
                total += (entry == np.arange(len(count))[:, None]).astype(part.dtype) @ part
        used = [(p, e) for p, count in enumerate(counts) for e in np.flatnonzero(count).tolist()]
        columns = {
            "part": pa.array([p for p, _ in used], pa.int32()),
            "entry": pa.array([e for _, e in used], pa.int32()),
            "n": pa.array([int(counts[p][e]) for p, e in used], pa.int64()),
            "total": pa.array([[str(x) for x in totals[p][e]] for p, e in used], pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_pydict(columns)

    sums = vectors.mapInArrow(add, "part int, entry int, n long, total array<string>")
    sums = sums.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
    means = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    new = [book.entries.astype(object) for book in books]
    # One row per number of the codebooks, however many vectors there are.
    for part, entry, place, n, total in means.collect():
        new[part][entry, place] = int(total) // n
    return [Codebook(entries) for entries in new]


def compress_vectors(docs: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks (one matrix of entries per part).

    Numbers x become ``floor(4096 * x)``. Each codebook starts with the parts of the vectors with the smallest
    ``vec_id``; fewer vectors than ``entries`` give as many entries. ``code`` has two hexadecimal digits for each
    part, ``error`` is the squared distance to the entries, summed over the parts.

    A vector is left out if it is null, empty or holds null, NaN or infinity, and so is one whose length differs
    from that of the first vector. Repeated rows count each. An empty table gives no rows and no codebooks.
    The length must be a multiple of ``parts``.
    """
    ship_package(docs.sparkSession)
    id_type, label_type = (docs.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    schema = f"vec_id {id_type}, label {label_type}, code string, error long"
    usable = docs.select("vec_id", "label", F.col(vector).alias("vector")).where(is_finite("vector") & (F.size("vector") > 0))
    first = usable.orderBy("vec_id", "vector").select("vector").limit(1).collect()
    if not first:
        return docs.sparkSession.createDataFrame([], schema), []
    dim = len(first[0]["vector"])
    if dim % parts:
        raise ValueError(f"vectors of {dim} numbers cannot be cut into {parts} equal parts")
    start = usable.where(F.size("vector") == dim).orderBy("vec_id", "vector").limit(entries).collect()
    books = [Codebook(e) for e in np.split(whole_numbers(np.array([r["vector"] for r in start], np.float64)), parts, axis=1)]
    for _ in range(rounds):
        books = _refined(docs.select(vector), dim, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = matrix(batch.column("vector"), dim)
            _, numbers, errors = _encoded(vectors, books)
            digits = np.column_stack(numbers).astype(np.uint8)
            rest = batch.select(["vec_id", "label"]).filter(pa.array(kept))
            code, error = pa.array([row.tobytes().hex() for row in digits], pa.string()), pa.array(sum(errors).tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays([*rest.columns, code, error], names=["vec_id", "label", "code", "error"])

    return docs.select("vec_id", "label", F.col(vector).alias("vector")).mapInArrow(encode, schema), [book.entries for book in books]


def codebook_checksum(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``: the error summed over all vectors of the same label, nulls together."""
    codes = saved(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
