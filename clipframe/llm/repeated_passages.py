"""Removal of every passage of a corpus that occurs more than once, exact to the byte.

A window is a run of ``length`` bytes; each byte that a repeated window covers goes. Hashing every window
of a corpus would move many times its size, so a first round rules out most of them: each window is
represented by the smallest hash among the half-length strings in it, and equal windows have equal
representatives. Only windows whose representative occurs at more than one place are then hashed whole and
counted. Two windows count as equal if both the representative and the hash of the whole agree, which takes
120 bits; neighbouring windows mostly share their representative, so it is sent once for all of them.

Blocks of documents send their keys to shards of the hash space and get back which ones are repeated. A block
works through its texts in segments of bounded size, so a long text needs no more memory than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.blocks import bits_of_shards, pack_numbers, rows_by_block, shard_slices, unpack_numbers
from clipframe.llm.shingles import ODD, mixed
from clipframe.llm.storage import saved, text_or_empty
from clipframe.llm.tokens import utf8
from clipframe.session import ship_package

BLOCK_BITS = 8  # 256 documents per block
BLOCKS_PER_SHARD = 16
LENGTH = 200
SEGMENT = 1 << 21
HASH_BYTES = 7  # of a whole window; its representative adds 64 bits
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values, by runs of doubled length."""
    runs, size = values, 1
    while 2 * size <= width:
        runs, size = pick(runs[:-size], runs[size:]), 2 * size
    rest = width - size
    return pick(runs[: len(runs) - rest], runs[rest:]) if rest else runs


class Windows:
    """The windows of a block's texts: where they start, and the hashes that represent them."""

    def __init__(self, texts: list[bytes], length: int):
        self.texts, self.length = texts, length
        half = length // 2
        self.ends = np.cumsum([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.valid = np.zeros(max(0, len(data) - length + 1), bool)
        for start, end in zip([0, *self.ends[:-1]], self.ends):
            if end - start >= length:
                self.valid[start : end - length + 1] = True
        if not self.valid.any():
            self.low = self.grams = np.zeros(0, np.uint64)
            return
        power = np.cumprod(np.full(len(data), ODD))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power)])
        grams = self._hashes(half, np.arange(len(data) - half + 1))
        self.low = np.where(self.valid, _slide(grams, length - half + 1, np.minimum), 0)
        # A string is chosen if it is the smallest of some window: the largest such minimum around it equals it.
        around = np.concatenate([np.zeros(length - half, np.uint64), self.low, np.zeros(length - half, np.uint64)])
        self.grams = grams[grams == _slide(around, length - half + 1, np.maximum)]

    def _hashes(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes that start at the given places."""
        if not hasattr(self, "back"):
            self.back = np.cumprod(np.full(len(self.sums), INVERSE))
        return mixed((self.sums[at + size] - self.sums[at]) * self.back[at])

    def possible(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows whose representative is among the (sorted, scrambled) repeated ones."""
        if not len(self.low) or not len(repeated):
            return np.zeros(0, np.int64)
        first = np.flatnonzero(np.concatenate([[True], self.low[1:] != self.low[:-1]]))
        keys = mixed(self.low[first])
        place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
        runs = np.repeat(repeated[place] == keys, np.diff(np.append(first, len(self.low))))
        return np.flatnonzero(runs & self.valid)

    def whole(self, at: np.ndarray) -> np.ndarray:
        return self._hashes(self.length, at)


class Suspects:
    """Windows of a segment that may be repeated, by the shard that their representative belongs to."""

    def __init__(self, windows: Windows, repeated: np.ndarray, bits: int):
        at = windows.possible(repeated)
        low = windows.low[at]
        first = np.flatnonzero(np.concatenate([[len(at) > 0], low[1:] != low[:-1]]))
        sizes, keys = np.diff(np.append(first, len(at))), mixed(low[first])
        order = np.argsort(keys, kind="stable")
        self.keys, self.sizes = keys[order], sizes[order]
        # Windows in the order of their runs, by shard.
        ends = np.cumsum(self.sizes)
        self.at = at[np.arange(len(at)) + np.repeat(first[order] - (ends - self.sizes), self.sizes)]
        self.slices = [(s, a, b, int(ends[a] - self.sizes[a]), int(ends[b - 1])) for s, a, b in shard_slices(self.keys, bits)]


def segments(texts: list[bytes], length: int, size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts in groups of about ``size`` bytes, as text number, offset and bytes.

    A longer text is cut so that each of its windows lies in exactly one segment."""
    held: list[tuple[int, int, bytes]] = []
    total = 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), size):
            part = text[start : start + size + length - 1] if len(text) > size else text
            if held and total + len(part) > size:
                yield held
                held, total = [], 0
            held.append((i, start, part))
            total += len(part)
    if held:
        yield held


def _texts(column: pa.ChunkedArray) -> list[bytes]:
    return [text for chunk in column.chunks for text in utf8(chunk)]


def _repeated_representatives(blocks: DataFrame, length: int, bits: int, segment: int) -> DataFrame:
    """``of_block, repeated``: the representatives in a block that occur at more than one place of the corpus."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rows_by_block(batches):
            found = [Windows([part for _, _, part in s], length).grams for s in segments(_texts(table.column("text")), length, segment)]
            # The smallest hashes of many are all small: scrambled, they spread evenly over the shards.
            keys, counts = np.unique(mixed(np.concatenate(found)), return_counts=True)
            cuts = list(shard_slices(keys, bits))
            columns = {
                "shard": pa.array([s for s, _, _ in cuts], pa.int64()),
                "block": pa.array([table.column("block")[0].as_py()] * len(cuts), pa.int64()),
                "keys": pa.array([pack_numbers(keys[a:b]) for _, a, b in cuts], pa.binary()),
                "twice": pa.array([np.packbits(counts[a:b] > 1).tobytes() for _, a, b in cuts], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def compare(table: pa.Table) -> pa.Table:
        keys = [unpack_numbers(k, np.uint64) for k in table.column("keys").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(t, np.uint8), count=len(k)) for k, t in zip(keys, table.column("twice").to_pylist())]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        often = (np.bincount(place, np.concatenate(twice) + 1) > 1)[place]
        parts = np.split(often, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"of_block": table.column("block"), "repeated": pa.array([pack_numbers(k[o]) for k, o in zip(keys, parts)], pa.binary())})

    sent = blocks.select("text", "block").mapInArrow(send, "shard long, block long, keys binary, twice binary")
    return saved(sent.groupBy("shard").applyInArrow(compare, "of_block long, repeated binary"), "representatives")


def _compare_windows(table: pa.Table) -> pa.Table:
    """For each window that blocks sent to a shard, a bit that tells whether another one equals it."""
    keys = [np.repeat(unpack_numbers(k, np.uint64), unpack_numbers(n, np.uint32)) for k, n in zip(table.column("keys").to_pylist(), table.column("sizes").to_pylist())]
    hashes = [np.frombuffer(h, np.uint8).reshape(HASH_BYTES, -1) for h in table.column("hashes").to_pylist()]
    whole = np.zeros((sum(map(len, keys)), 8), np.uint8)
    whole[:, :HASH_BYTES] = np.concatenate(hashes, axis=1).T
    whole, key = whole.view(np.uint64).ravel(), np.concatenate(keys)
    order = np.lexsort((key, whole))
    same = (whole[order][1:] == whole[order][:-1]) & (key[order][1:] == key[order][:-1])
    often = np.zeros(len(key), bool)
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(often, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({"of_block": table.column("block"), "segment": table.column("segment"), "shard": table.column("shard"), "bits": pa.array(bits, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = LENGTH, segment: int = SEGMENT) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    ``removed`` lists the start and length of each maximal run of bytes covered by strings of ``length`` bytes
    that also start anywhere else, in the same or another text; ``kept`` holds the remaining UTF-8 bytes.
    Repeats are judged on the input, overlaps count, and no string crosses documents. A null text is empty;
    repeated rows repeat each other. ``docs`` must be a stored table, so that its rows are numbered alike each
    time they are read. Other columns are ignored. ``segment`` bounds the bytes that a task works on at once and
    changes no result.
    """
    ship_package(docs.sparkSession)
    bits = bits_of_shards(docs, BLOCKS_PER_SHARD << BLOCK_BITS)
    blocks = docs.select("doc_id", text_or_empty().alias("text"), F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"))
    first = _repeated_representatives(blocks, length, bits, segment)

    def suspects(texts: pa.Table, answers: pa.Table) -> Iterator[tuple[list[tuple[int, int, bytes]], Windows, Suspects]]:
        repeated = np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack_numbers(r, np.uint64) for r in answers.column("repeated").to_pylist() if r)]))
        for parts in segments(_texts(texts.column("text")), length, segment):
            windows = Windows([part for _, _, part in parts], length)
            yield parts, windows, Suspects(windows, repeated, bits)

    def ask(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for number, (_, windows, found) in enumerate(suspects(texts, answers)):
            if len(found.at):
                planes = windows.whole(found.at).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].T
                for shard, a, b, low, high in found.slices:
                    rows.append((shard, number, pack_numbers(found.keys[a:b]), pack_numbers(found.sizes[a:b].astype(np.uint32)), planes[:, low:high].tobytes()))
        kinds = {"shard": pa.int64(), "segment": pa.int64(), "keys": pa.binary(), "sizes": pa.binary(), "hashes": pa.binary()}
        columns = {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())}
        return pa.table(columns | {"block": pa.array([texts.column("block")[0].as_py()] * len(rows), pa.int64())})

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        marks = {(s, shard): b for s, shard, b in zip(*(answers.column(c).to_pylist() for c in ("segment", "shard", "bits"))) if b is not None}
        whole = _texts(texts.column("text"))
        covered = [np.zeros(len(text), bool) for text in whole]
        for number, (parts, windows, found) in enumerate(suspects(texts, answers)):
            often = [np.unpackbits(np.frombuffer(marks[number, shard], np.uint8), count=high - low) for shard, _, _, low, high in found.slices]
            repeated = found.at[np.concatenate(often).astype(bool)] if often else found.at
            size = int(windows.ends[-1])
            change = np.bincount(repeated, minlength=size + 1) - np.bincount(repeated + length, minlength=size + 1)
            gone = np.cumsum(change)[:size] > 0
            for (i, start, part), end in zip(parts, windows.ends):
                covered[i][start : start + len(part)] |= gone[end - len(part) : end]
        removed, kept = [], []
        for text, own in zip(whole, covered):
            edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
            removed.append([{"start": a, "length": b - a} for a, b in edges])
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if edges else text)
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
        sizes = pa.array([len(t) for t in whole], pa.int64())
        return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": sizes, "removed": spans, "kept": pa.array(kept, pa.binary())})

    asked = blocks.select("text", "block").groupBy("block").cogroup(first.groupBy("of_block"))
    asked = asked.applyInArrow(ask, "shard long, segment long, keys binary, sizes binary, hashes binary, block long")
    second = saved(asked.groupBy("shard").applyInArrow(_compare_windows, "of_block long, segment long, shard long, bits binary"), "windows")
    answers = first.unionByName(second, allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"
    )
