"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt to partitions and ordered by a hash, so every run of neighbours is a random
group with the corpus's mix of lengths. Each group is packed on its own by first-fit decreasing: the
pieces, longest first, go into the first sequence with room, found in a tournament tree over the room
left. Text moves once, and a worker holds one group of at most about ``GROUP_TOKENS`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import text_or_empty
from clipframe.llm.tokens import encode_texts, encoder, text_runs
from clipframe.session import ship_package

GROUP_TOKENS = 4_000_000
RUN_BYTES = 1 << 22


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there, packing in the order given.

    A node of the tree holds the most room of the bins below it; the first bin with room is found by
    going left whenever the left child has enough."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], places[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, places


def pack_lengths(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut documents of the given lengths into pieces of at most ``capacity`` and pack them.

    A document longer than a sequence fills whole sequences first; only its rest shares one. Returns for each
    piece its document, start, length, sequence and offset. Ties keep the order of the documents."""
    pieces = -(-lengths // capacity)
    document = np.repeat(np.arange(len(lengths)), pieces)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(capacity, lengths[document] - start)
    order = np.argsort(-length, kind="stable")
    full = int((length == capacity).sum())
    sequence, offset = np.arange(len(order)), np.zeros(len(order), np.int64)
    if full < len(order):
        bins, places = first_fit(length[order[full:]], capacity)
        sequence[full:], offset[full:] = full + bins, places
    return {"document": document[order], "start": start[order], "length": length[order], "sequence": sequence, "offset": offset}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pieces of all documents, packed: ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``.

    A document is its text's ids followed by ``end_id``; ``token_ids`` holds a piece's ids as
    little-endian unsigned 32-bit numbers. Every id lies in exactly one piece, and the pieces of a
    sequence follow each other without gaps from offset 0. A null or empty text is the end id alone.
    Repeated rows and rows without ``doc_id`` are packed each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("_order"))
    dealt = rows.repartition("_order").sortWithinPartitions("_order", "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        first = TaskContext.get().partitionId() << 40
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        keys: list[pa.Array] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            flat, sizes, key = np.concatenate(ids), np.concatenate(lengths), pa.concat_arrays(keys)
            ids.clear(), lengths.clear(), keys.clear()
            held = 0
            p = pack_lengths(sizes, capacity)
            begin = (np.cumsum(sizes) - sizes)[p["document"]] + p["start"]
            for a in range(0, len(begin), 2000):
                s = slice(a, a + 2000)
                yield pa.RecordBatch.from_arrays(
                    [
                        key.take(pa.array(p["document"][s])),
                        *(pa.array(x[s]) for x in (p["start"], p["length"], sizes[p["document"]], first + p["sequence"], p["offset"])),
                        pa.array([flat[b : b + n].tobytes() for b, n in zip(begin[s], p["length"][s])], pa.binary()),
                    ],
                    names=names,
                )
            first += int(p["sequence"].max()) + 1

        for batch in batches:
            for start, end, texts in text_runs(batch.column("text"), RUN_BYTES):
                flat, sizes = encode_texts(tokens, texts)
                ids.append(np.insert(flat, np.cumsum(sizes), end_id))
                lengths.append(sizes + 1)
                keys.append(batch.column("doc_id").slice(start, end - start))
                held += len(ids[-1])
                if held >= group_tokens:
                    yield from packed()
        if ids:
            yield from packed()

    return dealt.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")
