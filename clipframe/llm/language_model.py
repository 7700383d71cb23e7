"""Log-probabilities of whole texts under a smoothed bigram model learned from the same corpus.

The model is a backoff automaton. A state is the word just read; it has an arc for each word seen
after it in training and a failure arc, which adds the backoff weight and leads to the root state,
where every word has an arc. One left-to-right pass over a text carries the state and sums the weights:

    P(w | v) = trust(v) * count(v w) / count(v) + (1 - trust(v)) * P(w)
    trust(v) = most_trust * count(v) / (count(v) + 1),    P(w) = (count(w) + 1) / (N + V + 1)

The counts of a large corpus fit no machine, so each block of documents gets the part of the automaton
that its own texts can reach. Blocks send their distinct n-grams with their training counts to shards
of the hash space, shards add them up, and each block gets back the totals of what it sent. All of it
moves as packed arrays, one per block and shard. Texts move once, for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.blocks import bits_of_shards, pack_numbers, rows_by_block, shard_slices, unpack_numbers
from clipframe.llm.shingles import ODD, mixed, word_hashes
from clipframe.llm.storage import saved, text_or_empty
from clipframe.llm.tokens import utf8
from clipframe.session import ship_package

BLOCK_BITS = 9  # 512 documents per block
BLOCKS_PER_SHARD = 8
MOST_TRUST = 0.4
END, START = np.uint64(1), np.uint64(2)


class Block:
    """The n-grams of some texts: ``words`` and ``pairs`` are distinct keys, ``word`` and ``pair`` index them by token."""

    def __init__(self, texts: list[bytes]):
        hashes, sizes = word_hashes(texts)
        self.sizes = sizes + 1
        ends = np.cumsum(self.sizes) - 1
        tokens = np.full(int(self.sizes.sum()), END)
        tokens[np.setdiff1d(np.arange(len(tokens)), ends, assume_unique=True)] = hashes
        before = np.concatenate([[START], tokens[:-1]])
        before[ends[:-1] + 1] = START
        self.first = ends + 1 - self.sizes
        self.words, self.word = np.unique(np.concatenate([tokens, [START]]), return_inverse=True)
        self.start, self.word = int(self.word[-1]), self.word[:-1]
        self.pairs, self.pair = np.unique(mixed(before * ODD + tokens), return_inverse=True)

    def training_counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each distinct word and pair occurs in the texts to learn from."""
        weight = np.repeat(learn, self.sizes)
        words = np.bincount(self.word, weight, len(self.words))
        words[self.start] = learn.sum()  # every text starts once
        return words.astype(np.uint32), np.bincount(self.pair, weight, len(self.pairs)).astype(np.uint32)


def _sent(blocks: DataFrame, shard_bits: int) -> DataFrame:
    """``shard, block, kind, keys, counts``: each block's distinct n-grams by shard of the hash space."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rows_by_block(batches):
            block = Block(utf8(table.column("text").chunk(0)))
            learn = table.column("learn").to_numpy().astype(np.float64)
            rows = []
            for kind, keys, counts in zip((0, 1), (block.words, block.pairs), block.training_counts(learn)):
                for shard, a, b in shard_slices(keys, shard_bits):
                    rows.append((shard, table.column("block")[0].as_py(), kind, pack_numbers(keys[a:b]), pack_numbers(counts[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["shard", "block", "kind", "keys", "counts"])

    return blocks.mapInArrow(send, "shard long, block long, kind long, keys binary, counts binary")


def _add_up(messages: pa.Table) -> pa.Table:
    """Replace the counts that blocks sent to one shard by their totals over all blocks.

    ``tokens`` and ``types`` carry the shard's part of N and V on its first row."""
    kind = messages.column("kind").to_numpy()
    totals: list[bytes] = [b""] * len(kind)
    tokens = types = 0
    for k in (0, 1):
        rows = np.flatnonzero(kind == k)
        if not len(rows):
            continue
        keys = [unpack_numbers(messages.column("keys")[int(i)].as_py(), np.uint64) for i in rows]
        counts = np.concatenate([unpack_numbers(messages.column("counts")[int(i)].as_py(), np.uint32) for i in rows])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        if k == 0:
            real = total[distinct != START]
            tokens, types = int(real.sum()), int((real > 0).sum())
        for i, part in zip(rows, np.split(total[place], np.cumsum([len(x) for x in keys])[:-1])):
            totals[i] = pack_numbers(part)
    first = np.arange(len(kind)) == 0
    return pa.table(
        {
            "block": messages.column("block"), "shard": messages.column("shard"), "kind": messages.column("kind"),
            "totals": pa.array(totals, pa.binary()), "tokens": pa.array(first * tokens), "types": pa.array(first * types),
        }
    )


class Automaton:
    """The part of the backoff automaton that a block's texts can reach, with log10 weights."""

    def __init__(self, block: Block, words: np.ndarray, pairs: np.ndarray, tokens: int, types: int, most_trust: float):
        self.size = len(words)
        root = (words + 1) / (tokens + types + 1)
        trust = most_trust * words / (words + 1)
        self.root, self.fail = np.log10(root).tolist(), np.log10(1 - trust).tolist()
        # One token of each pair tells the state the pair's arc leaves and the word it reads.
        token = np.zeros(len(pairs), np.int64)
        token[block.pair] = np.arange(len(block.pair))
        before = np.concatenate([[block.start], block.word[:-1]])
        before[block.first] = block.start
        seen = np.flatnonzero(pairs > 0)
        state, word = before[token[seen]], block.word[token[seen]]
        weight = np.log10(trust[state] * pairs[seen] / words[state] + (1 - trust[state]) * root[word])
        self.arcs = dict(zip((state * self.size + word).tolist(), weight.tolist()))

    def score(self, words: list[int], state: int) -> float:
        total, arcs, size, root, fail = 0.0, self.arcs, self.size, self.root, self.fail
        for word in words:
            weight = arcs.get(state * size + word)
            total += fail[state] + root[word] if weight is None else weight
            state = word
        return total


def score_texts(docs: DataFrame, learn: Column, most_trust: float = MOST_TRUST) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are the words of the text (lower case in A-Z, split at ASCII white space) and one end. The model
    learns from the rows where ``learn`` holds. ``base_score`` is the log10 probability by single words,
    ``score`` by the automaton; ``n_known`` counts tokens that training has seen. A null or empty text is the
    end alone. Repeated rows are learned from and scored each. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    blocks = docs.select(
        "doc_id", text_or_empty().alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    )
    shard_bits = bits_of_shards(docs, BLOCKS_PER_SHARD << BLOCK_BITS)
    messages = _sent(blocks.select("text", "learn", "block"), shard_bits)
    totals = saved(
        messages.groupBy("shard").applyInArrow(_add_up, "block long, shard long, kind long, totals binary, tokens long, types long"), "ngram-totals"
    )
    sums = totals.agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = sums[0] or 0, sums[1] or 0
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, parts: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        block = Block(utf8(texts.column("text").chunk(0)) if len(texts) else [])
        rows = sorted(zip(parts.column("kind").to_pylist(), parts.column("shard").to_pylist(), parts.column("totals").to_pylist()))
        words, pairs = (np.concatenate([unpack_numbers(t, np.uint64) for k, _, t in rows if k == which]).astype(np.float64) for which in (0, 1))
        machine = Automaton(block, words, pairs, tokens, types, most_trust)
        known = np.add.reduceat((words > 0)[block.word].astype(np.int64), block.first)
        base = np.add.reduceat(np.log10((words + 1) / (tokens + types + 1))[block.word], block.first)
        ids = block.word.tolist()
        scores = [machine.score(ids[a : a + n], block.start) for a, n in zip(block.first.tolist(), block.sizes.tolist())]
        return pa.table(
            {
                "doc_id": texts.column("doc_id"), "n_tokens": block.sizes, "n_known": known,
                "train_tokens": np.full(len(ids and scores), tokens), "base_score": base, "score": np.array(scores),
            }
        )

    scored = blocks.select("doc_id", "text", "block").groupBy("block").cogroup(totals.select("block", "shard", "kind", "totals").groupBy("block"))
    return scored.applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
