"""Token counts of whole texts with public tokenizer files.

Texts are cut into pieces at places where every supported tokenizer starts a new token anyway, and
pieces are encoded in batches of a fixed number of bytes, so a worker's memory depends neither on the
number of rows in an Arrow batch nor on the length of a text. Only lengths leave the worker.

Tokenizers that drop white space encode each word on its own. For them a worker remembers the ids of
the words it has met, up to ``REMEMBERED_WORDS``, and asks the library only for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.storage import spare_name, text_or_empty
from clipframe.session import ship_package

PIECE_BYTES = 1 << 18
BATCH_BYTES = 1 << 22
REMEMBERED_WORDS = 600_000
PARTS_PER_CALL = 256
PUNCTUATION = b".,;:!?%&*$#"

# A space between two ASCII letters: no tokenizer merges across it, and no normal form changes it.
SAFE_CUT = re.compile(rb"[A-Za-z] [A-Za-z]")
SEPARATOR = "\x01"
# The letters of ASCII and Latin-1: their normal forms are themselves, and each has one lower-case letter.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def pieces_of(data: bytes, drop_space: bool = False, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut before a space between letters.

    ``drop_space`` leaves that space out, for tokenizers that put one before every text. Text without a
    safe place stays whole."""
    at = 0
    while len(data) - at > size and (found := SAFE_CUT.search(data, at + size)):
        yield data[at : found.start() + 1]
        at = found.start() + 1 + drop_space
    yield data[at:]


def byte_batches(texts: list[bytes], drop_space: bool = False) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of all texts with their text's index, in batches of about ``BATCH_BYTES``."""
    owners, pieces, held = [], [], 0
    for i, data in enumerate(texts):
        for piece in pieces_of(data, drop_space):
            owners.append(i)
            pieces.append(piece)
            held += len(piece)
            if held >= BATCH_BYTES:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces


class _Slots(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = slot = len(self)
        self.fresh.append(word)
        return slot

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def new(self) -> list[bytes]:
        fresh, self.fresh = self.fresh, []
        return fresh


def _stem(word: bytes) -> bytes:
    """The word without the punctuation behind its last letter, which is always a token of its own."""
    stem = word.rstrip(PUNCTUATION)
    if stem[-1:].isalpha() or stem[-2:-1] == b"\xc3" and LETTERS.fullmatch(stem[-2:].decode("utf-8", "replace")):
        return stem
    return word


def _joined(ids: list) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *(np.asarray(x, np.int32) for x in ids)])


class WordEncoder:
    """Ids of texts from a tokenizer that never lets white space into a token.

    A word is a stem and the punctuation after it; ids are kept once for each such part. Parts that are all
    letters need no normal form and no splitting, so they go straight to the tokenizer's model."""

    drop_space = False

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.separator = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids[0]
        self.letters = self._letter_tokenizer(tokenizer)
        self._forget()

    @staticmethod
    def _letter_tokenizer(tokenizer):
        """A tokenizer with the same model that only splits at blanks, or None if it gives other ids for letters."""
        from tokenizers import Tokenizer, pre_tokenizers

        short = Tokenizer(tokenizer.model)
        short.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        sample = f"a the running {SEPARATOR} übergrößen émigré señor ÿþø xqzjk"
        same = short.encode(sample, add_special_tokens=False).ids == tokenizer.encode(sample, add_special_tokens=False).ids
        return short if same else None

    @staticmethod
    def suits(tokenizer) -> bool:
        """Whether words can be encoded one by one, in lower case and apart from their punctuation."""
        words = ["Don", "'t", "STOP", "--", "now", "x1", "2", "Émigré", "3", ".", "5", "%", "a", "|", "end", "!?.", "so", "$$$"]
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        alone = [i for w in words for i in ids(w.lower())]
        return len(ids(SEPARATOR)) == 1 and ids("Don't STOP--now\tx12 Émigré \n3.5% a | end!?. so$$$ ") == alone == ids(" ".join(words))

    def _forget(self) -> None:
        self.words, self.parts = _Slots(), _Slots()
        self.pairs = np.zeros((0, 2), np.int64)  # of each word: its stem and its punctuation, as parts
        self.lengths = self.starts = np.zeros(0, np.int64)  # of each part's ids
        self.ids = np.zeros(0, np.int32)

    def _encoded(self, parts: list[str], tokenizer=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each part, many parts per call, told apart by a separator token."""
        between = f" {SEPARATOR} "
        texts = [between.join(parts[i : i + PARTS_PER_CALL]) + between for i in range(0, len(parts), PARTS_PER_CALL)]
        ids = _joined([e.ids for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.separator)
        return ids[ids != self.separator], np.diff(ends, prepend=-1) - 1

    def _encoded_letters(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that are all letters."""
        return self._encoded([p.lower() for p in parts], self.letters)

    def _encoded_singly(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that hold the separator themselves."""
        found = [self.tokenizer.encode(p, add_special_tokens=False).ids for p in parts]
        return _joined(found), np.array([len(f) for f in found], np.int64)

    def _learn(self) -> None:
        """Keep the ids of what was looked up for the first time."""
        if not (words := self.words.new()):
            return
        stems = [_stem(w) for w in words]
        tails = [w[len(s) :] for w, s in zip(words, stems)]
        self.pairs = np.concatenate([self.pairs, np.stack([self.parts.of(stems), self.parts.of(tails)], 1)])
        parts = [p.decode("utf-8", "replace") for p in self.parts.new()]
        kinds = np.array([0 if self.letters and LETTERS.fullmatch(p) else 2 if SEPARATOR in p else 1 for p in parts], np.int64)
        starts, lengths = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for kind, encoded in enumerate((self._encoded_letters, self._encoded, self._encoded_singly)):
            own = np.flatnonzero(kinds == kind)
            ids, lengths[own] = encoded([parts[i] for i in own])
            starts[own] = len(self.ids) + np.cumsum(lengths[own]) - lengths[own]
            self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def _parts(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The parts of all words of the pieces, and how many parts each piece has."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        # The strings of added tokens count as such only in their exact case.
        lower = [p if any(s in low for s in self.special) else low for p, low in ((p, p.lower()) for p in pieces)]
        split = pc.ascii_split_whitespace(pa.array(lower, pa.binary()).cast(pa.string()))
        words = split.flatten().dictionary_encode()
        slots = self.words.of(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        self._learn()
        return self.pairs[slots][words.indices.to_numpy()].ravel(), 2 * np.diff(split.offsets.to_numpy())

    def count(self, pieces: list[bytes]) -> np.ndarray:
        return self._sums(*self._parts(pieces))[1]

    def _sums(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids before each part (and in all), and ids of each piece."""
        total = np.concatenate([[0], np.cumsum(self.lengths[parts])])
        ends = np.cumsum(sizes)
        return total, total[ends] - total[ends - sizes]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces one after the other, and the number of ids of each piece."""
        parts, sizes = self._parts(pieces)
        total, counts = self._sums(parts, sizes)
        place = np.repeat(self.starts[parts] - total[:-1], np.diff(total)) + np.arange(total[-1])
        return self.ids[place], counts


class TextEncoder:
    """Ids of texts from any tokenizer of the ``tokenizers`` library, piece by piece."""

    drop_space = False

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def _encoded(self, pieces: list[bytes]) -> list[list[int]]:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, pieces: list[bytes]) -> np.ndarray:
        return np.array([len(x) for x in self._encoded(pieces)], np.int64)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self._encoded(pieces)
        return np.array([i for x in found for i in x], np.int32), np.array([len(x) for x in found], np.int64)


class SentencePieceEncoder(TextEncoder):
    """Ids of texts from a ``sentencepiece`` model, which itself puts a space before each text."""

    drop_space = True

    def _encoded(self, pieces: list[bytes]) -> list[list[int]]:
        return self.tokenizer.encode([p.decode("utf-8", "replace") for p in pieces], num_threads=1)


_ENCODERS: dict[str, WordEncoder | TextEncoder] = {}


def encoder(path: str) -> WordEncoder | TextEncoder:
    """The encoder of a tokenizer file, loaded once in each worker."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            import sentencepiece

            _ENCODERS[path] = SentencePieceEncoder(sentencepiece.SentencePieceProcessor(model_file=path))
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            _ENCODERS[path] = (WordEncoder if WordEncoder.suits(tokenizer) else TextEncoder)(tokenizer)
    return _ENCODERS[path]


def encode_texts(tokens: WordEncoder | TextEncoder, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts one after the other, and the number of ids of each text."""
    sizes, found = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
    for owners, pieces in byte_batches(texts, tokens.drop_space):
        ids, lengths = tokens.encode(pieces)
        np.add.at(sizes, owners, lengths)
        found.append(ids)
    return np.concatenate(found), sizes


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8, null as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def text_runs(column: pa.Array, size: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Runs of an Arrow string column of at most about ``size`` bytes: start, end and texts.

    Only one run is copied at a time; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield start, end, utf8(column.slice(start, end - start))
        start = end


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Every row of ``docs`` (its columns but the text) with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file that every executor can open. No begin,
    end or other special token is added. A null text counts as empty: 0 bytes, 0 tokens. Columns of
    ``docs`` named like the three results are replaced. Repeated rows are counted each.
    """
    ship_package(docs.sparkSession)
    results = ("n_bytes", "n_tokens", "over_limit")
    kept = [c for c in docs.columns if c != text and c not in results]
    body = spare_name(docs, "_text")
    rows = docs.select(*kept, text_or_empty(text).alias(body))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != body] + ["n_bytes long", "n_tokens long"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            n_bytes, totals = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for start, end, texts in text_runs(batch.column(body), BATCH_BYTES):
                n_bytes[start:end] = [len(t) for t in texts]
                for owners, pieces in byte_batches(texts, tokens.drop_space):
                    np.add.at(totals[start:end], owners, tokens.count(pieces))
            columns = [batch.column(c) for c in kept] + [pa.array(n_bytes), pa.array(totals)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
