"""Token counts, packing and duplicate groups against brute force over small texts made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from clipframe.llm import near_dedup
from clipframe.llm.exact_dedup import group_copies
from clipframe.llm.near_dedup import near_duplicate_groups
from clipframe.llm.packing import pack_documents
from clipframe.llm.tokens import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, n_tokens string, run string"
SPACES = re.compile(r"[\x20\x09-\x0D]")


def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(300)]
    odd = [
        None, "", "   ", " \t\n", "one", "One two", "a  b\tc\nd", "abcd", "a b c d", "Foo<|endoftext|>bar <|ENDOFTEXT|> x",
        "a\x01b \x01 c", "don'T we'LL 12 3.5", "日本語テスト" * 40, "x\x85y z", "STOP!!! now... so$$$",
        "Größe, naïve. ÉTÉ! über;; ÿ÷ a×b é÷, İstanbul ª. ß% ñ.ñ 3é,5", "Ωmega, cafe\u0301, e\u0301. ÀÖØÞ ǅ ŉ.",
        "word another " * 60_000, "é" * 3000,
    ]
    base = [" ".join(rnd.choices(words, k=rnd.choice([5, 40, 200]))) for _ in range(30)]
    out = odd + base + base[:6]
    for text in base[:20]:
        for _ in range(4):
            copy = text.split(" ")
            for _ in range(rnd.randint(0, max(1, len(copy) // 25))):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            out.append((" " if rnd.random() < 0.5 else "\n").join(copy).upper() if rnd.random() < 0.2 else " ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1000, t, None if i % 3 else "en", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(docs, file):
    path = os.path.join(FOLDER, file)
    if file.endswith("model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    else:
        model = Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t, add_special_tokens=False).ids)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs, path).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        n = count(text)
        assert got[r["doc_id"]] == (len(text.encode()), n, n > 2048), text[:40]


def test_packing_holds_every_id_once(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, capacity=512, group_tokens=20_000).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for r in docs.collect():
        want = model.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        own = sorted(by_doc[r["doc_id"]], key=lambda p: p["start"])
        assert b"".join(p["token_ids"] for p in own) == b"".join(i.to_bytes(4, "little") for i in want)
        assert [p["start"] for p in own] == [0, *itertools.accumulate(p["length"] for p in own)][:-1]
        assert {p["doc_tokens"] for p in own} == {len(want)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = [0, *itertools.accumulate(p["length"] for p in own)]
        assert [p["offset"] for p in own] == ends[:-1] and ends[-1] <= 512
    filled = sum(p["length"] for p in pieces) / (512 * len(by_sequence))
    assert filled > 0.98


def test_exact_groups_equal_brute_force(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(SPACES.sub("", r["text"] or ""), []).append((-len(r["text"] or ""), r["doc_id"]))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in group_copies(docs).collect()}
    assert got == want


def test_one_large_group_spans_ranges_and_repeated_ids_keep_one_row(spark):
    rows = [(i % 900, " same  text") for i in range(3000)] + [(None, "same text"), (5000, "other"), (None, None)]
    got = group_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    same = [r for r in got if r["group_size"] == 3001]
    assert len(same) == 3001 and sum(r["kept"] for r in same) == 1 and {r["keep_id"] for r in same} == {0}
    assert len(got) == 3003 and sum(r["kept"] for r in got) == 3


def shingles(text, width):
    words = [w for w in SPACES.split("".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, pivots, chunk", [(4, 2, 1500), (5, 2, 1500), (4, 0, 2)])
def test_near_groups_equal_brute_force(docs, width, pivots, chunk, monkeypatch):
    monkeypatch.setattr(near_dedup, "PIVOT_ROUNDS", pivots)
    monkeypatch.setattr(near_dedup, "CHUNK", chunk)
    sets = {r["doc_id"]: shingles(r["text"], width) for r in docs.collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs, width=width).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_texts_that_share_an_identifier_are_grouped_on_their_own(spark):
    first, second, lone = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (1, second), (2, first + " end"), (3, second + " end"), (7, first), (7, lone), (7, None), (8, lone + " end"), (9, "apart")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["text"] or "") for r in kept)) == sorted([(1, first), (1, second), (7, lone), (7, ""), (9, "apart")])
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups)) == [(1, 1), (1, 1), (2, 1), (3, 1), (7, 1), (7, 7), (7, 7), (8, 7), (9, 9)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    for made in (count_tokens(none, path), pack_documents(none, path), group_copies(none), near_duplicate_groups(none)):
        assert made.count() == 0


def test_checksum_of_packed_ids_is_crc32_of_their_bytes(spark):
    from pyspark.sql import functions as F

    data = (5).to_bytes(4, "little") + (1).to_bytes(4, "little")
    assert spark.createDataFrame([(data,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(data)
