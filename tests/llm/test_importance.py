"""Importance resampling and the radix sort against plain loops, over rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

from clipframe.llm import radix_sort as rs
from clipframe.llm.importance import feature_buckets, resample

SCHEMA = "doc_id long, text string, score string, rank string, bits string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def made_up_texts(rnd, n):
    vocabulary = ["the", "Of", "é", "12", "x1y", "Straße", "日本", "a\u0085b"] + ["".join(rnd.choices("abcdeXY", k=5)) for _ in range(80)]
    return [rnd.choice([" ", ", ", "\t-"]).join(rnd.choices(vocabulary, k=rnd.choice([1, 19, 20, 21, 60]))) for _ in range(n)]


def test_draw_equals_a_plain_loop(spark):
    rnd = random.Random(2)
    texts = [None, "", " ... ", "one", "\x00a\x1fB", "word " * 50_000] + made_up_texts(rnd, 120)
    texts += texts[-10:]
    rows = list(enumerate(texts, start=-3))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "clash", None, "") for i, t in rows], SCHEMA).repartition(5)
    goal = made_up_texts(rnd, 12) + [None]
    target = spark.createDataFrame([(t,) for t in goal], "text string")

    s, t = collections.Counter(), collections.Counter()
    for _, text in rows:
        s.update(features(text)[1])
    for text in goal:
        t.update(features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    want, fit = {}, []
    for i, text in rows:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(found), weight, score, None]
        if n >= 20:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[: 25 * len(fit) // 100], start=1):
        want[i][3] = rank
    got = resample(docs, target).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want and len(got) == len(rows)


def test_pairs_among_very_many_distinct_words():
    texts = [" ".join(f"w{i * 31 % 70_001}" for i in range(start, start + 35_000)) for start in (0, 35_000)]
    found, owner, words = feature_buckets([t.encode() for t in texts])
    for i, text in enumerate(texts):
        n, want = features(text)
        assert words[i] == n and sorted(found[owner == i].tolist()) == sorted(want)


def test_draw_from_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert resample(docs, docs).count() == 0
    one = spark.createDataFrame([(None, "word " * 30, "", "", "")] * 8, SCHEMA)
    assert sorted(r["rank"] or 0 for r in resample(one, docs).collect()) == [0] * 6 + [1, 2]


def test_radix_sort_spreads_equal_keys_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_BITS", 6)
    rnd = random.Random(4)
    edge = [-(2**63), 2**63 - 1, 0, -1]
    rows = [(rnd.choice([5, 5, 5, -7, 3000]), rnd.choice(edge + [rnd.randrange(10**12)]), i) for i in range(700)] + [(None, 1, 700), (5, None, 701)]
    got = rs.radix_sort(spark.createDataFrame(rows, "a int, b long, i int").repartition(3), ["a", "b"]).collect()
    last = lambda x: (x is None, x or 0)
    by_place = sorted(got, key=lambda r: r.place)
    assert [r.place for r in by_place] == list(range(len(rows)))
    assert [(r.a, r.b) for r in by_place] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (last(r[0]), last(r[1])))
    assert {r.i for r in got} == set(range(len(rows)))
