"""Scores, fingerprints, mixing and repeated passages over small texts made up for the tests."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipframe.llm import mixing
from clipframe.llm.language_model import score_texts
from clipframe.llm.mixing import mix_sources, rake
from clipframe.llm.quality import fit_quality, score_quality
from clipframe.llm.repeated_passages import remove_repeats
from clipframe.llm.spot_signatures import compare_edits
from clipframe.llm.toxicity import Matcher, fit_toxicity, fold, score_toxicity

SCHEMA = "doc_id long, text string, score string, bits string"


def sentence(rnd, n):
    return " ".join(rnd.choice(["the", "of", "and", "".join(rnd.choices("abcdefg", k=rnd.randint(2, 7)))]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rnd = random.Random(3)
    texts = [None, "", "  ", "short", "é" * 150, "ab" * 400, sentence(rnd, 5000)]
    texts += [sentence(rnd, rnd.choice([3, 30, 90])) for _ in range(60)]
    shared = sentence(rnd, 60)
    texts += [f"{sentence(rnd, 20)} {shared[i:]} {sentence(rnd, 20)}" for i in range(0, 60, 12)] + texts[10:14] + texts[:2]
    path = f"{tmp_path_factory.mktemp('docs')}/documents"
    spark.createDataFrame([(3 * i + 1, t, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("segment", [1 << 21, 70, 999])
def test_repeats_equal_brute_force(docs, segment):
    length, texts = 50, {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in remove_repeats(docs, length, segment).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        covered = np.zeros(len(text), bool)
        for j in range(len(text) - length + 1):
            if seen[text[j : j + length]] > 1:
                covered[j : j + length] = True
        assert bytes(got[i].kept) == bytes(b for b, c in zip(text, covered) if not c)
        assert sum(s.length for s in got[i].removed) == covered.sum() and got[i].n_bytes == len(text)
        assert len(got[i].removed) == (np.diff(covered.astype(int), prepend=0) == 1).sum()


def test_language_model_equals_its_formula(docs):
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    learn = {i for i in tokens if i % 5}
    words = collections.Counter(w for i in learn for w in tokens[i])
    pairs = collections.Counter(p for i in learn for p in zip([0, *tokens[i]], tokens[i]))
    n, v = sum(words.values()), len(words)
    single = lambda w: (words[w] + 1) / (n + v + 1)

    def paired(before, w):
        c = len(learn) if before == 0 else words[before]
        trust = 0.4 * c / (c + 1)
        return (trust * pairs[before, w] / c if c else 0) + (1 - trust) * single(w)

    for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(words[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10(single(w)) for w in own))
        assert r.score == pytest.approx(sum(math.log10(paired(b, w)) for b, w in zip([0, *own], own)))


def test_fingerprints_follow_the_edit(docs):
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    prints = {}
    for r, after in zip(rows, rows[1:] + rows[:1]):
        text, other = r.text or "", after.text or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        mine = got[r.doc_id]
        assert mine.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and mine.n_chars == len(text)
        assert prints.setdefault(text, mine.fingerprint) == mine.fingerprint
        assert 0 <= mine.near_next <= 1 and (edited != text or mine.near_edited == 1)
    long = [r for r in got.values() if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > 0.3 > np.mean([r.near_next for r in long])


def test_quality_and_toxicity_hold_out(spark):
    rnd = random.Random(1)
    rows, labels = [], []
    for i in range(900):
        good, toxic = rnd.random() < 0.7, rnd.random() < 0.3
        words = sentence(rnd, rnd.randint(20, 80)).split()
        if toxic:
            words.insert(rnd.randrange(len(words)), rnd.choice(["blorkish", "Bl0rk", "blorker"]))  # an invented insult
        rows.append((i, " ".join(w if good else w + rnd.choice(["&&&", "***"]) for w in words), "clash", None))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None, None, None), (9001, "", None, None)], SCHEMA)
    truth = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 3 != 0
    found = score_quality(docs, fit_quality(docs, truth, learn)).join(truth, "doc_id").where(~learn).collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95
    scored = score_toxicity(docs, fit_toxicity(docs, truth, learn))
    assert scored.count() == 902 and scored.where("score is null or score < 0 or score > 1").count() == 0
    found = scored.join(truth, "doc_id").where(~learn).collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    none = truth.where("doc_id < 0")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none, learn)).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, none, learn)).collect()} == {0.5}


def test_exception_phrases_do_not_count():
    matcher = Matcher({fold("trash")[:-1]: 5.0}, ("trash can",))
    assert matcher.features(fold("Put it in the trash can."))[0] == 0
    assert matcher.features(fold("You are TR4SH"))[0] == pytest.approx(math.log(6))


def test_raking_meets_reachable_targets():
    tokens = np.array([100.0, 300, 200, 400])
    classes, shares = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.4, 0.6])]
    taken = rake(tokens, classes, shares, 400)
    assert (taken <= tokens + 1e-9).all()
    for own, share in zip(classes, shares):
        np.testing.assert_allclose(np.bincount(own, taken), share * 400, rtol=1e-3)


def test_texts_without_common_words_differ_after_the_same_opening(spark):
    opening = "раз два три четыре "
    rows = [(i, opening + " ".join(f"слово{i}x{k}" for k in range(n))) for i, n in enumerate([6, 6, 80, 80, 600, 600])]
    rows += [(100 + i, f"the cat{i} and the dog{i} of a house{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).checkpoint()
    found = {r["doc_id"]: r for r in compare_edits(docs).where("doc_id < 6").collect()}
    assert all(found[i]["near_next"] < 0.5 for i in (1, 3, 5))
    assert all(0.3 < found[i]["near_edited"] < 1 for i in (4, 5))


@pytest.mark.parametrize("local_cells", [1000, 0])
def test_every_source_keeps_its_own_target(spark, local_cells, monkeypatch):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", local_cells)
    rows = [(i, "plain words " * (40 if i < 120 else 10), "en", f"site{i % 120}") for i in range(240)]
    rows += [(1000 + i, "plain words " * 10, "en", "tiny") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).checkpoint()
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wanted = {"tiny": 0.007, "site7": 0.01} | {f"site{i}": 0.008 for i in range(120) if i != 7}
    found = mix_sources(docs, tokenizer, keep=0.5, targets={"source": wanted}).select("source", "probability").distinct().collect()
    chance = {r["source"]: r["probability"] for r in found}
    assert len(found) == 121 and chance["tiny"] > 0.9
    assert chance["site7"] == pytest.approx(1.25 * chance["site8"], rel=1e-3)


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for made in (remove_repeats(none), score_texts(none, F.lit(True)), compare_edits(none)):
        assert made.count() == 0
