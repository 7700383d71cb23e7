"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters, digits and signs used in place of letters map to one
letter each, and punctuation to spaces, so a disguised word meets the same lexicon entry. Entries are
beginnings of words with a weight learned from labelled documents. Hits inside an exception phrase do
not count. The summed weight and the weight per 100 words give a probability.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.llm.labelled import fit_in_one_task, fit_logistic, labelled_sample, sigmoid
from clipframe.llm.storage import spare_name, text_or_empty
from clipframe.llm.tokens import text_runs
from clipframe.session import ship_package

MAX_LABELLED = 12_000
SHORTEST, LONGEST = 4, 9
LEAST_CONTEXTS = 8
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.005
LEAST_WEIGHT = 3.0
RUN_BYTES = 1 << 20

# Characters that pass for another letter, each row folded to the letter before the colon.
LOOKALIKES = """
a: 4 @ а α á à â ä ã å ａ
b: 8 в β ｂ
c: с ϲ ç ｃ
d: ԁ ｄ
e: 3 € е ε é è ê ë ｅ
g: ɡ ｇ
h: һ ｈ
i: 1 ! | l і ι í ì î ï ı ӏ ｉ ｌ
k: к κ ｋ
m: м ｍ
n: п η ñ ｎ
o: 0 о ο σ ó ò ô ö õ ø ｏ
p: р ρ ｐ
r: г ｒ
s: 5 $ ѕ ｓ
t: 7 т τ ｔ
u: υ ú ù û ü ｕ
v: ν ѵ ｖ
w: ѡ ω ｗ
x: х χ ｘ
y: у γ ý ÿ ｙ
z: ｚ
"""
HIDDEN = "­​‌‍⁠﻿"
PUNCTUATION = "\t\n\x0b\f\r.,;:?\"'()[]{}<>/\\-_*#&%+=~^` ‘’“”–—"
FOLDING = str.maketrans(
    {c: row[0] for row in LOOKALIKES.split("\n") if row for c in row[2:].split()} | dict.fromkeys(HIDDEN, "") | dict.fromkeys(PUNCTUATION, " ")
)

# Ordinary phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "class clown", "clown fish", "rodeo clown", "circus clown", "idiot proof", "pond scum", "soap scum")


def fold(text: str) -> str:
    """``text`` in folded lower case between spaces."""
    return f" {text.lower().translate(FOLDING)} "


def learn_lexicon(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Word beginnings (with the space before them) that mark toxic texts, with their log odds.

    An entry must follow many different words in toxic texts: copies of one document repeat its rare words
    in the same place, which proves nothing."""
    contexts, toxic, clean = defaultdict(set), Counter(), Counter()
    for text, label in zip(texts, labels):
        if label:
            words, own = text.split(), set()
            for before, word in zip(["", *words], words):
                for n in range(SHORTEST, min(LONGEST, len(word)) + 1):
                    contexts[word[:n]].add(before)
                    own.add(word[:n])
            toxic.update(own)
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * labels.sum())
    known = {s for s, c in contexts.items() if len(c) >= LEAST_CONTEXTS and toxic[s] >= least}
    for text, label in zip(texts, labels):
        if not label:
            clean.update({w[:n] for w in set(text.split()) for n in range(SHORTEST, min(LONGEST, len(w)) + 1)} & known)
    of_toxic, of_clean = labels.sum() + 1, len(labels) - labels.sum() + 1
    odds = {s: math.log((toxic[s] + 0.5) / of_toxic) - math.log((clean[s] + 0.5) / of_clean) for s in known}
    weights: dict[str, float] = {}
    # Of beginnings that contain each other, the one that explains most stays; the shortest if they tie.
    for stem in sorted((s for s in known if odds[s] >= LEAST_WEIGHT), key=lambda s: (-toxic[s] * odds[s], len(s), s)):
        if not any(stem.startswith(w) or w.startswith(stem) for w in weights):
            weights[stem] = round(odds[stem], 4)
    return {f" {stem}": weight for stem, weight in sorted(weights.items())}


class Matcher:
    """Sums the weights of a text's lexicon hits outside exception phrases."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            folded = fold(phrase)
            self.automaton.add_word(folded, (len(folded), None))
        for stem, weight in lexicon.items():
            self.automaton.add_word(stem, (len(stem), weight))
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """log(1 + weight) and log(1 + weight per 100 words) of a folded text."""
        hits, spared = [], []
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(text):
                (spared if weight is None else hits).append((end - length + 1, end, weight))
        total = sum(w for a, _, w in hits if not any(x <= a < y for x, y, _ in spared))
        return math.log1p(total), math.log1p(100 * total / (1 + text.count(" ")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS, max_labelled: int = MAX_LABELLED) -> dict:
    """Lexicon and calibration from at most ``max_labelled`` labelled documents where ``allowed`` holds.

    Without such a document the lexicon is empty and every score 0.5."""

    def fit(_: pa.Table, texts: list[bytes], y: np.ndarray) -> bytes:
        folded = [fold(t.decode("utf-8", "replace")) for t in texts]
        lexicon = learn_lexicon(folded, y)
        matcher = Matcher(lexicon, exceptions)
        scale = fit_logistic(np.array([matcher.features(t) for t in folded]), y)
        return json.dumps({"lexicon": lexicon, "scale": scale.tolist(), "exceptions": exceptions}).encode()

    ship_package(docs.sparkSession)
    model = fit_in_one_task(labelled_sample(docs, labels, label, allowed, max_labelled), fit)
    return json.loads(model) if model else {"lexicon": {}, "scale": [0, 0, 0], "exceptions": exceptions}


def score_toxicity(docs: DataFrame, model: dict, threshold: float = 0.5) -> DataFrame:
    """``docs`` (without the text) with ``score`` (0 to 1, higher is more toxic) and ``predicted``.

    Whole texts count, null as empty. Columns named like the results are replaced; repeated rows are
    scored each.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]
    body = spare_name(docs, "_text")
    rows = docs.select(*kept, text_or_empty().alias(body))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != body] + ["score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, scale = Matcher(model["lexicon"], tuple(model["exceptions"])), np.array(model["scale"])
        for batch in batches:
            texts = (t for _, _, run in text_runs(batch.column(body), RUN_BYTES) for t in run)
            found = np.array([matcher.features(fold(t.decode("utf-8", "replace"))) for t in texts]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sigmoid(found @ scale[:2] + scale[2]))], names=[*kept, "score"])

    return rows.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
