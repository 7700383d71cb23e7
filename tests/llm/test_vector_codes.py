"""Codes of vectors against a plain loop over Python's integers, with vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from clipframe.llm.vector_codes import codebook_checksum, compress_vectors, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, error string, code string"


def brute_force(rows, parts, entries, rounds):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    cut = lambda v: [[math.floor(4096 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)]
    vectors = [(i, cut(v), label) for i, v, label in kept]
    books = [[v[p] for _, v, _ in vectors[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            chosen = [(nearest(v[p], book)[1], v[p]) for _, v, _ in vectors]
            for e in range(len(book)):
                own = [part for c, part in chosen if c == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own)]
    out = {}
    for i, v, label in vectors:
        found = [nearest(part, book) for part, book in zip(v, books)]
        out[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label)
    return out, books


def vectors(dim, size=1.0):
    rnd = random.Random(dim)
    rows = [(5 * i, [float(f"{rnd.gauss(0, size):.3g}") for _ in range(dim)], rnd.choice([1, 2, None])) for i in range(150)]
    rows += [(1000 + i, rows[i % 3][1], 1) for i in range(20)]  # many equal vectors
    odd = [None, [], [None] * dim, [float("nan")] * dim, [1.0] * (dim - 1) + [float("-inf")], [0.0] * dim]
    return rows + [(2000 + i, v, 2) for i, v in enumerate(odd)]


@pytest.mark.parametrize("dim, size", [(64, 0.1), (24, 1.0), (8, 3.0), (16, 200000.0)])
def test_codes_equal_a_plain_loop(spark, dim, size):
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in vectors(dim, size)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4)
    codes, books = compress_vectors(docs, rounds=3)
    want, want_books = brute_force(rows, 8, 16, 3)
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == want
    assert [book.tolist() for book in books] == want_books


def test_errors_are_added_up_for_each_label(spark):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in vectors(64, 0.1)], SCHEMA).repartition(4)
    codes, _ = compress_vectors(docs, rounds=1)
    want = {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()}
    got = with_label_errors(codes).collect()
    assert len(got) == len(want)
    sums = {label: sum(e for _, e, own in want.values() if own == label) for label in (1, 2, None)}
    assert all(r.label_error == sums[r.label] for r in got)


def test_few_or_no_vectors(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert codes.count() == 0 and books == [] and len(codebook_checksum(books)) == 64
    twice = [(7, [0.5] * 8, None, "", "")] * 2
    codes, books = compress_vectors(spark.createDataFrame(twice, SCHEMA))
    assert [(r.code, r.error) for r in codes.collect()] == [("00" * 8, 0)] * 2
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(7, [0.5] * 9, None, "", "")], SCHEMA))
