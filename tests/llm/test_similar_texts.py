import random

import pytest

from clipframe.llm.spot_signatures import signature_classes, similar_classes


def _texts() -> list[tuple[int | None, str | None]]:
    # Made-up texts: families of edited copies of different lengths, odd rows, and repeated identifiers.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["the", "of"] * 60
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "one"), (3, "one two"), (None, "the of the"), (4, " , ")]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([12, 40, 150, 600]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(copy[: len(copy) - rng.randrange(1 + len(copy) // 10)])))
    return rows + rows[-3:]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_texts_equal_brute_force(spark, percent):
    rows = _texts()
    classes = signature_classes(spark.createDataFrame(rows, "doc_id long, text string"), ["the", "of"]).checkpoint()
    members = classes.collect()
    assert len(members) == len(rows)
    sets = {r.class_id: frozenset(r.signatures) for r in members}
    assert len(set(sets.values())) == len(sets)
    expected = {}
    for a in sets:
        for b in sets:
            shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and 100 * shared >= percent * union:
                expected[a, b] = shared / union
    got = similar_classes(classes, percent).collect()
    assert {(r.a, r.b): pytest.approx(r.likeness) for r in got} == expected and len(got) == len(expected)
    assert (len(expected) > 20) == (percent < 100)


def test_similar_texts_of_an_empty_table(spark):
    classes = signature_classes(spark.createDataFrame([], "doc_id long, text string"))
    assert similar_classes(classes).count() == 0
