import math
import random

import pytest

from clipframe.functions.stats import exact_percentiles


def _brute(values, p):
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    if not clean:
        return None
    return clean[(len(clean) * p + 99) // 100 - 1]


def _rows():
    rnd = random.Random(7)
    rows = []
    # A hot group holding most rows, with heavy repeats of a few values.
    rows += [("hot", rnd.choice([7.16, 16.0, 16.0, 44.0])) for _ in range(300)]
    rows += [("hot", rnd.lognormvariate(3, 1.2)) for _ in range(500)]
    # Odd rows: negatives, zeros, extremes, NaN and null, and a group of one value.
    rows += [("odd", v) for v in (-1e300, -2.5, 0.0, 0.0, 1e-300, 5e-324, 1e300, float("nan"), None, 3.0)]
    rows += [("same", 2.0) for _ in range(40)]
    rows += [("nan_only", float("nan")), ("nan_only", None)]
    rows += [(None, v) for v in (1.0, 2.0, 3.0)]
    rows += [("tiny_gaps", 1.0 + i * 2.0 ** -50) for i in range(64)]
    return rows


@pytest.mark.parametrize("buckets,final_rows", [(2, 1), (4, 3), (4096, 10), (16, 1_000_000)])
def test_exact_percentiles_match_brute_force(spark, buckets, final_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    percents = [1, 50, 90, 95, 99, 100]
    got = {
        r["g"]: r for r in exact_percentiles(df, ["g"], "v", percents, buckets=buckets, final_rows=final_rows).collect()
    }
    groups = {g for g, _ in rows}
    for g in groups:
        vals = [v for k, v in rows if k == g]
        expected = [_brute(vals, p) for p in percents]
        if expected[0] is None:
            assert g not in got
            continue
        assert [got[g][f"p{p}"] for p in percents] == expected, g


def test_exact_percentiles_several_keys(spark):
    rows = [(a, b, float(i * (a + 1) % 17)) for a in range(3) for b in range(2) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    got = exact_percentiles(df, ["a", "b"], "v", [50, 95], buckets=3, final_rows=5).collect()
    assert len(got) == 6
    for r in got:
        vals = [v for a, b, v in rows if (a, b) == (r["a"], r["b"])]
        assert (r["p50"], r["p95"]) == (_brute(vals, 50), _brute(vals, 95))
