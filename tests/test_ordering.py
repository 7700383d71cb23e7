import random

import pytest

from clipframe.functions.ordering import global_row_number
from pyspark.sql import functions as F


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number_is_the_sorted_position(spark, parts):
    rnd = random.Random(parts)
    # Made-up rows with repeated scores and null scores; the version breaks every tie.
    rows = [(v, rnd.choice([None, 0.5, 0.7, 0.7, 0.9]), rnd.randint(0, 3)) for v in range(1, 300)]
    df = spark.createDataFrame(rows, "version long, score double, day int").repartition(parts)
    order = [F.desc_nulls_last("score"), F.col("day"), F.desc("version")]
    got = {r["version"]: r["row_number"] for r in global_row_number(df, order).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], -r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected, start=1)}


def test_global_row_number_of_nothing(spark):
    df = spark.createDataFrame([], "version long")
    assert global_row_number(df, ["version"]).count() == 0


def test_keep_listed_filters_or_defers(spark):
    from clipframe.functions.partitioning import keep_listed

    files = spark.createDataFrame([(f"p{i}", i) for i in range(10)], "path string, length long")
    keys = spark.createDataFrame([("p1",), ("p3",), ("p3",), ("p9",), ("absent",)], "path string")
    assert sorted(r.path for r in keep_listed(files, keys).collect()) == ["p1", "p3", "p9"]
    # Above the broadcast bound the listing comes back whole, for a join after the kernel.
    assert keep_listed(files, keys, max_rows=2).count() == 10
