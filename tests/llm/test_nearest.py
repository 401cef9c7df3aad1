"""Exact nearest vectors against all inner products."""

import math
import random

from pyspark.sql import functions as F

from rivulet.llm.nearest import nearest


def test_matches_all_inner_products(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.gauss(0, 0.1) for _ in range(40)]) for i in range(700)]
    rows += [(1000 + i, list(rows[i][1])) for i in range(60)]
    rows += [(2000, None), (2050, [None] * 40), (2001, [math.nan] * 40), (2002, [math.inf] + [0.0] * 39), (2100, [1.0, 2.0]),
             (2101, [3.0, 1.0])]
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in good if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items()
                        if i != q and len(v) == len(good[q]))
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_odd_tables(spark):
    rows = [(0, [1.0], "x"), (0, [1.0], "x"), (None, [1.0], None), (3, [0.5], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    assert [tuple(r) for r in nearest(vectors, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 3, 256 * 128)]
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0
