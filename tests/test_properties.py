"""Properties over many generated values at once (one Spark job per property), and results
that must not depend on the number of shuffle partitions."""

import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import numbers as N
from rivulet.functions import text as T
from rivulet.specs.register import GEOMETRY


def test_normalize_angle_matches_formula(spark):
    rnd = random.Random(1)
    values = [(rnd.uniform(-1000, 1000), rnd.choice([0.0, 90.0, -90.0, 180.0])) for _ in range(500)]
    values += [(359.95, 0.0), (-0.01, 0.0), (720.0, 0.0)]
    df = spark.createDataFrame(values, "a double, off double")
    got = [r[0] for r in df.select(N.normalize_angle(F.col("a") + F.col("off")).alias("r")).collect()]
    for (a, off), r in zip(values, got):
        want = (a + off) % 360.0
        want = 0.0 if want > 359.9 else want
        assert math.isclose(r, want, abs_tol=1e-9)


def test_clamp_and_truncate_match_formula(spark):
    rnd = random.Random(2)
    years = [rnd.choice([None, rnd.randint(1500, 2500)]) for _ in range(300)]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r[0] for r in df.select(N.clamp("y", 1800, 2100)).collect()]
    assert got == [1800 if y is None else min(max(y, 1800), 2100) for y in years]
    texts = ["".join(rnd.choice("abcäöü \t") for _ in range(rnd.randint(0, 40))) for _ in range(300)] + [None]
    tf = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in tf.select(T.truncate_text(F.col("t"), 20)).collect()]
    assert got == [None if t is None else t[:20] for t in texts]


def test_strip_control_chars_removes_category_c(spark):
    rnd = random.Random(3)
    # Made-up remarks mixing letters with control and format characters.
    alphabet = "ab cä​‎﻿\n\r\t\x00\x1f\x7f\u0085"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(300)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.strip_control_chars(F.col("t"))).collect()]
    for t, r in zip(texts, got):
        want = None if not t else "".join(ch for ch in t if unicodedata.category(ch)[0] != "C")
        assert r == want


def test_line_pieces_conserve_length(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(100):
        pts = [(rnd.uniform(0, 100), rnd.uniform(0, 100)) for _ in range(rnd.randint(2, 6))]
        rows.append((i, {"kind": "linestring", "srid": 2056, "parts": [[[
            {"x": x, "y": y, "z": None, "arc": False} for x, y in pts]]]}))
    df = spark.createDataFrame(rows, f"i int, g {GEOMETRY}")
    cuts = [0.0, 0.125, 0.25, 0.5, 1.0]
    pieces = [G.length_2d(G.line_substring("g", F.lit(a), F.lit(b))) for a, b in zip(cuts, cuts[1:])]
    for r in df.select(G.length_2d("g").alias("total"), *[p.alias(f"p{k}") for k, p in enumerate(pieces)]).collect():
        parts = [r[f"p{k}"] for k in range(len(pieces))]
        assert math.isclose(sum(parts), r.total, rel_tol=1e-9, abs_tol=1e-9)
        for part, (a, b) in zip(parts, zip(cuts, cuts[1:])):
            assert math.isclose(part, (b - a) * r.total, rel_tol=1e-6, abs_tol=1e-6)
