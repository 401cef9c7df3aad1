"""Rules of the register on small made-up cases with known results."""

import math

import pytest
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.operators.overlaps import overlapping_pairs
from rivulet.sources.versioned import VersionConflict, publish_version, read_newest
from rivulet.specs.register import GEOMETRY


def square(x, y, size):
    return [(x, y, None, False), (x + size, y, None, False), (x + size, y + size, None, False), (x, y + size, None, False),
            (x, y, None, False)]


def test_polygons_in_a_hole_do_not_overlap(spark):
    around = [square(0.0, 0.0, 100.0), square(40.0, 40.0, 20.0)]
    shapes = {"a-around": around, "b-enclave": [square(40.0, 40.0, 20.0)], "c-within-hole": [square(45.0, 45.0, 5.0)],
              "d-across-hole": [square(55.0, 55.0, 10.0)], "e-beside": [square(100.0, 0.0, 50.0)], "f-same": around}
    rows = [("p", name, ("polygon", 2056, [part])) for name, part in shapes.items()]
    df = spark.createDataFrame(rows, f"area string, obj_id string, geom {GEOMETRY}")
    found = {(r.obj_id_a[0], r.obj_id_b[0]) for r in overlapping_pairs(df, "obj_id", "geom", ["area"]).collect()}
    assert found == {("a", "d"), ("a", "f"), ("b", "c"), ("b", "d"), ("d", "f")}


@pytest.mark.parametrize("radius", [0.5, 30.0, 4000.0])
def test_arcs_stay_within_the_deviation(spark, radius):
    x, y = 2_600_000.0, 1_200_000.0
    at = [(x + radius * math.cos(t), y + radius * math.sin(t)) for t in (0.0, 2.0, 4.0)]
    ring = [(*p, None, i == 1) for i, p in enumerate(at)]
    df = spark.createDataFrame([(("linestring", 2056, [[ring]]),)], f"geom {GEOMETRY}")
    line = [(v.x, v.y) for v in df.select(G.curve_to_line("geom").alias("g")).first().g.parts[0][0]]
    assert line[0] == at[0] and line[-1] == at[-1]
    assert all(abs(math.dist(p, (x, y)) - radius) < 1e-4 for p in line)
    middles = [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in zip(line, line[1:])]
    assert all(radius - math.dist(p, (x, y)) <= G.ARC_DEVIATION + 1e-4 for p in middles)
    swept = sum(math.dist(a, b) for a, b in zip(line, line[1:]))
    assert swept == pytest.approx(4.0 * radius, rel=0.02)


def test_a_merge_based_on_an_old_version_is_refused(spark, tmp_path):
    table = str(tmp_path / "table")
    publish_version(spark.range(1), table, None)
    first, version = read_newest(spark, table)
    publish_version(first.union(spark.range(10, 11)), table, version)
    with pytest.raises(VersionConflict):
        publish_version(first.union(spark.range(20, 21)), table, version)
    assert sorted(r.id for r in read_newest(spark, table)[0].collect()) == [0, 10]
    with pytest.raises(VersionConflict):
        publish_version(spark.range(5), table, None)
    assert publish_version(spark.range(3), table).agg(F.count("id")).first()[0] == 3
