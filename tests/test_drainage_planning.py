"""Drainage-planning exports and drainage areas against SQL, and the written documents."""

import glob
import xml.etree.ElementTree as ET

import pytest

from helpers import assert_same, data_dir
from rivulet.plans import flow


def document(path):
    return ET.fromstring(b"".join(open(part, "rb").read() for part in sorted(glob.glob(f"{path}/*/part-*"))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drainage_areas(spark, folder):
    assert_same(flow.outfall_drainage_areas(spark, data_dir(folder)), data_dir(folder), flow.OUTFALL_DRAINAGE_AREAS_SQL)


def test_water_running_in_circles_ends(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("c", "e"), ("e", "f")], "source string, target string")
    starts = spark.createDataFrame([("o", "a"), ("p", "e"), ("q", "x")], "start string, element string")
    found = {(r.start, r.element) for r in flow.upstream(starts, edges).collect()}
    assert found == {("o", e) for e in "abcd"} | {("p", e) for e in "abcde"} | {("q", "x")}
