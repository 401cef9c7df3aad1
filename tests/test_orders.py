"""Extracts by order: the rows against SQL, and the written documents."""

import glob
import xml.etree.ElementTree as ET

import pytest

from helpers import assert_same, data_dir
from rivulet.plans import orders


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_order_gets_its_objects_and_labels(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    register = data_dir(folder)
    exported = orders.export_orders(spark, register, out)
    assert_same(exported, register, orders.EXPORT_ORDERS_SQL)
    both = "kanal", "normschacht"  # a structure of both kinds is written twice under one transfer id
    faults = spark.read.parquet(f"{out}/validation").where("rule <> 'unique_tid'")
    assert faults.count() == 0
    for order, rows in group(exported.collect()).items():
        parts = sorted(glob.glob(f"{out}/orders.xtf/document={order}/part-*"))
        root = ET.fromstring(b"".join(open(part, "rb").read() for part in parts))
        objects = [e for basket in root[1] for e in basket]
        written = [e for e in objects if not e.tag.endswith("Organisation")]
        assert len(written) == len({(r.exchange_class, r.obj_id, r.label_id) for r in rows})
        ids = {e.get("TID") for e in objects}
        assert {e.get("REF") for o in objects for e in o if e.get("REF")} <= ids
        assert {r.obj_id for r in rows if r.exchange_class in both} <= ids


def group(rows):
    found = {}
    for row in rows:
        found.setdefault(row.order_id, []).append(row)
    return found
