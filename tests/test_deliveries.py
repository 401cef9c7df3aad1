"""Findings of delivered transfer files. All files here are made up for the test."""

import xml.etree.ElementTree as ET

from helpers import data_dir
from rivulet.plans.deliveries import TARGET_TABLES, delivery_findings, validate_deliveries


def transfer(objects, model="DSS_2015_LV95"):
    return (f'<TRANSFER xmlns="http://www.interlis.ch/INTERLIS2.3"><HEADERSECTION><MODELS><MODEL NAME="{model}"/></MODELS>'
            f'</HEADERSECTION><DATASECTION><M.T BID="b">{objects}</M.T></DATASECTION></TRANSFER>')


META = "<Metaattribute/>"


def test_each_rule(spark):
    files = {
        "broken": transfer('<M.T.Odd TID="z">')[:-5], "empty": None, "foreign": transfer("", "Roads"),
        "labels": transfer(f'<M.T.Kanal TID="a">{META}<Status>in<!-- note --> use</Status></M.T.Kanal>'
                           f'<M.T.Kanal TID="b">{META}<Status>gone</Status><Material></Material></M.T.Kanal>'
                           f'<M.T.Haltung TID="c">{META}<Material>in use</Material></M.T.Haltung>'),
        "objects": transfer(f'<M.T.Odd TID="d">{META}</M.T.Odd><M.T.Kanal TID="e"><OBJ_ID>e</OBJ_ID></M.T.Kanal>'),
        "links": transfer(f'<M.T.Kanal TID="f">{META}<R REF="a"/><R REF="held"/><R REF="z"/><R REF="z"/></M.T.Kanal>'
                          '<M.T.Link><R REF="A"/><R REF="f"/></M.T.Link>'),
    }
    found = delivery_findings(spark.createDataFrame(list(files.items()), "file_name string, content string"),
                              spark.createDataFrame([("ww_structure.status", "in use"), ("reach.material", "clay")], "list_name string, value_de string"),
                              spark.createDataFrame([("held",)], "obj_id string"), ["Kanal", "Haltung"])
    assert sorted(tuple(r) for r in found.collect()) == [
        ("broken", "", "malformed", ""), ("empty", "", "malformed", ""), ("foreign", "", "model", ""),
        ("labels", "b", "label", "gone"), ("labels", "c", "label", "in use"), ("links", "", "reference", "A"),
        ("links", "f", "reference", "z"), ("objects", "d", "class", "Odd"), ("objects", "e", "provenance", "")]


def test_references_of_delivered_files(spark, tmp_path):
    register = data_dir("odd")
    found = validate_deliveries(spark, register, str(tmp_path / "out"))
    roots = {}
    for row in spark.read.parquet(f"{register}/transfer_file.parquet").collect():
        try:
            roots[row.file_name] = ET.fromstring(row.content or "")
        except ET.ParseError:
            roots[row.file_name] = None
    objects = [(name, o) for name, root in roots.items() if root is not None for basket in root[1] for o in basket]
    known = {o.get("TID") for _, o in objects}
    for table in TARGET_TABLES:
        known |= {r.obj_id for r in spark.read.parquet(f"{register}/{table}.parquet").select("obj_id").collect()}
    expected = {(name, o.get("TID", ""), e.get("REF")) for name, o in objects for e in o.iter() if e.get("REF") is not None}
    rows = found.collect()
    assert {(r.file_name, r.tid, r.detail) for r in rows if r.rule == "reference"} == {e for e in expected if e[2] not in known}
    assert {r.file_name for r in rows if r.rule == "malformed"} == {name for name, root in roots.items() if root is None}
    assert sum(r.findings for r in spark.read.parquet(f"{tmp_path}/out/finding_counts").collect()) == len(rows)
