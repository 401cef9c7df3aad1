"""References that very many objects share, such as the owner of most of a network."""

import pytest

from rivulet.operators import codes, selection
from rivulet.plans import sewer_export


@pytest.fixture
def no_size_estimates(spark):
    """Spark broadcasts nothing that it is not told to."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def joins_by_key(df):
    """Joins that bring all rows of a key into one task."""
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_parts_of_a_small_code_list_are_counted_once(spark, monkeypatch):
    counted = []
    keep = codes.fits_broadcast
    monkeypatch.setattr(codes, "fits_broadcast", lambda df, limit=None: counted.append(df.semanticHash()) or keep(df, limit))
    value_list = spark.createDataFrame([("a", "1", "x"), ("b", "1", "y")], "list_name string, code string, value_de string")
    rows = spark.createDataFrame([("1", "1"), ("2", None)], "p string, q string")
    found = codes.decode(codes.decode(rows, "p", value_list, "a", "x"), "q", value_list, "b", "y")
    assert {tuple(r) for r in found.collect()} == {("1", "1", "x", "y"), ("2", None, None, None)}
    assert len(set(counted)) == 1


def test_references_of_all_classes_are_looked_up_together(spark, monkeypatch):
    def rows(columns, *values):
        return spark.createDataFrame(list(values), ", ".join(f"{c} string" for c in columns.split()))

    structure = "obj_id fk_owner fk_operator"
    dataset = {
        "organisation": rows("obj_id", ("o1",)), "kanal": rows(structure, ("k1", "o1", "gone"), ("k2", "k1", None)),
        "normschacht": rows(structure, ("m1", "o1", "o1")), "haltungspunkt": rows("obj_id fk_wastewater_networkelement", ("p1", "h1"), ("p2", "k1")),
        "abwasserknoten": rows("obj_id fk_wastewater_structure", ("n1", "m1"), ("n2", "o1")),
        "haltung": rows("obj_id fk_wastewater_structure fk_reach_point_from fk_reach_point_to", ("h1", "k1", "p1", "p9"))}
    stored = []
    for module in (selection, sewer_export):
        keep = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df, keep=keep: stored.append(df) or keep(df))
    found = {cls: {tuple(r) for r in df.collect()} for cls, df in sewer_export.null_references_outside(dataset).items()}
    assert len(stored) == 1
    assert found == {
        "organisation": {("o1",)}, "kanal": {("k1", "o1", None), ("k2", None, None)}, "normschacht": {("m1", "o1", "o1")},
        "haltungspunkt": {("p1", "h1"), ("p2", None)}, "abwasserknoten": {("n1", "m1"), ("n2", None)},
        "haltung": {("h1", "k1", "p1", None)}}
