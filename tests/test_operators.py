"""Operators on small hand-made rows: null and boundary behaviour."""

import math

from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import numbers as N
from rivulet.functions import text as T
from rivulet.operators import keys as K
from rivulet.operators import matching as M
from rivulet.operators import merge as MG
from rivulet.operators import selection as S
from rivulet.operators import water as W
from rivulet.operators.overlaps import overlapping_pairs, overlapping_pairs_all
from rivulet.operators.ranking import row_positions
from rivulet.specs.register import GEOMETRY


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"c {ddl}").select(expr(F.col("c")).alias("r")).first()["r"]


def test_normalize_blanks(spark):
    assert one(spark, T.mandatory_text, None, "string") == ""
    assert one(spark, T.optional_text, "", "string") is None
    assert one(spark, T.optional_text, " ", "string") == " "


def test_strip_control_chars(spark):
    assert one(spark, T.strip_control_chars, "a\nb", "string") == "ab"
    assert one(spark, T.strip_control_chars, "", "string") is None
    assert one(spark, T.strip_control_chars, "\n", "string") == ""


def test_clamp(spark):
    def clamp(c):
        return N.clamp(c, 1800, 2100)

    assert [one(spark, clamp, v, "int") for v in (1700, 2200, None, 1950)] == [1800, 2100, 1800, 1950]
    assert one(spark, lambda c: N.clamp(c, 1800, 2100, keep_null=True), None, "int") is None


def test_normalize_angle(spark):
    assert one(spark, lambda c: N.normalize_angle(c, 90), 300.0, "double") == 30.0
    assert one(spark, lambda c: N.normalize_angle(c, -90), 0.0, "double") == 270.0
    assert one(spark, lambda c: N.normalize_angle(c, 0), 359.95, "double") == 0.0


def test_object_id_and_tri_state(spark):
    assert one(spark, T.object_id, 42, "bigint") == "ch00000000000042"
    def state(c):
        return T.tri_state(c, "geschlossen", "offen", "unbekannt")

    assert [one(spark, state, v, "boolean") for v in (None, True, False)] == ["unbekannt", "geschlossen", "offen"]


def test_expand_selection_is_one_hop(spark):
    # Reach r1 ends at node N (which would lead on to M through reach r2): selecting r1 adds N only.
    reach = spark.createDataFrame([("r1", "p1", "p2"), ("r2", "p3", "p4")],
                                  "obj_id string, fk_reach_point_from string, fk_reach_point_to string")
    point = spark.createDataFrame([("p1", "A"), ("p2", "N"), ("p3", "N"), ("p4", "M")],
                                  "obj_id string, fk_wastewater_networkelement string")
    node = spark.createDataFrame([("A",), ("N",), ("M",)], "obj_id string")
    seeds = spark.createDataFrame([("r1",)], "obj_id string")
    got = sorted(tuple(r) for r in S.expand_selection(seeds, reach, point, node).collect())
    assert got == [("A", "node"), ("N", "node"), ("r1", "reach")]


def test_selection_set_semantics(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "obj_id string")
    b = spark.createDataFrame([("x",), ("z",)], "obj_id string")
    assert sorted(r[0] for r in S.selection_except(a, b).collect()) == ["y"]
    assert sorted(r[0] for r in S.selection_union(a, b).collect()) == ["x", "y", "z"]
    assert S.selection_union(None, b) is None
    assert S.filter_selection(a, None) is a


def test_split_pipes_halves_in_valve_order(spark):
    pipe = spark.createDataFrame([(1, 100.0)], "id bigint, _length2d double")
    valve = spark.createDataFrame([(7, 1), (5, 1), (9, None)], "id bigint, fk_pipe bigint")
    got = sorted((r.valve_id or 0, r.from_fraction, r.to_fraction, r.length_2d)
                 for r in W.split_pipes_at_valves(pipe, valve).collect())
    assert got == [(0, 0.0, 0.25, 25.0), (5, 0.5, 1.0, 50.0), (7, 0.25, 0.5, 25.0)]


def test_rewired_edges_stay_connected(spark):
    pipe = spark.createDataFrame([(1, 10, 20)], "id bigint, fk_node_a bigint, fk_node_b bigint")
    valve = spark.createDataFrame([(5, 1), (7, 1)], "id bigint, fk_pipe bigint")
    edges = {(r.from_node, r.to_node) for r in W.rewire_split_edges(pipe, valve).collect()}
    assert edges == {("node:10", "valve:7"), ("valve:7", "valve:5"), ("valve:5", "node:20")}


def test_auto_assign_needs_exactly_one_candidate(spark):
    cands = spark.createDataFrame([("e0", None, 0), ("e1", "s1", 1), ("e2", "s1", 1), ("e2", "s2", 1)],
                                  "examination string, structure string, hits bigint").where("hits > 0")
    got = sorted(tuple(r) for r in M.auto_assign(cands).collect())
    assert [g[0] for g in got] == ["e1"]


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", "x", 1), ("b", "y", 2)], "obj_id string, v string, keep int")
    incoming = spark.createDataFrame([("a", None), ("c", "z")], "obj_id string, v string")
    once = MG.upsert(target, incoming, "obj_id")
    twice = MG.upsert(once, incoming, "obj_id")
    expected = [("a", None, 1), ("b", "y", 2), ("c", "z", None)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_latest_rows_ignores_file_order(spark):
    rows = [("d1", 2, "new"), ("d1", 1, "old"), ("d1", 1, "old"), ("d2", 5, None)]
    df = spark.createDataFrame(rows, "obj_id string, last_modification int, comments string")
    got = sorted(tuple(r) for r in MG.latest_rows(df).collect())
    assert got == [("d1", 2, "new"), ("d2", 5, None)]


def test_row_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select(F.pmod(F.col("id") * 7919, F.lit(5000)).alias("k"),
                                     F.pmod("id", F.lit(3)).alias("g"))
    a = row_positions(df, [F.col("k")], group=["g"], partitions=3)
    b = row_positions(df.repartition(17), [F.col("k")], group=["g"], partitions=11)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    for g in range(3):
        rows = sorted((r.k, r.position) for r in a.where(F.col("g") == g).collect())
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_surrogate_keys_are_dense_and_stable(spark):
    t1 = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "obj_id string")
    t2 = spark.createDataFrame([("a",)], "obj_id string")
    keys = K.assign_surrogate_keys({"x": t1, "y": t2})
    assert sorted(tuple(r) for r in keys.collect()) == [("x", "a", 0), ("x", "b", 1), ("y", "a", 2)]


def _line(points):
    return {"kind": "linestring", "srid": 2056,
            "parts": [[[{"x": float(x), "y": float(y), "z": None, "arc": False} for x, y in points]]]}


def test_line_substring_conserves_length(spark):
    df = spark.createDataFrame([(_line([(0, 0), (60, 0), (60, 40)]),)], f"g {GEOMETRY}")
    cuts = [(0.0, 0.25), (0.25, 0.5), (0.5, 1.0)]
    lengths = [df.select(G.length_2d(G.line_substring("g", F.lit(a), F.lit(b)))).first()[0] for a, b in cuts]
    assert [round(x, 9) for x in lengths] == [25.0, 25.0, 50.0]


def brute_drop_repeated(vertices, tol=0.002):
    if len(vertices) <= 1:
        return vertices
    kept = [vertices[0]]
    for v in vertices[1:-1]:
        if math.hypot(v[0] - kept[-1][0], v[1] - kept[-1][1]) > tol:
            kept.append(v)
    last = vertices[-1]
    if math.hypot(last[0] - kept[-1][0], last[1] - kept[-1][1]) <= tol and len(kept) > 1:
        kept[-1] = last
    else:
        kept.append(last)
    return kept


def test_drop_repeated_vertices_matches_walk(spark):
    cases = [[(0, 0), (0, 0.001), (1, 1), (1, 1.001)], [(0, 0), (0, 0.001)], [(0, 0)],
             [(0, 0), (5, 5), (5, 5.0015), (5, 5.003), (9, 9)]]
    df = spark.createDataFrame([(i, _line(c)) for i, c in enumerate(cases)], f"i int, g {GEOMETRY}")
    got = {r.i: [(v.x, v.y) for v in r.v] for r in
           df.select("i", G.vertices(G.drop_repeated_vertices("g")).alias("v")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == [(float(x), float(y)) for x, y in brute_drop_repeated(c)]


def _square(x0, y0, s, close=True):
    pts = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s)] + ([(x0, y0)] if close else [])
    return {"kind": "polygon", "srid": 2056,
            "parts": [[[{"x": float(x), "y": float(y), "z": None, "arc": False} for x, y in pts]]]}


def test_area_overlaps_allow_shared_borders(spark):
    rows = [("o", "a", _square(0, 0, 10)), ("o", "b", _square(5, 5, 10)), ("o", "c", _square(10, 0, 10)),
            ("o", "d", _square(0, 0, 10)), ("o", "e", _square(2, 2, 3)), ("o", "f", _square(100, 100, 1, False)),
            ("o", "g", _square(100.5, 100.5, 1)), ("p", "h", _square(0, 0, 10))]
    df = spark.createDataFrame(rows, f"fk_owner string, obj_id string, detail_geometry {GEOMETRY}")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "obj_id", "detail_geometry", ["fk_owner"]).collect())
    assert got == [("o", "a", "b"), ("o", "a", "d"), ("o", "a", "e"), ("o", "b", "c"), ("o", "b", "d"),
                   ("o", "d", "e"), ("o", "f", "g")]
    brute = overlapping_pairs_all(df, "obj_id", "detail_geometry", ["fk_owner"])
    assert got == sorted(tuple(r) for r in brute.collect())
    assert overlapping_pairs(df, "obj_id", "detail_geometry", ["fk_owner"], cell=3.0).count() == len(got)


def test_area_overlaps_with_mixed_sizes_match_all_pairs(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        size = rnd.choice([0.5, 1, 2, 5, 40, 300])
        x, y = rnd.uniform(0, 1000), rnd.uniform(0, 1000)
        rows.append((rnd.choice(["m1", "m2"]), f"s{i:03d}", _square(x, y, size)))
    df = spark.createDataFrame(rows, f"fk_owner string, obj_id string, detail_geometry {GEOMETRY}")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "obj_id", "detail_geometry", ["fk_owner"]).collect())
    brute = sorted(tuple(r) for r in overlapping_pairs_all(df, "obj_id", "detail_geometry", ["fk_owner"]).collect())
    assert got == brute and len(got) > 0


def test_map_columns_fan_out_and_repairs(spark):
    from rivulet.operators import mapping as MP

    df = spark.createDataFrame([("a", "unbekannt", 1, "Fountain"), ("b", "Main St", 2, None)],
                               "obj_id string, identifier string, n int, kind string")
    mapped = MP.map_columns(df, {"OBJ_ID": "obj_id", "Bezeichnung": F.upper("identifier"),
                                 "Datenherr": MP.Const("unknown")},
                            [("OBJ_ID", "string"), ("Bezeichnung", "string"), ("Datenherr", "string"),
                             ("Baujahr", "int")])
    assert [tuple(r) for r in mapped.orderBy("OBJ_ID").collect()] == [
        ("a", "UNBEKANNT", "unknown", None), ("b", "MAIN ST", "unknown", None)]
    assert dict(mapped.dtypes)["Baujahr"] == "int"
    parts = MP.fan_out(df, {"anlage": (F.col("kind") == "Fountain", {"id": "obj_id"}),
                            "hausanschluss": (F.col("kind").isNull() | (F.col("kind") != "Fountain"), {"id": "obj_id"}),
                            "leitung": (None, {"id": "obj_id"})})
    assert {k: sorted(r.id for r in v.collect()) for k, v in parts.items()} == {
        "anlage": ["a"], "hausanschluss": ["b"], "leitung": ["a", "b"]}
    fixed = MP.repair_rows(df, [("identifier", F.col("identifier") == "unbekannt", F.col("obj_id"))])
    assert sorted(r.identifier for r in fixed.collect()) == ["Main St", "a"]
    kept = MP.delete_rows(df, spark.createDataFrame([("a",), (None,)], "obj_id string"))
    assert [r.obj_id for r in kept.collect()] == ["b"]
    tagged = MP.assign_baskets({"kanal": df, "untersuchung": df}, {"untersuchung": 5}, default=3)
    assert {k: v.first().t_basket for k, v in tagged.items()} == {"kanal": 3, "untersuchung": 5}


def test_merge_into_small_and_large_deliveries_agree(spark):
    from rivulet.operators import codes as C

    target = spark.createDataFrame([(f"k{i}", i, "x") for i in range(50)], "obj_id string, v int, keep string")
    incoming = spark.createDataFrame([("k1", None), ("k2", 2), ("new", 7)], "obj_id string, v int")
    merged, status = MG.merge_into(target, incoming, "obj_id")
    expected = MG.upsert(target, incoming, "obj_id")
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in expected.collect())
    assert sorted(tuple(r) for r in status.collect()) == [("k1", "MODIFIED"), ("k2", "EXISTING"), ("new", "NEW")]
    before = C.MAX_BROADCAST_ROWS
    try:
        C.MAX_BROADCAST_ROWS = 1
        assert not C.fits_broadcast(incoming.select("obj_id"))
        merged_big, status_big = MG.merge_into(target, incoming, "obj_id")
    finally:
        C.MAX_BROADCAST_ROWS = before
    assert sorted(tuple(r) for r in merged_big.collect()) == sorted(tuple(r) for r in expected.collect())
    assert sorted(tuple(r) for r in status_big.collect()) == sorted(tuple(r) for r in status.collect())


def test_positions_are_gapless_with_other_columns(spark):
    from rivulet.operators.ranking import row_positions

    rows = spark.range(200_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    got = row_positions(rows, [F.col("key")]).agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def test_curves_are_converted_by_as_many_tasks_as_their_number_asks_for(spark, monkeypatch):
    import tempfile

    from rivulet.plans import water

    folder = tempfile.mkdtemp(prefix="curves-")
    line = ("linestring", 2056, [[[(0.0, 0.0, None, False), (3.0, 4.0, None, False)]]])
    rows = spark.createDataFrame([(f"r{i}", line) for i in range(40)], "obj_id string, progression_geometry "
                                 "struct<kind:string,srid:int,parts:array<array<array<struct<x:double,y:double,z:double,arc:boolean>>>>>")
    rows.coalesce(1).write.parquet(f"{folder}/reach.parquet")
    monkeypatch.setattr(water, "LINES_PER_TASK", 2)
    converted = water.convert_curves(spark, folder)
    assert converted.rdd.getNumPartitions() == 20
    assert {(r.kind, r.length_after) for r in converted.collect()} == {("compoundcurve", 5.0)} and converted.count() == 40
