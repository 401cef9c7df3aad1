"""The drinking-water transfer: pipe pieces and valves encoded as one XTF transfer.

Geometries are brought to EPSG:2056 (pipes in other systems are reported and left out),
flattened to 2D with the heights kept as their own columns, and cleared of vertices
within 2 mm of the previous kept one. Each valve cuts its pipe into pieces (see
:func:`rivulet.operators.water.split_pipes_at_valves`); every piece and every valve gets
a dense transfer key and the exchange id "ch" + 14 digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import numbers as N
from rivulet.functions import text as T
from rivulet.operators import keys as K
from rivulet.operators import water as W
from rivulet.operators.merge import reject_orphans
from rivulet.plans.sewer_export import encode_class, validate_transfer
from rivulet.session import materialize
from rivulet.sources import xtf
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table
from rivulet.specs import exchange as X
from rivulet.plans.water import VALVE_STATE, YEAR_RANGE, reproject


def pipe_pieces(pipe: DataFrame, valve: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exchange pipe pieces with their geometry, and issue rows for unsupported systems."""
    converted, issues = reproject(pipe)
    clean = converted.withColumn("geometry", G.drop_repeated_vertices(G.force_2d(F.col("geometry_lv95"))))
    first, last = G.first_vertex(F.col("geometry_lv95")), F.try_element_at(G.vertices(F.col("geometry_lv95")), F.lit(-1))
    clean = clean.withColumn("height_start", first.getField("z")).withColumn("height_end", last.getField("z"))
    pieces = W.split_pipes_at_valves(pipe, valve)
    rows = pieces.join(clean.withColumnRenamed("id", "pipe_id"), "pipe_id").select(
        "pipe_id", "valve_id", "from_fraction", "to_fraction", "length_2d", "fk_material", "fk_status",
        N.clamp("year", *YEAR_RANGE).alias("year"), "pressure_nominal",
        T.strip_control_chars(F.col("remark")).alias("remark"), "height_start", "height_end",
        G.line_substring(F.col("geometry"), F.col("from_fraction"), F.col("to_fraction")).alias("geometry"))
    return rows, issues


def hydraulic_lines(pipe: DataFrame, valve: DataFrame, piece_keys: DataFrame, first_key: int,
                    value_list: DataFrame) -> DataFrame:
    """Transfer lines of the hydraulic graph: one node per pipe end and per cutting valve,
    one edge per pipe piece between them, keyed from ``first_key`` on."""
    nodes = W.hydraulic_nodes(pipe, valve)
    edges = W.rewire_split_edges(pipe, valve)
    keys = K.assign_surrogate_keys(
        {"knoten": nodes.select(F.col("node_id").alias("obj_id")),
         "strang": edges.select(F.col("edge_id").alias("obj_id"))})
    keys = materialize(keys.select("root_class", "obj_id", T.object_id(F.col("t_id") + F.lit(first_key)).alias("tid")))
    node_keys = keys.where(F.col("root_class") == F.lit("knoten")).select(F.col("obj_id").alias("node_id"), "tid")
    knoten = nodes.join(node_keys, "node_id").select(F.col("tid").alias("obj_id"), "node_id", "kind")
    strang = (edges.join(keys.where(F.col("root_class") == F.lit("strang")).select(
                  F.col("obj_id").alias("edge_id"), F.col("tid").alias("obj_id")), "edge_id")
              .join(node_keys.select(F.col("node_id").alias("from_node"), F.col("tid").alias("from_ref")), "from_node", "left")
              .join(node_keys.select(F.col("node_id").alias("to_node"), F.col("tid").alias("to_ref")), "to_node", "left")
              .withColumn("_role", F.coalesce("valve_id", F.lit(-1).cast("bigint")))
              .join(piece_keys.select("pipe_id", "_role", F.col("obj_id").alias("leitung_ref")), ["pipe_id", "_role"], "left"))
    return encode_class(knoten, X.HYDRAULISCHER_KNOTEN, value_list, None).unionByName(
        encode_class(strang, X.HYDRAULISCHER_STRANG, value_list, None))


def write_water_transfer(reg: Register, target: str, hydraulics: bool = False) -> str:
    """Write the water transfer under ``target`` (``water.xtf``, its check and issue tables).

    With ``hydraulics`` the hydraulic graph is written too: valves become nodes that
    reconnect the split pipe pieces."""
    spark = reg.spark
    pipe, valve = reg["water_pipe"], reg["water_valve"]
    pieces, issues = pipe_pieces(pipe, valve)
    write_table(issues, f"{target}/issues")
    flagged = reject_orphans(valve, "fk_pipe", pipe, parent_key="id")
    write_table(flagged.where(~F.col("kept")).drop("kept"), f"{target}/valves_without_pipe")
    keys = materialize(K.assign_surrogate_keys(
        {"leitung": pieces.select(F.col("pipe_id").alias("id"), F.coalesce("valve_id", F.lit(-1)).alias("role")),
         "absperrorgan": valve.select("id", F.lit(-1).cast("bigint").alias("role"))},
        key="id", key_type="bigint", role="role"))
    keys = keys.withColumn("obj_id", T.object_id(F.col("t_id")))
    piece_keys = keys.where(F.col("root_class") == F.lit("leitung")).select(
        F.col("id").alias("pipe_id"), F.col("role").alias("_role"), "obj_id")
    leitung = pieces.withColumn("_role", F.coalesce("valve_id", F.lit(-1).cast("bigint"))).join(
        piece_keys, ["pipe_id", "_role"]).drop("_role")
    v2 = valve.select(
        "id", "fk_valve_function", "fk_valve_actuation", "year", "identification",
        T.tri_state(F.col("closed"), VALVE_STATE["true"], VALVE_STATE["false"], VALVE_STATE["null"]).alias("schaltzustand"),
        G.first_vertex(F.col("geometry")).getField("z").alias("height"),
        G.force_2d(G.to_lv95(F.col("geometry"))).alias("geometry"))
    absperr = v2.join(keys.where(F.col("root_class") == F.lit("absperrorgan")).select("id", "obj_id"), "id")
    lines = encode_class(leitung, X.LEITUNG, reg["value_list"], None).unionByName(
        encode_class(absperr, X.ABSPERRORGAN, reg["value_list"], None))
    if hydraulics:
        first_key = keys.agg(F.max("t_id")).first()[0]
        lines = lines.unionByName(hydraulic_lines(pipe, valve, piece_keys,
                                                  0 if first_key is None else first_key + 1, reg["value_list"]))
    lines = materialize(lines)
    path = f"{target}/water.xtf"
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    xtf.write_transfer(lines, path, [X.MODEL_WATER], n_files)
    written = [X.LEITUNG, X.ABSPERRORGAN] + ([X.HYDRAULISCHER_KNOTEN, X.HYDRAULISCHER_STRANG] if hydraulics else [])
    write_table(validate_transfer(spark, path, written), f"{target}/water_validation")
    return path

