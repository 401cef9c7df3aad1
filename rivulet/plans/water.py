"""Drinking-water jobs: value cleaning, geometry conversion, transfer keys, valve splits and the
water export with and without the hydraulic graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import numbers as N
from rivulet.functions import text as T
from rivulet.operators import keys as K
from rivulet.operators import water as W
from rivulet.operators.merge import reject_orphans
from rivulet.session import output_dir
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table

# Model range of construction years.
YEAR_RANGE = (1800, 2100)
# Exchange values of the valve state: closed null / true / false.
VALVE_STATE = {"null": "unbekannt", "true": "geschlossen", "false": "offen"}
# Symbols are drawn across their pipe: the pipe direction turned by this many degrees.
VALVE_SYMBOL_OFFSET = 90.0


def clamp_years(spark: SparkSession, register_dir: str) -> DataFrame:
    """Pipe construction years bounded to the model range; a missing year becomes the lower bound."""
    pipe = Register(spark, register_dir)["water_pipe"]
    return pipe.select("id", N.clamp("year", *YEAR_RANGE).alias("year"))


CLAMP_YEARS_SQL = """
SELECT id, CAST(CASE WHEN year IS NULL OR year < 1800 THEN 1800 WHEN year > 2100 THEN 2100 ELSE year END AS INTEGER)
       AS year FROM water_pipe
"""


def strip_control_chars(spark: SparkSession, register_dir: str) -> DataFrame:
    """Pipe remarks: blank to null, then every category-C character removed, line breaks included."""
    pipe = Register(spark, register_dir)["water_pipe"]
    return pipe.select("id", T.strip_control_chars("remark").alias("remark"))


STRIP_CONTROL_CHARS_SQL = r"""
SELECT id, regexp_replace(nullif(remark, ''), '\p{C}', '', 'g') AS remark FROM water_pipe
"""


def recode_valve_state(spark: SparkSession, register_dir: str) -> DataFrame:
    """The three-valued valve state as the exchange enumeration."""
    valve = Register(spark, register_dir)["water_valve"]
    state = T.tri_state("closed", VALVE_STATE["true"], VALVE_STATE["false"], VALVE_STATE["null"])
    return valve.select("id", state.alias("schaltzustand"))


RECODE_VALVE_STATE_SQL = """
SELECT id, CASE WHEN closed IS NULL THEN 'unbekannt' WHEN closed THEN 'geschlossen' ELSE 'offen' END AS schaltzustand
FROM water_valve
"""


def convert_dimensions(spark: SparkSession, register_dir: str) -> DataFrame:
    """Valve points made 2D for export, the height kept as its own column."""
    valve = Register(spark, register_dir)["water_valve"]
    flat = G.force_2d(F.col("geometry"))
    v2 = G.first_vertex(flat)
    v3 = G.first_vertex(F.col("geometry"))
    return valve.select("id", v2.getField("x").alias("x"), v2.getField("y").alias("y"),
                        v3.getField("z").alias("height"))


CONVERT_DIMENSIONS_SQL = """
SELECT id, v.x AS x, v.y AS y, v.z AS height FROM (
  SELECT id, flatten(flatten(geometry.parts))[1] AS v FROM water_valve)
"""


def reproject(pipe: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pipes in EPSG:2056 and issue rows for geometries in unsupported reference systems."""
    converted = pipe.withColumn("geometry_lv95", G.to_lv95(F.col("geometry")))
    issues = converted.where(F.col("geometry").isNotNull() & F.col("geometry_lv95").isNull()).select(
        F.lit("error").alias("severity"), F.lit("water_pipe").alias("class_name"),
        F.col("id").cast("string").alias("obj_id"), F.lit("geometry").alias("column"),
        F.lit("srid").alias("rule"),
        F.concat(F.lit("unsupported reference system "), F.coalesce(
            F.col("geometry.srid").cast("string"), F.lit("null"))).alias("message"))
    return converted, issues


def reproject_pipes(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pipe geometries brought to EPSG:2056; other reference systems are reported as issues."""
    pipe = Register(spark, register_dir)["water_pipe"].select("id", "geometry")
    converted, issues = reproject(pipe)
    write_table(issues, f"{out_dir or output_dir(spark, 'reproject_pipes')}/issues")
    v = G.first_vertex(F.col("geometry_lv95"))
    return converted.where(F.col("geometry").isNotNull()).select(
        "id", F.col("geometry.srid").alias("srid_in"), v.getField("x").alias("x0"), v.getField("y").alias("y0"))


REPROJECT_PIPES_SQL = """
SELECT id, geometry.srid AS srid_in,
  CASE geometry.srid WHEN 2056 THEN v.x WHEN 21781 THEN v.x + 2000000 END AS x0,
  CASE geometry.srid WHEN 2056 THEN v.y WHEN 21781 THEN v.y + 1000000 END AS y0
FROM (SELECT id, geometry, flatten(flatten(geometry.parts))[1] AS v FROM water_pipe) WHERE geometry IS NOT NULL
"""


def water_object_ids(spark: SparkSession, register_dir: str) -> DataFrame:
    """Dense transfer keys for pipes and valves, and exchange ids "ch" + 14 zero-padded digits."""
    reg = Register(spark, register_dir)
    return K.object_keys({"water_pipe": reg["water_pipe"], "water_valve": reg["water_valve"]}).select(
        "root_class", "id", "t_id", "obj_id")


WATER_OBJECT_IDS_SQL = """
SELECT root_class, id, t_id, 'ch' || lpad(CAST(t_id AS VARCHAR), 14, '0') AS obj_id FROM (
  SELECT root_class, id, row_number() OVER (ORDER BY root_class, id) - 1 AS t_id FROM (
    SELECT DISTINCT 'water_pipe' AS root_class, id FROM water_pipe WHERE id IS NOT NULL
    UNION SELECT DISTINCT 'water_valve', id FROM water_valve WHERE id IS NOT NULL))
"""


def reject_orphan_valves(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valves flagged by whether their pipe exists; the others are written to quarantine."""
    reg = Register(spark, register_dir)
    flagged = reject_orphans(reg["water_valve"], "fk_pipe", reg["water_pipe"], parent_key="id")
    target = out_dir or output_dir(spark, "reject_orphan_valves")
    stored = write_table(flagged, f"{target}/flagged")
    write_table(stored.where(~F.col("kept")).drop("kept"), f"{target}/quarantine")
    return stored.select("id", "fk_pipe", "kept")


REJECT_ORPHAN_VALVES_SQL = """
SELECT id, fk_pipe, coalesce(fk_pipe IN (SELECT id FROM water_pipe), false) AS kept FROM water_valve
"""


def split_pipes_at_valves(spark: SparkSession, register_dir: str) -> DataFrame:
    """Pipe pieces after every valve cuts its pipe, with lengths scaled to the piece."""
    reg = Register(spark, register_dir)
    return W.split_pipes_at_valves(reg["water_pipe"], reg["water_valve"])


_CUTS_SQL = """
WITH v AS (SELECT p.id AS pipe_id, w.id AS valve_id, row_number() OVER (PARTITION BY p.id ORDER BY w.id) AS i,
                  count(*) OVER (PARTITION BY p.id) AS k
           FROM water_valve w JOIN water_pipe p ON w.fk_pipe = p.id),
kk AS (SELECT pipe_id, max(k) AS k FROM v GROUP BY 1),
pieces AS (
  SELECT p.id AS pipe_id, CAST(NULL AS BIGINT) AS valve_id, 0.0 AS from_fraction,
         pow(2, -coalesce(kk.k, 0)) AS to_fraction, CAST(p._length2d AS DOUBLE) AS len
  FROM water_pipe p LEFT JOIN kk ON kk.pipe_id = p.id
  UNION ALL
  SELECT v.pipe_id, v.valve_id, pow(2, -v.i), pow(2, -(v.i - 1)), CAST(p._length2d AS DOUBLE)
  FROM v JOIN water_pipe p ON p.id = v.pipe_id)
"""
SPLIT_PIPES_AT_VALVES_SQL = _CUTS_SQL + """
SELECT pipe_id, valve_id, from_fraction, to_fraction, len * (to_fraction - from_fraction) AS length_2d FROM pieces
"""


def water_export_objects(pipe: DataFrame, valve: DataFrame) -> DataFrame:
    """Catalogue of a water export: one "leitung" per pipe piece, one "absperrorgan" per valve."""
    pieces = W.split_pipes_at_valves(pipe, valve).select(
        F.lit("leitung").alias("exchange_class"), F.col("pipe_id").alias("source_id"), "valve_id",
        "from_fraction", "to_fraction")
    valves = valve.select(F.lit("absperrorgan").alias("exchange_class"), F.col("id").alias("source_id"),
                          F.lit(None).cast("bigint").alias("valve_id"), F.lit(None).cast("double").alias("from_fraction"),
                          F.lit(None).cast("double").alias("to_fraction"))
    return pieces.unionByName(valves)


def export_water(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Water export without hydraulics: pipes split at their valves plus every valve.

    Writes the transfer (geometries in EPSG:2056, 2D, repeated vertices dropped, heights
    as columns) and its issue table under ``out_dir``; returns the exported objects.
    """
    from rivulet.plans.water_transfer import write_water_transfer

    reg = Register(spark, register_dir)
    target = out_dir or output_dir(spark, "export_water")
    write_water_transfer(reg, target)
    return water_export_objects(reg["water_pipe"], reg["water_valve"])


EXPORT_WATER_SQL = _CUTS_SQL + """
SELECT 'leitung' AS exchange_class, pipe_id AS source_id, valve_id, from_fraction, to_fraction FROM pieces
UNION ALL
SELECT 'absperrorgan', id, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM water_valve
"""


def rewire_split_edges(spark: SparkSession, register_dir: str) -> DataFrame:
    """Hydraulic edges after valves are inserted as nodes between the split pipe pieces."""
    reg = Register(spark, register_dir)
    return W.rewire_split_edges(reg["water_pipe"], reg["water_valve"])


def export_water_hydraulic(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Water export with the hydraulic graph: ``(exchange_class, obj_id, from_node, to_node, source_id)``.

    Nodes ("hydraulischer_knoten") are the pipe end nodes plus one node per cutting
    valve; edges ("hydraulischer_strang") run between them along the split pipes. The
    transfer (pipe pieces, valves, nodes and edges) is written under ``out_dir``.
    """
    from rivulet.plans.water_transfer import write_water_transfer

    reg = Register(spark, register_dir)
    write_water_transfer(reg, out_dir or output_dir(spark, "export_water_hydraulic"), hydraulics=True)
    pipe, valve = reg["water_pipe"], reg["water_valve"]
    nodes = W.hydraulic_nodes(pipe, valve).select(
        F.lit("hydraulischer_knoten").alias("exchange_class"), F.col("node_id").alias("obj_id"),
        F.lit(None).cast("string").alias("from_node"), F.lit(None).cast("string").alias("to_node"), "source_id")
    edges = W.rewire_split_edges(pipe, valve).select(
        F.lit("hydraulischer_strang").alias("exchange_class"), F.col("edge_id").alias("obj_id"),
        "from_node", "to_node", F.col("pipe_id").alias("source_id"))
    return nodes.unionByName(edges)


def normalize_angle(spark: SparkSession, register_dir: str, offset: float = VALVE_SYMBOL_OFFSET) -> DataFrame:
    """Valve symbol angles: the direction of the valve's pipe turned by ``offset``, folded into 0..359.9.

    The pipe direction is that of its first segment, in degrees counter-clockwise from
    east; valves without a pipe geometry get no angle.
    """
    reg = Register(spark, register_dir)
    rings = G.rings(F.col("geometry"))
    first = F.try_element_at(rings, F.lit(1))
    a, b = F.try_element_at(first, F.lit(1)), F.try_element_at(first, F.lit(2))
    direction = F.degrees(F.atan2(b.getField("y") - a.getField("y"), b.getField("x") - a.getField("x")))
    pipes = reg["water_pipe"].select(F.col("id").alias("fk_pipe"), direction.alias("pipe_direction"))
    valves = reg["water_valve"].select("id", "fk_pipe").join(pipes, "fk_pipe", "left")
    return valves.select("id", "fk_pipe", "pipe_direction",
                         N.normalize_angle(F.col("pipe_direction"), offset).alias("symbol_angle"))


def drop_repeated_vertices(spark: SparkSession, register_dir: str) -> DataFrame:
    """Reach lines cleared of vertices within 2 mm of the previous kept one, ends preserved:
    ``(obj_id, n_before, n_after)`` vertex counts."""
    reach = Register(spark, register_dir)["reach"].where(F.col("progression_geometry").isNotNull())
    g = F.col("progression_geometry")
    return reach.select("obj_id", G.vertex_count(g).cast("int").alias("n_before"),
                        G.vertex_count(G.drop_repeated_vertices(g)).cast("int").alias("n_after"))


# Reach lines that one task converts, about.
LINES_PER_TASK = 50_000


def convert_curves(spark: SparkSession, register_dir: str, deviation: float = G.ARC_DEVIATION) -> DataFrame:
    """Reach lines as exchange curves: lines without arcs are retagged as curves, arcs are
    approximated by straight segments within ``deviation`` (metres) of them.

    ``(obj_id, kind, had_arcs, n_before, n_after, length_before, length_after)``: the
    length before counts arcs as chords, so ``length_after >= length_before`` on arcs.
    """
    reach = Register(spark, register_dir)["reach"].where(F.col("progression_geometry").isNotNull())
    # Lines take little space and much work, so they are spread by their number, not by file size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), math.ceil(reach.count() / LINES_PER_TASK))
    reach = reach.select("obj_id", "progression_geometry").repartition(tasks, "obj_id")
    g = F.col("progression_geometry")
    arcs = G.has_arcs(g)
    converted = F.when(arcs, G.curve_to_line(g, deviation)).otherwise(g.withField("kind", F.lit("compoundcurve")))
    return reach.select("obj_id", converted.alias("_c"), arcs.alias("had_arcs"),
                        G.vertex_count(g).cast("int").alias("n_before"), G.length_2d(g).alias("length_before")).select(
        "obj_id", F.col("_c.kind").alias("kind"), "had_arcs", "n_before",
        G.vertex_count(F.col("_c")).cast("int").alias("n_after"), "length_before",
        G.length_2d(F.col("_c")).alias("length_after"))


# Exchange class of a subscriber by its type: fountains are installations, all others
# (no type included) house connections.
SUBSCRIBER_ROUTES = {"Fountain": "anlage"}
SUBSCRIBER_DEFAULT = "hausanschluss"


def route_subscribers(spark: SparkSession, register_dir: str) -> DataFrame:
    """``(id, exchange_class)``: every water subscriber with exactly one exchange class."""
    subscribers = Register(spark, register_dir)["water_object"].where("table_name = 'subscriber'")
    return W.route_rows(subscribers, "subscriber_type", SUBSCRIBER_ROUTES, SUBSCRIBER_DEFAULT).select("id", "exchange_class")


ROUTE_SUBSCRIBERS_SQL = """
SELECT id, CASE WHEN subscriber_type = 'Fountain' THEN 'anlage' ELSE 'hausanschluss' END AS exchange_class
FROM water_object WHERE table_name = 'subscriber'
"""
