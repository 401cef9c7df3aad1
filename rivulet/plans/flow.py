"""Where the water of the sewer network goes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import materialize, output_dir
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table


def flow_edges(reg: Register) -> DataFrame:
    """``(source, target)`` of neighbouring elements: a reach takes water from the node or reach at its
    from point, and passes it to the one at its to point. Points that name no element pass nothing."""
    elements = reg["ww_node"].select("obj_id").union(reg["reach"].select("obj_id"))
    at = reg["reach_point"].select(F.col("obj_id").alias("point"), F.col("fk_wastewater_networkelement").alias("element")).join(
        elements.withColumnRenamed("obj_id", "element"), "element", "left_semi")
    into = reg["reach"].select(F.col("fk_reach_point_from").alias("point"), F.col("obj_id").alias("target")).join(at, "point")
    out = reg["reach"].select(F.col("fk_reach_point_to").alias("point"), F.col("obj_id").alias("source")).join(at, "point")
    return into.select(F.col("element").alias("source"), "target").union(out.select("source", F.col("element").alias("target"))).distinct()


def upstream(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """``(start, element)``: each element from which water reaches ``element`` of a row of ``starts``,
    itself included.

    All starts walk against the flow together, one step at a time. A step follows only pairs that are
    new, so circles end, and the work grows with the result. A step's pairs are stored, and a lost
    executor repeats no earlier step.
    """
    steps = [materialize(starts.select("start", "element").distinct())]
    while not steps[-1].isEmpty():
        reached = steps[-1].join(edges, F.col("element") == F.col("target")).select("start", F.col("source").alias("element"))
        steps.append(materialize(reached.distinct().join(reduce(DataFrame.union, steps), ["start", "element"], "left_anti")))
    return reduce(DataFrame.union, steps)


def outfall_drainage_areas(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(obj_id, catchments, surface_area)`` per outfall: how many catchments' rain water reaches it
    through the network, and their surface in hectares.

    A catchment counts at every outfall that it drains to. Those that reach none are written to
    ``unreached_catchments`` under ``out_dir``.
    """
    reg = Register(spark, register_dir)
    outfalls = reg["sewer_object"].where("table_name = 'discharge_point'").select("obj_id")
    owned = reg["ww_node"].select("obj_id", "fk_wastewater_structure").union(reg["reach"].select("obj_id", "fk_wastewater_structure"))
    starts = owned.select(F.col("fk_wastewater_structure").alias("start"), F.col("obj_id").alias("element")).join(
        outfalls.withColumnRenamed("obj_id", "start"), "start", "left_semi")
    catchments = reg["sewer_object"].where("table_name = 'catchment_area'").select(
        F.col("obj_id").alias("catchment"), "surface_area", F.col("fk_wastewater_networkelement_rw_current").alias("element"))
    drained = materialize(catchments.join(upstream(starts, materialize(flow_edges(reg))), "element"))
    write_table(catchments.join(drained, "catchment", "left_anti").select(F.col("catchment").alias("obj_id"), "surface_area"),
                f"{out_dir or output_dir(spark, 'outfall_drainage_areas')}/unreached_catchments")
    sums = drained.groupBy(F.col("start").alias("obj_id")).agg(F.count(F.lit(1)).alias("catchments"), F.sum("surface_area").alias("surface_area"))
    return outfalls.join(sums, "obj_id", "left").select(
        "obj_id", F.coalesce("catchments", F.lit(0)).cast("bigint").alias("catchments"),
        F.coalesce("surface_area", F.lit(0)).cast("decimal(18,2)").alias("surface_area"))


OUTFALL_DRAINAGE_AREAS_SQL = """
WITH RECURSIVE el AS (SELECT obj_id, fk_wastewater_structure AS s FROM ww_node UNION ALL SELECT obj_id, fk_wastewater_structure FROM reach),
held AS (SELECT obj_id AS p, fk_wastewater_networkelement AS e FROM reach_point WHERE fk_wastewater_networkelement IN (SELECT obj_id FROM el)),
flow AS (SELECT e AS a, obj_id AS b FROM reach JOIN held ON p = fk_reach_point_from
         UNION SELECT obj_id, e FROM reach JOIN held ON p = fk_reach_point_to),
o AS (SELECT obj_id FROM sewer_object WHERE table_name = 'discharge_point'),
up AS (SELECT o.obj_id, el.obj_id AS e FROM o JOIN el ON el.s = o.obj_id UNION SELECT up.obj_id, flow.a FROM up JOIN flow ON flow.b = up.e),
c AS (SELECT * FROM sewer_object WHERE table_name = 'catchment_area')
SELECT o.obj_id, count(c.obj_id) AS catchments, CAST(coalesce(sum(c.surface_area), 0) AS DECIMAL(18,2)) AS surface_area
FROM o LEFT JOIN up ON up.obj_id = o.obj_id LEFT JOIN c ON c.fk_wastewater_networkelement_rw_current = up.e GROUP BY o.obj_id
"""
