"""Selection jobs: the reaches of the register's main data owner, expanded one hop, and
the structures, reach points and references that a consistent extract needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import selection as S
from rivulet.operators.components import connected_components
from rivulet.sources.register import Register


def main_owner(reg: Register, table: str) -> DataFrame:
    """One row ``owner``: the organisation that is data owner of most rows of ``table``."""
    return S.top_referenced(reg[table], "fk_dataowner", reg["organisation"])


def seed_reaches(reg: Register) -> DataFrame:
    """Reaches of the main reach owner: the selection an extract starts from."""
    return S.rows_owned_by(reg["reach"], "fk_dataowner", main_owner(reg, "reach"))


def elements(reg: Register) -> DataFrame:
    """Seeds plus the elements at both ends of each seed: ``(obj_id, kind)``."""
    seeds = seed_reaches(reg).select("obj_id")
    return S.expand_selection(seeds, reg["reach"], reg["reach_point"], reg["ww_node"])


def expand_selection(spark: SparkSession, register_dir: str) -> DataFrame:
    """The main owner's reaches and the nodes or reaches at their ends (one hop, no closure)."""
    return elements(Register(spark, register_dir))


OWNER_SQL = """
SELECT fk_dataowner AS owner FROM reach WHERE fk_dataowner IN (SELECT obj_id FROM organisation)
GROUP BY 1 ORDER BY count(*) DESC, owner LIMIT 1
"""
SEEDS_SQL = f"SELECT obj_id FROM reach WHERE fk_dataowner = ({OWNER_SQL})"
EXPAND_SELECTION_SQL = f"""
WITH seeds AS ({SEEDS_SQL}),
pts AS (SELECT r.fk_reach_point_from AS p FROM reach r WHERE r.obj_id IN (SELECT obj_id FROM seeds)
        UNION SELECT r.fk_reach_point_to FROM reach r WHERE r.obj_id IN (SELECT obj_id FROM seeds)),
ends AS (SELECT rp.fk_wastewater_networkelement AS e FROM reach_point rp WHERE rp.obj_id IN (SELECT p FROM pts)),
el AS (SELECT obj_id, 'reach' AS kind FROM seeds
       UNION ALL SELECT e, 'node' FROM ends WHERE e IN (SELECT obj_id FROM ww_node)
       UNION ALL SELECT e, 'reach' FROM ends WHERE e IN (SELECT obj_id FROM reach))
SELECT obj_id, max(kind) AS kind FROM el GROUP BY obj_id
"""


def structures_of_elements(spark: SparkSession, register_dir: str) -> DataFrame:
    """Existing structures that own a node or reach of the expanded selection."""
    reg = Register(spark, register_dir)
    return S.structures_of_elements(elements(reg), reg["ww_node"], reg["reach"], reg["ww_structure"])


STRUCTURES_OF_ELEMENTS_SQL = f"""
WITH el AS ({EXPAND_SELECTION_SQL})
SELECT DISTINCT obj_id FROM ww_structure WHERE obj_id IN (
  SELECT fk_wastewater_structure FROM ww_node WHERE obj_id IN (SELECT obj_id FROM el)
  UNION ALL SELECT fk_wastewater_structure FROM reach WHERE obj_id IN (SELECT obj_id FROM el))
"""


def reach_points_of_reaches(spark: SparkSession, register_dir: str) -> DataFrame:
    """Reach points at either end of the selected reaches, each once."""
    reg = Register(spark, register_dir)
    return S.reach_points_of_reaches(seed_reaches(reg), reg["reach_point"])


REACH_POINTS_OF_REACHES_SQL = f"""
WITH seeds AS ({SEEDS_SQL})
SELECT DISTINCT obj_id FROM reach_point WHERE obj_id IN (
  SELECT fk_reach_point_from FROM reach WHERE obj_id IN (SELECT obj_id FROM seeds)
  UNION ALL SELECT fk_reach_point_to FROM reach WHERE obj_id IN (SELECT obj_id FROM seeds))
"""


def null_outside_refs(spark: SparkSession, register_dir: str) -> DataFrame:
    """Reach points of the selected reaches, their element reference nulled when outside the extract."""
    reg = Register(spark, register_dir)
    points = reg["reach_point"].join(
        S.reach_points_of_reaches(seed_reaches(reg), reg["reach_point"]), "obj_id", "left_semi")
    kept = S.null_outside_refs(points.select("obj_id", "fk_wastewater_networkelement"),
                               "fk_wastewater_networkelement", elements(reg))
    return kept.select("obj_id", "fk_wastewater_networkelement")


NULL_OUTSIDE_REFS_SQL = f"""
WITH el AS ({EXPAND_SELECTION_SQL}), pts AS ({REACH_POINTS_OF_REACHES_SQL})
SELECT rp.obj_id, CASE WHEN rp.fk_wastewater_networkelement IN (SELECT obj_id FROM el)
                       THEN rp.fk_wastewater_networkelement END AS fk_wastewater_networkelement
FROM reach_point rp WHERE rp.obj_id IN (SELECT obj_id FROM pts)
"""


def _node_selections(reg: Register) -> tuple[DataFrame, DataFrame]:
    owner = main_owner(reg, "ww_node")
    node = reg["ww_node"]
    a = S.rows_owned_by(node, "fk_dataowner", owner).select("obj_id")
    b = S.rows_owned_by(node, "fk_provider", owner).select("obj_id")
    return a, b


def selection_union(spark: SparkSession, register_dir: str) -> DataFrame:
    """Nodes held by the main node owner, plus the nodes it provided (set semantics)."""
    a, b = _node_selections(Register(spark, register_dir))
    return S.selection_union(a, b)


NODE_OWNER_SQL = """
SELECT fk_dataowner AS owner FROM ww_node WHERE fk_dataowner IN (SELECT obj_id FROM organisation)
GROUP BY 1 ORDER BY count(*) DESC, owner LIMIT 1
"""
SELECTION_UNION_SQL = f"""
SELECT obj_id FROM ww_node WHERE fk_dataowner = ({NODE_OWNER_SQL})
UNION SELECT obj_id FROM ww_node WHERE fk_provider = ({NODE_OWNER_SQL})
"""


def selection_except(spark: SparkSession, register_dir: str) -> DataFrame:
    """Nodes held by the main node owner that it did not also provide (all copies removed)."""
    a, b = _node_selections(Register(spark, register_dir))
    return S.selection_except(a, b)


SELECTION_EXCEPT_SQL = f"""
SELECT obj_id FROM ww_node WHERE fk_dataowner = ({NODE_OWNER_SQL})
EXCEPT SELECT obj_id FROM ww_node WHERE fk_provider = ({NODE_OWNER_SQL})
"""


def selection_reaches(spark: SparkSession, register_dir: str) -> DataFrame:
    """The reaches among the expanded selection's elements."""
    reg = Register(spark, register_dir)
    return S.selection_intersect(elements(reg), reg["reach"])


SELECTION_REACHES_SQL = f"""
WITH el AS ({EXPAND_SELECTION_SQL})
SELECT DISTINCT obj_id FROM el WHERE obj_id IN (SELECT obj_id FROM reach)
"""


def network_components(spark: SparkSession, register_dir: str) -> DataFrame:
    """The connected part of the network that each node and reach belongs to: ``(obj_id, kind,
    component, elements)``, named by its smallest key, with its number of elements."""
    reg = Register(spark, register_dir)
    found = reg["ww_node"].select("obj_id", F.lit("node").alias("kind")).unionByName(
        reg["reach"].select("obj_id", F.lit("reach").alias("kind")))
    ends = reg["reach"].select(F.col("obj_id").alias("a"), F.explode(
        F.array("fk_reach_point_from", "fk_reach_point_to")).alias("point"))
    points = reg["reach_point"].select(F.col("obj_id").alias("point"), F.col("fk_wastewater_networkelement").alias("b"))
    edges = ends.join(points, "point").select("a", "b").join(
        found.select(F.col("obj_id").alias("b")), "b", "left_semi")
    joined = connected_components(edges).withColumnRenamed("node", "obj_id")
    placed = found.join(joined, "obj_id", "left").select(
        "obj_id", "kind", F.coalesce("component", "obj_id").alias("component"))
    return placed.join(placed.groupBy("component").agg(F.count(F.lit(1)).alias("elements")), "component").select(
        "obj_id", "kind", "component", "elements")


NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE el AS (SELECT obj_id, 'node' AS kind FROM ww_node UNION ALL SELECT obj_id, 'reach' FROM reach),
e AS (SELECT r.obj_id AS a, p.fk_wastewater_networkelement AS b FROM reach r
      JOIN reach_point p ON p.obj_id IN (r.fk_reach_point_from, r.fk_reach_point_to)
      WHERE p.fk_wastewater_networkelement IN (SELECT obj_id FROM el)),
both_ways AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reached AS (SELECT obj_id AS a, obj_id AS b FROM el UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON r.b = w.a),
c AS (SELECT a AS obj_id, min(b) AS component FROM reached GROUP BY a)
SELECT el.obj_id, el.kind, c.component, count(*) OVER (PARTITION BY c.component) AS elements FROM el JOIN c USING (obj_id)
"""
