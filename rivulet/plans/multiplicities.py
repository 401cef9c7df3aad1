"""How many partners each link of the exchange models may have, checked at both of its ends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.merge import latest_rows
from rivulet.operators.references import resolve_references
from rivulet.sources.register import Register

#: References that must name exactly one object, by table and column, and the table of their target.
MANDATORY = {
    "ww_structure": {"fk_owner": "organisation", "fk_operator": "organisation"},
    "reach": {"fk_reach_point_from": "reach_point", "fk_reach_point_to": "reach_point"},
    "damage": {"fk_examination": "examination"},
    "structure_part": {"fk_wastewater_structure": "ww_structure"},
    "file": {"fk_data_media": "data_media"},
    "measurement_result": {"fk_measurement_series": "measurement_series"},
}
#: Objects that at most one of the named references of a table may name.
USED_ONCE = {"reach_point": ("reach", ["fk_reach_point_from", "fk_reach_point_to"])}


def validate_multiplicities(spark: SparkSession, register_dir: str) -> DataFrame:
    """``(table_name, obj_id, reference, partners)``: objects without the partner that a mandatory
    reference needs, and reach points at which more than one reach end lies."""
    reg = Register(spark, register_dir)
    own_tables = {"ww_structure", "reach", "damage", "organisation", "reach_point", "examination"}

    def rows(table: str) -> DataFrame:
        if table not in own_tables:
            return reg["sewer_object"].where(F.col("table_name") == table)
        return latest_rows(reg[table]) if table == "damage" else reg[table]

    def named(table: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit("").alias("document"), F.lit(table).alias("exchange_class"), "obj_id")

    objects = [rows(table).select(F.lit("").alias("document"), F.lit(table).alias("exchange_class"), "obj_id", F.array(*[
        F.struct(F.lit(c).alias("reference"), F.lit(c).alias("element"), F.col(c).alias("value"), F.array(F.lit(t)).alias("classes"))
        for c, t in links.items()]).alias("refs")) for table, links in MANDATORY.items()]
    held = [named(t, rows(t)) for t in sorted({t for links in MANDATORY.values() for t in links.values()})]
    links = resolve_references(reduce(DataFrame.unionByName, objects), reduce(DataFrame.unionByName, held))
    found = [links.where("target IS NULL").select(F.col("exchange_class").alias("table_name"), "obj_id", "reference",
                                                  F.lit(0).cast("bigint").alias("partners"))]
    for table, (user, columns) in USED_ONCE.items():
        uses = rows(user).select(F.explode(F.array(*columns)).alias("obj_id")).groupBy("obj_id").agg(
            F.count(F.lit(1)).alias("partners")).where("partners > 1")
        found.append(uses.join(rows(table).select("obj_id"), "obj_id", "left_semi").select(
            F.lit(table).alias("table_name"), "obj_id", F.lit(user).alias("reference"), "partners"))
    return reduce(DataFrame.unionByName, found)


VALIDATE_MULTIPLICITIES_SQL = """
WITH org AS (SELECT obj_id FROM organisation), pt AS (SELECT obj_id FROM reach_point), o AS (SELECT * FROM sewer_object),
d AS (SELECT * FROM damage QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1),
ends AS (SELECT fk_reach_point_from AS obj_id FROM reach UNION ALL SELECT fk_reach_point_to FROM reach)
SELECT *, 0::BIGINT AS partners FROM (
  SELECT 'ww_structure' AS table_name, obj_id, 'fk_owner' AS reference FROM ww_structure s
  WHERE NOT EXISTS (FROM org WHERE org.obj_id = s.fk_owner)
  UNION ALL SELECT 'ww_structure', obj_id, 'fk_operator' FROM ww_structure s WHERE NOT EXISTS (FROM org WHERE org.obj_id = s.fk_operator)
  UNION ALL SELECT 'reach', obj_id, 'fk_reach_point_from' FROM reach r WHERE NOT EXISTS (FROM pt WHERE pt.obj_id = r.fk_reach_point_from)
  UNION ALL SELECT 'reach', obj_id, 'fk_reach_point_to' FROM reach r WHERE NOT EXISTS (FROM pt WHERE pt.obj_id = r.fk_reach_point_to)
  UNION ALL SELECT 'damage', obj_id, 'fk_examination' FROM d WHERE NOT EXISTS (FROM examination e WHERE e.obj_id = d.fk_examination)
  UNION ALL SELECT table_name, obj_id, 'fk_wastewater_structure' FROM o WHERE table_name = 'structure_part'
    AND NOT EXISTS (FROM ww_structure s WHERE s.obj_id = o.fk_wastewater_structure)
  UNION ALL SELECT table_name, obj_id, 'fk_data_media' FROM o WHERE table_name = 'file'
    AND NOT EXISTS (FROM o m WHERE m.table_name = 'data_media' AND m.obj_id = o.fk_data_media)
  UNION ALL SELECT table_name, obj_id, 'fk_measurement_series' FROM o WHERE table_name = 'measurement_result'
    AND NOT EXISTS (FROM o m WHERE m.table_name = 'measurement_series' AND m.obj_id = o.fk_measurement_series))
UNION ALL SELECT 'reach_point', obj_id, 'reach', count(*) FROM ends WHERE obj_id IN (FROM pt) GROUP BY obj_id HAVING count(*) > 1
"""
