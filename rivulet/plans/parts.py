"""Structure parts and inspection files: the main cover of each structure, and what belongs to
the structures and inspections of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import selection as S
from rivulet.plans import sewer_export, subset
from rivulet.session import materialize
from rivulet.sources.register import Register


def pick_main_cover(spark: SparkSession, register_dir: str) -> DataFrame:
    """``(obj_id, main_cover)``: per structure the cover with the smallest key, null without a
    cover. Covers are reduced per structure first (partial aggregation), so a structure with
    very many covers costs one row in the join."""
    reg = Register(spark, register_dir)
    covers = reg["sewer_object"].where("table_name = 'structure_part' AND part_kind = 'cover'")
    main = covers.groupBy(F.col("fk_wastewater_structure").alias("obj_id")).agg(F.min("obj_id").alias("main_cover"))
    return reg["ww_structure"].select("obj_id").join(main, "obj_id", "left")


PICK_MAIN_COVER_SQL = """
SELECT s.obj_id, (SELECT min(p.obj_id) FROM sewer_object p WHERE p.table_name = 'structure_part'
                  AND p.part_kind = 'cover' AND p.fk_wastewater_structure = s.obj_id) AS main_cover
FROM ww_structure s
"""


def parts_of_structures(spark: SparkSession, register_dir: str) -> DataFrame:
    """Parts of every kind whose structure owns an element of the expanded selection."""
    parts = Register(spark, register_dir)["sewer_object"].where("table_name = 'structure_part'")
    return S.parts_of_structures(parts, subset.structures_of_elements(spark, register_dir)).select(
        "obj_id", "part_kind", "fk_wastewater_structure")


PARTS_OF_STRUCTURES_SQL = f"""
SELECT obj_id, part_kind, fk_wastewater_structure FROM sewer_object
WHERE table_name = 'structure_part' AND fk_wastewater_structure IN ({subset.STRUCTURES_OF_ELEMENTS_SQL})
"""


def select_attachments(spark: SparkSession, register_dir: str) -> DataFrame:
    """``(obj_id, object, object_class)`` of the files that name an inspection or a current damage
    of the selection's KEK export."""
    reg = Register(spark, register_dir)
    network = sewer_export.network_dataset(reg, materialize(subset.elements(reg)))
    exported = sewer_export.inspection_dataset(reg, network, True, None)
    keys = exported["untersuchung"].select("obj_id", F.lit("untersuchung").alias("object_class")).union(
        exported["kanalschaden"].select("obj_id", F.lit("kanalschaden")))
    keys = keys.groupBy(F.col("obj_id").alias("object")).agg(F.max("object_class").alias("object_class"))
    files = reg["sewer_object"].where("table_name = 'file'").select("obj_id", "object")
    return files.join(keys, "object").select("obj_id", "object", "object_class")


SELECT_ATTACHMENTS_SQL = f"""
SELECT f.obj_id, f.object, k.object_class FROM sewer_object f JOIN (
  SELECT obj_id, max(exchange_class) AS object_class FROM ({sewer_export.EXPORT_KEK_SELECTION_SQL})
  WHERE exchange_class IN ('untersuchung', 'kanalschaden') GROUP BY obj_id) k ON f.object = k.obj_id
WHERE f.table_name = 'file'
"""
