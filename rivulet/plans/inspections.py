"""Inspection jobs: merging damage deliveries, previews, orphan quarantine, inspection-to-structure
links, name matching and damage ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import matching as M
from rivulet.operators.codes import fits_broadcast
from rivulet.operators.merge import latest_rows, merge_into, merge_links, preview_changes, reject_orphans
from rivulet.session import materialize, output_dir
from rivulet.sources.register import Register
from rivulet.sources.versioned import publish_version, read_newest, write_table

DAMAGE_COLUMNS = ["obj_id", "fk_examination", "distance", "channel_damage_code", "single_damage_class",
                  "quantification1", "clock_start", "clock_end", "video_counter", "comments", "fk_dataowner",
                  "fk_provider", "last_modification"]
# Deliveries at or after this time are the incoming batch of the change preview.
PREVIEW_CUTOFF = dt.datetime(2022, 1, 1)

LATEST_DAMAGE_SQL = """
SELECT * FROM damage QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1
"""


def merge_deliveries(register: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Damage register after merging deliveries: one current row per obj_id, newest wins.

    Deliveries collapse to their latest row per key first; then the upsert overwrites
    every column of an existing key, nulls included, and inserts new keys.
    """
    incoming = latest_rows(deliveries.select(*DAMAGE_COLUMNS))
    if register is None:
        return incoming
    register = register.select(*DAMAGE_COLUMNS)
    keys = incoming.select("obj_id")
    # A small delivery only needs the register rows it touches (a map-side semi-join).
    held = register.join(F.broadcast(keys), "obj_id", "left_semi") if fits_broadcast(keys) else register
    newer = incoming.join(held.select("obj_id", F.col("last_modification").alias("_held")), "obj_id", "left")
    newer = newer.where(F.col("_held").isNull() | (F.col("last_modification") >= F.col("_held"))).drop("_held")
    merged, _ = merge_into(register, newer, "obj_id")
    return merged


def merge_damage_deliveries(spark: SparkSession, register_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the delivered damages into the damage register and publish it as a new version.

    ``table_dir`` holds the register's versions (a fresh one by default); the current
    version, if any, is the merge target. The result is read back from the published
    version, so a stopped run publishes nothing and a rerun starts from the last version.
    """
    reg = Register(spark, register_dir)
    target = table_dir or output_dir(spark, "damage_register")
    current, version = read_newest(spark, target)
    merged = merge_deliveries(current, reg["damage"])
    return publish_version(merged, target, version).select(*DAMAGE_COLUMNS)


MERGE_DAMAGE_DELIVERIES_SQL = f"SELECT {', '.join(DAMAGE_COLUMNS)} FROM ({LATEST_DAMAGE_SQL})"


def preview_damage_changes(spark: SparkSession, register_dir: str, out_dir: str | None = None,
                           cutoff: dt.datetime = PREVIEW_CUTOFF) -> DataFrame:
    """Label each incoming damage NEW, MODIFIED or EXISTING against the register.

    The register holds deliveries before ``cutoff``, the incoming batch those at or after
    it. Counts per label are written to ``out_dir/summary`` as the review summary.
    """
    damage = Register(spark, register_dir)["damage"].select(*DAMAGE_COLUMNS)
    ts = F.lit(cutoff).cast("timestamp_ntz")
    held = latest_rows(damage.where(F.col("last_modification") < ts))
    incoming = latest_rows(damage.where(F.col("last_modification") >= ts))
    labelled = preview_changes(held, incoming, "obj_id", ignore=["last_modification"])
    target = out_dir or output_dir(spark, "preview_damage_changes")
    stored = write_table(labelled, f"{target}/labels")
    write_table(stored.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).coalesce(1), f"{target}/summary")
    return stored


PREVIEW_DAMAGE_CHANGES_SQL = """
WITH reg AS (SELECT * FROM damage WHERE last_modification < TIMESTAMP '2022-01-01 00:00:00'
             QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1),
inc AS (SELECT * FROM damage WHERE last_modification >= TIMESTAMP '2022-01-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1)
SELECT i.obj_id, CASE WHEN r.obj_id IS NULL THEN 'NEW'
  WHEN i.fk_examination IS NOT DISTINCT FROM r.fk_examination AND i.distance IS NOT DISTINCT FROM r.distance
   AND i.channel_damage_code IS NOT DISTINCT FROM r.channel_damage_code
   AND i.single_damage_class IS NOT DISTINCT FROM r.single_damage_class
   AND i.quantification1 IS NOT DISTINCT FROM r.quantification1 AND i.clock_start IS NOT DISTINCT FROM r.clock_start
   AND i.clock_end IS NOT DISTINCT FROM r.clock_end AND i.video_counter IS NOT DISTINCT FROM r.video_counter
   AND i.comments IS NOT DISTINCT FROM r.comments AND i.fk_dataowner IS NOT DISTINCT FROM r.fk_dataowner
   AND i.fk_provider IS NOT DISTINCT FROM r.fk_provider THEN 'EXISTING' ELSE 'MODIFIED' END AS status
FROM inc i LEFT JOIN reg r ON r.obj_id = i.obj_id
"""


def reject_orphan_damages(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current damages flagged by whether their inspection exists; the rejected go to quarantine."""
    reg = Register(spark, register_dir)
    current = latest_rows(reg["damage"].select(*DAMAGE_COLUMNS))
    flagged = reject_orphans(current, "fk_examination", reg["examination"])
    target = out_dir or output_dir(spark, "reject_orphan_damages")
    stored = write_table(flagged, f"{target}/flagged")
    write_table(stored.where(~F.col("kept")).drop("kept"), f"{target}/quarantine")
    return stored.select("obj_id", "fk_examination", "kept")


REJECT_ORPHAN_DAMAGES_SQL = f"""
SELECT obj_id, fk_examination, coalesce(fk_examination IN (SELECT obj_id FROM examination), false) AS kept
FROM ({LATEST_DAMAGE_SQL})
"""

LINK_COLUMNS = ["fk_maintenance_event", "fk_wastewater_structure"]


def examination_structure_links(spark: SparkSession, register_dir: str, link_dir: str | None = None) -> DataFrame:
    """Turn the N:1 inspection-to-structure reference into unique M:N link rows.

    The pairs are merged into the link table at ``link_dir`` (a fresh one by default):
    only absent pairs are appended, so running again adds nothing.
    """
    exams = Register(spark, register_dir)["examination"]
    incoming = exams.select(F.col("obj_id").alias("fk_maintenance_event"), "fk_wastewater_structure")
    target = link_dir or output_dir(spark, "maintenance_event_links")
    current, version = read_newest(spark, target)
    if current is None:
        current = spark.createDataFrame([], "fk_maintenance_event STRING, fk_wastewater_structure STRING")
    return publish_version(merge_links(current, incoming, LINK_COLUMNS), target, version)


EXAMINATION_STRUCTURE_LINKS_SQL = """
SELECT DISTINCT obj_id AS fk_maintenance_event, fk_wastewater_structure FROM examination
WHERE fk_wastewater_structure IS NOT NULL
"""


def candidates(reg: Register) -> DataFrame:
    ends = M.channel_ends(reg["reach"], reg["reach_point"], reg["ww_node"], reg["ww_structure"], reg["channel"])
    return M.match_inspections(reg["examination"], ends, reg["ww_structure"])


def match_inspections(spark: SparkSession, register_dir: str) -> DataFrame:
    """Candidate structures per inspection from the names of its inspected end points."""
    return candidates(Register(spark, register_dir))


MATCH_INSPECTIONS_SQL = """
WITH names AS (
  SELECT rp.obj_id AS point_id, s.identifier AS name FROM reach_point rp
  JOIN ww_node n ON n.obj_id = rp.fk_wastewater_networkelement
  JOIN ww_structure s ON s.obj_id = n.fk_wastewater_structure),
ends AS (
  SELECT r.fk_wastewater_structure AS structure, f.name AS from_name, t.name AS to_name FROM reach r
  JOIN names f ON f.point_id = r.fk_reach_point_from JOIN names t ON t.point_id = r.fk_reach_point_to
  WHERE r.fk_wastewater_structure IN (SELECT obj_id FROM channel)),
c AS (
  SELECT e.obj_id AS examination, en.structure, 1 AS hits FROM examination e
  JOIN ends en ON e.from_point_identifier = en.from_name AND e.to_point_identifier = en.to_name
  UNION ALL SELECT e.obj_id, en.structure, 1 FROM examination e
  JOIN ends en ON e.to_point_identifier = en.from_name AND e.from_point_identifier = en.to_name
  UNION ALL SELECT e.obj_id, s.obj_id, 1 FROM examination e JOIN ww_structure s ON s.identifier = e.from_point_identifier
  WHERE e.to_point_identifier IS NULL)
SELECT examination, structure, sum(hits) AS hits FROM c GROUP BY ALL
"""


def auto_assign_inspections(spark: SparkSession, register_dir: str) -> DataFrame:
    """Link an inspection to a structure only when matching yields exactly one hit."""
    return M.auto_assign(candidates(Register(spark, register_dir)))


AUTO_ASSIGN_INSPECTIONS_SQL = f"""
SELECT examination, min(structure) AS structure FROM ({MATCH_INSPECTIONS_SQL}) GROUP BY examination HAVING sum(hits) = 1
"""


def check_assignments(spark: SparkSession, register_dir: str) -> DataFrame:
    """Distinct structures per inspection over stored and pending links; anything but one warns."""
    reg = Register(spark, register_dir)
    return M.check_assignments(reg["examination"], M.auto_assign(candidates(reg)))


CHECK_ASSIGNMENTS_SQL = f"""
WITH a AS ({AUTO_ASSIGN_INSPECTIONS_SQL}),
links AS (SELECT obj_id AS examination, fk_wastewater_structure AS structure FROM examination
          WHERE fk_wastewater_structure IS NOT NULL UNION SELECT examination, structure FROM a)
SELECT e.obj_id AS examination, count(DISTINCT l.structure) AS n_structures,
       CASE WHEN count(DISTINCT l.structure) = 1 THEN 'valid' ELSE 'warning' END AS status
FROM (SELECT DISTINCT obj_id FROM examination) e LEFT JOIN links l ON l.examination = e.obj_id GROUP BY e.obj_id
"""


def order_damages(spark: SparkSession, register_dir: str) -> DataFrame:
    """Number each inspection's current damages by distance along the pipe.

    The current rows (three narrow columns) are stored once: the numbering reads its
    input twice, and the deliveries should be scanned and reduced only once.
    """
    damage = Register(spark, register_dir)["damage"]
    current = latest_rows(damage.select("obj_id", "fk_examination", "distance", "last_modification"))
    return M.order_damages(materialize(current.select("obj_id", "fk_examination", "distance")))


ORDER_DAMAGES_SQL = f"""
SELECT fk_examination, obj_id, distance,
  CAST(row_number() OVER (PARTITION BY fk_examination ORDER BY distance ASC NULLS LAST, obj_id) AS INTEGER) AS position
FROM ({LATEST_DAMAGE_SQL}) WHERE fk_examination IS NOT NULL
"""
