"""Matching inspections to structures by the names of their inspected end points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import row_positions


def point_names(reach_point: DataFrame, node: DataFrame, structure: DataFrame) -> DataFrame:
    """``(point_id, name)``: a reach point's name is the identifier of the structure owning its node."""
    rp = reach_point.select(F.col("obj_id").alias("point_id"), F.col("fk_wastewater_networkelement").alias("_node"))
    nodes = node.select(F.col("obj_id").alias("_node"), F.col("fk_wastewater_structure").alias("_structure"))
    names = structure.select(F.col("obj_id").alias("_structure"), F.col("identifier").alias("name"))
    return rp.join(nodes, "_node").join(names, "_structure").select("point_id", "name")


def channel_ends(reach: DataFrame, reach_point: DataFrame, node: DataFrame, structure: DataFrame,
                 channel: DataFrame) -> DataFrame:
    """``(from_name, to_name, structure, n)``: end names of channel reaches, counted per channel.

    Counting per name pair and channel first keeps the candidate join as small as the
    number of distinct end-name pairs.
    """
    reaches = reach.join(channel.select(F.col("obj_id").alias("fk_wastewater_structure")),
                         "fk_wastewater_structure", "left_semi")
    names = point_names(reach_point, node, structure)
    ends = (reaches.select(F.col("fk_wastewater_structure").alias("structure"), "fk_reach_point_from", "fk_reach_point_to")
            .join(names.select(F.col("point_id").alias("fk_reach_point_from"), F.col("name").alias("from_name")),
                  "fk_reach_point_from")
            .join(names.select(F.col("point_id").alias("fk_reach_point_to"), F.col("name").alias("to_name")),
                  "fk_reach_point_to"))
    return ends.groupBy("from_name", "to_name", "structure").agg(F.count(F.lit(1)).alias("n"))


def match_inspections(examination: DataFrame, ends: DataFrame, structure: DataFrame) -> DataFrame:
    """``(examination, structure, hits)`` candidates per inspection.

    Both names set: channels whose ends carry them, in either direction (a match in
    both directions counts twice). Only the "from" name set: every structure of that
    name. Otherwise none. Names compare exactly; empty strings count as set.
    """
    exams = examination.select(F.col("obj_id").alias("examination"),
                               F.col("from_point_identifier").alias("f"), F.col("to_point_identifier").alias("t"))
    both = exams.where(F.col("f").isNotNull() & F.col("t").isNotNull())
    fwd = both.join(ends, (both["f"] == ends["from_name"]) & (both["t"] == ends["to_name"])).select(
        "examination", "structure", F.col("n").alias("hits"))
    rev = both.join(ends, (both["t"] == ends["from_name"]) & (both["f"] == ends["to_name"])).select(
        "examination", "structure", F.col("n").alias("hits"))
    only_from = exams.where(F.col("f").isNotNull() & F.col("t").isNull())
    named = structure.select(F.col("obj_id").alias("structure"), F.col("identifier").alias("f"))
    by_name = only_from.join(named, "f").select("examination", "structure", F.lit(1).cast("bigint").alias("hits"))
    return (fwd.unionByName(rev).unionByName(by_name)
            .groupBy("examination", "structure").agg(F.sum("hits").cast("bigint").alias("hits")))


def auto_assign(candidates: DataFrame) -> DataFrame:
    """``(examination, structure)`` where the hits over all candidates sum to exactly one."""
    per_exam = candidates.groupBy("examination").agg(F.sum("hits").alias("_total"), F.min("structure").alias("structure"))
    return per_exam.where(F.col("_total") == F.lit(1)).select("examination", "structure")


def check_assignments(examination: DataFrame, pending: DataFrame) -> DataFrame:
    """``(examination, n_structures, status)`` over stored and pending links; "valid" only for one."""
    stored = examination.where(F.col("fk_wastewater_structure").isNotNull()).select(
        F.col("obj_id").alias("examination"), F.col("fk_wastewater_structure").alias("structure"))
    links = stored.unionByName(pending.select("examination", "structure")).distinct()
    counted = links.groupBy("examination").agg(F.count(F.lit(1)).alias("_n"))
    exams = examination.select(F.col("obj_id").alias("examination")).distinct()
    joined = exams.join(counted, "examination", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("examination", n.alias("n_structures"),
                         F.when(n == F.lit(1), F.lit("valid")).otherwise(F.lit("warning")).alias("status"))


def order_damages(damages: DataFrame) -> DataFrame:
    """Number each inspection's damages by distance (nulls last), ties by obj_id.

    The numbering is range-partitioned, so an inspection holding a large share of all
    damages is still spread over many tasks.
    """
    present = damages.where(F.col("fk_examination").isNotNull()).select("fk_examination", "obj_id", "distance")
    ranked = row_positions(present, [F.col("distance").asc_nulls_last(), F.col("obj_id").asc()],
                           group=["fk_examination"])
    return ranked.select("fk_examination", "obj_id", "distance", F.col("position").cast("int"))
