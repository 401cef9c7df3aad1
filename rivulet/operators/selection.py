"""Selections and referentially consistent network subsets.

A selection is a one-column DataFrame of ``obj_id`` values (``None`` means everything).
Every step is a semi- or anti-join, so each entity comes out once however many
paths reach it, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.codes import bounded_broadcast
from rivulet.session import materialize


def ids(df: DataFrame, col: str = "obj_id", name: str = "obj_id") -> DataFrame:
    """Distinct non-null values of ``col`` as a selection."""
    return df.select(F.col(col).alias(name)).where(F.col(name).isNotNull()).distinct()


def top_referenced(df: DataFrame, col: str, targets: DataFrame, key: str = "obj_id") -> DataFrame:
    """One row ``owner``: the target key that ``col`` names on most rows of ``df``.

    Ties go to the smallest key. Counting runs before the lookup (partial aggregation
    absorbs a hot owner); only the per-owner counts meet the target table.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("owner")).agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(targets.select(F.col(key).alias("owner")), "owner", "left_semi")
    return known.orderBy(F.desc("n"), F.asc("owner")).limit(1).select("owner")


def rows_owned_by(df: DataFrame, col: str, owner: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals the single ``owner`` row (bounded: one row, broadcast)."""
    return df.join(F.broadcast(owner), df[col] == owner["owner"], "left_semi")


def filter_selection(df: DataFrame, sel: DataFrame | None, key: str = "obj_id") -> DataFrame:
    """Rows whose own key is selected. ``None`` keeps all; an empty selection keeps none."""
    if sel is None:
        return df
    return df.join(sel.select(F.col("obj_id").alias(key)), key, "left_semi")


def selection_union(a: DataFrame | None, b: DataFrame | None) -> DataFrame | None:
    """Add ids with set semantics. An absent ``a`` stays absent; an absent ``b`` changes nothing."""
    if a is None:
        return None
    if b is None:
        return a.distinct()
    return a.select("obj_id").union(b.select("obj_id")).distinct()


def selection_except(a: DataFrame | None, b: DataFrame | None) -> DataFrame | None:
    """Remove ids (all copies), ignoring ids not in the selection."""
    if a is None or b is None:
        return a
    return a.select("obj_id").distinct().join(b.select("obj_id"), "obj_id", "left_anti")


def selection_intersect(sel: DataFrame, df: DataFrame, key: str = "obj_id") -> DataFrame:
    """Selected ids that are keys of ``df`` (such as the reaches of a mixed selection)."""
    return sel.select("obj_id").distinct().join(
        df.select(F.col(key).alias("obj_id")), "obj_id", "left_semi")


def ref_values(df: DataFrame, cols: Sequence[str], name: str = "ref") -> DataFrame:
    """Distinct non-null values of any of ``cols`` (one equi-key instead of an OR join)."""
    exploded = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
    return exploded.where(F.col(name).isNotNull()).distinct()


def select_by_any_ref(df: DataFrame, cols: Sequence[str], sel: DataFrame) -> DataFrame:
    """Rows of ``df`` where any of ``cols`` is in the selection.

    The keys are exploded into one column and semi-joined on equality, then the hits are
    joined back by the row key: a disjunction of equalities would plan as a nested loop.
    """
    keyed = df.select("obj_id", F.explode(F.array(*[F.col(c) for c in cols])).alias("_ref"))
    hit = keyed.join(sel.select(F.col("obj_id").alias("_ref")), "_ref", "left_semi").select("obj_id").distinct()
    return df.join(hit, "obj_id", "left_semi")


def expand_selection(seeds: DataFrame, reach: DataFrame, reach_point: DataFrame,
                     node: DataFrame) -> DataFrame:
    """Seeds plus the network elements at both ends of selected reaches: one hop, no closure.

    ``seeds`` are reach ids. Each seed's from/to reach point names an element through
    ``fk_wastewater_networkelement``; it is kept if it is a node or a reach. Output
    ``(obj_id, kind)``, kind "reach" when the id is a reach, else "node".
    """
    seed_reaches = reach.join(seeds.select("obj_id"), "obj_id", "left_semi")
    end_points = ref_values(seed_reaches, ["fk_reach_point_from", "fk_reach_point_to"], "obj_id")
    ends = (reach_point.join(end_points, "obj_id", "left_semi")
            .select(F.col("fk_wastewater_networkelement").alias("obj_id"))
            .where(F.col("obj_id").isNotNull()))
    as_node = ends.join(node.select("obj_id"), "obj_id", "left_semi").withColumn("kind", F.lit("node"))
    as_reach = ends.join(reach.select("obj_id"), "obj_id", "left_semi").withColumn("kind", F.lit("reach"))
    start = seeds.select("obj_id").withColumn("kind", F.lit("reach"))
    return start.unionByName(as_node).unionByName(as_reach).groupBy("obj_id").agg(F.max("kind").alias("kind"))


def structures_of_elements(elements: DataFrame, node: DataFrame, reach: DataFrame,
                           structure: DataFrame) -> DataFrame:
    """Structures owning a selected node or reach (``fk_wastewater_structure``), existing ones only."""
    owners = (node.join(elements.select("obj_id"), "obj_id", "left_semi").select("fk_wastewater_structure")
              .union(reach.join(elements.select("obj_id"), "obj_id", "left_semi").select("fk_wastewater_structure")))
    owner_ids = ids(owners, "fk_wastewater_structure")
    return structure.select("obj_id").join(owner_ids, "obj_id", "left_semi").distinct()


def reach_points_of_reaches(reaches: DataFrame, reach_point: DataFrame) -> DataFrame:
    """Reach points named by either end of the given reaches, each once."""
    ends = ref_values(reaches, ["fk_reach_point_from", "fk_reach_point_to"], "obj_id")
    return reach_point.select("obj_id").join(ends, "obj_id", "left_semi").distinct()


def missing_values(df: DataFrame, col: str, keys: DataFrame, key: str = "obj_id") -> DataFrame:
    """Distinct non-null values of ``col`` that are no ``key`` of ``keys``: ``(_v, _missing)``.

    Only distinct values meet the key table, and the result (usually a handful of dangling
    values) is stored once; it is broadcast when its checked size allows, so the rows of
    ``df`` never shuffle to be flagged.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    known = keys.select(F.col(key).alias("_v"))
    missing = materialize(values.join(known, "_v", "left_anti").withColumn("_missing", F.lit(True)))
    return bounded_broadcast(missing)


def null_outside_refs(df: DataFrame, fk: str, scope: DataFrame | None) -> DataFrame:
    """Keep every row, but null ``fk`` where its target is not in ``scope``.

    ``scope=None`` means everything is exported and every reference stays.
    """
    if scope is None:
        return df
    missing = missing_values(df, fk, scope)
    joined = df.join(missing, df[fk] == missing["_v"], "left")
    kept = F.when(F.col("_missing").isNull(), F.col(fk))
    return joined.select(*[kept.alias(c) if c == fk else df[c] for c in df.columns])


def parts_of_structures(parts: DataFrame, scope: DataFrame) -> DataFrame:
    """Structure parts (covers, benchings, equipment) of in-scope structures."""
    return parts.join(scope.select(F.col("obj_id").alias("fk_wastewater_structure")),
                      "fk_wastewater_structure", "left_semi")


def select_by_path(df: DataFrame, path: Sequence[tuple[str, DataFrame, str]], sel: DataFrame) -> DataFrame:
    """Rows of ``df`` reaching the selection along a key path.

    ``path`` lists hops from ``df`` towards the selection: ``(fk, table, table_fk)``
    means "``fk`` names a row of ``table``, whose ``table_fk`` continues the path";
    the last hop's ``table_fk`` is compared with the selection. The hops are folded
    backwards from the selection as semi-joins, so each key set stays distinct.
    """
    reached = sel.select(F.col("obj_id").alias("_key")).distinct()
    for _fk, table, table_fk in reversed(path):
        reached = (table.join(reached.withColumnRenamed("_key", table_fk), table_fk, "left_semi")
                   .select(F.col("obj_id").alias("_key")).distinct())
    first_fk = path[0][0] if path else "obj_id"
    return df.join(reached.withColumnRenamed("_key", first_fk), first_fk, "left_semi")


def select_by_bridge(df: DataFrame, bridge: DataFrame, left: str, right: str, sel: DataFrame) -> DataFrame:
    """Rows of ``df`` linked to the selection through an M:N bridge ``(left, right)``."""
    linked = bridge.join(sel.select(F.col("obj_id").alias(right)), right, "left_semi").select(
        F.col(left).alias("obj_id")).distinct()
    return df.join(linked, "obj_id", "left_semi")


def select_attachments(files: DataFrame, object_col: str, *scopes: DataFrame) -> DataFrame:
    """Files whose untyped ``object_col`` names an id of any of the scopes."""
    union = None
    for scope in scopes:
        part = scope.select("obj_id")
        union = part if union is None else union.union(part)
    return files.join(union.distinct().withColumnRenamed("obj_id", object_col), object_col, "left_semi")
