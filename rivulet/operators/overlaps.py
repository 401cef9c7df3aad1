"""Overlapping polygons inside an area partition.

Polygons of one partition (such as the municipalities of a canton) must not overlap;
shared borders are allowed. Candidate pairs come from a multi-level grid (see
:func:`overlapping_pairs`): pairs meet on ``(partition, level, cell)`` and are kept only
in the cell holding the lower-left corner of the two boxes' intersection. The base cell
size follows the data (twice the median box size), and a polygon sits on the level whose
cells fit its box: polygons of a valid partition cannot pile up in one cell, and a large
polygon is listed in a handful of coarse cells instead of thousands of fine ones. The
exact test runs on candidate pairs only, as higher-order functions in the JVM:

* two edges cross at a point inside both (not at an end, not collinear), or
* a vertex or an edge midpoint of one polygon lies strictly inside the other, or
* a point just beside an edge lies inside both (this catches identical polygons).

Holes are outside: an enclave that fills one does not overlap the polygon around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize

EPS = 1e-9
#: How far beside a border points are probed, in metres.
ASIDE = 1e-3


def _closed(ring: Column) -> Column:
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    same = (first.getField("x") == last.getField("x")) & (first.getField("y") == last.getField("y"))
    return F.when(same, ring).otherwise(F.concat(ring, F.array(first)))


def _edges(part: Column) -> Column:
    """Edges of all rings of a polygon part, its holes included."""
    def of_ring(ring: Column) -> Column:
        r = _closed(ring)
        n = F.size(r) - F.lit(1)
        return F.zip_with(F.slice(r, 1, n), F.slice(r, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    return F.flatten(F.transform(F.filter(part, lambda ring: F.size(ring) >= F.lit(3)), of_ring))


def _orient(p: Column, q: Column, r: Column) -> Column:
    return ((q.getField("x") - p.getField("x")) * (r.getField("y") - p.getField("y"))
            - (q.getField("y") - p.getField("y")) * (r.getField("x") - p.getField("x")))


def _cross(e1: Column, e2: Column) -> Column:
    a1, b1, a2, b2 = e1.getField("a"), e1.getField("b"), e2.getField("a"), e2.getField("b")
    o1, o2 = _orient(a1, b1, a2), _orient(a1, b1, b2)
    o3, o4 = _orient(a2, b2, a1), _orient(a2, b2, b1)
    return ((o1 * o2) < F.lit(-EPS)) & ((o3 * o4) < F.lit(-EPS))


def _on_edge(p: Column, e: Column) -> Column:
    a, b = e.getField("a"), e.getField("b")
    collinear = F.abs(_orient(a, b, p)) <= F.lit(EPS)
    within = (p.getField("x").between(F.least(a.getField("x"), b.getField("x")) - F.lit(EPS),
                                      F.greatest(a.getField("x"), b.getField("x")) + F.lit(EPS))
              & p.getField("y").between(F.least(a.getField("y"), b.getField("y")) - F.lit(EPS),
                                        F.greatest(a.getField("y"), b.getField("y")) + F.lit(EPS)))
    return collinear & within


def _strictly_inside(p: Column, edges: Column) -> Column:
    x, y = p.getField("x"), p.getField("y")

    def crossing(e: Column) -> Column:
        a, b = e.getField("a"), e.getField("b")
        spans = (a.getField("y") > y) != (b.getField("y") > y)
        xi = (b.getField("x") - a.getField("x")) * (y - a.getField("y")) / (b.getField("y") - a.getField("y")) \
            + a.getField("x")
        return spans & (x < xi)

    odd = F.pmod(F.size(F.filter(edges, crossing)), F.lit(2)) == F.lit(1)
    return odd & ~F.exists(edges, lambda e: _on_edge(p, e))


def _border_points(edges: Column) -> Column:
    """Start and middle of every edge."""
    return F.flatten(F.transform(edges, lambda e: F.array(_along(e, 0.0), _along(e, 0.5))))


def _along(e: Column, t: float, aside: float = 0.0) -> Column:
    """The point at ``t`` of an edge, moved ``aside`` from it."""
    a, b = e.getField("a"), e.getField("b")
    dx, dy = b.getField("x") - a.getField("x"), b.getField("y") - a.getField("y")
    far = F.greatest(F.hypot(dx, dy), F.lit(EPS))
    return F.struct((a.getField("x") + dx * F.lit(t) - dy / far * F.lit(aside)).alias("x"),
                    (a.getField("y") + dy * F.lit(t) + dx / far * F.lit(aside)).alias("y"))


def parts_overlap(part_a: Column, part_b: Column) -> Column:
    """True when the interiors of two polygon parts overlap; what lies in a hole is outside."""
    ea, eb = _edges(part_a), _edges(part_b)
    crossing = F.exists(ea, lambda e1: F.exists(eb, lambda e2: _cross(e1, e2)))
    a_in_b = F.exists(_border_points(ea), lambda p: _strictly_inside(p, eb))
    b_in_a = F.exists(_border_points(eb), lambda p: _strictly_inside(p, ea))
    # Where borders coincide, a point just beside one tells whether both parts lie on the same side.
    beside = F.flatten(F.transform(ea, lambda e: F.array(_along(e, 0.5, ASIDE), _along(e, 0.5, -ASIDE))))
    same_side = F.exists(beside, lambda p: _strictly_inside(p, ea) & _strictly_inside(p, eb))
    return crossing | a_in_b | b_in_a | same_side


def polygon_boxes(df: DataFrame, key: str, geom: str, partition: Sequence[str]) -> DataFrame:
    """``(partition..., key, part_no, part, x0, y0, x1, y1)``: rings and box of each polygon part."""
    parts = df.where(F.col(geom).isNotNull() & (F.col(f"{geom}.kind") == F.lit("polygon"))).select(
        *partition, key, F.posexplode(f"{geom}.parts").alias("part_no", "_part"))
    ring = F.try_element_at("_part", F.lit(1))
    rows = parts.select(*partition, key, "part_no", F.col("_part").alias("part"), ring.alias("ring")).where(
        F.size("ring") >= F.lit(3))
    xs, ys = F.transform("ring", lambda v: v.getField("x")), F.transform("ring", lambda v: v.getField("y"))
    return rows.select(*partition, key, "part_no", "part", F.array_min(xs).alias("x0"), F.array_min(ys).alias("y0"),
                       F.array_max(xs).alias("x1"), F.array_max(ys).alias("y1"))


def cell_size(boxes: DataFrame, minimum: float = 1.0) -> float:
    """Twice the median box extent, at least ``minimum`` (one small aggregate)."""
    row = boxes.agg(F.percentile_approx(_extent(), 0.5).alias("m")).first()
    median = row["m"] if row and row["m"] is not None else minimum
    return max(minimum, 2.0 * float(median))


def _extent() -> Column:
    return F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))


def _cells(size: Column) -> Column:
    """Grid cells ``struct<cx, cy>`` of cell ``size`` that the box covers."""
    gx = F.sequence(F.floor(F.col("x0") / size).cast("long"), F.floor(F.col("x1") / size).cast("long"))
    gy = F.sequence(F.floor(F.col("y0") / size).cast("long"), F.floor(F.col("y1") / size).cast("long"))
    return F.flatten(F.transform(gx, lambda cx: F.transform(gy, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def overlapping_pairs(df: DataFrame, key: str, geom: str, partition: Sequence[str],
                      cell: float | None = None) -> DataFrame:
    """``(partition..., key_a, key_b)``: pairs of different objects whose polygons overlap, ``key_a < key_b``.

    A multi-level grid keeps the candidate join small whatever the size mix: a polygon
    belongs to the level whose cells are at least as large as its box (so it covers at
    most 2 x 2 cells there) and is probed at that level and every coarser level in use.
    A pair meets once, at the coarser of its two levels, in the cell holding the
    lower-left corner of the boxes' intersection.
    """
    boxes = polygon_boxes(df, key, geom, partition)
    base = cell or cell_size(boxes)
    ratio = F.greatest(_extent() / F.lit(base), F.lit(1.0))
    boxes = boxes.withColumn("level", F.ceil(F.log2(ratio)).cast("int"))
    boxes = materialize(boxes)
    levels = sorted(r["level"] for r in boxes.select("level").distinct().collect())
    if not levels:
        return boxes.select(*partition, F.col(key).alias(f"{key}_a"), F.col(key).alias(f"{key}_b")).limit(0)
    used = F.array(*[F.lit(v) for v in levels])
    slim = boxes.select(*partition, key, "part_no", "level", "x0", "y0", "x1", "y1")
    own = slim.select("*", F.col("level").alias("grid"), F.explode(_cells(F.lit(base) * F.pow(F.lit(2.0), "level")))
                      .alias("c"))
    probe_levels = F.filter(used, lambda v: v >= F.col("level"))
    probes = slim.select("*", F.explode(probe_levels).alias("grid")).select(
        "*", F.explode(_cells(F.lit(base) * F.pow(F.lit(2.0), F.col("grid")))).alias("c"))
    cols = [key, "part_no", "level", "x0", "y0", "x1", "y1"]
    a = probes.select(*partition, "grid", "c", *[F.col(c).alias(f"{c}_a") for c in cols])
    b = own.select(*partition, "grid", "c", *[F.col(c).alias(f"{c}_b") for c in cols])
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("grid"))
    ix0, iy0 = F.greatest("x0_a", "x0_b"), F.greatest("y0_a", "y0_b")
    ix1, iy1 = F.least("x1_a", "x1_b"), F.least("y1_a", "y1_b")
    oriented = (F.col("level_a") < F.col("level_b")) | (
        (F.col("level_a") == F.col("level_b")) & (F.col(f"{key}_a") < F.col(f"{key}_b")))
    pairs = a.join(b, [*partition, "grid", "c"]).where(
        (F.col(f"{key}_a") != F.col(f"{key}_b")) & oriented & (ix0 < ix1) & (iy0 < iy1)
        & (F.floor(ix0 / size).cast("long") == F.col("c.cx")) & (F.floor(iy0 / size).cast("long") == F.col("c.cy")))
    rings = boxes.select(key, "part_no", "part")
    with_rings = (pairs.select(*partition, f"{key}_a", "part_no_a", f"{key}_b", "part_no_b")
                  .join(rings.select(F.col(key).alias(f"{key}_a"), F.col("part_no").alias("part_no_a"),
                                     F.col("part").alias("part_a")), [f"{key}_a", "part_no_a"])
                  .join(rings.select(F.col(key).alias(f"{key}_b"), F.col("part_no").alias("part_no_b"),
                                     F.col("part").alias("part_b")), [f"{key}_b", "part_no_b"]))
    hits = with_rings.where(parts_overlap(F.col("part_a"), F.col("part_b")))
    lo = F.least(f"{key}_a", f"{key}_b")
    hi = F.greatest(f"{key}_a", f"{key}_b")
    return hits.select(*partition, lo.alias(f"{key}_a"), hi.alias(f"{key}_b")).distinct()


def overlapping_pairs_all(df: DataFrame, key: str, geom: str, partition: Sequence[str]) -> DataFrame:
    """The same pairs by testing every pair of a partition (for small inputs and tests only)."""
    boxes = polygon_boxes(df, key, geom, partition)
    a = boxes.select(*partition, *[F.col(c).alias(f"{c}_a") for c in [key, "part"]])
    b = boxes.select(*partition, *[F.col(c).alias(f"{c}_b") for c in [key, "part"]])
    pairs = a.join(b, list(partition)).where(F.col(f"{key}_a") < F.col(f"{key}_b"))
    return pairs.where(parts_overlap(F.col("part_a"), F.col("part_b"))).select(
        *partition, f"{key}_a", f"{key}_b").distinct()
