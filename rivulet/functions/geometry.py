"""Expressions over the geometry struct ``struct<kind, srid, parts: part -> ring -> vertex>``.

All of them are higher-order functions evaluated in the JVM, one row at a time within
whole-stage code, so geometry work scales with the table like any other column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# National coordinate range of EPSG:2056, inclusive.
NATIONAL_X = (2480000.0, 2840000.0)
NATIONAL_Y = (1070000.0, 1300000.0)
# Offsets from the old national frame EPSG:21781 to EPSG:2056 (gridless shift).
LV03_TO_LV95 = (2000000.0, 1000000.0)
# Two vertices closer than this (metres, 2D) count as repeated.
REPEAT_TOLERANCE = 0.002
# How far straight segments may lie from the arc that they replace (metres).
ARC_DEVIATION = 0.005


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once.

    A Column used several times in an expression is copied into each place and evaluated
    in each; binding it as a lambda variable keeps nested geometry expressions linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def vertices(geom) -> Column:
    """All vertices of all rings of all parts, in order."""
    return F.flatten(F.flatten(_col(geom).getField("parts")))


def rings(geom) -> Column:
    """All rings of all parts, in order."""
    return F.flatten(_col(geom).getField("parts"))


def first_vertex(geom) -> Column:
    """The first vertex, or null for a null or empty geometry."""
    return F.try_element_at(vertices(geom), F.lit(1))


def dist2d(a: Column, b: Column) -> Column:
    return F.hypot(b.getField("x") - a.getField("x"), b.getField("y") - a.getField("y"))


def consecutive_pairs(ring: Column, fn) -> Column:
    """``fn(a, b)`` for every pair of consecutive vertices of a ring."""
    n = F.greatest(F.size(ring) - F.lit(1), F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), fn)


def ring_length(ring: Column) -> Column:
    """Planar length of a ring, arcs treated as straight segments."""
    return F.aggregate(consecutive_pairs(ring, dist2d), F.lit(0.0), lambda acc, d: acc + d)


def length_2d(geom) -> Column:
    """Planar length summed over every ring of every part; null geometry gives null."""
    return let(_col(geom), lambda g: F.when(g.isNull(), F.lit(None)).otherwise(
        F.aggregate(F.transform(rings(g), ring_length), F.lit(0.0), lambda acc, d: acc + d)))


def outside_national_range(geom) -> Column:
    """True when an EPSG:2056 geometry has a vertex outside the national range."""
    g = _col(geom)
    bad = F.exists(vertices(g), lambda v: ~(
        v.getField("x").between(*NATIONAL_X) & v.getField("y").between(*NATIONAL_Y)))
    return F.coalesce((g.getField("srid") == F.lit(2056)) & bad, F.lit(False))


def has_repeated_vertices(geom, tol: float = REPEAT_TOLERANCE) -> Column:
    """True when two consecutive vertices of some ring lie within ``tol`` metres."""
    return F.coalesce(F.exists(rings(geom), lambda ring: F.exists(
        consecutive_pairs(ring, dist2d), lambda d: d <= F.lit(tol))), F.lit(False))


def has_unclosed_ring(geom) -> Column:
    """True when a polygon ring's first and last vertex differ in x or y."""
    g = _col(geom)

    def unclosed(ring: Column) -> Column:
        first, last = F.try_element_at(ring, F.lit(1)), F.try_element_at(ring, F.lit(-1))
        return (first.getField("x") != last.getField("x")) | (first.getField("y") != last.getField("y"))

    return F.coalesce((g.getField("kind") == F.lit("polygon")) & F.exists(rings(g), unclosed), F.lit(False))


def map_vertices(geom, fn) -> Column:
    """Apply ``fn(vertex)`` to every vertex, keeping the part and ring structure."""
    def body(g: Column) -> Column:
        parts = F.transform(g.getField("parts"), lambda part: F.transform(
            part, lambda ring: F.transform(ring, fn)))
        return F.when(g.isNull(), F.lit(None)).otherwise(g.withField("parts", parts))
    return let(_col(geom), body)


def force_2d(geom) -> Column:
    """Drop Z from every vertex."""
    return map_vertices(geom, lambda v: v.withField("z", F.lit(None).cast("double")))


def force_3d(geom, z: float = 0.0) -> Column:
    """Give every vertex without Z the height ``z``."""
    return map_vertices(geom, lambda v: v.withField("z", F.coalesce(v.getField("z"), F.lit(float(z)))))


def to_lv95(geom) -> Column:
    """Bring a geometry to EPSG:2056: unchanged for 2056, shifted for 21781, null otherwise."""
    dx, dy = LV03_TO_LV95

    def body(g: Column) -> Column:
        shifted = map_vertices(g, lambda v: v.withField("x", v.getField("x") + F.lit(dx))
                               .withField("y", v.getField("y") + F.lit(dy))).withField("srid", F.lit(2056))
        srid = g.getField("srid")
        return (F.when(srid == F.lit(2056), g)
                .when(srid == F.lit(21781), shifted)
                .otherwise(F.lit(None)))
    return let(_col(geom), body)


def drop_repeated_ring(ring: Column, tol: float = REPEAT_TOLERANCE) -> Column:
    """Walk a ring: keep the first vertex and each vertex more than ``tol`` from the last kept one.

    The last vertex is always kept; if it lies within ``tol`` of the last kept vertex, it
    replaces that vertex unless that one is the first.
    """
    def walk(r: Column) -> Column:
        n = F.size(r)
        first = F.slice(r, 1, 1)
        middle = F.slice(r, 2, F.greatest(n - F.lit(2), F.lit(0)))
        kept = F.aggregate(middle, first, lambda acc, v: let(F.element_at(acc, -1), lambda prev: F.when(
            dist2d(prev, v) > F.lit(tol), F.concat(acc, F.array(v))).otherwise(acc)))

        def close(acc: Column) -> Column:
            last = F.element_at(r, -1)
            near = dist2d(F.element_at(acc, -1), last) <= F.lit(tol)
            replace = near & (F.size(acc) > F.lit(1))
            return (F.when(replace, F.concat(F.slice(acc, 1, F.size(acc) - F.lit(1)), F.array(last)))
                    .otherwise(F.concat(acc, F.array(last))))

        return F.when(n <= F.lit(1), r).otherwise(let(kept, close))
    return let(ring, walk)


def drop_repeated_vertices(geom, tol: float = REPEAT_TOLERANCE) -> Column:
    """Apply :func:`drop_repeated_ring` to every ring of a geometry."""
    def body(g: Column) -> Column:
        parts = F.transform(g.getField("parts"), lambda part: F.transform(
            part, lambda ring: drop_repeated_ring(ring, tol)))
        return F.when(g.isNull(), F.lit(None)).otherwise(g.withField("parts", parts))
    return let(_col(geom), body)


def vertex_count(geom) -> Column:
    return F.size(vertices(geom))


def point_wkt(geom, decimals: int = 3) -> Column:
    """``POINT(x y)`` of the first vertex, fixed decimals; null geometry gives null."""
    v = first_vertex(geom)
    return F.format_string(f"POINT(%.{decimals}f %.{decimals}f)", v.getField("x"), v.getField("y"))


def line_wkt(geom, decimals: int = 3) -> Column:
    """``LINESTRING(x y, ...)`` over all vertices; null geometry gives null."""
    pts = F.transform(vertices(geom), lambda v: F.format_string(
        f"%.{decimals}f %.{decimals}f", v.getField("x"), v.getField("y")))
    return F.when(_col(geom).isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("LINESTRING("), F.array_join(pts, ", "), F.lit(")")))


def cumulative_lengths(ring: Column) -> Column:
    """Distance along the ring at each vertex: ``[0, d1, d1 + d2, ...]``."""
    return let(consecutive_pairs(ring, dist2d), lambda seg: F.transform(
        ring, lambda v, i: F.aggregate(F.slice(seg, 1, i), F.lit(0.0), lambda acc, d: acc + d)))


def _point_at(ring: Column, cum: Column, d: Column) -> Column:
    """The point at distance ``d`` along the ring (linear between vertices, z interpolated)."""
    n = F.size(ring)
    # 1-based index of the segment start: the last vertex with cum <= d, below n.
    j = F.least(F.greatest(F.size(F.filter(cum, lambda c: c <= d)), F.lit(1)), F.greatest(n - F.lit(1), F.lit(1)))

    def at(j: Column) -> Column:
        k = F.least(j + F.lit(1), n)
        seg = F.struct(F.element_at(ring, j).alias("a"), F.element_at(ring, k).alias("b"),
                       F.element_at(cum, j).alias("ca"), F.element_at(cum, k).alias("cb"))

        def point(s: Column) -> Column:
            a, b, ca, cb = s.getField("a"), s.getField("b"), s.getField("ca"), s.getField("cb")
            t = F.when(cb > ca, (d - ca) / (cb - ca)).otherwise(F.lit(0.0))
            return F.struct(
                (a.getField("x") + t * (b.getField("x") - a.getField("x"))).alias("x"),
                (a.getField("y") + t * (b.getField("y") - a.getField("y"))).alias("y"),
                (a.getField("z") + t * (b.getField("z") - a.getField("z"))).alias("z"),
                F.lit(False).alias("arc"))
        return let(seg, point)
    return let(j, at)


def line_substring(geom, start_fraction, end_fraction) -> Column:
    """The part of a line between two fractions of its 2D length (arcs taken as segments).

    Vertices strictly inside the range are kept; the two ends are interpolated.
    """
    f0, f1 = _col(start_fraction), _col(end_fraction)

    def cut(g: Column) -> Column:
        def on_ring(ring: Column) -> Column:
            def with_cum(cum: Column) -> Column:
                total = F.element_at(cum, -1)
                d0, d1 = f0 * total, f1 * total
                inner = F.transform(
                    F.filter(F.arrays_zip(ring.alias("v"), cum.alias("c")),
                             lambda p: (p.getField("c") > d0) & (p.getField("c") < d1)),
                    lambda p: p.getField("v").withField("arc", F.lit(False)))
                line = F.concat(F.array(_point_at(ring, cum, d0)), inner, F.array(_point_at(ring, cum, d1)))
                return g.withField("parts", F.array(F.array(line)))
            return F.when(g.isNull() | F.coalesce(F.size(ring) < F.lit(2), F.lit(True)), g).otherwise(
                let(cumulative_lengths(ring), with_cum))
        return let(F.try_element_at(rings(g), F.lit(1)), on_ring)
    return let(_col(geom), cut)


def arc_to_segments(ring: Column, deviation: float = ARC_DEVIATION) -> Column:
    """Replace each circular arc (start, marked middle, end) by straight segments that stay within
    ``deviation`` of it.

    The circle through the three points is computed from the arc's start as origin, since national
    coordinates are too large for their squares to keep millimetres. Its radius and the angle swept
    give the number of segments. Collinear arcs stay straight.
    """
    n = F.size(ring)
    two_pi = F.lit(2 * math.pi)

    def expand(v: Column, i: Column) -> Column:
        # i is 0-based; an arc middle vertex at i sits between i-1 and i+1.
        start = F.element_at(ring, F.greatest(i, F.lit(1)))
        end = F.element_at(ring, F.least(i + F.lit(2), n))
        is_mid = F.coalesce(v.getField("arc"), F.lit(False)) & (i > F.lit(0)) & (i < n - F.lit(1))
        x0, y0 = start.getField("x"), start.getField("y")
        bx, by = v.getField("x") - x0, v.getField("y") - y0
        cx, cy = end.getField("x") - x0, end.getField("y") - y0
        d = F.lit(2.0) * (bx * cy - by * cx)

        def on_circle(centre: Column) -> Column:
            ux, uy = centre.getField("x"), centre.getField("y")
            r = F.hypot(ux, uy)
            t0 = F.atan2(-uy, -ux)
            # Sweep from start to end that passes the middle point.
            to_mid = F.pmod(F.atan2(by - uy, bx - ux) - t0, two_pi)
            to_end = F.pmod(F.atan2(cy - uy, cx - ux) - t0, two_pi)
            sweep = F.when(to_mid <= to_end, to_end).otherwise(to_end - two_pi)
            # A chord of angle a lies r * (1 - cos(a / 2)) from its arc.
            step = F.lit(2.0) * F.acos(F.greatest(F.lit(1.0) - F.lit(deviation) / r, F.lit(0.0)))
            return let(F.greatest(F.ceil(F.abs(sweep) / step).cast("int"), F.lit(2)), lambda steps: F.transform(
                F.sequence(F.lit(1), steps - F.lit(1)), lambda k: F.struct(
                    (x0 + ux + r * F.cos(t0 + sweep * k / steps)).alias("x"),
                    (y0 + uy + r * F.sin(t0 + sweep * k / steps)).alias("y"),
                    v.getField("z").alias("z"), F.lit(False).alias("arc"))))

        b2, c2 = bx * bx + by * by, cx * cx + cy * cy
        # A zero divisor only occurs where the arc is left straight.
        safe = F.when(d == F.lit(0.0), F.lit(1.0)).otherwise(d)
        centre = F.struct(((cy * b2 - by * c2) / safe).alias("x"), ((bx * c2 - cx * b2) / safe).alias("y"))
        straight = F.array(v.withField("arc", F.lit(False)))
        return F.when(is_mid & (F.abs(d) > F.lit(1e-9)), let(centre, on_circle)).otherwise(straight)

    return F.flatten(F.transform(ring, expand))


def curve_to_line(geom, deviation: float = ARC_DEVIATION) -> Column:
    """Approximate every circular arc of every ring by straight segments, to within ``deviation``."""
    g = _col(geom)
    parts = F.transform(g.getField("parts"), lambda part: F.transform(part, lambda ring: arc_to_segments(ring, deviation)))
    return F.when(g.isNull(), F.lit(None)).otherwise(g.withField("parts", parts))


def has_arcs(geom) -> Column:
    return F.coalesce(F.exists(vertices(geom), lambda v: F.coalesce(v.getField("arc"), F.lit(False))), F.lit(False))
