"""Planar geometry on the nested-array layout, as native higher-order Column expressions.

A geometry is ``array<array<array<array<double>>>>``: parts, each a list of rings (the first ring
is the shell, later rings are holes), each a list of ``[lon, lat]`` vertices.  Rings may or may
not repeat their first vertex at the end: edges wrap around, so a closing vertex only adds a
zero-length edge, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _x(v: Column) -> Column:
    return F.get(v, 0)


def _y(v: Column) -> Column:
    return F.get(v, 1)


def _next(ring: Column, i: Column) -> Column:
    return F.get(ring, (i + 1) % F.size(ring))


def _ring_sum(ring: Column, term) -> Column:
    """Sum of ``term(a, b)`` over the edges (a, b) of a ring."""
    return F.aggregate(F.transform(ring, lambda a, i: term(a, _next(ring, i))), F.lit(0.0),
                       lambda acc, v: acc + v)


def ring_edges(ring: Column) -> Column:
    """``array<struct<ax, ay, bx, by>>``: each edge of a ring, wrapping from the last vertex."""
    return F.transform(ring, lambda a, i: F.struct(
        _x(a).alias("ax"), _y(a).alias("ay"),
        _x(_next(ring, i)).alias("bx"), _y(_next(ring, i)).alias("by")))


def geometry_edges(geom: Column) -> Column:
    """Edges per ring per part; built once per polygon so containment tests need no indexing."""
    return F.transform(geom, lambda part: F.transform(part, ring_edges))


def edges_cross(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd test: does a ray from (x, y) towards +x cross the ring an odd number of times?"""
    def crossing(e):
        straddles = (e["ay"] > y) != (e["by"] > y)
        x_at = (e["bx"] - e["ax"]) * (y - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return straddles & (x < x_at)
    return (F.size(F.filter(edges, crossing)) % 2) == 1


def edges_touch(edges: Column, x: Column, y: Column) -> Column:
    """Is (x, y) on some edge (collinear and inside the edge's box)?"""
    def on_edge(e):
        cross = (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])
        return ((cross == 0)
                & (x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
                & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"])))
    return F.exists(edges, on_edge)


def part_edges_inside(part_edges: Column, x: Column, y: Column) -> Column:
    """Inside the shell (first ring) and inside none of the holes; edges are not checked here."""
    holes = F.slice(part_edges, 2, F.size(part_edges))
    return edges_cross(F.get(part_edges, 0), x, y) & ~F.exists(holes, lambda r: edges_cross(r, x, y))


def edges_touch_any(geom_edges: Column, x: Column, y: Column) -> Column:
    return F.exists(geom_edges, lambda part: F.exists(part, lambda r: edges_touch(r, x, y)))


def edges_contain(geom_edges: Column, x: Column, y: Column) -> Column:
    """Strict containment on the edge layout.  The inside test runs first and is cheap; the
    on-edge test over every ring runs only for points already found inside."""
    inside = F.exists(geom_edges, lambda part: part_edges_inside(part, x, y))
    return F.coalesce(inside & ~edges_touch_any(geom_edges, x, y), F.lit(False))


def ring_crosses(ring: Column, x: Column, y: Column) -> Column:
    return edges_cross(ring_edges(ring), x, y)


def ring_touches(ring: Column, x: Column, y: Column) -> Column:
    return edges_touch(ring_edges(ring), x, y)


def part_contains(part: Column, x: Column, y: Column) -> Column:
    """Strictly inside the shell, inside no hole, on no edge of the part's rings."""
    pe = F.transform(part, ring_edges)
    return F.coalesce(part_edges_inside(pe, x, y)
                      & ~F.exists(pe, lambda r: edges_touch(r, x, y)), F.lit(False))


def geometry_contains(geom: Column, x: Column, y: Column) -> Column:
    """Strict containment: inside some part and on no edge of any ring of any part."""
    return edges_contain(geometry_edges(geom), x, y)


def _coords(geom: Column, axis: int) -> Column:
    return F.transform(F.flatten(F.flatten(geom)), lambda v: F.get(v, axis))


def bounds(geom: Column) -> Column:
    """``struct(min_lon, min_lat, max_lon, max_lat)`` over all vertices; empty gives nulls."""
    xs, ys = _coords(geom, 0), _coords(geom, 1)
    return F.struct(F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
                    F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area; positive for counter-clockwise rings."""
    return _ring_sum(ring, lambda a, b: _x(a) * _y(b) - _x(b) * _y(a)) / 2


def part_area(part: Column) -> Column:
    """Shell area minus hole areas, whatever the rings' orientation."""
    return F.aggregate(
        F.transform(part, lambda ring, j: F.when(j == 0, F.abs(ring_signed_area(ring)))
                    .otherwise(-F.abs(ring_signed_area(ring)))),
        F.lit(0.0), lambda acc, v: acc + v)


def geometry_area(geom: Column) -> Column:
    return F.aggregate(F.transform(geom, part_area), F.lit(0.0), lambda acc, v: acc + v)


def _ring_moment(ring: Column, axis: int) -> Column:
    """Sum of (a_axis + b_axis) * cross(a, b) over edges: 6 * signed area * centroid coordinate."""
    return _ring_sum(ring, lambda a, b: (F.get(a, axis) + F.get(b, axis))
                     * (_x(a) * _y(b) - _x(b) * _y(a)))


def centroid(geom: Column) -> Column:
    """Area-weighted centroid ``struct(lon, lat, area)``; shells weigh positive, holes negative.

    A ring's weighted centroid is ``sign * |A| * M / (6 A) = sign * signum(A) * M / 6``, which
    needs no division by a zero area.  Zero total area gives null coordinates.
    """
    def weighted(axis):
        def per_ring(part):
            return F.transform(
                part, lambda ring, j: F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
                * F.signum(ring_signed_area(ring)) * _ring_moment(ring, axis) / 6)
        return F.aggregate(F.flatten(F.transform(geom, per_ring)), F.lit(0.0),
                           lambda acc, v: acc + v)
    area = geometry_area(geom)
    ok = area != 0
    return F.struct(F.when(ok, weighted(0) / area).alias("lon"),
                    F.when(ok, weighted(1) / area).alias("lat"),
                    area.alias("area"))


def geometry_valid(geom: Column) -> Column:
    """Non-zero area, every ring has four or more vertices and ends on its first vertex."""
    rings = F.flatten(geom)
    bad_ring = F.exists(rings, lambda r: (F.size(r) < 4) | (F.get(r, 0) != F.get(r, F.size(r) - 1)))
    return F.coalesce((geometry_area(geom) != 0) & ~bad_ring, F.lit(False))


# --- WKT -----------------------------------------------------------------------------------------

def _fixed6(v: Column) -> Column:
    """Plain decimal text with six digits: floor to 1e-9, then round half away from zero."""
    n9 = F.floor(v * F.lit(1e9)).cast("bigint")
    mag = F.floor((F.abs(n9) + 500) / 1000).cast("bigint")
    n6 = F.when(n9 < 0, -mag).otherwise(mag)
    whole = F.floor(F.abs(n6) / 1000000).cast("bigint").cast("string")
    frac = F.lpad((F.abs(n6) % 1000000).cast("string"), 6, "0")
    return F.concat(F.when(n6 < 0, F.lit("-")).otherwise(F.lit("")), whole, F.lit("."), frac)


def points_to_wkt(lon: Column, lat: Column) -> Column:
    """``POINT (lon lat)`` with six fixed decimals; a null coordinate gives null."""
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("POINT ("), _fixed6(lon), F.lit(" "), _fixed6(lat), F.lit(")")))


_NUM = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_POINT = rf"(?i)^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"
_MULTI = r"(?i)^\s*MULTIPOLYGON\s*\(\s*\(\s*\((.*)\)\s*\)\s*\)\s*$"


def wkt_multipolygon_geometry(wkt: Column) -> Column:
    """The nested-array geometry of ``MULTIPOLYGON (((x y, ...), (...)), ((...)))`` text."""
    body = F.regexp_extract(wkt, _MULTI, 1)
    parts = F.split(body, r"\)\s*\)\s*,\s*\(\s*\(")
    return F.transform(parts, lambda p: F.transform(
        F.split(p, r"\)\s*,\s*\("), lambda ring: F.transform(
            F.split(ring, r"\s*,\s*"), lambda v: F.transform(
                F.split(F.regexp_replace(v, r"^\s+|\s+$", ""), r"\s+"),
                lambda c: F.when(c.rlike(f"^{_NUM}$"), c.try_cast("double"))))))


def wkt_to_coords(wkt: Column) -> Column:
    """``struct(lon, lat)`` from POINT text, or a MULTIPOLYGON's centroid; other text gives nulls."""
    is_point = wkt.rlike(_POINT)
    is_multi = wkt.rlike(_MULTI)
    geom = wkt_multipolygon_geometry(wkt)
    well_formed = ~F.exists(F.flatten(F.flatten(geom)),
                            lambda v: (F.size(v) != 2) | F.exists(v, lambda c: c.isNull()))
    c = centroid(geom)
    multi_ok = is_multi & well_formed
    lon = (F.when(is_point, F.regexp_extract(wkt, _POINT, 1).try_cast("double"))
           .when(multi_ok, c["lon"]))
    lat = (F.when(is_point, F.regexp_extract(wkt, _POINT, 2).try_cast("double"))
           .when(multi_ok, c["lat"]))
    return F.struct(lon.alias("lon"), lat.alias("lat"))
