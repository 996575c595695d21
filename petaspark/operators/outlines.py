"""Polygons merged into the outline of their group, such as villages into districts.

Neighbours share their border edges exactly, once in each direction if all rings turn the same way.
What remains after such pairs cancel is the outline.  Cancelling is an aggregation over edges; only
the outline of a group, far shorter than its polygons' borders, is linked into rings by one task.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.functions import geometry as G

Point = tuple[float, float]


def outline_edges(polygons: DataFrame, group: str) -> DataFrame:
    """``group, ax, ay, bx, by``: the directed edges that no ring of the group runs in the opposite direction.

    Shells are taken counter-clockwise and holes clockwise, so the inside lies to the left of every edge.
    """
    def turned(part):
        return F.transform(part, lambda ring, k: F.when((G.ring_signed_area(ring) > 0) == (k == 0), ring).otherwise(F.reverse(ring)))

    rings = polygons.select(group, F.explode(F.flatten(F.transform("geometry", turned))).alias("ring"))
    edges = rings.select(group, F.inline(G.ring_edges(F.col("ring")))).where("ax != bx or ay != by")
    forward = F.struct("ax", "ay") < F.struct("bx", "by")
    ends = [F.when(forward, F.col(a)).otherwise(F.col(b)).alias(name)
            for a, b, name in (("ax", "bx", "cx"), ("ay", "by", "cy"), ("bx", "ax", "dx"), ("by", "ay", "dy"))]
    once = (edges.select(group, *ends, forward.alias("forward")).groupBy(group, "cx", "cy", "dx", "dy")
            .agg(F.bool_or("forward").alias("there"), F.bool_or(~F.col("forward")).alias("back")).where("there != back"))
    return once.select(group, *(F.when(F.col("there"), F.col(a)).otherwise(F.col(b)).alias(name)
                                for a, b, name in (("cx", "dx", "ax"), ("cy", "dy", "ay"), ("dx", "cx", "bx"), ("dy", "cy", "by"))))


def link_rings(edges: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Closed rings of all edges, none of which passes a vertex twice.

    Where rings touch, the walk turns left as sharply as it can, so rings don't cross.  Edges of polygons that overlap may
    lead nowhere; these are left out.
    """
    leaving: dict[Point, list[Point]] = defaultdict(list)
    for a, b in edges:
        leaving[a].append(b)

    def left_turn(before: Point, at: Point, after: Point) -> float:
        back = math.atan2(before[1] - at[1], before[0] - at[0])
        return (back - math.atan2(after[1] - at[1], after[0] - at[0])) % (2 * math.pi)

    rings = []
    for start in list(leaving):
        while leaving[start]:
            path, places = [start], {start: 0}
            while leaving[path[-1]]:
                at = path[-1]
                after = leaving[at][0] if len(path) == 1 else min(leaving[at], key=lambda p: left_turn(path[-2], at, p))
                leaving[at].remove(after)
                if after in places:
                    first = places[after]
                    rings.append([*path[first:], after])
                    for vertex in path[first + 1:]:
                        del places[vertex]
                    del path[first + 1:]
                else:
                    places[after] = len(path)
                    path.append(after)
                if len(path) == 1:
                    break
    return rings


def signed_area(ring: list[Point]) -> float:
    """Shoelace area around the first vertex, positive for counter-clockwise rings."""
    points = np.array(ring) - ring[0]
    x, y = points[:, 0], points[:, 1]
    return float(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]) / 2)


def contains(ring: list[Point], x: float, y: float) -> bool:
    points = np.array(ring)
    (ax, ay), (bx, by) = points[:-1].T, points[1:].T
    crossed = (ay > y) != (by > y)
    return bool(np.sum(x < (bx - ax)[crossed] * (y - ay[crossed]) / (by - ay)[crossed] + ax[crossed]) % 2)


def nest_rings(rings: list[list[Point]]) -> list[list[list[Point]]]:
    """Parts of a shell and its holes; a hole belongs to the smallest shell around it."""
    areas = [signed_area(ring) for ring in rings]
    parts = {k: [rings[k]] for k in sorted(range(len(rings)), key=areas.__getitem__) if areas[k] > 0}
    for ring, area in zip(rings, areas):
        if area <= 0:
            (ax, ay), (bx, by) = ring[:2]
            around = next((k for k in parts if areas[k] > -area and contains(rings[k], (ax + bx) / 2, (ay + by) / 2)), None)
            if around is not None:
                parts[around].append(ring)
    return list(parts.values())


def merged_outlines(polygons: DataFrame, group: str) -> DataFrame:
    """``group, geometry, area`` of all ``polygons(group, geometry)`` with the same non-null group.

    Polygons equal in shape count once, islands become parts, and gaps become holes.  Groups whose polygons partly
    overlap have some outline, possibly without parts.
    """
    group_type = polygons.schema[group].dataType.simpleString()

    def link(edges: pa.Table) -> pa.Table:
        ax, ay, bx, by = (edges[name].to_pylist() for name in ("ax", "ay", "bx", "by"))
        parts = nest_rings(link_rings(sorted(zip(zip(ax, ay), zip(bx, by)))))
        area = sum(signed_area(ring) for part in parts for ring in part)
        geometry = pa.array([[[[list(p) for p in ring] for ring in part] for part in parts]], pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))
        return pa.table({group: edges[group][:1], "geometry": geometry, "area": pa.array([float(area)])})

    edges = outline_edges(polygons.where(F.col(group).isNotNull()), group)
    return edges.groupBy(group).applyInArrow(link, f"{group} {group_type}, geometry array<array<array<array<double>>>>, area double")
