"""Outlines of merged polygons: islands, holes, touching rings, either direction, repeated features."""

import random

from petaspark import jobs
from petaspark.operators.outlines import merged_outlines


def cell(x, y, clockwise=False):
    ring = [[float(x), float(y)], [x + 1.0, float(y)], [x + 1.0, y + 1.0], [float(x), y + 1.0], [float(x), float(y)]]
    return ring[::-1] if clockwise else ring


def edges_of(geometry):
    return [(tuple(a), tuple(b)) for part in geometry for ring in part for a, b in zip(ring, ring[1:])]


def area_of(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def check(row, polygons):
    """The outline has exactly the edges that don't cancel, in closed rings: shells first, then their holes."""
    edges = set()
    for geometry in polygons:
        for part in geometry:
            for k, ring in enumerate(part):
                edges.update(edges_of([[ring if (area_of(ring) > 0) == (k == 0) else ring[::-1]]]))
    outline = {(a, b) for a, b in edges if a != b and (b, a) not in edges}
    found = edges_of(row.geometry)
    assert set(found) == outline and len(found) == len(outline)
    for part in row.geometry:
        assert all(ring[0] == ring[-1] and len({tuple(v) for v in ring[1:]}) == len(ring) - 1 for ring in part)
        assert [area_of(ring) > 0 for ring in part] == [True] + [False] * (len(part) - 1)
    assert abs(row.area - sum(area_of(ring) for part in row.geometry for ring in part)) < 1e-6


def test_outlines_of_random_cells(spark):
    rng, groups = random.Random(5), {}
    for group in range(20):
        cells = [(x, y) for x in range(7) for y in range(7) if rng.random() < 0.6]
        groups[group] = [[[cell(x, y, rng.random() < 0.5)]] for x, y in [*cells, *cells[:3]]]
    # A lake with an island that belongs to the same group, and one that doesn't.
    shore = [[0.0, 0.0], [9.0, 0.0], [9.0, 9.0], [0.0, 9.0], [0.0, 0.0]]
    groups[20] = [[[shore, cell(2, 2), [[4.0, 4.0], [8.0, 4.0], [8.0, 8.0], [4.0, 8.0], [4.0, 4.0]]]], [[cell(2, 2)]], [[cell(5, 5)]]]
    rows = [(g, p) for g, polygons in groups.items() for p in polygons] + [(None, groups[20][0])]
    found = merged_outlines(spark.createDataFrame(rows, "region long, geometry array<array<array<array<double>>>>"), "region").collect()
    assert {r.region for r in found} == set(groups)
    for row in found:
        check(row, groups[row.region])
    lake = next(r for r in found if r.region == 20)
    assert lake.area == 81 - 16 + 1 and sorted(map(len, lake.geometry)) == [1, 2]


def test_district_outlines_cover_their_villages(spark, sf0001):
    prepared = jobs.boundary_layer_prepare(spark, sf0001).where("level = 'village' and valid and district_code is not null").collect()
    rows = jobs.district_outlines(spark, sf0001).collect()
    assert {r.district_code for r in rows} == {r.district_code for r in prepared}
    for row in rows:
        members = [r for r in prepared if r.district_code == row.district_code]
        assert row.n_villages == len({r.village_code for r in members} - {None})
        assert row.area > 0
        if len(members) == row.n_villages:
            total = sum(abs(area_of(ring)) * (1 if k == 0 else -1) for r in members for part in r.geometry for k, ring in enumerate(part))
            assert row.area <= total + 1e-6
