"""Operators on small frames built here: joins, lookups, ids, sampling, components, publishing."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from petaspark.operators import spatial as SP
from petaspark.operators.graph import LEAST_TASKS, connected_components, star_forest
from petaspark.operators.reports import join_report_volunteer, join_volunteer_org
from petaspark.operators.geocode import usable_replies
from petaspark.schema import ACTIVITY_SCHEMA, TARGET_SCHEMA

GEOM = "array<array<array<array<double>>>>"


def square(x0, y0, size=1.0):
    return [[[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]]


def villages_df(spark, feats):
    rows = [(pos, f"c{pos}", f"V{pos}", "d", "D", "r", "R", "p", "P", geom) for pos, geom in feats]
    return spark.createDataFrame(rows, "feature_pos long, kdepum string, wadmkd string, kdcpum string, "
                                       f"wadmkc string, kdpkab string, wadmkk string, kdppum string, "
                                       f"wadmpr string, geometry {GEOM}")


def test_join_report_volunteer_drops_name_without_organisation(spark):
    rel = spark.createDataFrame([(1, 10, "Ani"), (2, 99, "Budi"), (3, None, "Cici")],
                                "id_relawan long, id_organisasi long, nama_lengkap string")
    org = spark.createDataFrame([(10, "Org A")], "id_organisasi long, nama_organisasi string")
    lap = spark.createDataFrame([(100, 1), (101, 2), (102, 3), (103, None), (104, 7)],
                                "id_laporan long, id_relawan long")
    out = {r["id_laporan"]: (r["nama_lengkap"], r["nama_organisasi"])
           for r in join_report_volunteer(lap, join_volunteer_org(rel, org)).collect()}
    assert out == {100: ("Ani", "Org A"), 101: (None, None), 102: (None, None), 103: (None, None),
                   104: (None, None)}


def test_locate_first_match_edges_holes_and_sea(spark):
    with_hole = [square(0.0, 0.0, 2.0)[0], [[0.5, 0.5], [0.5, 1.5], [1.5, 1.5], [1.5, 0.5], [0.5, 0.5]]]
    feats = [(5, [with_hole]), (3, [square(2.0, 0.0, 2.0)]), (9, [square(3.0, 0.0, 1.0)]),
             (1, [[[[6.0, 0.0], [7.0, 0.0], [8.0, 0.0], [6.0, 0.0]]]])]
    villages = villages_df(spark, feats)
    pts = spark.createDataFrame([(1, 0.25, 0.25), (2, 1.0, 1.0), (3, 2.0, 1.0), (4, 3.5, 0.5),
                                 (5, 10.0, 10.0), (6, None, None), (7, 7.0, 0.0), (8, 2.5, 1.5)],
                                "id long, lon double, lat double")
    out = {r["id"]: r["feature_pos"] for r in
           SP.locate_points(pts, SP.village_features(villages), cell_size=0.7).collect()}
    assert out == {1: 5, 2: None, 3: None, 4: 3, 5: None, 6: None, 7: None, 8: 3}
    pairs = sorted(tuple(r) for r in SP.points_inside(pts, SP.village_features(villages), cell_size=0.7)
                   .select("id", "feature_pos").collect())
    assert pairs == [(1, 5), (4, 3), (4, 9), (8, 3)]


def test_locate_matches_brute_force_for_any_cell_size(spark):
    rnd = random.Random(3)
    feats = [(i, [square(rnd.uniform(0, 4), rnd.uniform(0, 4), rnd.uniform(0.2, 2))]) for i in range(30)]
    villages = villages_df(spark, feats)
    pts = [(i, rnd.uniform(-1, 7), rnd.uniform(-1, 7)) for i in range(400)]
    expected = {}
    for i, x, y in pts:
        inside = [pos for pos, g in feats
                  if g[0][0][0][0] < x < g[0][0][2][0] and g[0][0][0][1] < y < g[0][0][2][1]]
        expected[i] = min(inside) if inside else None
    df = spark.createDataFrame(pts, "id long, lon double, lat double")
    for cell in (0.1, 0.5, 3.0):
        got = {r["id"]: r["feature_pos"] for r in
               SP.locate_points(df, SP.village_features(villages), cell_size=cell).collect()}
        assert got == expected
    got = {r["id"]: r["feature_pos"] for r in
           SP.locate_points(df.repartition(7), SP.village_features(villages), broadcast_limit=0).collect()}
    assert got == expected


def test_sampling_is_inside_deterministic_and_uniform(spark):
    l_shape = [[[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]
    island = square(5.0, 5.0, 1.0)
    flat = [[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 0.0]]]
    rows = [(i, 1, [l_shape, island]) for i in range(3000)] + [(0, 2, [flat])]
    df = spark.createDataFrame(rows, f"sheet_row long, area_pos long, geometry {GEOM}")
    out = SP.sample_point_in_geometry(df, ["sheet_row", "area_pos"], seed=5)
    first = sorted((r.sheet_row, r.area_pos, r.lon, r.lat, r.ok) for r in out.collect())
    again = sorted((r.sheet_row, r.area_pos, r.lon, r.lat, r.ok) for r in
                   SP.sample_point_in_geometry(df.repartition(5), ["sheet_row", "area_pos"], seed=5).collect())
    assert first == again
    flat_row = [r for r in first if r[1] == 2][0]
    assert flat_row[4] is False and flat_row[2] is None
    pts = [(r[2], r[3]) for r in first if r[1] == 1]
    assert all(r[4] for r in first if r[1] == 1)
    cells = {}
    for x, y in pts:
        if x >= 5:
            key = "island"
            assert 5 < x < 6 and 5 < y < 6
        else:
            assert 0 < x < 2 and 0 < y < 2 and not (x >= 1 and y >= 1)
            key = (int(x * 2), int(y * 2))
        cells[key] = cells.get(key, 0) + 1
    # Area 4 in total: 12 half-unit cells of the L (0.25 each) and the unit island.
    expected = {k: len(pts) * (1.0 if k == "island" else 0.25) / 4.0 for k in cells}
    assert len(cells) == 13
    chi2 = sum((cells[k] - expected[k]) ** 2 / expected[k] for k in cells)
    assert chi2 < 26.2  # 1% critical value for 12 degrees of freedom


def test_sampling_layout_per_polygon_matches_per_row(spark):
    holed = [square(0.0, 0.0, 4.0)[0], square(1.0, 1.0, 2.0)[0]]
    parts = [holed, square(10.0, 0.0, 0.5)[0:1], square(20.0, 0.0, 1.0)[0:1]]
    empty_part = [[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]]
    polygons = spark.createDataFrame([(1, parts), (2, [empty_part]), (3, [])],
                                     f"area_pos long, geometry {GEOM}")
    rows = spark.createDataFrame([(i, 1 + i % 3) for i in range(600)], "sheet_row long, area_pos long")
    per_row = SP.sample_point_in_geometry(rows.join(polygons, "area_pos"), ["sheet_row", "area_pos"], 3)
    laid_out = SP.with_sampling_layout(polygons)
    assert SP.SAMPLING_LAYOUT in laid_out.columns
    per_polygon = SP.sample_point_in_geometry(rows.join(laid_out, "area_pos"), ["sheet_row", "area_pos"], 3)
    assert SP.SAMPLING_LAYOUT not in per_polygon.columns
    key = ["sheet_row", "area_pos", "lon", "lat", "ok"]
    a = sorted(tuple(r) for r in per_row.select(key).collect())
    assert a == sorted(tuple(r) for r in per_polygon.select(key).collect())
    assert all(ok for _, pos, _, _, ok in a if pos == 1)
    assert not any(ok for _, pos, _, _, ok in a if pos != 1)
    # No draw lands in the hole of the first part.
    assert not any(1 <= x <= 3 and 1 <= y <= 3 for _, pos, x, y, _ in a if pos == 1)


def test_connected_components_against_brute_force(spark):
    rnd = random.Random(9)
    nodes = list(range(60))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: r.component for r in out.collect()} == expected


def test_chains_and_hubs_become_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(50, 90)] + [(100, 100)]
    out = {r.id: r.root for r in star_forest(spark.createDataFrame(chain + hub, "src long, dst long")).collect()}
    assert out == {i: 0 for i in range(1, 41)} | {i: 50 for i in [*range(51, 90), 100]}


def test_edges_to_unknown_nodes_connect_nothing(spark):
    edges = spark.createDataFrame([(1, 9), (9, 2), (2, 3)], "src long, dst long")
    out = connected_components(spark.createDataFrame([(1,), (2,), (3,)], "id long"), edges)
    assert {r.id: r.component for r in out.collect()} == {1: 1, 2: 2, 3: 2}


def test_few_edges_get_few_tasks(spark):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        stars = star_forest(spark.createDataFrame([(i, i + 1) for i in range(30)], "src long, dst long"))
        assert stars.rdd.getNumPartitions() <= LEAST_TASKS
        assert {(r.id, r.root) for r in stars.collect()} == {(i, 0) for i in range(1, 31)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _rows(spark, n, code="11"):
    data = [(f"1{i:014d}", code, "Team Jangkar") for i in range(n)]
    return spark.createDataFrame(data, "activity_id string, province_code string, source string")


def test_points_in_polygons_of_thousands_of_vertices(spark):
    rng = random.Random(11)

    def star(x, y, radius, n, turn=1):
        """A ragged ring around (x, y)."""
        ring = [[x + radius * rng.uniform(0.6, 1) * math.cos(turn * 2 * math.pi * k / n), y + radius * rng.uniform(0.6, 1) * math.sin(turn * 2 * math.pi * k / n)]
                for k in range(n)]
        return [*ring, ring[0]]
    shapes = [[[star(0.1, 0.1, 0.9, 4000), star(0.1, 0.1, 0.3, 3000, -1)]], [[star(0.6, 0.4, 0.5, 50)], [star(-2, 0, 0.01, 2000)]],
              [[[[-5.0, -5.0], [5.0, -5.0], [5.0, 5.0], [-5.0, 5.0], [-5.0, -5.0]]]]]
    villages = spark.createDataFrame([(i, g, *["a"] * 8) for i, g in enumerate(shapes)], "feature_pos long, geometry array<array<array<array<double>>>>, "
                                     + ", ".join(f"{name} string" for name, _ in SP.VILLAGE_ATTRIBUTES))
    features = SP.village_features(villages)
    points = [(rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 1.5)) for _ in range(3000)]
    points += [(rng.uniform(-2.01, -1.99), rng.uniform(-0.01, 0.01)) for _ in range(500)] + [(0.25 * i, 0.25 * j) for i in range(-8, 8) for j in range(-8, 8)]
    points += [tuple(v) for v in shapes[0][0][0][:50]] + [(5.0, 1.0), (6.0, 1.0)]
    table = spark.createDataFrame(points, "lon double, lat double")

    def inside(ring, x, y):
        return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in zip(ring, ring[1:])) % 2 == 1

    vertices = {tuple(v) for g in shapes for part in g for ring in part for v in ring}
    expected = {(x, y, k) for x, y in points if (x, y) not in vertices and abs(x) < 5
                for k, g in enumerate(shapes) if any(inside(part[0], x, y) and not any(inside(h, x, y) for h in part[1:]) for part in g)}
    found = {tuple(r) for r in SP.points_inside(table, features).collect()}
    assert {f for f in found if f[:2] not in vertices} == expected
    assert not {f for f in found if f[:2] in vertices and f[2] == 0}
    index = SP.cell_index(features, [], SP.DEFAULT_CELL_SIZE)
    squares = index.select(F.inline("candidates")).select("side", F.explode("squares").alias("edges"))
    assert squares.agg(F.max("side")).first()[0] >= 4
    assert squares.agg(F.max(F.size(F.flatten(F.flatten("edges"))))).first()[0] < 700
