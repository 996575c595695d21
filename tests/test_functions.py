"""Column functions on small rows built here, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from petaspark.functions import geometry as G
from petaspark.functions.classify import classify_keywords, decode_candidate, override_category
from petaspark.functions.coords import parse_coordinates
from petaspark.functions.temporal import (epoch_ms_to_local_text, parse_activity_ts,
                                          truncate_to_second, week_of_month_label)


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, fn, values, kind="string"):
    return [r[0] for r in one_col(spark, values, kind).select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("text,lat,lon,reason", [
    ("-6.2, 106.8", -6.2, 106.8, None),
    ("-6,2,106,8", -6.2, 106.8, None),
    ("0,0", 0.0, 0.0, None),
    ("  -1.5,100  ", -1.5, 100.0, None),
    ("", None, None, "empty"),
    ("   ", None, None, "empty"),
    ("abc,1", None, None, "number"),
    ("nan,1", None, None, "number"),
    ("nan,nan", None, None, "number"),
    ("1e3,1", None, None, "number"),
    ("91,0", None, None, "range"),
    ("0,-180.5", None, None, "range"),
    ("3.4 101.6", None, None, "parts"),
    ("1,2,3", None, None, "parts"),
    ("1,2,", None, None, "parts"),
    ("116.38,-10.73", None, None, "range"),
    ("-10.73,116.38", -10.73, 116.38, None),
    ("-6 , 2 , 106 , 8", -6.2, 106.8, None),
    ("\t-6.2\t,\x1c106.8\x1f", -6.2, 106.8, None),
    ("+1,-2", 1.0, -2.0, None),
    ("-6,-2,106,8", None, None, "number"),
    ("6,2.5,106,8", None, None, "number"),
    ("1.,2", None, None, "number"),
    (".5,2", None, None, "number"),
    ("1 .5,2", None, None, "number"),
    (",", None, None, "number"),
    (",,,", None, None, "number"),
    ("1,2,3,4,5", None, None, "parts"),
    (None, None, None, "empty"),
])
def test_parse_coordinates(spark, text, lat, lon, reason):
    row = one_col(spark, [text]).select(parse_coordinates(F.col("v")).alias("p")).first()["p"]
    assert (row["lat"], row["lon"], row["reason"], row["ok"]) == (lat, lon, reason, reason is None)


def test_epoch_ms_to_local(spark):
    got = apply(spark, epoch_ms_to_local_text, [1704042000999, 1704041999999, None, -1], "bigint")
    assert got == ["2024-01-01 00:00:00", "2023-12-31 23:59:59", None, "1970-01-01 06:59:59"]


def test_epoch_ms_to_local_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        assert apply(spark, epoch_ms_to_local_text, [1704042000999], "bigint") == ["2024-01-01 00:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_activity_ts(spark):
    got = apply(spark, parse_activity_ts, [
        "2024-01-05 10:11:12", " 2024-01-05 ", "05/01/2024", "05-01-2024 10:11", "2024-02-30",
        "2024-02-30 10:00:00", "45301", None, "2024-1-5", "2024-01-05T10:11:12"])
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5),
                   dt.datetime(2024, 1, 5, 10, 11), None, None, None, None, None, None]


def test_week_of_month(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 7, 8, 28, 29, 31)]
    assert apply(spark, week_of_month_label, days, "timestamp_ntz") == ["01", "01", "02", "04", "05", "05"]


def test_truncate_to_second(spark):
    got = apply(spark, truncate_to_second, [dt.datetime(2024, 1, 1, 10, 0, 0, 999999)], "timestamp_ntz")
    assert got == [dt.datetime(2024, 1, 1, 10, 0, 0)]


def test_decode_candidate(spark):
    assert apply(spark, decode_candidate, [0, 1, 2, 3, 4, None], "int") == [
        None, "Ganjar Pranowo", "Prabowo Subianto", "Anies Baswedan", None, None]


def test_classify_keywords(spark):
    got = apply(spark, classify_keywords, ["Senam dan Doa", "senam", "Deklarasi", None,
                                           "Dukungan Bazar", "Futsal Pelatihan"])
    assert got == ["Kegiatan Keagamaan", None, None, None, "Kegitan Sosial", "Pemberdayaan Masyarakat"]


def test_override_category(spark):
    df = spark.createDataFrame([(7,), (3,), (None,)], "tag int")
    got = [r[0] for r in df.select(override_category(F.col("tag"), F.lit("Aktivitas Relawan"))).collect()]
    assert got == ["Deklarasi", "Aktivitas Relawan", "Aktivitas Relawan"]


@pytest.mark.parametrize("lon,lat,wkt", [
    (106.8, -6.2, "POINT (106.800000 -6.200000)"),
    (0.0078125, 0.0001, "POINT (0.007813 0.000100)"),
    (-0.0078125, -0.0000001, "POINT (-0.007813 0.000000)"),
    (100.0, 0.0, "POINT (100.000000 0.000000)"),
])
def test_points_to_wkt(spark, lon, lat, wkt):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert df.select(G.points_to_wkt(F.col("lon"), F.col("lat"))).first()[0] == wkt


def test_points_to_wkt_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lon double, lat double")
    assert df.select(G.points_to_wkt(F.col("lon"), F.col("lat"))).first()[0] is None


@pytest.mark.parametrize("text,lon,lat", [
    ("POINT (106.8 -6.2)", 106.8, -6.2),
    ("point(1 2)", 1.0, 2.0),
    ("POLYGON ((0 0, 1 0, 1 1, 0 0))", None, None),
    ("POINT (a b)", None, None),
    (None, None, None),
    ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((4 0, 5 0, 5 1, 4 1, 4 0)))", 1.7, 0.9),
])
def test_wkt_to_coords(spark, text, lon, lat):
    row = one_col(spark, [text]).select(G.wkt_to_coords(F.col("v")).alias("c")).first()["c"]
    assert row["lon"] == pytest.approx(lon) if lon is not None else row["lon"] is None
    assert row["lat"] == pytest.approx(lat) if lat is not None else row["lat"] is None


SQUARE = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]
HOLE = [[0.5, 0.5], [0.5, 1.5], [1.5, 1.5], [1.5, 0.5], [0.5, 0.5]]


def test_centroid_with_hole_and_island(spark):
    geom = [SQUARE[:1] + [HOLE], [[[4.0, 0.0], [5.0, 0.0], [5.0, 1.0], [4.0, 1.0], [4.0, 0.0]]]]
    df = spark.createDataFrame([(geom,)], "g array<array<array<array<double>>>>")
    c = df.select(G.centroid(F.col("g")).alias("c")).first()["c"]
    assert c["area"] == pytest.approx(4.0)
    assert c["lon"] == pytest.approx((3 * 1.0 + 1 * 4.5) / 4)
    assert c["lat"] == pytest.approx((3 * 1.0 + 1 * 0.5) / 4)


def test_centroid_zero_area(spark):
    flat = [[[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 0.0]]]]
    df = spark.createDataFrame([(flat,)], "g array<array<array<array<double>>>>")
    c = df.select(G.centroid(F.col("g")).alias("c")).first()["c"]
    assert c["lon"] is None and c["area"] == 0


@pytest.mark.parametrize("x,y,inside", [
    (1.0, 0.25, True), (1.0, 1.0, False), (0.0, 1.0, False), (2.0, 2.0, False), (0.5, 1.0, False),
    (3.0, 1.0, False), (1.75, 1.75, True), (1.0, 0.5, False),
])
def test_contains_shell_hole_edges(spark, x, y, inside):
    geom = [SQUARE[:1] + [HOLE]]
    df = spark.createDataFrame([(geom, x, y)], "g array<array<array<array<double>>>>, x double, y double")
    assert df.select(G.geometry_contains(F.col("g"), F.col("x"), F.col("y"))).first()[0] is inside


def test_contains_does_not_depend_on_ring_rotation(spark):
    rotated = [[[2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0], [2.0, 0.0]]]
    open_ring = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]]]
    rows = [(g, x, y) for g in ([SQUARE], [rotated], [open_ring])
            for x, y in ((1.0, 1.0), (0.0, 1.0), (2.5, 1.0), (1.0, 2.0))]
    df = spark.createDataFrame(rows, "g array<array<array<array<double>>>>, x double, y double")
    got = [r[0] for r in df.select(G.geometry_contains(F.col("g"), F.col("x"), F.col("y"))).collect()]
    assert got == [True, False, False, False] * 3


def test_bounds_and_validity(spark):
    rows = [([SQUARE],), ([],), ([[[[0.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]],)]
    df = spark.createDataFrame(rows, "g array<array<array<array<double>>>>")
    out = df.select(G.bounds(F.col("g")).alias("b"), G.geometry_valid(F.col("g")).alias("v")).collect()
    assert tuple(out[0]["b"]) == (0.0, 0.0, 2.0, 2.0) and out[0]["v"] is True
    assert tuple(out[1]["b"]) == (None, None, None, None) and out[1]["v"] is False
    assert out[2]["v"] is False
