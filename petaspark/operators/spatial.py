"""Point-in-polygon placement with a quadtree of cells, and reproducible sampling inside polygons.

Spark has no containment predicate, so the join is an equi-join on a grid cell followed by an
exact test.  A cell lists the features that reach it, sorted by ``feature_pos``.  A feature with many
border edges in the cell divides it in four, and again, until each square holds few.  A square keeps
only the edges that lie in it, and one edge if the feature covers all of it.  So a test costs a few
edges, however many vertices a polygon has.  The first listed feature that strictly contains the point wins, all in
one projection, so locating needs no aggregation over the points.

The index is broadcast only when its measured size is under a limit; beyond it the equi-join
shuffles both sides on the cell and adaptive execution splits hot cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from petaspark.functions import geometry as G

DEFAULT_CELL_SIZE = 0.25
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
#: Edges of a polygon that a square of a cell should hold at most, and rows of squares at most.
SQUARE_EDGES, MOST_SQUARES = 64, 32
#: Degrees by which cells are widened against rounding, and a longitude east of everything.
MARGIN, FAR_EAST = 1e-9, 1e6

# Village layer attributes and the activity columns they fill.
VILLAGE_ATTRIBUTES = [
    ("kdppum", "province_code"), ("kdpkab", "regency_code"), ("kdcpum", "district_code"),
    ("kdepum", "village_code"), ("wadmpr", "province"), ("wadmkk", "regency"),
    ("wadmkc", "district"), ("wadmkd", "village"),
]
AREA_OUTPUT = [out for _, out in VILLAGE_ATTRIBUTES]


def village_features(villages: DataFrame) -> DataFrame:
    """Village layer rows as features: position, area columns, geometry, box and area."""
    b = G.bounds(F.col("geometry"))
    return villages.select(
        "feature_pos",
        *[F.col(src).alias(dst) for src, dst in VILLAGE_ATTRIBUTES],
        "geometry",
        b["min_lon"].alias("min_lon"), b["min_lat"].alias("min_lat"),
        b["max_lon"].alias("max_lon"), b["max_lat"].alias("max_lat"),
        G.geometry_area(F.col("geometry")).alias("area"),
    )


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size)).cast("bigint")


def edges_for_box(ring: np.ndarray, x0: float, y0: float, x1: float, y1: float) -> np.ndarray:
    """The edges (ax, ay, bx, by) of a ring that decide whether points in the box are inside it.

    Those that reach the box stay as they are.  Of the others only those to the east count, where a ray towards +x
    meets them whatever its x.  It crosses an odd number of them if it passes below an odd number of their ends,
    so ends at equal heights cancel, and the rest make up a few upright edges far to the east.
    """
    ax, ay, bx, by = ring.T
    level = (np.minimum(ay, by) <= y1) & (np.maximum(ay, by) >= y0)
    east = np.minimum(ax, bx) > x1
    own = ring[level & ~east & (np.maximum(ax, bx) >= x0)]
    if not (level & east).any():
        return own
    heights, counts = np.unique(np.clip(ring[level & east][:, [1, 3]], y0 - MARGIN, y1 + MARGIN), return_counts=True)
    heights = heights[counts % 2 == 1]
    far = np.full(len(heights) // 2, FAR_EAST)
    return np.concatenate([own, np.stack([far, heights[::2], far, heights[1::2]], axis=1)])


def divide_cell(parts: list[list[np.ndarray]], x: float, y: float, size: float) -> list[list[list[np.ndarray]]]:
    """The polygon's edges in each of 1, 4, 16 ... equal squares of a cell, row by row: as many as keep them short."""
    side = 1
    while True:
        step, squares = size / side, []
        for k in range(side * side):
            west, south = x + k % side * step, y + k // side * step
            box = west - MARGIN, south - MARGIN, west + step + MARGIN, south + step + MARGIN
            cut = [[edges_for_box(ring, *box) for ring in part] for part in parts]
            squares.append([part for part in cut if len(part[0])])
        most = max(sum(len(ring) for part in square for ring in part) for square in squares)
        if most <= SQUARE_EDGES or side >= MOST_SQUARES:
            return squares
        side *= 2


def cell_index(features: DataFrame, attributes: list[str], cell_size: float) -> DataFrame:
    """``(cell_x, cell_y, candidates)``; candidates sorted by feature_pos, zero-area features left out.

    A candidate's ``squares`` hold its edges in the cell, which is divided into ``side`` rows of squares.
    """
    kept = ["feature_pos", "min_lon", "min_lat", "max_lon", "max_lat"]
    usable = features.where(F.col("area") > 0).select(*kept, *attributes, "geometry")
    edges = "array<array<array<struct<ax:double,ay:double,bx:double,by:double>>>>"
    schema = T.StructType([*usable.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in ("cell_x", "cell_y")),
                           T.StructField("side", T.IntegerType()), T.StructField("squares", T.ArrayType(T.DataType.fromDDL(edges)))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cells = [], []
            for row, feature in enumerate(batch.select([*kept, "geometry"]).to_pylist()):
                rings = [[np.array(ring) for ring in part if ring] for part in feature["geometry"]]
                parts = [[np.concatenate([r, np.roll(r, -1, axis=0)], axis=1) for r in part] for part in rings if part]
                west, south, east, north = (math.floor(feature[name] / cell_size) for name in kept[1:])
                for cell_x in range(west, east + 1):
                    for cell_y in range(south, north + 1):
                        squares = divide_cell(parts, cell_x * cell_size, cell_y * cell_size, cell_size)
                        if any(squares):
                            rows.append(row)
                            named = [[[[dict(zip(("ax", "ay", "bx", "by"), e)) for e in ring.tolist()] for ring in part] for part in s] for s in squares]
                            cells.append((cell_x, cell_y, math.isqrt(len(squares)), named))
            copies = batch.drop_columns(["geometry"]).take(pa.array(rows, pa.int64()))
            new = [pa.array([cell[k] for cell in cells], field.type) for k, field in enumerate(list(arrow_schema)[-4:])]
            yield pa.RecordBatch.from_arrays([*copies.columns, *new], arrow_schema.names)

    arrow_schema = to_arrow_schema(schema)
    cand = F.struct(*kept, "side", "squares", *attributes)
    # The layer is small in bytes and often one file, but cutting it takes time.
    spread = usable.repartition(features.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(cut, schema).groupBy("cell_x", "cell_y").agg(F.array_sort(F.collect_list(cand)).alias("candidates"))


def index_size_bytes(features: DataFrame, cell_size: float) -> int:
    """An upper estimate of the size of :func:`cell_index`: every vertex in each cell of its row, plus fixed overhead."""
    columns = _cell(F.col("max_lon"), cell_size) - _cell(F.col("min_lon"), cell_size) + 1
    rows = _cell(F.col("max_lat"), cell_size) - _cell(F.col("min_lat"), cell_size) + 1
    n_vertices = F.size(F.flatten(F.flatten(F.col("geometry"))))
    row = features.where(F.col("area") > 0).agg(F.sum(columns * (n_vertices * 40 + rows * 256)).alias("bytes")).first()
    return int(row["bytes"] or 0)


def _index_for_join(features: DataFrame, attributes: list[str], cell_size: float,
                    broadcast_limit: int) -> DataFrame:
    index = cell_index(features, attributes, cell_size)
    if index_size_bytes(features, cell_size) <= broadcast_limit:
        return F.broadcast(index)
    return index


def _matches(x: Column, y: Column, cell_size: float, kept: list[str]) -> Column:
    """``kept`` fields of the features that contain the point, without their edges."""
    def square(v, cell, side):
        return F.greatest(F.least(F.floor((v / F.lit(cell_size) - F.col(cell)) * side).cast("int"), side - 1), F.lit(0))

    def hit(f):
        in_box = ((x >= f["min_lon"]) & (x <= f["max_lon"])
                  & (y >= f["min_lat"]) & (y <= f["max_lat"]))
        edges = F.get(f["squares"], square(y, "cell_y", f["side"]) * f["side"] + square(x, "cell_x", f["side"]))
        return in_box & G.edges_contain(edges, x, y)
    return F.transform(F.filter("candidates", hit), lambda f: F.struct(*(f[name].alias(name) for name in kept)))


def _join_cells(points: DataFrame, index: DataFrame, x: str, y: str, cell_size: float) -> DataFrame:
    keyed = points.withColumns({"_cx": _cell(F.col(x), cell_size), "_cy": _cell(F.col(y), cell_size)})
    return keyed.join(index, (keyed["_cx"] == index["cell_x"]) & (keyed["_cy"] == index["cell_y"]),
                      "left")


def locate_points(points: DataFrame, features: DataFrame, x: str = "lon", y: str = "lat",
                  attributes: list[str] = AREA_OUTPUT, cell_size: float = DEFAULT_CELL_SIZE,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every point row, plus ``feature_pos`` and ``attributes`` of the first containing feature.

    Points with a null coordinate, on an edge, in a hole or outside every feature keep nulls.
    """
    index = _index_for_join(features, attributes, cell_size, broadcast_limit)
    joined = _join_cells(points, index, x, y, cell_size)
    # The first match is its own column, read by the next projection: selecting its fields
    # directly would repeat the containment test once per field.
    matched = joined.select(*[points[c] for c in points.columns],
                            F.get(_matches(F.col(x), F.col(y), cell_size, ["feature_pos", *attributes]), 0).alias("_first"))
    return matched.select(
        *points.columns,
        F.col("_first.feature_pos").alias("feature_pos"),
        *[F.col(f"_first.{a}").alias(a) for a in attributes],
    )


def points_inside(points: DataFrame, features: DataFrame, x: str = "lon", y: str = "lat",
                  cell_size: float = DEFAULT_CELL_SIZE,
                  broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row per (point, containing feature); overlaps give several rows, misses none."""
    index = _index_for_join(features, [], cell_size, broadcast_limit)
    keyed = points.withColumns({"_cx": _cell(F.col(x), cell_size),
                                        "_cy": _cell(F.col(y), cell_size)})
    joined = keyed.join(index, (keyed["_cx"] == index["cell_x"]) & (keyed["_cy"] == index["cell_y"]),
                        "inner")
    hit = F.explode(_matches(F.col(x), F.col(y), cell_size, ["feature_pos"])).alias("_hit")
    return joined.select(*[points[c] for c in points.columns], hit).select(
        *points.columns, F.col("_hit.feature_pos").alias("feature_pos"))


# --- sampling ------------------------------------------------------------------------------------

def _uniform(*cols: Column) -> Column:
    """A uniform double in [0, 1) from the top 53 bits of a 64-bit hash of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / float(2 ** 53)


DEFAULT_SAMPLE_BATCHES = ((0, 0), (1, 3), (4, 19), (20, 83), (84, 339))


SAMPLING_LAYOUT = "_sampling"


def sampling_layout(geom: Column) -> Column:
    """What the sampler needs of a polygon: running part areas, part boxes and edge arrays.

    Each part's area is computed once and the running sums take one pass over those areas, so a
    polygon with many parts (island groups) does not recompute areas for every prefix.
    """
    def running(areas: Column) -> Column:
        return F.aggregate(areas, F.array().cast("array<double>"),
                           lambda acc, v: F.concat(acc, F.array(
                               F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0.0)) + v)))
    cums = F.get(F.transform(F.array(F.transform(geom, G.part_area)), running), 0)
    return F.struct(cums.alias("cums"),
                    F.transform(geom, lambda part: G.bounds(F.array(part))).alias("boxes"),
                    G.geometry_edges(geom).alias("edges"))


def with_sampling_layout(polygons: DataFrame, geometry: str = "geometry") -> DataFrame:
    """``polygons`` plus :func:`sampling_layout`, so it is computed once per polygon before a
    join hands each polygon to many rows, instead of once per row."""
    return polygons.withColumn(SAMPLING_LAYOUT, sampling_layout(F.col(geometry)))


def sample_point_in_geometry(df: DataFrame, key_cols: list[str], seed: int,
                             geometry: str = "geometry",
                             batches=DEFAULT_SAMPLE_BATCHES) -> DataFrame:
    """Add ``lon``, ``lat`` and ``ok``: a point drawn uniformly over the polygon's area.

    A part is chosen with probability proportional to its area, then candidates are drawn
    uniformly in that part's box until one lies strictly inside it (and on no edge of the
    polygon).  Draws come from a hash of (seed, key, attempt, axis), so the result depends on
    nothing but the row.  Candidates are tried in growing batches behind ``coalesce``, which stops
    at the first batch with a hit; after the last batch the row is rejected (``ok`` false)
    instead of looping.  A ``_sampling`` column from :func:`with_sampling_layout` is used when
    present; otherwise the layout is derived from ``geometry`` on each row.
    """
    keys = [F.col(k) for k in key_cols]
    has_layout = SAMPLING_LAYOUT in df.columns
    layout = F.col(SAMPLING_LAYOUT) if has_layout else sampling_layout(F.col(geometry))
    cums = layout["cums"]
    total = F.get(cums, F.size(cums) - 1)
    target = _uniform(F.lit(seed), *keys, F.lit(-1), F.lit(2)) * total
    chosen = (F.array_position(F.transform(cums, lambda c: c > target), True) - 1).cast("int")
    # A generator is evaluated once per row and Catalyst does not inline through it, so the
    # chosen part, its box and the edge arrays become plain columns instead of being recomputed
    # inside every lambda.
    staged = df.select("*", F.inline(F.array(F.struct(
        F.when(total > 0, F.get(layout["edges"], chosen)).alias("_part"),
        F.when(total > 0, F.get(layout["boxes"], chosen)).alias("_pb"),
        layout["edges"].alias("_edges")))))
    columns = [c for c in df.columns if c != SAMPLING_LAYOUT]

    def candidate(k):
        ux = _uniform(F.lit(seed), *keys, k, F.lit(0))
        uy = _uniform(F.lit(seed), *keys, k, F.lit(1))
        px = F.col("_pb.min_lon") + ux * (F.col("_pb.max_lon") - F.col("_pb.min_lon"))
        py = F.col("_pb.min_lat") + uy * (F.col("_pb.max_lat") - F.col("_pb.min_lat"))
        return F.struct(px.alias("x"), py.alias("y"))

    def first_inside(batch):
        cands = F.transform(F.sequence(batch["lo"], batch["hi"]), candidate)
        inside = F.filter(cands, lambda p: G.part_edges_inside(F.col("_part"), p["x"], p["y"])
                          & ~G.edges_touch_any(F.col("_edges"), p["x"], p["y"]))
        return F.get(inside, 0)

    # One fold over the batch ranges: ``coalesce`` evaluates a batch only while no point has
    # been found, and the containment expression is declared once, not once per batch.
    ranges = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for lo, hi in batches])
    found = F.aggregate(ranges, F.lit(None).cast("struct<x:double,y:double>"),
                        lambda acc, batch: F.coalesce(acc, first_inside(batch)))
    point = F.when(F.col("_part").isNotNull(), found)
    out = staged.withColumn("_pt", point)
    return out.select(
        *columns,
        F.col("_pt.x").alias("lon"), F.col("_pt.y").alias("lat"),
        F.coalesce(F.col("_pt").isNotNull(), F.lit(False)).alias("ok"),
    )
