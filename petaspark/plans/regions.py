"""Connected regions of active villages, and candidate field-post sites from activity density."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.operators.graph import connected_components

SITE_CELL = 0.05


def _edge_keys(villages: DataFrame) -> DataFrame:
    """(feature_pos, edge) for every positive-length edge, endpoints in a fixed order."""
    rings = villages.select("feature_pos", F.explode(F.flatten("geometry")).alias("ring"))
    edges = rings.select("feature_pos", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("ring") - 2),
        lambda i: F.struct(F.get("ring", i).alias("a"), F.get("ring", i + 1).alias("b")))).alias("e"))
    edges = edges.where((F.size("e.a") == 2) & (F.size("e.b") == 2) & (F.col("e.a") != F.col("e.b")))
    lo = F.when(F.col("e.a") < F.col("e.b"), F.col("e.a")).otherwise(F.col("e.b"))
    hi = F.when(F.col("e.a") < F.col("e.b"), F.col("e.b")).otherwise(F.col("e.a"))
    return edges.select("feature_pos", F.struct(lo.alias("lo"), hi.alias("hi")).alias("edge"))


def active_village_regions(villages: DataFrame, stored: DataFrame) -> DataFrame:
    codes = stored.where(F.col("village_code").isNotNull()).select(
        F.col("village_code").alias("kdepum")).distinct()
    active = villages.join(codes, "kdepum", "left_semi").select("feature_pos", "geometry")
    keys = _edge_keys(active)
    a, b = keys.alias("a"), keys.alias("b")
    pairs = (a.join(b, F.col("a.edge") == F.col("b.edge"))
             .where(F.col("a.feature_pos") < F.col("b.feature_pos"))
             .select(F.col("a.feature_pos").alias("src"), F.col("b.feature_pos").alias("dst"))
             .distinct())
    comps = connected_components(active.select(F.col("feature_pos").alias("id")), pairs)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("feature_pos"), F.col("component").alias("region"), "size")


def posko_site_clusters(stored: DataFrame, cell: float = SITE_CELL) -> DataFrame:
    """Grid cells with activity per province, joined into sites where they touch (8-neighbourhood).

    Points are first aggregated to cells (partial aggregation), so a hot area is a few cell rows;
    the graph then holds only cells, bounded by the area covered.
    """
    pts = stored.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                       & F.col("province_code").isNotNull())
    cells = (pts.groupBy("province_code", F.floor(F.col("lon") / cell).cast("bigint").alias("cx"),
                         F.floor(F.col("lat") / cell).cast("bigint").alias("cy"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("lon").alias("sx"), F.sum("lat").alias("sy"))
             .withColumn("id", F.xxhash64("province_code", "cx", "cy")))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    probes = cells.select("province_code", F.col("id").alias("src"), "cx", "cy",
                          F.explode(offsets).alias("o")).select(
        "province_code", "src", (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"))
    edges = probes.join(cells.select("province_code", "cx", "cy", F.col("id").alias("dst")),
                        ["province_code", "cx", "cy"]).select("src", "dst")
    comps = connected_components(cells.select("id"), edges)
    joined = cells.join(comps, "id")
    return joined.groupBy("province_code", "component").agg(
        F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_cells"),
        (F.sum("sx") / F.sum("n")).alias("lon"), (F.sum("sy") / F.sum("n")).alias("lat"),
    ).select("province_code", F.col("component").alias("site_id"), "lon", "lat", "n_points",
             "n_cells")
