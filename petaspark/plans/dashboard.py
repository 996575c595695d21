"""Dashboard tables over the unified target: counts per area, category mix, map positions, time line.

All are aggregations with map-side partial aggregation; windows run only over already-aggregated
rows, so a hot area never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from petaspark.functions.text import strip_admin_prefix
from petaspark.schema import LOCATION_ACTUAL, LOCATION_RANDOM

AREA_LEVELS = {"district": ("district_code", "district"), "regency": ("regency_code", "regency")}
GRID_STEP = 0.1


def activities_per_district(stored: DataFrame, level: str = "district") -> DataFrame:
    """Per area code: its most frequent (prefix-stripped) name, rows and rows placed by coordinates."""
    if level not in AREA_LEVELS:
        raise ValueError(f"level must be one of {sorted(AREA_LEVELS)}")
    code, name = AREA_LEVELS[level]
    per_name = (stored.where(F.col(code).isNotNull())
                .select(F.col(code).alias("area_code"), strip_admin_prefix(F.col(name)).alias("name"),
                        (F.col("location_kind") == LOCATION_ACTUAL).cast("int").alias("actual"))
                .groupBy("area_code", "name")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("actual", F.lit(0))).alias("a")))
    best = F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("name")))
    return per_name.groupBy("area_code").agg(
        F.min(best)["name"].alias("area_name"),
        F.sum("n").cast("bigint").alias("n"),
        F.sum("a").cast("bigint").alias("n_actual"))


def activity_type_mix(stored: DataFrame) -> DataFrame:
    counts = (stored.where(F.col("regency_code").isNotNull())
              .groupBy("regency_code", "category").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("regency_code"))
    return counts.withColumn("share", F.col("n") / total)


def map_positions(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "activity_id", "lat", "lon", "category", "village_code", "location_kind",
        F.coalesce(F.col("location_kind") == LOCATION_RANDOM, F.lit(False)).alias("imputed"))


def activities_per_area_daily(stored: DataFrame) -> DataFrame:
    daily = (stored.where(F.col("activity_ts").isNotNull() & F.col("province_code").isNotNull())
             .groupBy("province_code", F.to_date("activity_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    running = Window.partitionBy("province_code").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cum_n", F.sum("n").over(running).cast("bigint"))


def activity_density_grid(stored: DataFrame, step: float = GRID_STEP) -> DataFrame:
    pts = stored.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (pts.groupBy(F.floor(F.col("lon") / step).cast("bigint").alias("cell_x"),
                        F.floor(F.col("lat") / step).cast("bigint").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("location_kind") == LOCATION_RANDOM, 1)).alias("n_random")))
