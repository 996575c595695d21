"""One prepared boundary table for all levels, validated once and reused by spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.functions import geometry as G
from petaspark.operators.outlines import merged_outlines

PREPARED_COLUMNS = ["level", "feature_pos", "province_code", "province", "regency_code", "regency",
                    "district_code", "district", "village_code", "village", "geometry",
                    "min_lon", "min_lat", "max_lon", "max_lat", "valid"]


def prepare_boundaries(villages: DataFrame, admin: DataFrame) -> DataFrame:
    v = villages.select(
        F.lit("village").alias("level"), "feature_pos",
        F.col("kdppum").alias("province_code"), F.col("wadmpr").alias("province"),
        F.col("kdpkab").alias("regency_code"), F.col("wadmkk").alias("regency"),
        F.col("kdcpum").alias("district_code"), F.col("wadmkc").alias("district"),
        F.col("kdepum").alias("village_code"), F.col("wadmkd").alias("village"), "geometry")
    is_regency = F.col("level") == "regency"
    a = admin.select(
        "level", "feature_pos",
        F.col("kdppum").alias("province_code"), F.col("wadmpr").alias("province"),
        F.when(is_regency, F.col("kdpkab")).alias("regency_code"),
        F.when(is_regency, F.col("wadmkk")).alias("regency"),
        F.lit(None).cast("string").alias("district_code"), F.lit(None).cast("string").alias("district"),
        F.lit(None).cast("string").alias("village_code"), F.lit(None).cast("string").alias("village"),
        "geometry")
    both = v.unionByName(a)
    b = G.bounds(F.col("geometry"))
    return both.select(*both.columns, b["min_lon"].alias("min_lon"), b["min_lat"].alias("min_lat"),
                       b["max_lon"].alias("max_lon"), b["max_lat"].alias("max_lat"),
                       G.geometry_valid(F.col("geometry")).alias("valid")).select(PREPARED_COLUMNS)


def invalid_features(prepared: DataFrame) -> DataFrame:
    return prepared.where(~F.col("valid")).select("level", "feature_pos")


def villages_from_prepared(prepared: DataFrame) -> DataFrame:
    """Valid village features in the raw layer's column names, for the spatial join."""
    return prepared.where((F.col("level") == "village") & F.col("valid")).select(
        "feature_pos", F.col("village_code").alias("kdepum"), F.col("village").alias("wadmkd"),
        F.col("district_code").alias("kdcpum"), F.col("district").alias("wadmkc"),
        F.col("regency_code").alias("kdpkab"), F.col("regency").alias("wadmkk"),
        F.col("province_code").alias("kdppum"), F.col("province").alias("wadmpr"), "geometry")


def district_outlines(prepared: DataFrame) -> DataFrame:
    """``district_code, n_villages, geometry, area`` of each district, merged from its valid village features."""
    villages = prepared.where((F.col("level") == "village") & F.col("valid") & F.col("district_code").isNotNull())
    counts = villages.groupBy("district_code").agg(F.count_distinct("village_code").alias("n_villages"))
    return (merged_outlines(villages.select("district_code", "geometry"), "district_code").join(counts, "district_code")
            .select("district_code", "n_villages", "geometry", "area"))
