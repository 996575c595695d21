"""The unified activity schema and helpers that conform any feed to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampNTZType()

# The 33 columns of a feed's output, in order.
ACTIVITY_FIELDS = [
    ("activity_id", S), ("activity_ts", TS), ("reported_province", S), ("reported_regency", S),
    ("candidate", S), ("activity", S), ("issue", S), ("person", S), ("position", S),
    ("organisation", S), ("category", S), ("scope", S), ("media_name", S), ("media_type", S),
    ("address", S), ("address_2", S), ("address_3", S), ("source_url", S), ("lat", D), ("lon", D),
    ("point_wkt", S), ("province_code", S), ("regency_code", S), ("district_code", S),
    ("village_code", S), ("province", S), ("regency", S), ("district", S), ("village", S),
    ("location_kind", S), ("source", S), ("source_file", S), ("created_at", TS),
]
ACTIVITY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACTIVITY_FIELDS])
ACTIVITY_COLUMNS = [n for n, _ in ACTIVITY_FIELDS]

# The sheet feed has no source_file or created_at.
SHEET_COLUMNS = ACTIVITY_COLUMNS[:31]

# Staging columns that the target table does not keep.
STAGING_COLUMNS = ["reported_province", "reported_regency", "address_2", "address_3"]
TARGET_COLUMNS = [c for c in ACTIVITY_COLUMNS if c not in STAGING_COLUMNS]
TARGET_SCHEMA = T.StructType([f for f in ACTIVITY_SCHEMA.fields if f.name in TARGET_COLUMNS])

AREA_COLUMNS = ["province_code", "regency_code", "district_code", "village_code",
                "province", "regency", "district", "village"]

_TYPES = dict(ACTIVITY_FIELDS)

# Source labels.
SOURCE_API = "Team Kemang"
SOURCE_REPORTS = "Team Jangkar"
SOURCE_SURVEY = "RBPR"

LOCATION_ACTUAL = "Aktual"
LOCATION_RANDOM = "Random"


def typed_null(name: str) -> Column:
    return F.lit(None).cast(_TYPES[name])


def conform(df: DataFrame, columns: list[str] = ACTIVITY_COLUMNS) -> DataFrame:
    """Select ``columns`` in order, cast to their declared type; absent columns become typed nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(c).cast(_TYPES[c]) if c in present else typed_null(c)).alias(c) for c in columns
    ])


def drop_staging_columns(df: DataFrame) -> DataFrame:
    """Cut 33-column activity rows to the 29 target columns, in target order."""
    return conform(df, TARGET_COLUMNS)


def empty_activities(spark, columns: list[str] = ACTIVITY_COLUMNS) -> DataFrame:
    schema = T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])
    return spark.createDataFrame([], schema)
