"""Boundary layers from GeoJSON files, in the nested-array geometry layout.

A multi-line GeoJSON file is read by one task, so layers are converted once and stored as Parquet
(``boundary_layer_prepare``); later jobs read the prepared table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def read_geojson_layer(spark: SparkSession, path: str, properties: list[str]) -> DataFrame:
    """``feature_pos``, the named properties (as text) and ``geometry`` of every feature.

    Polygons become one-part multipolygons; coordinates are read as raw JSON text first because
    the two geometry types nest to different depths.
    """
    schema = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([T.StructField(p, T.StringType()) for p in properties])),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                T.StructField("coordinates", T.StringType())])),
    ])))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = doc.select(F.posexplode("features").alias("feature_pos", "f"))
    kind = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    geometry = (F.when(kind == "MultiPolygon", F.from_json(coords, GEOMETRY))
                .when(kind == "Polygon", F.from_json(F.concat(F.lit("["), coords, F.lit("]")), GEOMETRY)))
    return feats.select(F.col("feature_pos").cast("bigint"),
                        *[F.col(f"f.properties.{p}").alias(p.lower()) for p in properties],
                        geometry.alias("geometry"))


def read_village_layer(spark: SparkSession, path: str) -> DataFrame:
    """The village layer with its four codes and four names."""
    return read_geojson_layer(spark, path, ["KDEPUM", "WADMKD", "KDCPUM", "WADMKC", "KDPKAB",
                                            "WADMKK", "KDPPUM", "WADMPR"])


def read_admin_layers(spark: SparkSession, province_path: str, regency_path: str) -> DataFrame:
    """Province and regency layers as one table with a ``level`` column."""
    prov = read_geojson_layer(spark, province_path, ["KDPPUM", "WADMPR"]).withColumns(
        {"level": F.lit("province"), "kdpkab": F.lit(None).cast("string"),
         "wadmkk": F.lit(None).cast("string")})
    reg = read_geojson_layer(spark, regency_path, ["KDPPUM", "WADMPR", "KDPKAB", "WADMKK"]).withColumn(
        "level", F.lit("regency"))
    n_prov = prov.count()
    reg = reg.withColumn("feature_pos", F.col("feature_pos") + F.lit(n_prov))
    cols = ["feature_pos", "level", "kdppum", "wadmpr", "kdpkab", "wadmkk", "geometry"]
    return prov.select(cols).unionByName(reg.select(cols))


#: Properties of a village feature and the columns they fill.
RELEASE_PROPERTIES = {"KDPPUM": "province_code", "WADMPR": "province", "KDPKAB": "regency_code", "WADMKK": "regency",
                      "KDCPUM": "district_code", "WADMKC": "district", "KDEPUM": "village_code", "WADMKD": "village"}
#: Features that leave a task together.
FEATURES_AT_ONCE = 500


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON number")


def _release_rows(path: str, body: str | None) -> Iterator[dict]:
    """A row for each feature of a GeoJSON text, or one that says why the file can't be read."""
    try:
        document = json.loads(body or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        yield {"file_path": path, "problem": "not valid JSON"}
        return
    features = document.get("features") if isinstance(document, dict) else None
    if not isinstance(features, list):
        yield {"file_path": path, "problem": "no array of features"}
        return
    for number, feature in enumerate(features):
        feature = feature if isinstance(feature, dict) else {}
        geometry, properties = feature.get("geometry") or {}, feature.get("properties") or {}
        row = {"file_path": path, "feature_no": number}
        for name, column in RELEASE_PROPERTIES.items():
            value = properties.get(name)
            row[column] = value if value is None or isinstance(value, str) else json.dumps(value)
        kind = geometry.get("type")
        if kind in ("Polygon", "MultiPolygon"):
            parts = [geometry["coordinates"]] if kind == "Polygon" else geometry["coordinates"]
            row["geometry"] = [[[[float(v) for v in vertex[:2]] for vertex in ring] for ring in part] for part in parts]
        else:
            row["problem"] = f"geometry is a {kind}" if kind else "no geometry"
        yield row


def read_boundary_release(files: DataFrame) -> DataFrame:
    """Every feature of ``files(file_path, body)``, GeoJSON texts of a village layer, with its place in the file.

    ``file_path, feature_no``, codes and names as text, ``geometry`` and ``problem``.  Rows with a problem have no geometry:
    features without a polygon, and, with ``feature_no`` null, files that are no JSON to their end or hold no features.
    Polygons are multipolygons of one part, and vertices keep only longitude and latitude.  A task holds one file at a time.
    """
    coordinates = pa.float64()
    for _ in range(4):
        coordinates = pa.list_(coordinates)
    kinds = {"file_path": pa.string(), "feature_no": pa.int64(), **dict.fromkeys(RELEASE_PROPERTIES.values(), pa.string()),
             "geometry": coordinates, "problem": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, body in zip(batch.column(0), batch.column(1)):
                rows = list(_release_rows(path.as_py(), body.as_py()))
                for start in range(0, len(rows), FEATURES_AT_ONCE):
                    yield pa.RecordBatch.from_pylist(rows[start:start + FEATURES_AT_ONCE], pa.schema(list(kinds.items())))

    schema = T.StructType([T.StructField(n, GEOMETRY if n == "geometry" else T.LongType() if n == "feature_no" else T.StringType()) for n in kinds])
    return files.select("file_path", "body").mapInArrow(read, schema)
