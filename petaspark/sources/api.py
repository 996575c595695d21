"""REST feed pages: unwrap ``body.data.data`` into one row per record.

Pages are stored as fetched (one row per page with its JSON body).  A live fetcher is provided
by :mod:`petaspark.sources.rest`; both produce the same page rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = [
    "waktu_sesudah", "lokasi_provinsi", "lokasi_kabupaten_kota", "entitas_arah_dukungan",
    "agenda_aktivitas", "entitas_tokoh_internal", "entitas_nama", "lokasi_spesifik", "inserted_at",
]
RECORD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS[:-1]]
    + [T.StructField("inserted_at", T.LongType())])
BODY_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("page", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("data", T.ArrayType(RECORD_SCHEMA)),
    ])),
])


#: The parser's lenient defaults would take text that is no JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(pages: DataFrame) -> DataFrame:
    """The page's body, null unless all of it is one JSON value.

    The parser stops after a value and ignores what follows, so the body is read as an array's only element.
    """
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(BODY_SCHEMA), STRICT_JSON)
    return pages.select("fetch_id", listed.alias("_l")).select("fetch_id", F.when(F.size("_l") == 1, F.get("_l", F.lit(0))).alias("_b"))


def api_records(pages: DataFrame) -> DataFrame:
    """One row per record: fetch_id, rec_pos (0-based), the nine fields."""
    parsed = _parsed(pages).where(F.col("_b.data.data").isNotNull())
    exploded = parsed.select("fetch_id", F.posexplode("_b.data.data").alias("rec_pos", "_r"))
    return exploded.select("fetch_id", F.col("rec_pos").cast("int").alias("rec_pos"),
                           *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS])


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not JSON or has no record array: fetch_id, reason."""
    return (_parsed(pages).where(F.col("_b.data.data").isNull())
            .select("fetch_id", F.lit("unreadable body").alias("reason")))
