"""Address to coordinate text by exact lookup in the gazetteer table.

The gazetteer holds one row per address, so a left join attaches at most one answer per row and
every repeated address shares it; the join is the lookup, done once per distinct key on the
gazetteer side.  A hot address is split across tasks by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.functions.coords import parse_coordinates


def lookup_coordinates(df: DataFrame, gazetteer: DataFrame, address_col: str,
                       out_col: str = "coord") -> DataFrame:
    """Add ``out_col``: the gazetteer coord of the exact address text, null when absent."""
    g = gazetteer.select(F.col("address").alias("_g_address"), F.col("coord").alias(out_col))
    return df.join(g, df[address_col] == g["_g_address"], "left").drop("_g_address")


def geocode_addresses(df: DataFrame, gazetteer: DataFrame, address_col: str) -> DataFrame:
    """As :func:`lookup_coordinates`, with a null address giving ''."""
    out = lookup_coordinates(df, gazetteer, address_col, "_coord")
    return out.withColumn("coord", F.when(F.col(address_col).isNull(), F.lit(""))
                          .otherwise(F.col("_coord"))).drop("_coord")


def distinct_address_status(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per distinct non-empty address: coord, found, n_rows.  Input column: ``address``.

    Counting happens before the join (map-side partial aggregation), so only distinct addresses
    meet the gazetteer.
    """
    counts = (addresses.where(F.col("address").isNotNull() & (F.col("address") != ""))
              .groupBy("address").agg(F.count(F.lit(1)).alias("n_rows")))
    g = gazetteer.select(F.col("address").alias("_g"), "coord")
    joined = counts.join(g, counts["address"] == g["_g"], "left")
    return joined.select("address", "coord", F.col("_g").isNotNull().alias("found"), "n_rows")


def usable_replies(replies: DataFrame, misses: DataFrame) -> DataFrame:
    """``address, coord, resolved_at``: what the outside resolver found for the ``misses(address)``.

    A reply counts if it answers a miss to the letter and holds coordinates other than (0, 0).  Of several for one address
    the latest wins, then the one with the largest id.
    """
    point = parse_coordinates(F.col("coord"))
    asked = replies.join(misses.select("address").distinct(), "address", "left_semi").withColumn("_p", point)
    found = asked.where(F.col("_p.ok") & ~((F.col("_p.lat") == 0) & (F.col("_p.lon") == 0)))
    latest = F.max_by(F.struct("coord", "replied_at"), F.struct("replied_at", "reply_id"))
    return found.groupBy("address").agg(latest.alias("r")).select("address", "r.coord", F.col("r.replied_at").alias("resolved_at"))
