"""Relational database sink and sources through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types for the target table: ids and codes as bounded text.
TARGET_COLUMN_TYPES = ", ".join(f"{c} VARCHAR(60)" for c in
                                ["activity_id", "province_code", "regency_code", "district_code",
                                 "village_code"])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows in JDBC batches; each partition commits on its own connection.

    For an all-or-nothing load, append to a staging table here and publish it with one
    ``INSERT ... SELECT`` inside the database.
    """
    (df.write.mode("append").option("batchsize", batch_size)
     .option("createTableColumnTypes", TARGET_COLUMN_TYPES)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A table read in parallel ranges of ``partition_column``; filters are pushed into SQL."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict | None = None) -> DataFrame:
    """The result of one SQL query, with column names taken from the result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
