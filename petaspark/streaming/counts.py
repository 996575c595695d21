"""Running dashboard counts maintained by streaming aggregations with checkpointed state.

Results are written per epoch to their own folder (a complete, small table each time), so a
reader takes the newest epoch and never sees a half-written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_epochs(agg: DataFrame, out: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={epoch:012d}")
    query = (agg.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(out)
    newest = df.agg(F.max("epoch")).first()[0]
    return df.where(F.col("epoch") == newest).drop("epoch")


def district_counts(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("district_code").isNotNull()).groupBy("district_code")
            .agg(F.count(F.lit(1)).alias("n"), F.max("activity_ts").alias("last_ts")))


def hourly_windows(stream: DataFrame) -> DataFrame:
    """Reports per province and clock hour; no watermark, so late rows still count."""
    return (stream.where(F.col("created_at").isNotNull())
            .groupBy("provinsi", F.window("created_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("provinsi", F.col("w.start").alias("window_start"), "n"))


def run_district_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    _write_epochs(district_counts(stream), out, checkpoint)
    return latest_result(spark, out)


def run_hourly_windows(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    _write_epochs(hourly_windows(stream), out, checkpoint)
    return latest_result(spark, out)
