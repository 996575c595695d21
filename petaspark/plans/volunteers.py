"""Volunteer and organisation tables: leaderboard, reach, sessions and effort quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from petaspark.operators.reports import filter_approved_tags, join_volunteer_org

SESSION_GAP_HOURS = 3
# Reports are first split into sessions within one day per volunteer, so a volunteer with a large
# share of all reports is spread over many tasks; day-level sessions are then merged.
SESSION_BUCKET = "1 day"


def volunteer_leaderboard(laporan: DataFrame, relawan: DataFrame, organisasi: DataFrame,
                          top: int = 20) -> DataFrame:
    """Top volunteers by approved reports (ordered limit: per-partition top-k, then a merge)."""
    counts = (filter_approved_tags(laporan).where(F.col("id_relawan").isNotNull())
              .groupBy("id_relawan")
              .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_ts"),
                   F.max("created_at").alias("last_ts")))
    leaders = counts.orderBy(F.col("n").desc(), F.col("id_relawan").asc()).limit(top)
    named = leaders.join(join_volunteer_org(relawan, organisasi), "id_relawan", "left")
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("id_relawan").asc()))
    return named.select(rank.cast("int").alias("rank"), "id_relawan",
                        F.col("nama_lengkap").alias("person"),
                        F.col("nama_organisasi").alias("organisation"), "n", "first_ts", "last_ts")


def organisation_reach(feed_rows: DataFrame) -> DataFrame:
    return feed_rows.groupBy("organisation").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("person").alias("n_volunteers"),
        F.countDistinct("regency_code").alias("n_regencies"))


def _gap_exceeded(prev_end, start):
    return F.timestamp_diff("MICROSECOND", prev_end, start) > SESSION_GAP_HOURS * 3600 * 1000000


def volunteer_sessions(laporan: DataFrame) -> DataFrame:
    """Sessions of each volunteer's reports separated by more than three hours of silence."""
    rows = laporan.where(F.col("id_relawan").isNotNull() & F.col("created_at").isNotNull()).select(
        "id_relawan", "created_at", F.to_date("created_at").alias("_day"))
    # Phase 1: sessions inside one (volunteer, day) bucket.
    w = Window.partitionBy("id_relawan", "_day").orderBy("created_at")
    prev = F.lag("created_at").over(w)
    starts = rows.withColumn("_new", F.when(prev.isNull() | _gap_exceeded(prev, F.col("created_at")),
                                            1).otherwise(0))
    starts = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)))
    local = starts.groupBy("id_relawan", "_day", "_sid").agg(
        F.min("created_at").alias("start_ts"), F.max("created_at").alias("end_ts"),
        F.count(F.lit(1)).alias("n"))
    # Phase 2: merge day-level sessions that continue across midnight (few rows per volunteer).
    w2 = Window.partitionBy("id_relawan").orderBy("start_ts", "end_ts")
    prev_end = F.max("end_ts").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    merged = local.withColumn("_new", F.when(prev_end.isNull() | _gap_exceeded(prev_end, F.col("start_ts")),
                                             1).otherwise(0))
    merged = merged.withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)))
    return merged.groupBy("id_relawan", "_gid").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("n").cast("bigint").alias("n")).drop("_gid")


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_report_quantiles(laporan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of reports per volunteer (rank error about 1/accuracy of N)."""
    counts = (laporan.where(F.col("id_relawan").isNotNull()).groupBy("id_relawan")
              .agg(F.count(F.lit(1)).alias("n")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = counts.agg(F.percentile_approx("n", qs, accuracy).alias("values"),
                         F.max("n").alias("max_n"))
    return summary.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
                          "max_n").select(F.col("q").cast("double"), F.col("value").cast("bigint"),
                                          F.col("max_n").cast("bigint"))
