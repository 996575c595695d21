"""Runnable jobs: each takes a session and the folder holding the input tables, and returns a
DataFrame.  These are the entry points a scheduler or a notebook calls; the building blocks live
in ``functions``, ``operators``, ``plans``, ``sinks`` and ``streaming``.

Jobs that write (snapshots, the target, stream checkpoints) use a fresh folder below the shared
checkpoint folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from petaspark import schema as SC
from petaspark.functions import geometry as G
from petaspark.functions.classify import classify_keywords as classify_text
from petaspark.functions.classify import decode_candidate as decode_candidate_col
from petaspark.functions.classify import override_category as override_category_col
from petaspark.functions.coords import parse_coordinates as parse_coordinates_col
from petaspark.functions.temporal import (epoch_ms_to_local_text, epoch_ms_to_local_ts,
                                          month_label, parse_activity_ts as parse_ts_col,
                                          parse_fixed_ts, truncate_to_second, week_of_month_label)
from petaspark.functions.text import (extract_village_name as village_name_col,
                                      scrub_text as scrub_col, strip_admin_prefix as strip_col,
                                      tokenize_address as tokenize_col)
from petaspark.operators import geocode as GC
from petaspark.operators import reports as RP
from petaspark.operators import sheet as SH
from petaspark.operators import spatial as SP
from petaspark.operators import survey as SV
from petaspark.operators.ids import assign_activity_ids as assign_ids
from petaspark.operators.incremental import new_by_timestamp
from petaspark.plans import boundaries as BD
from petaspark.plans import dashboard as DB
from petaspark.plans import feeds as FD
from petaspark.plans import models as ML
from petaspark.plans import near_duplicates as ND
from petaspark.plans import quality as QA
from petaspark.plans import regions as RG
from petaspark.plans import unified as UN
from petaspark.plans import volunteers as VL
from petaspark.session import ensure_checkpoint_dir, work_dir
from petaspark.sinks import publish as PB
from petaspark.sinks.snapshot import read_snapshot, write_snapshot
from petaspark.sources.api import api_records as api_records_of
from petaspark.sources.api import unreadable_pages
from petaspark.sources.boundaries import read_boundary_release
from petaspark.sources.sheet import parse_sheet_exports
from petaspark.sources.tables import read_table, table_path
from petaspark.streaming import counts as SC_COUNTS
from petaspark.streaming import refresh as RF

DEFAULT_RUN_DATE = dt.date(2024, 2, 18)
TABLES = ["village_boundaries", "admin_boundaries", "organisasi", "relawan", "laporan", "api_pages",
          "activity_sheet", "survey_cells", "stored_activities", "gazetteer"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _tables(spark: SparkSession, data_dir: str) -> dict:
    return {n: _t(spark, data_dir, n) for n in TABLES}


def _parsed_sheet_points(spark, data_dir) -> DataFrame:
    sheet = _t(spark, data_dir, "activity_sheet").where(F.col("koordinat_1").isNotNull())
    p = sheet.select("sheet_row", parse_coordinates_col(F.col("koordinat_1")).alias("p"))
    return p.where("p.ok").select("sheet_row", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


def _approved(spark, data_dir) -> DataFrame:
    return RP.approved_report_rows(_t(spark, data_dir, "laporan"), _t(spark, data_dir, "relawan"),
                                   _t(spark, data_dir, "organisasi"))


def _api(spark, data_dir) -> DataFrame:
    return api_records_of(_t(spark, data_dir, "api_pages"))


# --- columns and parsing ----------------------------------------------------------------------------

def scrub_text(spark, data_dir):
    """Cleaned report descriptions."""
    return _t(spark, data_dir, "laporan").select("id_laporan", scrub_col(F.col("deskripsi")).alias("clean"))


def strip_admin_prefix(spark, data_dir):
    """Regency names without 'Kota Administrasi'."""
    admin = _t(spark, data_dir, "admin_boundaries").where(F.col("level") == "regency")
    return admin.select("feature_pos", strip_col(F.col("wadmkk")).alias("name"))


def tokenize_address(spark, data_dir):
    return _t(spark, data_dir, "laporan").select("id_laporan", tokenize_col(F.col("alamat")).alias("tokens"))


def extract_village_name(spark, data_dir):
    return _t(spark, data_dir, "laporan").select(
        "id_laporan", village_name_col(tokenize_col(F.col("alamat"))).alias("village_name"))


def epoch_ms_to_local(spark, data_dir):
    return _api(spark, data_dir).select("fetch_id", "rec_pos",
                                        epoch_ms_to_local_text(F.col("inserted_at")).alias("local_text"))


def parse_activity_ts(spark, data_dir):
    return _t(spark, data_dir, "activity_sheet").select(
        "sheet_row", parse_ts_col(F.col("tanggal")).alias("activity_ts"))


def week_of_month(spark, data_dir):
    ts = F.col("created_at")
    return _t(spark, data_dir, "laporan").select("id_laporan", month_label(ts).alias("mm"),
                                                 week_of_month_label(ts).alias("ww"))


def parse_coordinates(spark, data_dir):
    sheet = _t(spark, data_dir, "activity_sheet").where(F.col("koordinat_1").isNotNull())
    return sheet.select("sheet_row", parse_coordinates_col(F.col("koordinat_1")).alias("p")).select(
        "sheet_row", "p.lat", "p.lon", "p.ok", "p.reason")


def points_to_wkt(spark, data_dir):
    return _parsed_sheet_points(spark, data_dir).select(
        "sheet_row", G.points_to_wkt(F.col("lon"), F.col("lat")).alias("point_wkt"))


def wkt_to_coords(spark, data_dir):
    stored = _t(spark, data_dir, "stored_activities")
    c = G.wkt_to_coords(F.col("point_wkt"))
    return stored.select("activity_id", "point_wkt", c["lon"].alias("lon"), c["lat"].alias("lat"))


def assign_activity_ids(spark, data_dir):
    """Ids for every report with a time, unique in the batch and against the stored ids."""
    rows = _t(spark, data_dir, "laporan").where(F.col("created_at").isNotNull()).select(
        "id_laporan", "created_at")
    stored = _t(spark, data_dir, "stored_activities").select("activity_id")
    return assign_ids(rows, ["id_laporan"], "created_at", "5", stored).select("id_laporan",
                                                                               "activity_id")


# --- report database -----------------------------------------------------------------------------

def join_volunteer_org(spark, data_dir):
    return RP.join_volunteer_org(_t(spark, data_dir, "relawan"), _t(spark, data_dir, "organisasi"))


def join_report_volunteer(spark, data_dir):
    vo = RP.join_volunteer_org(_t(spark, data_dir, "relawan"), _t(spark, data_dir, "organisasi"))
    return RP.join_report_volunteer(_t(spark, data_dir, "laporan").select("id_laporan", "id_relawan"),
                                    vo).select("id_laporan", "id_relawan", "nama_lengkap",
                                               "nama_organisasi")


def filter_approved_tags(spark, data_dir):
    return RP.filter_approved_tags(_t(spark, data_dir, "laporan")).select(
        "id_laporan", "id_laporan_tag", "status_persetujuan")


def decode_candidate(spark, data_dir):
    return _t(spark, data_dir, "laporan").select(
        "id_laporan", decode_candidate_col(F.col("id_capres")).alias("candidate"))


def approved_report_rows(spark, data_dir):
    return _approved(spark, data_dir)


def override_category(spark, data_dir):
    return _approved(spark, data_dir).select(
        "id_laporan", override_category_col(F.col("id_laporan_tag"), F.col("category")).alias("category"))


def anti_join_activity_ts(spark, data_dir):
    new = new_by_timestamp(_approved(spark, data_dir), F.col("created_at"),
                           _t(spark, data_dir, "stored_activities"), SC.SOURCE_REPORTS,
                           "activity_ts", to_second=True)
    return new.select("id_laporan", "created_at")


def geocode_addresses(spark, data_dir):
    rows = _t(spark, data_dir, "laporan").select("id_laporan", "alamat")
    return GC.geocode_addresses(rows, _t(spark, data_dir, "gazetteer"), "alamat").select(
        "id_laporan", "coord")


# --- API feed ----------------------------------------------------------------------------------------

def api_records(spark, data_dir):
    return _api(spark, data_dir)


def classify_keywords(spark, data_dir):
    return _api(spark, data_dir).select("fetch_id", "rec_pos",
                                        classify_text(F.col("agenda_aktivitas")).alias("category"))


def anti_join_created_at(spark, data_dir):
    recs = _api(spark, data_dir).withColumn("insert_ts", epoch_ms_to_local_ts(F.col("inserted_at")))
    new = new_by_timestamp(recs, F.col("insert_ts"), _t(spark, data_dir, "stored_activities"),
                           SC.SOURCE_API, "created_at", to_second=True)
    return new.select("fetch_id", "rec_pos", "insert_ts")


def filter_time_window(spark, data_dir, start: dt.datetime = dt.datetime(2023, 11, 1),
                       end: dt.datetime = dt.datetime(2024, 1, 1)):
    if not start < end:
        raise ValueError("the window's start must be before its end")
    ts = parse_fixed_ts(F.col("waktu_sesudah"))
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (_api(spark, data_dir).select("fetch_id", "rec_pos", ts.alias("activity_ts"))
            .where((F.col("activity_ts") >= lo) & (F.col("activity_ts") < hi)))


# --- survey workbooks ---------------------------------------------------------------------------

def survey_rows_aligned(spark, data_dir):
    return SV.survey_rows_aligned(_t(spark, data_dir, "survey_cells"))


def coalesce_address(spark, data_dir):
    return _t(spark, data_dir, "survey_cells").select(
        "file_path", "row_no", SV.coalesce_address(F.col("cells")).alias("address"))


def file_label(spark, data_dir):
    files = _t(spark, data_dir, "survey_cells").select("file_path").distinct()
    return files.select("file_path", SV.file_label(F.col("file_path")).alias("source_file"))


def skip_unusable_workbooks(spark, data_dir):
    return SV.skip_unusable_workbooks(_t(spark, data_dir, "survey_cells"))


def filter_published(spark, data_dir):
    return SV.filter_published(_t(spark, data_dir, "survey_cells")).select("file_path", "row_no")


def filter_sentinel_coords(spark, data_dir):
    return SV.filter_sentinel_coords(_t(spark, data_dir, "survey_cells")).select("file_path", "row_no")


def repair_sentinel_coords(spark, data_dir):
    cells = _t(spark, data_dir, "survey_cells")
    rows = cells.select("file_path", "row_no", SV.cell_value(F.col("cells"), "Kordinat").alias("coord"),
                        SV.coalesce_address(F.col("cells")).alias("address"))
    return SV.repair_sentinel_coords(rows, _t(spark, data_dir, "gazetteer")).select(
        "file_path", "row_no", "coord")


# --- sheet -------------------------------------------------------------------------------------------

def route_by_completeness(spark, data_dir):
    return SH.route_by_completeness(_t(spark, data_dir, "activity_sheet")).select("sheet_row", "tier")


def _tier_rows(spark, data_dir, tier):
    routed = SH.route_by_completeness(_t(spark, data_dir, "activity_sheet"))
    return routed.where(F.col("tier") == tier)


def join_province_polygon(spark, data_dir):
    matched, _ = SH.join_names(_tier_rows(spark, data_dir, "province"),
                               SH.province_polygons(_t(spark, data_dir, "admin_boundaries")),
                               "provinsi", "wadmpr")
    return matched.select("sheet_row", F.col("area_pos").alias("feature_pos"), "kdppum", "wadmpr")


def join_regency_polygon(spark, data_dir):
    matched, _ = SH.join_names(_tier_rows(spark, data_dir, "regency"),
                               SH.regency_polygons(_t(spark, data_dir, "admin_boundaries")),
                               "kab_kota", "wadmkk")
    return matched.select("sheet_row", F.col("area_pos").alias("feature_pos"), "kdppum", "wadmpr",
                          "kdpkab", "wadmkk")


def sample_point_in_area(spark, data_dir, seed: int = FD.DEFAULT_SEED):
    rows = _tier_rows(spark, data_dir, "regency").select("sheet_row", "kab_kota")
    regencies = SP.with_sampling_layout(SH.regency_polygons(_t(spark, data_dir, "admin_boundaries")))
    matched, _ = SH.join_names(rows, regencies, "kab_kota", "wadmkk")
    pairs = matched.select("sheet_row", F.col("area_pos").alias("feature_pos"), "geometry",
                           SP.SAMPLING_LAYOUT)
    return SP.sample_point_in_geometry(pairs, ["sheet_row", "feature_pos"], seed).select(
        "sheet_row", "feature_pos", "lon", "lat", "ok")


def reconcile_row_counts(spark, data_dir):
    t = _tables(spark, data_dir)
    res = FD.sheet_feed_locate(t["activity_sheet"], t["village_boundaries"], t["admin_boundaries"])
    rows_in = res.routed.groupBy("tier").agg(F.count(F.lit(1)).alias("rows_in"))
    out = res.audited.select(F.col("_tier").alias("tier"), F.col("_sheet_row").alias("sheet_row"))
    rows_out = out.groupBy("tier").agg(F.count(F.lit(1)).alias("rows_out"))
    rejected = (res.routed.select("tier", "sheet_row").join(out.select("sheet_row"), "sheet_row", "left_anti")
                .groupBy("tier").agg(F.count(F.lit(1)).alias("rejected")))
    tiers = spark.createDataFrame([(t_,) for t_ in SH.TIERS], "tier string")
    return (tiers.join(rows_in, "tier", "left").join(rows_out, "tier", "left")
            .join(rejected, "tier", "left")
            .select("tier", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ["rows_in", "rows_out", "rejected"]]))


# --- spatial ------------------------------------------------------------------------------------------

def locate_points_in_villages(spark, data_dir):
    pts = _parsed_sheet_points(spark, data_dir)
    feats = SP.village_features(_t(spark, data_dir, "village_boundaries"))
    return SP.locate_points(pts, feats).select("sheet_row", "lon", "lat", "feature_pos", *SC.AREA_COLUMNS)


def points_inside_polygon(spark, data_dir):
    pts = _parsed_sheet_points(spark, data_dir)
    feats = SP.village_features(_t(spark, data_dir, "village_boundaries"))
    return SP.points_inside(pts, feats).select("sheet_row", "feature_pos")


def polygon_bounds(spark, data_dir):
    b = G.bounds(F.col("geometry"))
    return _t(spark, data_dir, "village_boundaries").select(
        "feature_pos", b["min_lon"].alias("min_lon"), b["min_lat"].alias("min_lat"),
        b["max_lon"].alias("max_lon"), b["max_lat"].alias("max_lat"))


def multipolygon_centroids(spark, data_dir):
    c = G.centroid(F.col("geometry"))
    return _t(spark, data_dir, "village_boundaries").select(
        "feature_pos", c["lon"].alias("lon"), c["lat"].alias("lat"), c["area"].alias("area"))


def boundary_layer_prepare(spark, data_dir):
    """Validate the boundary layers once and write the prepared table; returns it read back."""
    prepared = BD.prepare_boundaries(_t(spark, data_dir, "village_boundaries"),
                                     _t(spark, data_dir, "admin_boundaries"))
    path = work_dir(spark, "boundaries")
    prepared.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def district_outlines(spark, data_dir):
    """The districts' shapes for the dashboard map, merged from their villages."""
    return BD.district_outlines(boundary_layer_prepare(spark, data_dir))


def _boundary_release(spark, data_dir) -> DataFrame:
    path = work_dir(spark, "boundary-release")
    read_boundary_release(_t(spark, data_dir, "boundary_files")).write.parquet(path)
    return spark.read.parquet(path)


def boundary_release_ingest(spark, data_dir):
    """The features of a new release of the village layer, read from its GeoJSON files."""
    return _boundary_release(spark, data_dir).where("problem is null").drop("problem")


def boundary_release_problems(spark, data_dir):
    """Unreadable files and skipped features of the new release, with the reason."""
    return _boundary_release(spark, data_dir).where("problem is not null").select("file_path", "feature_no", "problem")


def village_code_lookup(spark, data_dir):
    """The official village-code hierarchy as a dimension, derived from the village layer."""
    v = _t(spark, data_dir, "village_boundaries")
    code_ok = F.col("kdepum").rlike(r"^\d{2}\.\d{2}\.\d{2}\.\d{4}$")
    return v.groupBy("kdepum").agg(
        F.min("feature_pos").alias("feature_pos"), F.count(F.lit(1)).alias("features"),
        F.min_by("wadmkd", "feature_pos").alias("village"),
        F.min_by("kdcpum", "feature_pos").alias("district_code"),
        F.min_by("wadmkc", "feature_pos").alias("district"),
        F.min_by("kdpkab", "feature_pos").alias("regency_code"),
        F.min_by("wadmkk", "feature_pos").alias("regency"),
        F.min_by("kdppum", "feature_pos").alias("province_code"),
        F.min_by("wadmpr", "feature_pos").alias("province"),
    ).withColumnRenamed("kdepum", "village_code").withColumn(
        "code_valid", F.coalesce(F.col("village_code").rlike(r"^\d{2}\.\d{2}\.\d{2}\.\d{4}$")
                                 & F.col("village_code").startswith(F.col("district_code")),
                                 F.lit(False)))


# --- feeds and the load --------------------------------------------------------------------------

def report_feed_load(spark, data_dir):
    t = _tables(spark, data_dir)
    return FD.report_feed_load(t["laporan"], t["relawan"], t["organisasi"], t["gazetteer"],
                               t["village_boundaries"], t["stored_activities"]).rows


def drop_staging_columns(spark, data_dir):
    return SC.drop_staging_columns(report_feed_load(spark, data_dir))


def backfill_admin_names(spark, data_dir):
    t = _tables(spark, data_dir)
    res = FD.report_feed_load(t["laporan"], t["relawan"], t["organisasi"], t["gazetteer"],
                              t["village_boundaries"], None, with_ids=False, need_time=False)
    return res.rows.select("id_laporan", "reported_province", "reported_regency")


def organisation_reach(spark, data_dir):
    t = _tables(spark, data_dir)
    res = FD.report_feed_load(t["laporan"], t["relawan"], t["organisasi"], t["gazetteer"],
                              t["village_boundaries"], None, with_ids=False, need_time=False)
    return VL.organisation_reach(res.rows)


def _api_feed(spark, data_dir):
    t = _tables(spark, data_dir)
    return FD.api_feed_load(t["api_pages"], t["gazetteer"], t["village_boundaries"],
                            t["stored_activities"])


def _snapshot_and_read_back(spark, rows: DataFrame, run_date: dt.date, stage: str,
                            columns: list[str], sort_by=None) -> DataFrame:
    """Write the stage snapshot and return its rows read back, so the feed is computed once."""
    path = work_dir(spark, "snapshots")
    write_snapshot(rows, path, run_date, stage, sort_by=sort_by)
    return read_snapshot(spark, path, SC.ACTIVITY_SCHEMA, run_date, stage).select(columns)


def api_feed_load(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    """New API activities; also writes the dated snapshot of the delta, sorted by time."""
    rows = _api_feed(spark, data_dir).rows
    return _snapshot_and_read_back(spark, rows, run_date, "api_delta", SC.ACTIVITY_COLUMNS,
                                   sort_by=["activity_ts", "activity_id"])


def sort_by_activity_ts(spark, data_dir):
    """Dense 1-based rank of the API delta by time (nulls last), then id.

    Range partitioning sorts in parallel; per-partition counts (one row per partition) give
    each partition its offset, so no task sees more than its own range.
    """
    ensure_checkpoint_dir(spark)
    rows = _api_feed(spark, data_dir).rows.select("activity_id", "activity_ts")
    keys = [F.col("activity_ts").asc_nulls_last(), F.col("activity_id").asc()]
    ranged = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    ranked = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return ranked.select((F.col("_offset") + F.col("_local")).cast("bigint").alias("rank"),
                         "activity_id", "activity_ts")


def survey_feed_load(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    t = _tables(spark, data_dir)
    res = FD.survey_feed_load(t["survey_cells"], t["gazetteer"], t["village_boundaries"],
                              t["stored_activities"])
    return _snapshot_and_read_back(spark, res.rows, run_date, "survey", SC.ACTIVITY_COLUMNS)


def sheet_feed_locate(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    t = _tables(spark, data_dir)
    res = FD.sheet_feed_locate(t["activity_sheet"], t["village_boundaries"], t["admin_boundaries"])
    return _snapshot_and_read_back(spark, res.rows, run_date, "sheet", SC.SHEET_COLUMNS)


def survey_feed_rejects(spark, data_dir):
    """Survey rows that gave no activity, with stage and reason, for the surveyors to correct."""
    return FD.survey_rejects(_t(spark, data_dir, "survey_cells"), _t(spark, data_dir, "gazetteer"))


def sheet_export_ingest(spark, data_dir):
    """The records of all raw CSV exports of the sheet, by file and place in it."""
    return parse_sheet_exports(_t(spark, data_dir, "sheet_exports"))


def union_feeds(spark, data_dir):
    t = _tables(spark, data_dir)
    return UN.all_feeds(spark, t, t["stored_activities"])


def reject_ledger(spark, data_dir):
    t = _tables(spark, data_dir)
    reports = FD.report_feed_load(t["laporan"], t["relawan"], t["organisasi"], t["gazetteer"],
                                  t["village_boundaries"], t["stored_activities"], with_ids=False)
    api = FD.api_feed_load(t["api_pages"], t["gazetteer"], t["village_boundaries"],
                           t["stored_activities"], with_ids=False)
    sheet = FD.sheet_feed_locate(t["activity_sheet"], t["village_boundaries"], t["admin_boundaries"])
    return reports.rejects.unionByName(api.rejects).unionByName(sheet.rejects)


def dated_snapshot_export(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE,
                          stage: str = "all_feeds", path: str | None = None):
    """Write one stage's rows as the snapshot of ``run_date`` below ``path`` and return it read back."""
    t, path = _tables(spark, data_dir), path or work_dir(spark, "snapshots")
    UN.write_stage(t, t["stored_activities"], path, run_date, stage)
    return read_snapshot(spark, path, SC.ACTIVITY_SCHEMA, run_date, stage)


def _seeded_target(spark, data_dir) -> str:
    target = work_dir(spark, "target")
    PB.adopt_table(spark, target, table_path(data_dir, "stored_activities"))
    return target


def atomic_batch_publish(spark, data_dir, batch_id: str = "republish"):
    """Publish the stored rows as a batch beside the stored table, twice; returns the target."""
    target = _seeded_target(spark, data_dir)
    batch = _t(spark, data_dir, "stored_activities")
    PB.publish_batch(batch, target, batch_id)
    PB.publish_batch(batch, target, batch_id)
    return PB.read_target(spark, target)


def unified_target_load(spark, data_dir, run_date: dt.date = DEFAULT_RUN_DATE):
    target = _seeded_target(spark, data_dir)
    return UN.unified_target_load(spark, _tables(spark, data_dir), target,
                                  work_dir(spark, "snapshots"), run_date)


def daily_full_run(spark, data_dir, place: str | None = None, run_date: dt.date = DEFAULT_RUN_DATE):
    """One day's run over all feeds, with its outputs below ``place``; returns their row counts."""
    place = place or work_dir(spark, "daily")
    PB.adopt_table(spark, UN.target_of(place), table_path(data_dir, "stored_activities"))
    return UN.daily_full_run(spark, _tables(spark, data_dir), place, run_date)


def incremental_refresh(spark, data_dir, target: str | None = None):
    """Publish what is new since the last run with the same ``target``; without one, start a new one."""
    t = _tables(spark, data_dir)
    target = target or work_dir(spark, "refresh")
    base = t["stored_activities"]
    RF.refresh_reports(spark, RF.table_stream(spark, data_dir, "laporan"), t["relawan"],
                       t["organisasi"], t["gazetteer"], t["village_boundaries"], base, target)
    RF.refresh_api(spark, RF.table_stream(spark, data_dir, "api_pages"), t["gazetteer"],
                   t["village_boundaries"], base, target)
    return RF.added_rows(spark, target)


def _address_status(spark, data_dir, gazetteer: DataFrame) -> DataFrame:
    addresses = (_t(spark, data_dir, "laporan").select(F.col("alamat").alias("address"))
                 .unionByName(_api(spark, data_dir).select(F.col("lokasi_spesifik").alias("address")))
                 .unionByName(_t(spark, data_dir, "survey_cells").select(
                     SV.coalesce_address(F.col("cells")).alias("address"))))
    return GC.distinct_address_status(addresses, gazetteer)


def gazetteer_resolve(spark, data_dir):
    return _address_status(spark, data_dir, _t(spark, data_dir, "gazetteer"))


def gazetteer_writeback(spark, data_dir, gazetteer: str | None = None):
    """Add the outside resolver's answers to the published ``gazetteer``; returns the added rows.

    Without a folder, a new gazetteer starts from the table ``gazetteer``, which stays as it is.
    """
    table, stored = gazetteer or work_dir(spark, "gazetteer"), _t(spark, data_dir, "gazetteer")
    PB.adopt_table(spark, table, table_path(data_dir, "gazetteer"))
    misses = _address_status(spark, data_dir, PB.read_target(spark, table, stored.schema)).where("not found")
    answers = GC.usable_replies(_t(spark, data_dir, "resolver_replies"), misses)
    return PB.insert_absent(answers.select(stored.columns), table, "address")


# --- dashboard and audits ---------------------------------------------------------------------

def activities_per_district(spark, data_dir, level: str = "district"):
    return DB.activities_per_district(_t(spark, data_dir, "stored_activities"), level)


def activity_type_mix(spark, data_dir):
    return DB.activity_type_mix(_t(spark, data_dir, "stored_activities"))


def map_positions(spark, data_dir):
    return DB.map_positions(_t(spark, data_dir, "stored_activities"))


def activities_per_area_daily(spark, data_dir):
    return DB.activities_per_area_daily(_t(spark, data_dir, "stored_activities"))


def activity_density_grid(spark, data_dir):
    return DB.activity_density_grid(_t(spark, data_dir, "stored_activities"))


def volunteer_leaderboard(spark, data_dir):
    return VL.volunteer_leaderboard(_t(spark, data_dir, "laporan"), _t(spark, data_dir, "relawan"),
                                    _t(spark, data_dir, "organisasi"))


def volunteer_sessions(spark, data_dir):
    return VL.volunteer_sessions(_t(spark, data_dir, "laporan"))


def approx_report_quantiles(spark, data_dir):
    return VL.approx_report_quantiles(_t(spark, data_dir, "laporan"))


def approx_distinct_addresses(spark, data_dir):
    return QA.approx_distinct_addresses(_t(spark, data_dir, "laporan"))


def review_sample(spark, data_dir, seed: int = 7):
    return QA.review_sample(_t(spark, data_dir, "laporan"), seed)


def reported_area_mismatch(spark, data_dir):
    return QA.reported_area_mismatch(_t(spark, data_dir, "laporan"), _t(spark, data_dir, "gazetteer"),
                                     _t(spark, data_dir, "village_boundaries"))


def duplicate_load_audit(spark, data_dir):
    return QA.duplicate_load_audit(_t(spark, data_dir, "stored_activities"))


def late_api_records(spark, data_dir, days: int = 3):
    return QA.late_api_records(_t(spark, data_dir, "api_pages"), days)


def api_record_repeats(spark, data_dir):
    return QA.api_record_repeats(_t(spark, data_dir, "api_pages"))


def address_match_rate(spark, data_dir):
    return QA.address_match_rate(_t(spark, data_dir, "laporan"), _t(spark, data_dir, "api_pages"),
                                 _t(spark, data_dir, "gazetteer"))


def geocode_outlier_flags(spark, data_dir):
    return QA.geocode_outlier_flags(_t(spark, data_dir, "gazetteer"),
                                    _t(spark, data_dir, "village_boundaries"))


def near_duplicate_reports(spark, data_dir):
    return ND.near_duplicate_reports(_t(spark, data_dir, "laporan"))


def active_village_regions(spark, data_dir):
    return RG.active_village_regions(_t(spark, data_dir, "village_boundaries"),
                                     _t(spark, data_dir, "stored_activities"))


def posko_site_clusters(spark, data_dir):
    return RG.posko_site_clusters(_t(spark, data_dir, "stored_activities"))


def category_classifier(spark, data_dir):
    return ML.category_classifier(_t(spark, data_dir, "activity_sheet"))


def village_from_address_model(spark, data_dir):
    return ML.village_from_address_model(_t(spark, data_dir, "laporan"), _t(spark, data_dir, "gazetteer"),
                                         _t(spark, data_dir, "village_boundaries"))


def stream_district_counts(spark, data_dir):
    stream = RF.table_stream(spark, data_dir, "stored_activities")
    out = work_dir(spark, "district-counts")
    return SC_COUNTS.run_district_counts(spark, stream, f"{out}/result", f"{out}/checkpoint")


def stream_hourly_windows(spark, data_dir):
    stream = RF.table_stream(spark, data_dir, "laporan")
    out = work_dir(spark, "hourly-windows")
    return SC_COUNTS.run_hourly_windows(spark, stream, f"{out}/result", f"{out}/checkpoint")


def invalid_boundary_features(spark, data_dir):
    """Boundary features flagged invalid: zero area, a ring under four vertices or an open ring."""
    prepared = BD.prepare_boundaries(_t(spark, data_dir, "village_boundaries"),
                                     _t(spark, data_dir, "admin_boundaries"))
    return BD.invalid_features(prepared)


def unreadable_api_pages(spark, data_dir):
    """API pages whose body is not JSON or has no record array, for re-fetching."""
    return unreadable_pages(_t(spark, data_dir, "api_pages"))


def filter_by_source(spark, data_dir, source: str = SC.SOURCE_REPORTS):
    """Target rows of one feed; the equality is pushed into the Parquet scan."""
    stored = _t(spark, data_dir, "stored_activities")
    return stored.where(F.col("source") == source).select("activity_id", "activity_ts", "created_at",
                                                          "source")


def preview_last_rows(spark, data_dir, n: int = 5):
    """The last rows by (source, activity_ts nulls first, activity_id): an ordered limit, reversed."""
    stored = _t(spark, data_dir, "stored_activities")
    return (stored.orderBy(F.col("source").desc_nulls_first(), F.col("activity_ts").desc_nulls_last(),
                           F.col("activity_id").desc_nulls_first())
            .limit(n).select("activity_id", "activity_ts", "source", "village"))


# --- reference SQL ---------------------------------------------------------------------------------
# DuckDB statements over the input tables registered as views under their names.  Each states
# what the job of the same name returns, independently of the Spark plan, and is used to test it.

_WS = r"[\s\x0b\x1c-\x1f]"
_STRIP = f"'^{_WS}+|{_WS}+$'"
_UNICODE_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_STRIP_NAME = f"'^{_UNICODE_WS}+|{_UNICODE_WS}+$'"
_APPROVED = "status_persetujuan = 'Diterima' AND id_laporan_tag IN (3, 4, 5, 6, 7, 10)"
_VOLUNTEER_ORG = ("SELECT r.id_relawan, r.nama_lengkap, o.nama_organisasi FROM relawan r "
                  "JOIN organisasi o ON r.id_organisasi = o.id_organisasi")

FILTER_APPROVED_TAGS_SQL = f"""
SELECT id_laporan, id_laporan_tag, status_persetujuan FROM laporan WHERE {_APPROVED}
"""

JOIN_VOLUNTEER_ORG_SQL = _VOLUNTEER_ORG

JOIN_REPORT_VOLUNTEER_SQL = f"""
SELECT l.id_laporan, l.id_relawan, vo.nama_lengkap, vo.nama_organisasi
FROM laporan l LEFT JOIN ({_VOLUNTEER_ORG}) vo ON l.id_relawan = vo.id_relawan
"""

DECODE_CANDIDATE_SQL = """
SELECT id_laporan, CASE WHEN id_capres = 1 THEN 'Ganjar Pranowo' WHEN id_capres = 2 THEN 'Prabowo Subianto'
                        WHEN id_capres = 3 THEN 'Anies Baswedan' END AS candidate
FROM laporan
"""

OVERRIDE_CATEGORY_SQL = f"""
SELECT id_laporan, CASE WHEN id_laporan_tag = 7 THEN 'Deklarasi' ELSE 'Aktivitas Relawan' END AS category
FROM laporan WHERE {_APPROVED}
"""

ANTI_JOIN_ACTIVITY_TS_SQL = f"""
SELECT l.id_laporan, l.created_at FROM laporan l
WHERE {_APPROVED} AND NOT EXISTS (
  SELECT 1 FROM stored_activities s WHERE s.source = 'Team Jangkar' AND s.activity_ts IS NOT NULL
    AND date_trunc('second', s.activity_ts) = date_trunc('second', l.created_at))
"""

GEOCODE_ADDRESSES_SQL = """
SELECT l.id_laporan, CASE WHEN l.alamat IS NULL THEN '' ELSE g.coord END AS coord
FROM laporan l LEFT JOIN gazetteer g ON l.alamat = g.address
"""

WEEK_OF_MONTH_SQL = """
SELECT id_laporan, strftime(created_at, '%m') AS mm,
       lpad(CAST((day(created_at) - 1) // 7 + 1 AS VARCHAR), 2, '0') AS ww
FROM laporan
"""

FILTER_BY_SOURCE_SQL = """
SELECT activity_id, activity_ts, created_at, source FROM stored_activities WHERE source = 'Team Jangkar'
"""

MAP_POSITIONS_SQL = """
SELECT activity_id, lat, lon, category, village_code, location_kind,
       coalesce(location_kind = 'Random', false) AS imputed
FROM stored_activities WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

ACTIVITIES_PER_DISTRICT_SQL = f"""
WITH named AS (
  SELECT district_code AS area_code,
         regexp_replace(replace(district, 'Kota Administrasi', ''), {_STRIP_NAME}, '', 'g') AS name,
         count(*) AS n, count(*) FILTER (WHERE location_kind = 'Aktual') AS a
  FROM stored_activities WHERE district_code IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY name IS NULL, n DESC, name) AS rk
  FROM named)
SELECT area_code, max(CASE WHEN rk = 1 THEN name END) AS area_name, sum(n)::BIGINT AS n,
       sum(a)::BIGINT AS n_actual
FROM ranked GROUP BY area_code
"""

ACTIVITY_TYPE_MIX_SQL = """
SELECT regency_code, category, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY regency_code) AS share
FROM stored_activities WHERE regency_code IS NOT NULL GROUP BY 1, 2
"""

ACTIVITIES_PER_AREA_DAILY_SQL = """
WITH d AS (
  SELECT province_code, CAST(activity_ts AS DATE) AS day, count(*) AS n FROM stored_activities
  WHERE activity_ts IS NOT NULL AND province_code IS NOT NULL GROUP BY 1, 2)
SELECT province_code, day, n,
       sum(n) OVER (PARTITION BY province_code ORDER BY day ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_n
FROM d
"""

ACTIVITY_DENSITY_GRID_SQL = """
SELECT floor(lon / 0.1)::BIGINT AS cell_x, floor(lat / 0.1)::BIGINT AS cell_y, count(*) AS n,
       count(*) FILTER (WHERE location_kind = 'Random') AS n_random
FROM stored_activities WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_LOAD_AUDIT_SQL = """
SELECT activity_id, source, activity_ts, copies
FROM (SELECT *, count(*) AS copies FROM stored_activities GROUP BY ALL)
WHERE copies > 1
"""

VOLUNTEER_LEADERBOARD_SQL = f"""
WITH c AS (
  SELECT id_relawan, count(*) AS n, min(created_at) AS first_ts, max(created_at) AS last_ts
  FROM laporan WHERE {_APPROVED} AND id_relawan IS NOT NULL GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY n DESC, id_relawan) AS rk FROM c)
SELECT CAST(rk AS INTEGER) AS rank, top.id_relawan, vo.nama_lengkap AS person,
       vo.nama_organisasi AS organisation, n, first_ts, last_ts
FROM top LEFT JOIN ({_VOLUNTEER_ORG}) vo ON top.id_relawan = vo.id_relawan WHERE rk <= 20
"""

VOLUNTEER_SESSIONS_SQL = """
WITH r AS (
  SELECT id_relawan, created_at, lag(created_at) OVER (PARTITION BY id_relawan ORDER BY created_at) AS prev
  FROM laporan WHERE id_relawan IS NOT NULL AND created_at IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 3 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY id_relawan ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid
  FROM r)
SELECT id_relawan, min(created_at) AS start_ts, max(created_at) AS end_ts, count(*) AS n
FROM s GROUP BY id_relawan, sid
"""

ROUTE_BY_COMPLETENESS_SQL = f"""
SELECT sheet_row,
  CASE WHEN coalesce(regexp_replace(koordinat_1, {_STRIP}, '', 'g') <> '', false) THEN 'coordinates'
       WHEN coalesce(regexp_replace(kab_kota, {_STRIP}, '', 'g') <> '', false) THEN 'regency'
       WHEN coalesce(regexp_replace(provinsi, {_STRIP}, '', 'g') <> '', false) THEN 'province'
       ELSE 'none' END AS tier
FROM activity_sheet
"""

STRIP_ADMIN_PREFIX_SQL = f"""
SELECT feature_pos, regexp_replace(replace(wadmkk, 'Kota Administrasi', ''), {_STRIP_NAME}, '', 'g') AS name
FROM admin_boundaries WHERE level = 'regency'
"""

POLYGON_BOUNDS_SQL = """
SELECT feature_pos,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v[1])) AS min_lon,
  list_min(list_transform(flatten(flatten(geometry)), lambda v: v[2])) AS min_lat,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v[1])) AS max_lon,
  list_max(list_transform(flatten(flatten(geometry)), lambda v: v[2])) AS max_lat
FROM village_boundaries
"""

FILE_LABEL_SQL = r"""
SELECT DISTINCT file_path, regexp_replace(regexp_extract(file_path, '[^/]*$'), '(?i)\.xlsx$', '') AS source_file
FROM survey_cells
"""

_ADDRESS_HEADERS = ["Alamat/Lokasi", "Lokasi Penerima", "Lokasi Kegiatan", "Lokasi", "Lokasi Acara",
                    "Lokasi Spanduk", "Lokasi/Alamat", "Alamat Lengkap Relawan", "Lokasi RBPR",
                    "Alamat Rumah", "Alamat Lengkap Penerima"]

COALESCE_ADDRESS_SQL = "SELECT file_path, row_no, coalesce({}) AS address FROM survey_cells".format(
    ", ".join(f"list_filter(cells, lambda c: c.header = '{h}' AND c.value IS NOT NULL)[1].value"
              for h in _ADDRESS_HEADERS))

SKIP_UNUSABLE_WORKBOOKS_SQL = """
SELECT file_path, count(*) AS rows FROM survey_cells GROUP BY file_path
HAVING NOT bool_or(len(list_filter(cells, lambda c: list_contains({}, c.header))) > 0)
""".format("[" + ", ".join(f"'{h}'" for h in _ADDRESS_HEADERS) + "]")

FILTER_PUBLISHED_SQL = """
SELECT file_path, row_no FROM survey_cells
WHERE list_filter(cells, lambda c: c.header = 'Status')[1].value = 'publish'
"""

FILTER_SENTINEL_COORDS_SQL = f"""
SELECT file_path, row_no FROM survey_cells
WHERE regexp_replace(list_filter(cells, lambda c: c.header = 'Kordinat')[1].value, {_STRIP}, '', 'g') = '0,0'
"""

_API_RECORDS = """
WITH pages AS (SELECT fetch_id, body FROM api_pages WHERE json_valid(body)
                 AND json_type(body, '$.data.data') = 'ARRAY'),
idx AS (SELECT fetch_id, body, unnest(range(CAST(json_array_length(body, '$.data.data') AS BIGINT))) AS i FROM pages),
rec AS (SELECT fetch_id, CAST(i AS INTEGER) AS rec_pos,
               json_extract(body, '$.data.data[' || i || ']') AS e FROM idx)
SELECT fetch_id, rec_pos,
  json_extract_string(e, '$.waktu_sesudah') AS waktu_sesudah,
  json_extract_string(e, '$.lokasi_provinsi') AS lokasi_provinsi,
  json_extract_string(e, '$.lokasi_kabupaten_kota') AS lokasi_kabupaten_kota,
  json_extract_string(e, '$.entitas_arah_dukungan') AS entitas_arah_dukungan,
  json_extract_string(e, '$.agenda_aktivitas') AS agenda_aktivitas,
  json_extract_string(e, '$.entitas_tokoh_internal') AS entitas_tokoh_internal,
  json_extract_string(e, '$.entitas_nama') AS entitas_nama,
  json_extract_string(e, '$.lokasi_spesifik') AS lokasi_spesifik,
  TRY_CAST(json_extract(e, '$.inserted_at') AS BIGINT) AS inserted_at
FROM rec
"""

API_RECORDS_SQL = _API_RECORDS

_LOCAL_TS = ("(make_timestamp((inserted_at - ((inserted_at % 1000) + 1000) % 1000) * 1000)"
             " + INTERVAL 7 HOUR)")

EPOCH_MS_TO_LOCAL_SQL = f"""
WITH r AS ({_API_RECORDS})
SELECT fetch_id, rec_pos, strftime({_LOCAL_TS}, '%Y-%m-%d %H:%M:%S') AS local_text FROM r
"""

_RULES = [("Deklarsi", "Deklarasi"), ("Dukungan", "Deklarasi"), ("Sembako", "Kegitan Sosial"),
          ("Bazar", "Kegitan Sosial"), ("Adakan", "Aktivitas Relawan"), ("Senam", "Aktivitas Relawan"),
          ("Jalan Santai", "Aktivitas Relawan"), ("Dzikir", "Kegiatan Keagamaan"),
          ("Fun", "Aktivitas Relawan"), ("Futsal", "Aktivitas Relawan"),
          ("Pelatihan", "Pemberdayaan Masyarakat"), ("Doa", "Kegiatan Keagamaan")]

CLASSIFY_KEYWORDS_SQL = "WITH r AS ({}) SELECT fetch_id, rec_pos, CASE {} END AS category FROM r".format(
    _API_RECORDS, " ".join(f"WHEN contains(agenda_aktivitas, '{k}') THEN '{v}'" for k, v in reversed(_RULES)))

_FIXED_TS = ("CASE WHEN regexp_full_match(waktu_sesudah, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
             "THEN try_strptime(waktu_sesudah, '%Y-%m-%d %H:%M:%S') END")

FILTER_TIME_WINDOW_SQL = f"""
WITH r AS ({_API_RECORDS})
SELECT fetch_id, rec_pos, {_FIXED_TS} AS activity_ts FROM r
WHERE {_FIXED_TS} >= TIMESTAMP '2023-11-01 00:00:00' AND {_FIXED_TS} < TIMESTAMP '2024-01-01 00:00:00'
"""

ANTI_JOIN_CREATED_AT_SQL = f"""
WITH r AS ({_API_RECORDS}), t AS (SELECT fetch_id, rec_pos, {_LOCAL_TS} AS insert_ts FROM r)
SELECT fetch_id, rec_pos, insert_ts FROM t
WHERE NOT EXISTS (SELECT 1 FROM stored_activities s WHERE s.source = 'Team Kemang'
                    AND s.created_at IS NOT NULL AND date_trunc('second', s.created_at) = t.insert_ts)
"""

API_RECORD_REPEATS_SQL = f"""
WITH r AS ({_API_RECORDS})
SELECT inserted_at, waktu_sesudah, count(*) AS copies, min(fetch_id) AS first_fetch FROM r
GROUP BY waktu_sesudah, lokasi_provinsi, lokasi_kabupaten_kota, entitas_arah_dukungan, agenda_aktivitas,
         entitas_tokoh_internal, entitas_nama, lokasi_spesifik, inserted_at
HAVING count(*) >= 2
"""

LATE_API_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT waktu_sesudah, lokasi_provinsi, lokasi_kabupaten_kota, entitas_arah_dukungan,
                  agenda_aktivitas, entitas_tokoh_internal, entitas_nama, lokasi_spesifik, inserted_at
           FROM ({_API_RECORDS})),
l AS (SELECT waktu_sesudah, inserted_at, lokasi_spesifik,
             date_diff('microsecond', {_FIXED_TS}, {_LOCAL_TS}) / 3.6e9 AS lag_hours FROM r)
SELECT waktu_sesudah, inserted_at, lag_hours, lokasi_spesifik FROM l WHERE lag_hours > 72
"""

_PARSED_SHEET = f"""
WITH s AS (SELECT sheet_row, regexp_replace(koordinat_1, {_STRIP}, '', 'g') AS t
           FROM activity_sheet WHERE koordinat_1 IS NOT NULL),
p AS (SELECT *, list_transform(string_split(t, ','), lambda x: regexp_replace(x, {_STRIP}, '', 'g')) AS parts
      FROM s),
q AS (SELECT *, len(parts) AS n,
        CASE WHEN len(parts) = 2 THEN parts[1] WHEN len(parts) = 4 THEN parts[1] || '.' || parts[2] END AS lat_t,
        CASE WHEN len(parts) = 2 THEN parts[2] WHEN len(parts) = 4 THEN parts[3] || '.' || parts[4] END AS lon_t
      FROM p),
r AS (SELECT *, CASE WHEN t = '' THEN 'empty' WHEN n NOT IN (2, 4) THEN 'parts'
        WHEN NOT (regexp_full_match(lat_t, '[+-]?[0-9]+(\\.[0-9]+)?')
                  AND regexp_full_match(lon_t, '[+-]?[0-9]+(\\.[0-9]+)?')) THEN 'number'
        WHEN NOT (TRY_CAST(lat_t AS DOUBLE) BETWEEN -90 AND 90
                  AND TRY_CAST(lon_t AS DOUBLE) BETWEEN -180 AND 180) THEN 'range' END AS reason
      FROM q),
parsed AS (SELECT sheet_row, CASE WHEN reason IS NULL THEN TRY_CAST(lat_t AS DOUBLE) END AS lat,
                  CASE WHEN reason IS NULL THEN TRY_CAST(lon_t AS DOUBLE) END AS lon,
                  reason IS NULL AS ok, reason FROM r)
"""

PARSE_COORDINATES_SQL = _PARSED_SHEET + "SELECT sheet_row, lat, lon, ok, reason FROM parsed"


def _fixed6_sql(v: str) -> str:
    n9 = f"CAST(floor({v} * 1e9) AS BIGINT)"
    n6 = f"(CASE WHEN {n9} < 0 THEN -1 ELSE 1 END * CAST(floor((abs({n9}) + 500) / 1000) AS BIGINT))"
    return (f"(CASE WHEN {n6} < 0 THEN '-' ELSE '' END || CAST(abs({n6}) // 1000000 AS VARCHAR) || '.' "
            f"|| lpad(CAST(abs({n6}) % 1000000 AS VARCHAR), 6, '0'))")


POINTS_TO_WKT_SQL = _PARSED_SHEET + (
    f"SELECT sheet_row, 'POINT (' || {_fixed6_sql('lon')} || ' ' || {_fixed6_sql('lat')} || ')' AS point_wkt "
    "FROM parsed WHERE ok")

# Brute-force containment: every parsed point against every village whose box holds it.
_EDGES = ("list_transform(r, lambda a, i: {'ax': a[1], 'ay': a[2], 'bx': r[(i % len(r)) + 1][1], "
          "'by': r[(i % len(r)) + 1][2]})")
_CROSSES = (f"(len(list_filter({_EDGES}, lambda e: ((e.ay > p.lat) <> (e.by > p.lat)) "
            "AND (p.lon < (e.bx - e.ax) * (p.lat - e.ay) / (e.by - e.ay) + e.ax))) % 2 = 1)")
_TOUCHES = (f"(len(list_filter({_EDGES}, lambda e: (e.bx - e.ax) * (p.lat - e.ay) - (e.by - e.ay) * (p.lon - e.ax) = 0 "
            "AND p.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
            "AND p.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))) > 0)")
_RING_AREA = ("(list_sum(list_transform(r, lambda a, i: a[1] * r[(i % len(r)) + 1][2] "
              "- r[(i % len(r)) + 1][1] * a[2])) / 2)")
_PART_AREA = ("list_sum(list_transform(part, lambda r, j: CASE WHEN j = 1 THEN abs({a}) ELSE -abs({a}) END))"
              .format(a=_RING_AREA))
_CONTAINS = (
    "(NOT list_bool_or(list_transform(flatten(v.geometry), lambda r: {t})) AND "
    "list_bool_or(list_transform(v.geometry, lambda part: "
    "list_transform(part[1:1], lambda r: {c})[1] AND "
    "NOT coalesce(list_bool_or(list_transform(part[2:], lambda r: {c})), false))))"
).format(t=_TOUCHES, c=_CROSSES)

_CONTAINING_PAIRS = _PARSED_SHEET + f""",
pts AS (SELECT sheet_row, lon, lat FROM parsed WHERE ok),
v AS (SELECT *,
        list_min(list_transform(flatten(flatten(geometry)), lambda q: q[1])) AS x0,
        list_max(list_transform(flatten(flatten(geometry)), lambda q: q[1])) AS x1,
        list_min(list_transform(flatten(flatten(geometry)), lambda q: q[2])) AS y0,
        list_max(list_transform(flatten(flatten(geometry)), lambda q: q[2])) AS y1,
        list_sum(list_transform(geometry, lambda part: {_PART_AREA})) AS area
      FROM village_boundaries),
pairs AS (
  SELECT p.sheet_row, v.feature_pos FROM pts p JOIN v
    ON p.lon BETWEEN v.x0 AND v.x1 AND p.lat BETWEEN v.y0 AND v.y1
  WHERE v.area > 0 AND {_CONTAINS})
"""

POINTS_INSIDE_POLYGON_SQL = _CONTAINING_PAIRS + "SELECT sheet_row, feature_pos FROM pairs"

LOCATE_POINTS_IN_VILLAGES_SQL = _CONTAINING_PAIRS + """,
first AS (SELECT sheet_row, min(feature_pos) AS feature_pos FROM pairs GROUP BY sheet_row)
SELECT p.sheet_row, p.lon, p.lat, f.feature_pos, v.kdppum AS province_code, v.kdpkab AS regency_code,
       v.kdcpum AS district_code, v.kdepum AS village_code, v.wadmpr AS province, v.wadmkk AS regency,
       v.wadmkc AS district, v.wadmkd AS village
FROM pts p LEFT JOIN first f ON p.sheet_row = f.sheet_row
LEFT JOIN village_boundaries v ON v.feature_pos = f.feature_pos
"""
