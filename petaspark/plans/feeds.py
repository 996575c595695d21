"""The four feeds, each turning raw input rows into located, typed activity rows plus rejects.

Every input row ends in exactly one of: the feed's rows, a filter (approval, already stored,
repeated record) or the feed's rejects with a stage and a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaspark import schema as SC
from petaspark.functions.classify import SURVEY_CANDIDATE, classify_keywords, override_category
from petaspark.functions.coords import parse_coordinates
from petaspark.functions.geometry import points_to_wkt
from petaspark.functions.temporal import epoch_ms_to_local_ts, parse_activity_ts, parse_fixed_ts
from petaspark.functions.text import scrub_text, strip_admin_prefix
from petaspark.operators import spatial as SP
from petaspark.operators.geocode import lookup_coordinates
from petaspark.operators.ids import assign_activity_ids, source_digit
from petaspark.operators.incremental import new_by_timestamp
from petaspark.operators.reports import approved_report_rows
from petaspark.operators.sheet import (join_names, province_polygons, regency_polygons,
                                       route_by_completeness)
from petaspark.operators.survey import repair_sentinel_coords, skip_unusable_workbooks, survey_rows_aligned
from petaspark.sources.api import RECORD_FIELDS, api_records

DEFAULT_SEED = 20231001

REJECT_COLUMNS = ["feed", "row_key", "stage", "reason"]


class FeedResult(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _split(df: DataFrame, reject: Column, feed: str, row_key: Column):
    """Rows where ``reject`` (a struct of stage and reason) is null, and the rejects."""
    staged = df.withColumn("_reject", reject)
    good = staged.where(F.col("_reject").isNull()).drop("_reject")
    bad = staged.where(F.col("_reject").isNotNull()).select(
        F.lit(feed).alias("feed"), row_key.cast("string").alias("row_key"),
        F.col("_reject.stage").alias("stage"), F.col("_reject.reason").alias("reason"))
    return good, bad


def _reject(stage: str, reason) -> Column:
    r = reason if isinstance(reason, Column) else F.lit(reason)
    return F.struct(F.lit(stage).alias("stage"), r.alias("reason"))


def _geocode_reject(address: Column, coord: Column, parsed: Column, ts: Column) -> Column:
    return (F.when(address.isNull() | (address == ""), _reject("geocode", "no address"))
            .when(coord.isNull(), _reject("geocode", "not in gazetteer"))
            .when(~parsed["ok"], _reject("coordinates", parsed["reason"]))
            .when(ts.isNull(), _reject("timestamp", "missing or unparsable")))


def _locate(df: DataFrame, villages: DataFrame, cell_size: float) -> DataFrame:
    features = SP.village_features(villages)
    return SP.locate_points(df, features, "lon", "lat", cell_size=cell_size)


def _finish_located(df: DataFrame, backfill: bool) -> DataFrame:
    """Kind 'Aktual' when a village matched; optionally copy its names to the reported ones."""
    out = df.withColumn("location_kind", F.when(F.col("feature_pos").isNotNull(),
                                                F.lit(SC.LOCATION_ACTUAL)))
    out = out.withColumn("point_wkt", points_to_wkt(F.col("lon"), F.col("lat")))
    if backfill:
        out = out.withColumns({"reported_province": F.col("province"),
                               "reported_regency": F.col("regency")})
    return out


# --- report database ------------------------------------------------------------------------------

def report_feed_load(laporan: DataFrame, relawan: DataFrame, organisasi: DataFrame,
                     gazetteer: DataFrame, villages: DataFrame, stored: DataFrame | None,
                     key_to_second: bool = False, with_ids: bool = True, need_time: bool = True,
                     cell_size: float = SP.DEFAULT_CELL_SIZE) -> FeedResult:
    """New approved reports, geocoded from their address, placed in villages, with ids.

    With ``stored`` None every approved report counts as new; ``with_ids`` False skips ids.
    Reports without a time are rejected unless ``need_time`` is False; ids need the time.
    """
    approved = approved_report_rows(laporan, relawan, organisasi)
    new = approved if stored is None else new_by_timestamp(
        approved, F.col("created_at"), stored, SC.SOURCE_REPORTS, "activity_ts", key_to_second)
    geo = lookup_coordinates(new, gazetteer, "alamat")
    parsed = parse_coordinates(F.col("coord"))
    geo = geo.withColumn("_p", parsed)
    good, rejects = _split(geo, _geocode_reject(F.col("alamat"), F.col("coord"), F.col("_p"),
                                                F.col("created_at") if need_time else F.lit(True)),
                           "laporan", F.col("id_laporan"))
    pts = good.select(
        "id_laporan", F.col("created_at").alias("activity_ts"), "candidate",
        F.col("deskripsi").alias("activity"), "person", "organisation",
        override_category(F.col("id_laporan_tag"), F.col("category")).alias("category"),
        F.col("alamat").alias("address"),
        F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    located = _finish_located(_locate(pts, villages, cell_size), backfill=True)
    located = located.withColumn("source", F.lit(SC.SOURCE_REPORTS))
    if not with_ids:
        return FeedResult(located, rejects)
    stored_ids = (stored if stored is not None else laporan.sparkSession.createDataFrame(
        [], "activity_id string")).select("activity_id")
    with_ids = assign_activity_ids(located, ["id_laporan"], "activity_ts",
                                   source_digit(SC.SOURCE_REPORTS), stored_ids)
    return FeedResult(SC.conform(with_ids), rejects)


# --- REST API ---------------------------------------------------------------------------------------

def unique_api_records(pages: DataFrame) -> DataFrame:
    """One row per distinct record (all nine fields equal), keeping its first page position."""
    recs = api_records(pages)
    return (recs.groupBy(*RECORD_FIELDS)
            .agg(F.min(F.struct("fetch_id", "rec_pos")).alias("_first"))
            .select("_first.fetch_id", "_first.rec_pos", *RECORD_FIELDS))


def api_feed_load(pages: DataFrame, gazetteer: DataFrame, villages: DataFrame,
                  stored: DataFrame, key_to_second: bool = False, with_ids: bool = True,
                  cell_size: float = SP.DEFAULT_CELL_SIZE) -> FeedResult:
    """New API records, geocoded, placed, classified by keyword and given ids.

    ``with_ids`` False skips ids (their rounds run eagerly), for callers that need only rejects.
    """
    recs = unique_api_records(pages).withColumn("insert_ts", epoch_ms_to_local_ts(F.col("inserted_at")))
    new = new_by_timestamp(recs, F.col("insert_ts"), stored, SC.SOURCE_API, "created_at",
                           key_to_second)
    new = new.withColumn("activity_ts", parse_fixed_ts(F.col("waktu_sesudah")))
    geo = lookup_coordinates(new, gazetteer, "lokasi_spesifik")
    geo = geo.withColumn("_p", parse_coordinates(F.col("coord")))
    good, rejects = _split(geo, _geocode_reject(F.col("lokasi_spesifik"), F.col("coord"),
                                                F.col("_p"), F.col("activity_ts")),
                           "api", F.concat_ws(":", "fetch_id", "rec_pos"))
    pts = good.select(
        *RECORD_FIELDS, "activity_ts",
        F.col("lokasi_provinsi").alias("reported_province"),
        F.col("lokasi_kabupaten_kota").alias("reported_regency"),
        F.col("entitas_arah_dukungan").alias("candidate"),
        F.col("agenda_aktivitas").alias("activity"),
        F.col("entitas_tokoh_internal").alias("person"),
        F.col("entitas_nama").alias("organisation"),
        F.col("lokasi_spesifik").alias("address"),
        F.col("insert_ts").alias("created_at"),
        classify_keywords(F.col("agenda_aktivitas")).alias("category"),
        F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    located = _finish_located(_locate(pts, villages, cell_size), backfill=False)
    located = located.withColumn("source", F.lit(SC.SOURCE_API))
    if not with_ids:
        return FeedResult(located, rejects)
    with_ids = assign_activity_ids(located, RECORD_FIELDS, "activity_ts",
                                   source_digit(SC.SOURCE_API), stored.select("activity_id"))
    return FeedResult(SC.conform(with_ids), rejects)


# --- survey workbooks ------------------------------------------------------------------------------

def _judged_survey_rows(cells: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Aligned rows of usable workbooks with their time and point, and ``_reject`` where one of them is missing."""
    aligned = repair_sentinel_coords(survey_rows_aligned(cells), gazetteer)
    aligned = aligned.withColumns({"_p": parse_coordinates(F.col("coord")),
                                   "activity_ts": parse_activity_ts(F.col("survey_date"))})
    return aligned.withColumn("_reject", F.when(F.col("activity_ts").isNull(), _reject("timestamp", F.lit(None).cast("string")))
                              .when(~F.col("_p.ok"), _reject("coordinates", F.col("_p.reason"))))


def survey_rejects(cells: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``file_path, row_no, stage, reason`` of every survey row that gives no activity, skipped workbooks included."""
    skipped = cells.join(skip_unusable_workbooks(cells), "file_path", "left_semi").select(
        "file_path", "row_no", F.lit("workbook").alias("stage"), F.lit(None).cast("string").alias("reason"))
    judged = _judged_survey_rows(cells, gazetteer).where(F.col("_reject").isNotNull())
    return skipped.unionByName(judged.select("file_path", "row_no", "_reject.stage", "_reject.reason"))


def survey_feed_load(cells: DataFrame, gazetteer: DataFrame, villages: DataFrame,
                     stored: DataFrame, candidate: str = SURVEY_CANDIDATE,
                     cell_size: float = SP.DEFAULT_CELL_SIZE) -> FeedResult:
    """Survey rows of usable workbooks, placeholder coordinates repaired, placed, with ids."""
    good = _judged_survey_rows(cells, gazetteer).where(F.col("_reject").isNull())
    reason = F.coalesce("reason", F.when(F.col("stage") == "workbook", "no address column").otherwise("missing or unparsable"))
    rejects = survey_rejects(cells, gazetteer).select(
        F.lit("survey").alias("feed"), F.concat_ws(":", "file_path", "row_no").alias("row_key"), "stage", reason.alias("reason"))
    pts = good.select("file_path", "row_no", "source_file", "activity_ts", "organisation",
                      "person", "activity", "category", "address",
                      F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))
    located = _finish_located(_locate(pts, villages, cell_size), backfill=True)
    located = located.withColumns({"candidate": F.lit(candidate), "source": F.lit(SC.SOURCE_SURVEY)})
    with_ids = assign_activity_ids(located, ["file_path", "row_no"], "activity_ts",
                                   source_digit(SC.SOURCE_SURVEY), stored.select("activity_id"))
    return FeedResult(SC.conform(with_ids), rejects)


# --- hand-kept sheet --------------------------------------------------------------------------------

SHEET_RENAMES = [
    ("idx", "activity_id"), ("provinsi", "reported_province"), ("kab_kota", "reported_regency"),
    ("capres_cawapres", "candidate"), ("kegiatan", "activity"), ("isu", "issue"),
    ("nama_tokoh", "person"), ("posisi", "position"), ("nama_organisasi", "organisation"),
    ("kategori", "category"), ("scope", "scope"), ("nama_media", "media_name"),
    ("jenis_media", "media_type"), ("alamat_1", "address"), ("alamat_2", "address_2"),
    ("alamat_3", "address_3"), ("link_sumber", "source_url"), ("sumber_data", "source"),
]
SHEET_TEXT_COLUMNS = [src for src, _ in SHEET_RENAMES]


class SheetResult(NamedTuple):
    rows: DataFrame       # 31 columns
    audited: DataFrame    # rows with _tier and _sheet_row kept, for the per-tier audit
    rejects: DataFrame
    routed: DataFrame     # every input row with its tier


def _area_tier(rows: DataFrame, polygons: DataFrame, row_col: str, poly_col: str, seed: int,
               tier: str):
    matched, unmatched = join_names(rows, SP.with_sampling_layout(polygons), row_col, poly_col)
    sampled = SP.sample_point_in_geometry(matched, ["sheet_row", "area_pos"], seed)
    name_rejects = unmatched.select("sheet_row", F.lit("name_join").alias("stage"),
                                    F.lit(f"no {tier} named so").alias("reason"))
    failed = sampled.where(~F.col("ok")).select(
        "sheet_row", F.lit("name_join").alias("stage"),
        F.lit("no point found in polygon").alias("reason"))
    return sampled.where("ok").drop("ok", "geometry"), name_rejects.unionByName(failed)


def sheet_feed_locate(sheet: DataFrame, villages: DataFrame, admin: DataFrame,
                      seed: int = DEFAULT_SEED,
                      cell_size: float = SP.DEFAULT_CELL_SIZE) -> SheetResult:
    """Locate each sheet row by its tier and produce cleaned 31-column sheet activities."""
    routed = route_by_completeness(sheet).select("sheet_row", "tanggal", "koordinat_1", "tier",
                                                 *SHEET_TEXT_COLUMNS)
    # Coordinate tier: parse, then place in the first containing village.
    coord_rows = routed.where(F.col("tier") == "coordinates").withColumn(
        "_p", parse_coordinates(F.col("koordinat_1")))
    coord_ok = coord_rows.where("_p.ok").withColumns({"lat": F.col("_p.lat"),
                                                      "lon": F.col("_p.lon")}).drop("_p")
    coord_rejects = coord_rows.where(~F.col("_p.ok")).select(
        "sheet_row", F.lit("coordinates").alias("stage"), F.col("_p.reason").alias("reason"))
    located = _locate(coord_ok, villages, cell_size).withColumn(
        "location_kind", F.lit(SC.LOCATION_ACTUAL)).drop("feature_pos")
    # Regency tier: every regency polygon with that exact name, one imputed point each.
    reg, reg_rejects = _area_tier(routed.where(F.col("tier") == "regency"),
                                  regency_polygons(admin), "kab_kota", "wadmkk", seed, "regency")
    reg = reg.select(*routed.columns, "lat", "lon",
                     F.col("kdppum").alias("province_code"), F.col("kdpkab").alias("regency_code"),
                     F.col("wadmpr").alias("province"), F.col("wadmkk").alias("regency"),
                     F.lit(SC.LOCATION_RANDOM).alias("location_kind"))
    # Province tier: the same against province polygons.
    prov, prov_rejects = _area_tier(routed.where(F.col("tier") == "province"),
                                    province_polygons(admin), "provinsi", "wadmpr", seed, "province")
    prov = prov.select(*routed.columns, "lat", "lon",
                       F.col("kdppum").alias("province_code"), F.col("wadmpr").alias("province"),
                       F.lit(SC.LOCATION_RANDOM).alias("location_kind"))
    none_rejects = routed.where(F.col("tier") == "none").select(
        "sheet_row", F.lit("name_join").alias("stage"), F.lit("no location given").alias("reason"))
    stacked = located.unionByName(reg, allowMissingColumns=True).unionByName(
        prov, allowMissingColumns=True)
    cleaned = stacked.withColumns({
        "kab_kota": strip_admin_prefix(F.col("kab_kota")),
        "regency": strip_admin_prefix(F.col("regency")),
        "alamat_1": scrub_text(F.col("alamat_1")),
        "point_wkt": points_to_wkt(F.col("lon"), F.col("lat")),
        "activity_ts": parse_activity_ts(F.col("tanggal")),
    })
    renamed = cleaned.select(
        *[F.col(src).alias(dst) for src, dst in SHEET_RENAMES],
        "activity_ts", "lat", "lon", "point_wkt", "location_kind",
        *[c for c in SC.AREA_COLUMNS if c in cleaned.columns],
        F.col("tier").alias("_tier"), F.col("sheet_row").alias("_sheet_row"))
    rows = SC.conform(renamed, SC.SHEET_COLUMNS)
    rejects = (coord_rejects.unionByName(reg_rejects).unionByName(prov_rejects)
               .unionByName(none_rejects)
               .select(F.lit("sheet").alias("feed"), F.col("sheet_row").cast("string").alias("row_key"),
                       "stage", "reason"))
    return SheetResult(rows, renamed, rejects, routed)
