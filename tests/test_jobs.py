"""Whole jobs over the given tables: replays, reruns, accounting and the odd-row tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from petaspark import jobs
from petaspark.plans import feeds as FD
from petaspark.session import work_dir
from tests.compare import rows_equal

ODD_JOBS = [
    "scrub_text", "strip_admin_prefix", "tokenize_address", "extract_village_name", "epoch_ms_to_local",
    "parse_activity_ts", "week_of_month", "parse_coordinates", "points_to_wkt", "wkt_to_coords",
    "assign_activity_ids", "join_volunteer_org", "join_report_volunteer", "filter_approved_tags",
    "decode_candidate", "approved_report_rows", "override_category", "anti_join_activity_ts",
    "geocode_addresses", "api_records", "classify_keywords", "anti_join_created_at", "filter_time_window",
    "survey_rows_aligned", "coalesce_address", "file_label", "skip_unusable_workbooks", "filter_published",
    "filter_sentinel_coords", "repair_sentinel_coords", "route_by_completeness", "join_province_polygon",
    "join_regency_polygon", "sample_point_in_area", "reconcile_row_counts", "locate_points_in_villages",
    "points_inside_polygon", "polygon_bounds", "multipolygon_centroids", "village_code_lookup",
    "report_feed_load", "drop_staging_columns", "backfill_admin_names", "organisation_reach",
    "api_feed_load", "sort_by_activity_ts", "survey_feed_load", "sheet_feed_locate", "union_feeds",
    "reject_ledger", "gazetteer_resolve", "activities_per_district", "activity_type_mix", "map_positions",
    "activities_per_area_daily", "activity_density_grid", "volunteer_leaderboard", "volunteer_sessions",
    "approx_report_quantiles", "approx_distinct_addresses", "review_sample", "reported_area_mismatch",
    "duplicate_load_audit", "late_api_records", "api_record_repeats", "address_match_rate",
    "geocode_outlier_flags", "near_duplicate_reports", "active_village_regions", "posko_site_clusters",
    "category_classifier", "village_from_address_model", "filter_by_source", "preview_last_rows",
    "boundary_layer_prepare", "invalid_boundary_features", "unreadable_api_pages",
]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the test data")
    return path


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    df.write.format("noop").mode("overwrite").save()


SQL_CASES = sorted(n[:-4].lower() for n in dir(jobs) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", SQL_CASES)
def test_reference_sql_on_odd_rows(spark, odd, name):
    ok, detail = rows_equal(getattr(jobs, name)(spark, odd), odd, getattr(jobs, f"{name.upper()}_SQL"))
    assert ok, detail


def test_refresh_replay_adds_nothing_and_matches_batch_feeds(spark, sf0001):
    target = work_dir(spark, "t-refresh")
    first = jobs.incremental_refresh(spark, sf0001, target)
    n_first = first.count()
    assert jobs.incremental_refresh(spark, sf0001, target).count() == n_first
    expected = jobs.report_feed_load(spark, sf0001).unionByName(jobs._api_feed(spark, sf0001).rows)
    key = ["activity_ts", "address", "source", "created_at"]
    assert sorted(map(tuple, first.select(key).collect()), key=str) == \
        sorted(map(tuple, expected.select(key).collect()), key=str)


def test_refresh_goes_on_with_new_files(spark, sf0001, tmp_path):
    folder, target = str(tmp_path), work_dir(spark, "t-refresh")
    for name in jobs.TABLES:
        if name != "laporan":
            (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    reports = jobs._t(spark, sf0001, "laporan")
    reports.where("id_laporan % 2 = 0").write.parquet(f"{folder}/laporan.parquet")
    half = jobs.incremental_refresh(spark, folder, target).count()
    reports.where("id_laporan % 2 = 1").write.mode("append").parquet(f"{folder}/laporan.parquet")
    assert jobs.incremental_refresh(spark, folder, target).count() > half


def test_reports_without_a_time_get_area_names(spark, sf0001):
    tables = {n: jobs._t(spark, sf0001, n) for n in jobs.TABLES}
    untimed = tables["laporan"].withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    args = (tables["relawan"], tables["organisasi"], tables["gazetteer"], tables["village_boundaries"], None)
    timed = FD.report_feed_load(tables["laporan"], *args, with_ids=False).rows.count()
    assert FD.report_feed_load(untimed, *args, with_ids=False, need_time=False).rows.count() == timed > 0
    assert FD.report_feed_load(untimed, *args, with_ids=False).rows.count() == 0


def test_every_survey_row_is_an_activity_or_a_reject(spark, sf001, odd):
    for folder in (sf001, odd):
        rejects = jobs.survey_feed_rejects(spark, folder)
        stages = {r.stage: r.n for r in rejects.groupBy("stage").agg(F.count("*").alias("n")).collect()}
        assert jobs.survey_feed_load(spark, folder).count() + sum(stages.values()) == jobs._t(spark, folder, "survey_cells").count()
        assert stages.get("workbook", 0) == sum(r["rows"] for r in jobs.skip_unusable_workbooks(spark, folder).collect())
        assert rejects.where("(stage = 'coordinates') != (reason is not null)").count() == 0
