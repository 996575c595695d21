"""Helpers that run DuckDB reference SQL over the Parquet tables and compare row multisets."""

import math
import os

import duckdb

INPUT_TABLES = ["village_boundaries", "admin_boundaries", "organisasi", "relawan", "laporan",
                "api_pages", "activity_sheet", "survey_cells", "stored_activities", "gazetteer"]


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x))
                 for x in row)


def rows_equal(spark_df, data_dir, sql):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    exp_n = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    got_n = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    if exp_n == got_n:
        return True, ""
    only_exp = [r for r in exp_n if r not in set(got_n)][:5]
    only_got = [r for r in got_n if r not in set(exp_n)][:5]
    return False, f"rows {len(got_n)} vs {len(exp_n)}; only expected {only_exp}; only got {only_got}"
