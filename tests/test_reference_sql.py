"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from petaspark import jobs
from petaspark.operators.reports import APPROVED_REPORT_ROWS_SQL
from tests.compare import rows_equal

CASES = sorted({name[:-4].lower(): getattr(jobs, name) for name in dir(jobs)
                if name.endswith("_SQL") and not name.startswith("_")}.items())
CASES.append(("approved_report_rows", APPROVED_REPORT_ROWS_SQL))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    ok, detail = rows_equal(df, sf001, sql)
    assert ok, detail
