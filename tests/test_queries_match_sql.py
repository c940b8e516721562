"""Every job with a SQL statement returns exactly what the statement returns, on a regular
export and on the export with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from snapwarden import jobs
from snapwarden.sqlfiles import query_sql, sql_files
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

# Statements that cover only part of a job's columns (the rest is free wording).
PARTIAL = {"report_line_fields": ("render_reports", ("html",)),
           "report_headers": ("build_reports", ("body",))}
NAMES = sorted(n for n in sql_files() if hasattr(jobs, n) or n in PARTIAL)
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {f: duck_for(data_root() / f) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, ducks, folder, name):
    job_name, drop = PARTIAL.get(name, (name, ()))
    df = getattr(jobs, job_name)(spark, str(data_root() / folder))
    assert_same(df, ducks[folder], query_sql(name), drop)
