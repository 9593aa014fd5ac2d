"""Every job with expected-result SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from reqlens import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL = jobs.expected_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
def test_job_matches_expected_sql(spark, name, scale):
    tables = os.path.join(data_dir(), scale)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, tables, SQL[name])
