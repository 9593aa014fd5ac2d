"""Plan shape: filters reach the scan, top-k avoids a full sort, no Python in reports."""

from __future__ import annotations

import os

import pytest

from reqlens import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", ["top_agents", "user_top_agents", "top_anonymous", "usage_timeline",
                                  "user_recent_urls", "bucket_top_ip", "overview_report"])
def test_window_filter_is_pushed_and_no_python(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    text = plan(df)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("GreaterThan(timestamp," in p and "LessThanOrEqual(timestamp," in p for p in pushed)
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["top_agents", "top_referrers", "top_anonymous", "user_recent_urls"])
def test_top_k_is_take_ordered(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    text = plan(df)
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, tables):
    df = jobs.top_agents(spark, tables)
    text = plan(df)
    assert "ReadSchema: struct<timestamp:timestamp,blob6:string,_sample_interval:bigint>" in text


@pytest.mark.parametrize("name", ["top_users", "anonymous_labels"])
def test_boards_are_lazy_and_scan_the_log_once(spark, tables, name):
    spark.sparkContext.setJobGroup(name, name)
    text = plan(getattr(jobs, name)(spark, tables), "simple")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
    assert text.count("FileScan parquet [timestamp") == 1


@pytest.mark.parametrize("name", ["user_timeline", "user_top_agents", "user_recent_urls", "key_drilldown_report"])
def test_key_reports_read_one_key_from_the_raw_log(spark, tables, name):
    pushed = [line for line in plan(getattr(jobs, name)(spark, tables)).splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all(f"EqualTo(blob1,{jobs.DEFAULTS.api_key})" in p for p in pushed)


def test_bucket_scope_pushes_an_index_prefix(spark, tables):
    text = plan(jobs.bucket_timeline(spark, tables))
    assert "StringStartsWith(index1,anon_37_)" in text
