"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import os

from reqlens.jobs import __main__ as cli
from tests.conftest import data_dir


def test_runner_lists_jobs_and_writes_output(spark, scratch_dir, capsys):
    assert {"top_users", "overview_report", "stream_top_users", "apply_key_edits"} <= set(cli.JOBS)
    assert not {"requests", "api_keys", "work_dir", "expected_sql"} & set(cli.JOBS)
    tables = os.path.join(data_dir(), "sf0.001")
    cli.main(["count_api_keys", tables, "--show", "1"])
    assert "key_count" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "out")
    cli.main(["top_agents", tables, "--out", out])
    assert spark.read.parquet(out).count() == 10
