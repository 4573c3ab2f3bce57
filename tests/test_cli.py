"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import sys

import pytest

from tessera import __main__ as cli


def test_runner_writes_job_result(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "degrees")
    monkeypatch.setattr(sys, "argv", ["tessera", "degree_distribution", sf001, out])
    cli.main()
    written = spark.read.parquet(out)
    assert written.columns == ["degree", "n_users"]
    assert written.groupBy().sum("n_users").first()[0] == spark.read.parquet(
        os.path.join(sf001, "friend_lists.parquet")).select("user_id").distinct().count()


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
