"""The command-line runner writes a job's result and never replaces an existing path."""

import tempfile

import pytest

from campusflow import cli
from tests.conftest import data_root


def test_runs_a_job_with_as_of(spark, capsys):
    out = tempfile.mkdtemp(prefix="campusflow-cli-") + "/summary"
    assert cli.main(["academic_summary", "--root", data_root("sf0.001"), "--out", out,
                     "--as-of", "2024-01-31T00:00:00+00:00"]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        cli.main(["academic_summary", "--root", data_root("sf0.001"), "--out", out])


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    assert "student_features" in capsys.readouterr().out.split()
