"""Tests for running jobs through the `python -m skerry` CLI."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from skerry import __main__ as command_line
from skerry.catalog import discover_jobs
from tests.support import column_values, stored


@pytest.fixture
def run(spark, odd, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    return lambda job, *options: command_line.main(
        [job, "--input", odd, "--output", output, *options]
    )


def test_job_kwargs_are_exposed_as_cli_options(spark, run, output):
    run("price_history_daily", "--adjustment", "none", "--no-rounding")
    assert 10.126 in column_values(stored(spark, output, "daily_history"), "close")


def test_output_table_is_named_after_job(spark, run, output):
    run("panel_wide", "--symbols", "TWO", "NONE")
    assert column_values(stored(spark, output, "panel_wide"), "close_two") == [11, 11]


def test_job_runs_in_fresh_process(spark, sample, output):
    command = [
        sys.executable,
        "-m",
        "skerry",
        "lasso_map",
        "--input",
        sample,
        "--output",
        output,
        "--cores",
        "2",
    ]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=300)
    assert len(stored(spark, output, "weights")) == 2 * 785


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
