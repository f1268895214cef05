"""The command line runs a job by name in the current session."""

from __future__ import annotations

import os

from propertylake.__main__ import main
from tests.conftest import data_root


def test_cli_writes_a_job_result(spark, scratch):
    out = os.path.join(scratch, "yearly")
    assert main(["yearly_totals", f"{data_root()}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_prints_a_job_result(spark, capsys):
    assert main(["national_average", f"{data_root()}/sf0.001", "--show", "1"]) == 0
    assert "avg_value" in capsys.readouterr().out
