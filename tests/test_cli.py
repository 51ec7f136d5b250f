"""The command line lists and runs jobs."""

from __future__ import annotations

from yardstick.__main__ import main
from yardstick.catalog import jobs


def test_cli_writes_a_job_result(spark, data_root, scratch_dir, capsys):
    assert main(["--list"]) == 0
    assert "learn_scale_factors" in capsys.readouterr().out
    out = f"{scratch_dir}/card"
    assert main(["agency_scorecard_critical", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
