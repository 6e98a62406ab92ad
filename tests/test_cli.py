"""The command-line runner finds every job and writes a job's result where asked."""

from __future__ import annotations

from kestrel.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert "volatility_extremes" in names and "forecast_backtest" in names
    assert len(names) >= 70


def test_runs_a_job_to_a_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "result")
    assert main(["symbol_volatility", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["symbol", "n_months", "volatility"]
