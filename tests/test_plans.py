"""Plan shapes: pruned scans, pushed filters, map-side aggregation, no Python in hot paths."""

from __future__ import annotations

from kestrel.plans import cells, volatility


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_pushes_and_stays_in_the_jvm(spark, data_root):
    plan = _plan(volatility.volatility_extremes(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<symbol:string,date:date,adj_close:double>" in plan
    assert "IsNotNull(adj_close)" in plan
    assert "partial_min" in plan and "partial_max" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "TakeOrderedAndProject" in plan


def test_family_scan_pushes_the_filter(spark, data_root):
    plan = _plan(cells.scan_cell_families(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(family" in plan


PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonMapInArrow", "FlatMapCoGroupsInPandas")
# Jobs whose per-series model fits run in Arrow-batched Pandas UDFs.
MODEL_FIT_JOBS = {"ses_forecast_fitted"}
