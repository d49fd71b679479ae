"""Physical plan checks: no Python evaluation, filters and columns pushed into the scans,
and no single-partition exchange over unaggregated rows."""

from __future__ import annotations

import pytest

from goldleaf import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_sales", "sales_over_time", "report_customers", "check_trimmed",
                                  "read_feed_rejects", "fact_sales_as_of_version", "order_number_keys"])
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.check_non_negative_cost(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_dimension_keys_avoid_single_partition(spark, data_root):
    plan = _plan(jobs.dim_customers(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan
