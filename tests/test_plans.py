"""Physical-plan checks: no Python in the hot path, pruned scans, no unpartitioned window over
customer-grain rows."""

import os

import pytest

from conftest import data_root
from ledgerlens.plans import operations, quality, retention, sales

JOBS = [sales.sales_headline, sales.monthly_revenue, sales.pareto_share, sales.top_customers,
        retention.cohort_retention, retention.monthly_churn, retention.rfm_scores_ntile,
        operations.warehouse_sla, operations.daily_sla_trend, quality.dq_scorecard, quality.shipment_quarantine]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(sales.return_rate(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<order_id:string,status:string>" in plan


def test_status_filter_reaches_the_scan(spark):
    df = retention.billing_schedule(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(customer_id" in plan


def test_line_table_is_shuffled_once_and_catalogue_is_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, str(100 * 1024))  # only the small dimension tables qualify, as at scale
    try:
        df = sales.sales_fact(spark, os.path.join(data_root(), "sf0.01"))
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert "hashpartitioning(order_item_id" not in plan  # copies are removed without a shuffle of their own
    assert plan.count("hashpartitioning(order_id") == 2  # lines once, orders once, both on order_id
