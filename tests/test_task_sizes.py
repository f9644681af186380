"""Large tables are divided by their rows, so that what one task holds does not grow with them."""

import os
import re

import pytest

from conftest import data_root
from ledgerlens.functions import partitioning
from ledgerlens.operators import churn_risk, retention as charges, sales as sales_steps
from ledgerlens.plans import marts, retention, sales
from ledgerlens.plans.common import tables


def subscriber_months(spark, folder):
    return churn_risk.subscriber_months(*tables(spark, folder, "billing_transactions", "subscribers"))


LINE_JOBS = [
    sales.returns_monitor,
    sales.return_rate_by_product,
    sales.return_rate_by_category,
    sales.return_rate_by_month,
    sales.average_order_value,
    sales.average_order_value_net,
    sales.revenue_margin,
]
CHARGE_JOBS = [
    subscriber_months,
    retention.clean_transactions,
    retention.cohort_retention,
    retention.monthly_churn,
]
#: These keep results between steps, so their last plan does not show how charges were dealt.
STEPPED_JOBS = [
    retention.churn_risk_scores,
    retention.mrr_movements,
    retention.cohort_matrix,
    marts.customer_marts_publish,
    retention.retention_curve,
    retention.retention_curve_fill_zero,
]


@pytest.mark.parametrize("job, table, key", [*((job, "order_lines", "order_id") for job in LINE_JOBS),
                                             *((job, "billing_transactions", "customer_id") for job in CHARGE_JOBS)],
                         ids=lambda x: getattr(x, "__name__", None))
def test_partitions_follow_the_rows(spark, monkeypatch, job, table, key):
    folder = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 50)
    (rows,) = tables(spark, folder, table)
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    dealt = {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+, (\d+)\)", plan)}
    assert dealt == {rows.count() // 50 + 1}


@pytest.mark.parametrize("job", STEPPED_JOBS, ids=lambda job: job.__name__)
def test_charges_are_dealt_by_customer(spark, monkeypatch, job):
    folder = os.path.join(data_root(), "sf0.001")
    (tx,) = tables(spark, folder, "billing_transactions")
    calls, deal = [], charges.deal
    monkeypatch.setattr(charges, "deal", lambda df, key, rows: calls.append((key, rows)) or deal(df, key, rows))
    job(spark, folder)
    assert calls and set(calls) == {("customer_id", tx.count())}


@pytest.mark.parametrize("job", [retention.cohort_matrix, retention.retention_curve, marts.customer_marts_publish],
                         ids=lambda job: job.__name__)
def test_subscribers_are_not_sent_to_every_task(spark, monkeypatch, job):
    plans, keep = [], charges.materialize
    monkeypatch.setattr(charges, "materialize",
                        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    job(spark, os.path.join(data_root(), "sf0.001"))
    assert set(re.findall(r"(\w+Join) \[customer_id", "".join(plans))) == {"SortMergeJoin"}


def test_payers_are_counted_where_their_charges_lie(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2)
    tx = spark.sql("""SELECT c AS customer_id, DATE'2024-01-05' + d AS transaction_date, CAST(a AS decimal(10,2)) AS amount
                      FROM VALUES ('a', 0, 5), ('a', 3, 7), ('b', 1, 1), (NULL, 1, 9), ('b', 40, 2) AS t(c, d, a)""")
    trend = charges.mrr_trend(tx)
    assert "hashpartitioning(customer_id" in trend._jdf.queryExecution().executedPlan().toString()
    assert "count(distinct" not in trend._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.month.month, int(r.mrr), r.active) for r in trend.orderBy("month").collect()] == [(1, 13, 2), (2, 2, 1)]


def test_sales_datasets_are_summed_from_smaller_tables(spark, monkeypatch, tmp_path):
    read = {}
    for name in ("monthly_revenue", "category_performance", "region_share", "top_products"):
        job = getattr(sales_steps, name)
        monkeypatch.setattr(sales_steps, name, lambda df, *a, _n=name, _f=job, **k: read.update({_n: df.columns}) or _f(df, *a, **k))
    folder = os.path.join(data_root(), "sf0.001")
    marts.sales_marts_publish(spark, folder, str(tmp_path))
    assert len(read) == 4 and not any("order_item_id" in columns for columns in read.values())
    monkeypatch.undo()
    for name in ("sales_headline", "monthly_revenue", "category_performance", "region_share", "top_products", "top_customers_net"):
        alone, published = getattr(sales, name)(spark, folder), spark.read.parquet(str(tmp_path / name))
        assert published.dtypes == alone.dtypes
        assert sorted(published.collect(), key=str) == sorted(alone.collect(), key=str)


def test_stored_fact_moves_rows_before_they_are_priced(spark, monkeypatch, tmp_path):
    moved = []
    gather = sales.gather_months
    monkeypatch.setattr(sales, "gather_months", lambda df, date: moved.extend(df.columns) or gather(df, date))
    sales.store_sales_fact(spark, os.path.join(data_root(), "sf0.001"), str(tmp_path / "store"))
    assert "order_item_id" in moved and not {"category", "gross_revenue", "cost", "gross_profit"} & set(moved)
