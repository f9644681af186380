"""Cross-job invariants and approximate jobs against their exact counterparts."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from ledgerlens.operators import operations, retention, sales
from ledgerlens.plans.common import tables


def _dir(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_breakdowns_sum_to_net_revenue(spark):
    lines, orders, products, customers = tables(spark, _dir("odd"), "order_lines", "sales_orders", "products",
                                                "shop_customers")
    fact = sales.sales_fact(lines, orders, products, customers)
    total = fact.agg(F.sum("gross_revenue")).first()[0]
    assert sales.category_performance(fact).agg(F.sum("revenue")).first()[0] == total
    assert sales.region_share(fact).agg(F.sum("revenue")).first()[0] == total
    assert sales.monthly_revenue(fact).agg(F.sum("revenue")).first()[0] == total


def test_new_plus_returning_is_active_and_segments_cover_payers(spark):
    (tx,) = tables(spark, _dir("odd"), "billing_transactions")
    nvr = retention.new_vs_returning(tx)
    assert nvr.where(F.col("new_customers") + F.col("returning_customers") != F.col("active_customers")).count() == 0
    mrr = retention.mrr_trend(tx).select("month", F.col("active").alias("active_customers"))
    assert nvr.select("month", "active_customers").exceptAll(mrr).count() == 0
    payers = tx.where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert retention.rfm_segments(retention.rfm_scores_ntile(tx)).agg(F.sum("customers")).first()[0] == payers


def test_results_do_not_depend_on_partitioning(spark):
    (tx,) = tables(spark, _dir("odd"), "billing_transactions")
    a = retention.rfm_scores_ntile(tx)
    b = retention.rfm_scores_ntile(tx.repartition(13))
    assert a.exceptAll(b).count() == 0


def test_approximate_payers_within_five_percent(spark):
    (tx,) = tables(spark, _dir(), "billing_transactions")
    joined = retention.approx_monthly_payers(tx).join(retention.mrr_trend(tx), "month", "full")
    assert joined.where(F.col("active").isNull() | F.col("active_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("active_estimate") - F.col("active")) > 0.05 * F.col("active")).count() == 0


def test_approximate_median_ltv_rank_bound(spark):
    tx, subs = tables(spark, _dir(), "billing_transactions", "subscribers")
    est = retention.approx_median_ltv(tx, subs).first()
    ltv = retention.customer_ltv(tx, subs)
    below = ltv.where(F.col("ltv") < est.median_ltv_estimate).count()
    at_most = ltv.where(F.col("ltv") <= est.median_ltv_estimate).count()
    assert est.payers == ltv.count()
    half = est.payers / 2
    assert below - 0.005 * est.payers <= half <= at_most + 0.005 * est.payers


def test_approximate_lead_time_quantiles_rank_bound(spark):
    (ships,) = tables(spark, _dir(), "shipments")
    for row in operations.approx_lead_time_quantiles(ships).collect():
        mine = ships.where(F.col("carrier") == row.carrier)
        n = mine.count()
        assert row.shipments == n
        for value, p in [(row.p50_days, 0.5), (row.p95_days, 0.95)]:
            lo = mine.where(F.col("total_days") < value).count() + 1
            hi = mine.where(F.col("total_days") <= value).count()
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
