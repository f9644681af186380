"""Dashboard publishing jobs: each writes every dataset behind one dashboard.

A dataset goes to its own folder under ``out_dir`` (replacing earlier output), so a rerun replaces
the whole publication. Without ``out_dir`` that is one folder per job in the session's shared folder. Each job returns one row per dataset with the rows written, counted from
the written files. Datasets that share an expensive input (the net sales fact) read it from one
written copy instead of recomputing it per dataset; that copy also cuts the lineage, so a lost
executor never forces the joins to run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.ranking import materialize
from ledgerlens.operators import operations, quality, retention, sales
from ledgerlens.plans.common import tables
from ledgerlens.session import output_path


def _publish(spark: SparkSession, out_dir: str, datasets: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    written = []
    for name, build in datasets.items():
        path = f"{out_dir}/{name}"
        build().write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "dataset string, rows bigint")


def sales_marts_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the net sales fact once and write the eight sales dashboard datasets."""
    target = out_dir or output_path(spark, "sales-marts")
    lines, orders, products, customers, funnel = tables(spark, data_dir, "order_lines", "sales_orders", "products",
                                                        "shop_customers", "daily_funnel")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    fact = stored(sales.sales_fact(lines, orders, products, customers), "_sales_fact")
    # Two passes over the fact serve all datasets: each sums one of these much smaller tables.
    buyers = stored(sales.buyer_totals(fact), "_buyer_totals")
    sold = stored(sales.product_months(fact), "_product_months")
    return _publish(spark, target, {
        "sales_headline": lambda: sales.sales_headline(fact, orders, buyers),
        "monthly_revenue": lambda: sales.monthly_revenue(sold),
        "category_performance": lambda: sales.category_performance(sold),
        "region_share": lambda: sales.region_share(buyers),
        "top_products": lambda: sales.top_products(sold, products, k=10),
        "top_customers_net": lambda: sales.top_customers(fact, k=10, basis="net", buyers=buyers),
        "channel_funnel": lambda: sales.channel_funnel(funnel),
        "funnel_stages": lambda: sales.funnel_stages(funnel),
    })


def customer_marts_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight retention dashboard datasets."""
    target = out_dir or output_path(spark, "customer-marts")
    tx, subs = tables(spark, data_dir, "billing_transactions", "subscribers")
    churn_path = f"{target}/monthly_churn"

    def trailing() -> DataFrame:
        return retention.trailing_churn(spark.read.parquet(churn_path), months=12)

    return _publish(spark, target, {
        "subscription_headline": lambda: retention.subscription_headline(tx, subs),
        "mrr_trend": lambda: retention.mrr_trend(tx),
        "monthly_churn": lambda: retention.monthly_churn(tx),
        "trailing_churn": trailing,
        "cohort_matrix": lambda: retention.cohort_matrix(retention.cohort_retention(tx, subs), last=18, max_index=12),
        "new_vs_returning": lambda: retention.new_vs_returning(tx),
        "ltv_by_channel": lambda: retention.ltv_by(tx, subs, by="acq_channel"),
        "rfm_segments_notebook": lambda: retention.rfm_segments(retention.rfm_scores_quantile(tx), rules="notebook"),
    })


def operations_marts_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the raw feed and write the eight operations dashboard datasets (scorecards read the
    curated shipments, not the cleaned feed)."""
    target = out_dir or output_path(spark, "operations-marts")
    ships, feed = tables(spark, data_dir, "shipments", "shipment_feed")
    counts = materialize(quality.rule_counts(feed))  # one row, behind three datasets

    def bands() -> DataFrame:
        card = operations.sla_bands(operations.warehouse_sla(ships), target=90, floor=80)
        return card.select("warehouse_id", "warehouse_city", "shipments", "on_time_pct", "band", "meets_target")

    return _publish(spark, target, {
        "operations_headline": lambda: operations.operations_headline(ships),
        "warehouse_sla_bands": bands,
        "carrier_scorecard": lambda: operations.carrier_scorecard(ships, cost_basis="total"),
        "daily_sla_trend": lambda: operations.daily_sla_trend(ships, days=30, frame="rows"),
        "status_mix": lambda: operations.status_mix(ships),
        "dq_scorecard_dashboard": lambda: quality.dq_scorecard(feed, "dashboard", counts),
        "dq_rule_breakdown": lambda: quality.dq_rule_breakdown(feed, counts),
        "dq_score_band": lambda: quality.dq_score_band(feed, counts=counts),
    })
