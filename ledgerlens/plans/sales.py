"""Sales jobs: each reads the landing tables under ``data_dir`` and returns one result DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import month_start
from ledgerlens.functions.ranking import materialize
from ledgerlens.operators import sales, trading
from ledgerlens.plans.common import tables
from ledgerlens.session import output_path
from ledgerlens.sources.monthly import gather_months, read_months, replace_month, write_months
from ledgerlens.sources.schemas import SALES_FACT


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, orders, products, customers = tables(spark, data_dir, "order_lines", "sales_orders", "products",
                                                "shop_customers")
    return sales.sales_fact(lines, orders, products, customers)


def line_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct order line priced from the catalogue."""
    lines, products = tables(spark, data_dir, "order_lines", "products")
    return sales.line_economics(lines, products)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The net sales fact at line grain."""
    return _fact(spark, data_dir)


def revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline net revenue, gross profit and margin."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.revenue_margin(lines, orders, products)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per Completed order."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.average_order_value(lines, orders, products, basis="completed")


def average_order_value_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per non-cancelled order (the figure on the sales dashboard tile)."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.average_order_value(lines, orders, products, basis="net")


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all orders that were returned."""
    (orders,) = tables(spark, data_dir, "sales_orders")
    return sales.return_rate(orders)


def active_customers_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with a Completed order in the last 90 days of data."""
    (orders,) = tables(spark, data_dir, "sales_orders")
    return sales.active_customers(orders, days=90)


def sales_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven sales KPI tiles in one row."""
    (orders,) = tables(spark, data_dir, "sales_orders")
    return sales.sales_headline(_fact(spark, data_dir), orders)


def sales_kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven sales KPIs as (metric, value) rows."""
    return sales.kpi_long(sales_headline(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue and profit with month-over-month growth."""
    return sales.monthly_revenue(_fact(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue against the same month a year earlier."""
    return sales.yoy_growth(_fact(spark, data_dir))


def trailing_revenue_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net revenue with a trailing 30-sales-day sum."""
    return sales.trailing_revenue(_fact(spark, data_dir), days=30)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, profit, margin and units per category."""
    return sales.category_performance(_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products with their rank inside their category."""
    (products,) = tables(spark, data_dir, "products")
    return sales.top_products(_fact(spark, data_dir), products, k=10, by="product_id")


def top_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling (product name, category) groups."""
    (products,) = tables(spark, data_dir, "products")
    return sales.top_products(_fact(spark, data_dir), products, k=10, by="name")


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, buyers and revenue share per customer region."""
    return sales.region_share(_fact(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty customers with the highest Completed-order revenue."""
    return sales.top_customers(_fact(spark, data_dir), k=20, basis="completed")


def top_customers_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customers with the highest net revenue."""
    return sales.top_customers(_fact(spark, data_dir), k=10, basis="net")


def pareto_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top fifth of customers."""
    return sales.pareto_share(_fact(spark, data_dir), fraction=0.2)


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per day and channel, all statuses."""
    (orders,) = tables(spark, data_dir, "sales_orders")
    return sales.daily_purchases(orders)


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel conversion rates per channel."""
    (funnel,) = tables(spark, data_dir, "daily_funnel")
    return sales.channel_funnel(funnel)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form funnel per channel."""
    (funnel,) = tables(spark, data_dir, "daily_funnel")
    return sales.funnel_stages(funnel)


def seasonal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """November and December revenue share per year."""
    return sales.seasonal_share(_fact(spark, data_dir), months=(11, 12))


def trailing_quarter_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the mean of the three months before."""
    monthly = sales.monthly_revenue(_fact(spark, data_dir)).select("month", "revenue")
    return sales.trailing_quarter_lift(monthly)


def mix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share against customer share per customer segment."""
    return sales.mix_index(_fact(spark, data_dir), by="segment")


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned share of orders containing each category."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.return_rate_by(lines, orders, products, by="category")


def fill_calendar_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily revenue series."""
    return sales.fill_calendar_daily_revenue(_fact(spark, data_dir))


def sales_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan keys, duplicate orders, bad quantities and negative revenue."""
    orders, lines, customers, products = tables(spark, data_dir, "sales_orders", "order_lines",
                                                "shop_customers", "products")
    return sales.sales_integrity(orders, lines, customers, products)


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned share of the distinct orders containing each product (SKU-level return hot spots)."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.return_rate_by(lines, orders, products, by="product_id")


def mix_index_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share against customer share per customer region."""
    return sales.mix_index(_fact(spark, data_dir), by="region")


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned share of the orders of each month, to watch returns over time."""
    lines, orders, products = tables(spark, data_dir, "order_lines", "sales_orders", "products")
    return sales.return_rate_by(lines, orders, products, by="month")


def mix_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of each product category against the share of customers who buy in it."""
    return sales.mix_index(_fact(spark, data_dir), by="category")


def sales_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every month, region and channel, totals included."""
    return sales.sales_kpi_cube(_fact(spark, data_dir))


def product_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily demand per product with sums over 30 days."""
    return sales.product_demand_calendar(_fact(spark, data_dir), days=30)


def store_sales_fact(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the whole net sales fact by order month, replacing whatever months were stored."""
    lines, orders, products, customers = tables(spark, data_dir, "order_lines", "sales_orders", "products", "shop_customers")
    net = gather_months(sales.net_lines(lines, orders, customers), "order_date")
    write_months(sales.priced_fact(net, products).withColumn("month", month_start("order_date")), path)


def reload_sales_month(spark: SparkSession, data_dir: str, path: str, month: dt.date) -> None:
    """Build one order month of the stored fact anew from the landing tables; other months are neither read nor written."""
    lines, orders, products, customers = tables(spark, data_dir, "order_lines", "sales_orders", "products", "shop_customers")
    first = month.replace(day=1)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    replace_month(sales.sales_fact(lines, orders, products, customers, since=str(first), until=str(last)), path, first)


def stored_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact, with the order month as column ``month``."""
    return read_months(spark, path, SALES_FACT)


def sales_fact_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales fact, reload its latest month and report what each stored month holds."""
    path = out_dir or output_path(spark, "sales-fact")
    store_sales_fact(spark, data_dir, path)
    latest = stored_sales_fact(spark, path).select(F.max("month")).first()[0]
    if latest is not None:
        reload_sales_month(spark, data_dir, path, latest)
    total = lambda c: F.sum(c).cast("decimal(38,2)")
    # Read now: the next run replaces the files.
    return materialize(stored_sales_fact(spark, path).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        total("gross_revenue").alias("net_revenue"), total("gross_profit").alias("gross_profit")))


def weekly_trading_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue, margin, order value, returns and conversion per channel and in total, against last year."""
    orders, funnel = tables(spark, data_dir, "sales_orders", "daily_funnel")
    return trading.weekly_trading_review(_fact(spark, data_dir), orders, funnel)


def returns_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return rate of all orders, and by category and product."""
    return trading.returns_monitor(*tables(spark, data_dir, "order_lines", "sales_orders", "products"))


def category_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of revenue and buyers against its depth of range."""
    return trading.category_assortment(_fact(spark, data_dir), *tables(spark, data_dir, "products"))


def profit_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's yearly change in gross profit by volume and mix."""
    return trading.profit_growth_drivers(_fact(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together and how much more often than by chance."""
    return trading.product_pairs(_fact(spark, data_dir))
