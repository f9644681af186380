"""Hand-computed cases for rounding, overwriting and optional arguments."""

import datetime as dt
import tempfile
from decimal import Decimal

from ledgerlens.operators import operations, quality, retention, sales
from ledgerlens.session import RECOMMENDED_CONF
from ledgerlens.sources.tables import write_table

D = dt.date


def test_partitioned_rerun_replaces_everything(spark):
    assert RECOMMENDED_CONF["spark.sql.sources.partitionOverwriteMode"] == "dynamic"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    folder = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "order_id string, month int")
    write_table(rows, folder, "orders", partition_by=["month"])
    path = write_table(rows.where("month = 2"), folder, "orders", partition_by=["month"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("b", 2)]


def test_lifetime_rounds_the_exact_quotient(spark):
    churn = spark.createDataFrame([(D(2024, 1, 1), 2_000_000, 4_689_999)],
                                  "churn_month date, churned_customers long, active_in_prev_month long")
    assert retention.expected_lifetime(churn).first().expected_lifetime_months == 2.34  # 2.3449995


def test_percentile_on_an_exact_half_rounds_up(spark):
    values = ["0.10"] * 9 + ["8.41", "8.60"]  # 95th percentile: 8.505
    df = spark.createDataFrame([(Decimal(v), Decimal(v)) for v in values],
                               "processing_days decimal(8,2), transit_days decimal(8,2)")
    assert {r.p95_days for r in operations.bottleneck_stages(df).collect()} == {8.51}


def _fact(spark):
    rows = [(D(2024, 1, 1), "A", "c1", "10.00"), (D(2024, 1, 1), "B", "c1", "30.00"), (D(2024, 1, 9), "A", "c2", "60.00")]
    return spark.createDataFrame([(d, c, k, Decimal(v)) for d, c, k, v in rows],
                                 "order_date date, category string, customer_id string, gross_revenue decimal(21,2)")


def test_mix_index_counts_a_customer_once_in_the_total(spark):
    rows = {r.category: tuple(r)[1:] for r in sales.mix_index(_fact(spark), by="category").collect()}
    assert rows == {"A": (70.0, 100.0, 0.7), "B": (30.0, 50.0, 0.6)}


def test_trailing_revenue_over_calendar_days(spark):
    by_rows, by_days = ({r.order_date.day: int(r.revenue_trailing_7d) for r in
                         sales.trailing_revenue(_fact(spark), days=7, frame=f).collect()} for f in ("rows", "days"))
    assert by_rows == {1: 40, 9: 100} and by_days == {1: 40, 9: 60}


def test_rolling_rate_waits_for_enough_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, d), "On-time" if d < 3 else "Late") for d in (1, 2, 3, 4)],
                               "ship_date timestamp, status string")
    rows = operations.daily_sla_trend(df, days=30, min_periods=3).orderBy("ship_date").collect()
    assert [r.rolling_30d_on_time_pct for r in rows] == [None, None, 66.67, 50.0]


def test_referential_check_takes_the_callers_list(spark):
    df = spark.createDataFrame([("DHL",), ("Own van",), (None,)], "carrier string")
    assert quality.dq_referential(df).first().unknown_carrier_rows == 1
    assert quality.dq_referential(df, allowed=["Own van"]).first().unknown_carrier_rows == 1
    assert quality.dq_referential(df, allowed=["Own van", "DHL"]).first().unknown_carrier_rows == 0


def test_sales_fact_filters(spark):
    lines = spark.createDataFrame([(i, f"o{i}", "p", 1) for i in range(4)],
                                  "order_item_id long, order_id string, product_id string, quantity int")
    orders = spark.createDataFrame([("o0", D(2024, 1, 1), "c", "Web", "Completed"), ("o1", D(2024, 2, 1), "c", "Web", "Completed"),
                                    ("o2", D(2024, 2, 1), "c", "Store", "Returned"), ("o3", D(2024, 2, 2), "d", "Web", "Completed")],
                                   "order_id string, order_date date, customer_id string, channel string, status string")
    products = spark.createDataFrame([("p", "P", "A", Decimal("1.00"), Decimal("2.00"))],
                                     "product_id string, product_name string, category string, unit_cost decimal(10,2), unit_price decimal(10,2)")
    customers = spark.createDataFrame([("c", D(2024, 1, 1), "x", "Europe", "s"), ("d", D(2024, 1, 1), "x", "APAC", "s")],
                                      "customer_id string, signup_date date, country string, region string, segment string")
    ids = lambda **f: sorted(r.order_id for r in sales.sales_fact(lines, orders, products, customers, **f).collect())
    assert ids() == ["o0", "o1", "o2", "o3"] and ids(since="2024-02-01", until="2024-02-01") == ["o1", "o2"]
    assert ids(regions=["APAC"]) == ["o3"] and ids(channels=["Store"]) == ["o2"]
    by_month = {r.month: (r.orders, r.return_rate_pct) for r in sales.return_rate_by(lines, orders, products, by="month").collect()}
    assert by_month == {D(2024, 1, 1): (1, 0.0), D(2024, 2, 1): (3, 33.33)}
