"""Hand-computed cases on small frames built here, including NULLs, copies and empty input."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import month_diff, pct, ratio_money, round_ratio
from ledgerlens.functions.ranking import bin_by_rank, global_rank, ntile_ends, quantile_ends
from ledgerlens.operators import operations, quality, retention, sales
from ledgerlens.sources import schemas

D = dt.date
TS = dt.datetime


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def half_up(fr: Fraction, places: int) -> float:
    scaled = abs(fr) * 10 ** places
    q = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return float((q if fr >= 0 else -q) / Fraction(10 ** places))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(-10 ** 6, 10 ** 6)), min_size=1, max_size=20))
def test_round_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a long, b long")
    got = df.select(pct("a", "b").alias("p"), round_ratio(F.col("a").cast("decimal(20,2)") / 100, "b", 3).alias("r")).collect()
    for (a, b), row in zip(pairs, got):
        if b == 0:
            assert row.p is None and row.r is None
        else:
            assert row.p == half_up(Fraction(100 * a, b), 2)
            assert row.r == half_up(Fraction(a, 100 * b), 3)


def test_half_up_boundaries(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1005, 1000), (0, 5)], "a long, b long")
    got = [r.v for r in df.select(round_ratio("a", "b", 2).alias("v")).collect()]
    assert got == [0.13, -0.13, 1.01, 0.0]


def test_global_rank_matches_row_number_on_ties(spark):
    rows = [(i, i % 3, f"c{i:03d}") for i in range(200)] + [(999, 0, "zz")]
    df = spark.createDataFrame(rows, "id int, v int, cust string").repartition(7)
    order = [F.col("v").desc(), F.col("cust").asc()]
    ranked = global_rank(df, order).select("cust", "rank")
    expected = df.select("cust", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    assert ranked.exceptAll(expected).count() == 0 and ranked.count() == 201


def test_ntile_and_quantile_bins(spark):
    for n in [1, 2, 4, 5, 7, 10]:
        df = spark.range(1, n + 1).select(F.col("id").alias("r"))
        mine = df.select("r", bin_by_rank(df, F.struct(-F.col("r")), ntile_ends(n, 3)).alias("t"))
        sql = df.select("r", F.ntile(3).over(Window.orderBy(F.desc("r"))).alias("t"))
        assert mine.exceptAll(sql).count() == 0 and mine.count() == n
    five = spark.range(1, 6)
    bins = five.select("id", bin_by_rank(five, F.struct("id"), quantile_ends(5, 3)).alias("b")).orderBy("id")
    assert [r.b for r in bins.collect()] == [1, 1, 2, 3, 3]  # a 2/1/2 split, not ntile's 2/2/1
    assert quantile_ends(1, 3) == ntile_ends(1, 3) == [1, 1]
    assert five.where("false").select(bin_by_rank(five.where("false"), F.struct("id"), ntile_ends(0, 3))).collect() == []


def test_ratio_money_is_exact(spark):
    pairs = [(Decimal("10.00"), 3), (Decimal("-0.05"), 10), (Decimal("0.05"), -10), (Decimal("0.05"), 10), (Decimal("1.00"), 0), (None, 2)]
    got = [r.v for r in spark.createDataFrame(pairs, "a decimal(12,2), b long").select(ratio_money("a", "b").alias("v")).collect()]
    assert got == [Decimal("3.33"), Decimal("-0.01"), Decimal("-0.01"), Decimal("0.01"), None, None]


def test_month_diff_ignores_days(spark):
    row = one(spark.createDataFrame([(D(2024, 3, 1), D(2024, 1, 31))], "a date, b date").select(month_diff("a", "b").alias("m")))
    assert row.m == 2


def _sales_rows(spark):
    products = frame(spark, schemas.PRODUCTS, [("P1", "Lamp", "Home", Decimal("4.00"), Decimal("10.00"))])
    customers = frame(spark, schemas.SHOP_CUSTOMERS, [("C1", D(2024, 1, 1), "DE", "Europe", "Consumer"),
                                                      ("C2", D(2024, 1, 1), "DE", "Europe", None)])
    orders = frame(spark, schemas.SALES_ORDERS, [
        ("O1", D(2024, 1, 10), "C1", "Web", "Completed"),
        ("O1", D(2024, 1, 10), "C1", "Web", "Completed"),      # exact copy
        ("O2", D(2024, 3, 5), "C2", "Web", "Returned"),
        ("O3", D(2024, 3, 6), "C1", "Web", "Cancelled"),
        ("O4", D(2024, 3, 7), None, "Web", "Completed")])       # no customer: left out of the fact
    lines = frame(spark, schemas.ORDER_LINES, [
        (1, "O1", "P1", 10), (1, "O1", "P1", 10),               # exact copy
        (2, "O2", "P1", 5), (3, "O3", "P1", 3), (4, None, "P1", 1), (5, "O1", None, 2), (6, "O1", "P9", 2)])
    return lines, orders, products, customers


def test_revenue_aov_and_return_rate(spark):
    lines, orders, products, customers = _sales_rows(spark)
    margin = one(sales.revenue_margin(lines, orders, products))
    assert margin.net_revenue == Decimal("150.00") and margin.gross_margin_pct == 60.0
    assert one(sales.average_order_value(lines, orders, products, "completed")).aov == 100.0
    assert one(sales.average_order_value(lines, orders, products, "net")).aov == 75.0
    rate = one(sales.return_rate(orders))
    assert (rate.orders, rate.returned_orders, rate.return_rate_pct) == (4, 1, 25.0)
    fact = sales.sales_fact(lines, orders, products, customers)
    assert sorted(r.order_item_id for r in fact.collect()) == [1, 2]


def test_growth_over_previous_observed_month(spark):
    lines, orders, products, customers = _sales_rows(spark)
    monthly = sales.monthly_revenue(sales.sales_fact(lines, orders, products, customers)).orderBy("month").collect()
    assert [(r.month, float(r.revenue), r.mom_growth_pct) for r in monthly] == [
        (D(2024, 1, 1), 100.0, None), (D(2024, 3, 1), 50.0, -50.0)]


def test_active_customers_boundary(spark):
    orders = frame(spark, schemas.SALES_ORDERS, [
        ("O1", D(2024, 4, 1), "A", "Web", "Completed"), ("O2", D(2024, 1, 2), "B", "Web", "Completed"),
        ("O3", D(2024, 1, 1), "C", "Web", "Completed"), ("O4", D(2024, 3, 30), None, "Web", "Completed")])
    row = one(sales.active_customers(orders, 90))
    assert row.as_of == D(2024, 4, 1) and row.active_customers_90d == 2


def test_pareto_with_too_few_customers(spark):
    lines, orders, products, customers = _sales_rows(spark)
    row = one(sales.pareto_share(sales.sales_fact(lines, orders, products, customers), 0.2))
    assert (row.customers, row.top_customers, row.share_pct) == (2, 0, 0.0)


def test_ratios_on_empty_input_are_null(spark):
    empty = frame(spark, schemas.SHIPMENTS, [])
    row = one(operations.operations_headline(empty))
    assert row.shipments == 0 and row.on_time_pct is None and row.avg_shipping_cost is None
    feed = frame(spark, schemas.SHIPMENT_FEED, [])
    assert one(quality.dq_scorecard(feed, "sql")).dq_score_pct is None
    assert one(quality.dq_completeness(feed)).critical_null_rate_pct is None


def _tx(spark, rows):
    return frame(spark, schemas.BILLING_TRANSACTIONS,
                 [(i, c, d, "Pro", Decimal("49.00"), "subscription") for i, (c, d) in enumerate(rows)])


def _four_signups(spark):
    subs = frame(spark, schemas.SUBSCRIBERS, [(c, D(2024, 1, 5), "DE", "Organic", "Pro", Decimal("49.00"))
                                              for c in "ABCD"])
    tx = _tx(spark, [("A", D(2024, 1, 5)), ("A", D(2024, 2, 5)), ("A", D(2024, 3, 5)), ("B", D(2024, 1, 5)),
                     ("B", D(2024, 3, 5)), ("C", D(2024, 1, 5)), (None, D(2024, 3, 9))])
    return tx, subs


def test_cohort_retention_and_churn(spark):
    tx, subs = _four_signups(spark)
    ret = retention.cohort_retention(tx, subs).orderBy("month_index").collect()
    assert [(r.month_index, r.customers, r.cohort_size, r.retention_pct) for r in ret] == [
        (0, 3, 4, 75.0), (1, 1, 4, 25.0), (2, 2, 4, 50.0)]
    closed = retention.monthly_churn(tx).orderBy("churn_month").collect()
    assert [(r.churn_month, r.churned_customers, r.active_in_prev_month) for r in closed] == [
        (D(2024, 2, 1), 2, 3), (D(2024, 3, 1), 0, 1)]
    opened = retention.monthly_churn(tx, include_open_month=True).orderBy("churn_month").collect()
    assert (opened[-1].churn_month, opened[-1].churned_customers, opened[-1].churn_rate_pct) == (D(2024, 4, 1), 2, 100.0)


def test_schedule_clamps_to_month_end(spark):
    subs = frame(spark, schemas.SUBSCRIBERS, [("A", D(2024, 1, 31), "DE", None, "Pro", Decimal("49.00"))])
    tx = _tx(spark, [("A", D(2024, 1, 31)), ("A", D(2024, 3, 31))])
    dates = [r.transaction_date for r in retention.billing_schedule(tx, subs).orderBy("transaction_date").collect()]
    assert dates == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]
    missed = retention.missed_charges(tx, subs).collect()
    assert [(r.month, r.transaction_date) for r in missed] == [(D(2024, 2, 1), D(2024, 2, 29))]


def test_segment_rules_differ_on_promising(spark):
    scores = spark.createDataFrame([("x", 1, 1, 2), ("y", 1, 3, 3)], "customer_id string, r_score int, f_score int, m_score int")
    sql = {r.segment: r.customers for r in retention.rfm_segments(scores, "sql").collect()}
    nb = {r.segment: r.customers for r in retention.rfm_segments(scores, "notebook").collect()}
    assert sql == {"Loyal": 1, "Promising": 1} and nb == {"Promising": 1, "Loyal": 1}
    one_each = spark.createDataFrame([("x", 1, 1, 2)], "customer_id string, r_score int, f_score int, m_score int")
    assert one(retention.rfm_segments(one_each, "sql")).segment == "Loyal"
    assert one(retention.rfm_segments(one_each, "notebook")).segment == "Promising"


def test_exact_median_even_and_odd(spark):
    values = spark.createDataFrame([(Decimal("1.00"), "a"), (Decimal("2.00"), "b"), (Decimal("2.01"), "c"),
                                    (Decimal("9.00"), "d")], "v decimal(10,2), k string")
    assert one(spark.range(1).select(retention.exact_median(values, "v", "k").alias("m"))).m == 2.01  # (2.00+2.01)/2 half-up
    assert one(spark.range(1).select(retention.exact_median(values.where("k <> 'd'"), "v", "k").alias("m"))).m == 2.0


def _ship(i, total, status, cost="10.00", days=None):
    base = TS(2024, 1, 1)
    proc, trans = (Decimal(days), Decimal(days)) if days is not None else (Decimal("1.00"), Decimal("1.00"))
    return (f"S{i}", f"W{i}", D(2024, 1, 1), base, base, "WH-1", "City", "Europe", "DHL", "Line",
            proc, trans, Decimal(total), Decimal(cost), status)


def test_classification_at_the_sla_boundary(spark):
    feed = frame(spark, schemas.SHIPMENT_FEED, [
        ("S1", "W1", D(2024, 1, 1), TS(2024, 1, 3), TS(2024, 1, 8), None, None, None, None, None, None, None, None, None, None, 1, TS(2024, 1, 9)),
        ("S2", "W2", D(2024, 1, 1), TS(2024, 1, 3), TS(2024, 1, 8, 0, 14, 24), None, None, None, None, None, None, None, None, None, None, 2, TS(2024, 1, 9)),
        ("S3", "W3", D(2024, 1, 1), TS(2024, 1, 3), None, None, None, None, None, None, None, None, None, None, None, 3, TS(2024, 1, 9)),
        ("S4", "W4", None, TS(2024, 1, 3), TS(2024, 1, 8), None, None, None, None, None, None, None, None, None, None, 4, TS(2024, 1, 9))])
    got = {r.shipment_id: (r.total_days, r.status) for r in operations.classify_shipments(feed).collect()}
    assert got == {"S1": (7.0, "On-time"), "S2": (7.01, "Late"), "S3": (None, "Failed"), "S4": (None, None)}


def test_cost_bases_and_stage_statistics(spark):
    ships = frame(spark, schemas.SHIPMENTS, [_ship(1, "2.00", "On-time", "10.00"), _ship(2, "2.00", "On-time", "20.00"),
                                             _ship(3, "9.00", "Late", "30.00")])
    assert one(operations.carrier_scorecard(ships, "total")).cost_per_on_time_delivery == 30.0
    assert one(operations.carrier_scorecard(ships, "average")).cost_per_on_time_delivery == 10.0
    days = frame(spark, schemas.SHIPMENTS, [_ship(i, "1.00", "On-time", days=d) for i, d in enumerate(["1", "2", "3", "4", "10"])])
    pop = {r.stage: r for r in operations.bottleneck_stages(days, ddof=0).collect()}
    samp = {r.stage: r for r in operations.bottleneck_stages(days, ddof=1).collect()}
    assert (pop["Processing"].avg_days, pop["Processing"].stddev_days, pop["Processing"].p95_days) == (4.0, 3.16, 8.8)
    assert samp["Transit"].stddev_days == 3.54


def _feed_row(seq, sid, carrier="DHL", delivery=TS(2024, 1, 5), cost="10.00", city="Paris"):
    return (sid, "W", D(2024, 1, 1), TS(2024, 1, 2), delivery, "WH-1", city, "Europe", carrier, "Line",
            Decimal("1.00"), Decimal("3.00"), Decimal("4.00"), Decimal(cost), "On-time", seq, TS(2024, 1, 3))


def test_score_profiles_count_differently(spark):
    rows = [_feed_row(1, "K"), _feed_row(2, "K"), _feed_row(3, "K"), _feed_row(4, "N", carrier=None),
            _feed_row(5, "M", delivery=None)] + [_feed_row(5 + i, f"X{i}") for i in range(1, 6)]
    feed = frame(spark, schemas.SHIPMENT_FEED, rows)
    assert one(quality.dq_scorecard(feed, "sql")).dq_score_pct == 90.0
    assert one(quality.dq_scorecard(feed, "dashboard")).dq_score_pct == 70.0
    assert one(quality.dq_scorecard(feed, "notebook")).dq_score_pct == 60.0


def test_first_copy_wins_even_when_rejected(spark):
    feed = frame(spark, schemas.SHIPMENT_FEED, [_feed_row(1, "K", cost="-5.00"), _feed_row(2, "K"),
                                                _feed_row(3, "J", carrier="ups"), _feed_row(4, "L", city=None),
                                                _feed_row(5, "M")])
    kept = [r.shipment_id for r in quality.clean_shipments(feed).collect()]
    reasons = {r.ingest_seq: r.reason for r in quality.shipment_quarantine(feed).collect()}
    assert kept == ["M"]
    assert reasons == {1: "negative_cost", 2: "duplicate", 3: "unknown_carrier", 4: "missing_field"}
    again = quality.clean_shipments(quality.clean_shipments(feed))
    assert again.exceptAll(quality.clean_shipments(feed)).count() == 0


def test_customer_status_boundary_at_sixty_days(spark):
    subs = frame(spark, schemas.SUBSCRIBERS, [(c, D(2024, 1, 1), "DE", "Organic", "Pro", Decimal("49.00")) for c in "ABC"])
    tx = _tx(spark, [("A", D(2024, 5, 1)), ("B", D(2024, 3, 2)), ("C", D(2024, 3, 1)), ("Z", D(2024, 1, 1))])
    status = {r.customer_id: r.status for r in retention.customer_summary(tx, subs, active_days=60).collect()}
    assert status == {"A": "Active", "B": "Active", "C": "Churned"}  # 2024-03-02 is exactly 60 days before 05-01


def test_funnel_rates_from_published_counts(spark):
    funnel = frame(spark, schemas.DAILY_FUNNEL, [(D(2024, 1, 1), "Web", 274819, 62867, 34177, 11954),
                                                 (D(2024, 1, 1), "Web", 274819, 62867, 34177, 11954)])  # a copy
    row = one(sales.channel_funnel(funnel))
    assert (row.atc_rate_pct, row.checkout_rate_pct, row.purchase_rate_pct, row.overall_conv_pct) == (
        22.88, 54.36, 34.98, 4.35)


def test_dq_score_from_published_violations(spark):
    violations = 927 + 597 + 468 + 300 + 150 + 128
    row = one(spark.range(1).select(pct(F.lit(30150 - violations), F.lit(30150), 3).alias("s")))
    assert row.s == 91.476
