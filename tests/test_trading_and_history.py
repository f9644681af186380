"""Hand-computed cases of product pairs, profit drivers, weekly growth, billing verdicts and shipment versions."""

import datetime as dt
from decimal import Decimal as M

from pyspark.sql import functions as F

from ledgerlens.operators import billing, history, operations, trading
from ledgerlens.plans import retention
from ledgerlens.sources import schemas

D, TS = dt.date, dt.datetime
FACT = "order_id string, order_date date, channel string, customer_id string, product_id string, category string, quantity int, " \
       "gross_revenue decimal(21,2), gross_profit decimal(22,2)"


def fact(spark, *rows):
    return spark.createDataFrame([(o, day, "Web", "c", p, "cat", q, M(q * 10), M(q * profit)) for o, day, p, q, profit in rows], FACT)


def test_pairs_count_orders_not_lines(spark):
    day = D(2024, 1, 1)
    rows = fact(spark, ("1", day, "b", 1, 1), ("1", day, "a", 1, 1), ("1", day, "a", 5, 1), ("2", day, "a", 1, 1), ("2", day, "b", 1, 1),
                ("3", day, "a", 0, 1), ("4", day, "c", 1, 1), ("4", day, "B", 1, 1))
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in trading.product_pairs(rows).collect()}
    assert set(found) == {("a", "b"), ("B", "c")}  # capitals sort before small letters
    assert found["a", "b"][:4] == (3, 2, 2, 100 * 2 / 3) and found["a", "b"][4:] == (100.0, 2 * 4 / 6)
    assert trading.product_pairs(rows.where("false")).collect() == []


def test_profit_drivers_add_up(spark):
    rows = fact(spark, ("1", D(2021, 5, 1), "z", 9, 9), ("2", D(2023, 5, 1), "a", 3, 2), ("3", D(2024, 5, 1), "a", 2, 2), ("4", D(2024, 6, 1), "b", 2, 5))
    found = {(r.year, r.product_id): [float(x) for x in tuple(r)[3:]] for r in trading.profit_growth_drivers(rows).collect()}
    # Units grow from 3 to 4: a third more than the 6.00 that product a earned before. No year follows 2021.
    assert found == {(2024, "a"): [6, 4, 2, -4], (2024, "b"): [0, 10, 0, 10]}
    no_units = fact(spark, ("1", D(2023, 5, 1), "a", 0, 2), ("2", D(2024, 5, 1), "a", 2, 2))
    assert [tuple(r)[5:] for r in trading.profit_growth_drivers(no_units).collect()] == [(None, None)]


def test_week_is_compared_with_52_weeks_earlier(spark):
    sold = fact(spark, ("1", D(2023, 1, 4), "a", 1, 1), ("2", D(2024, 1, 1), "a", 3, 1))
    orders = spark.createDataFrame([("9", D(2024, 1, 9), None, "App", "Returned")], schemas.SALES_ORDERS)
    funnel = spark.createDataFrame([(D(2024, 1, 7), "Web", 200, 9, 5, 1), (D(2024, 1, 7), "Web", 200, 9, 5, 1)], schemas.DAILY_FUNNEL)
    found = {(r.week, r.channel): tuple(r)[2:] for r in trading.weekly_trading_review(sold, orders, funnel).collect()}
    assert len(found) == 6
    for channel in ("Web", None):
        assert found[D(2024, 1, 1), channel] == (M("30.00"), 10.0, 30.0, None, 0.5, 200.0)
        assert found[D(2023, 1, 2), channel] == (M("10.00"), 10.0, 10.0, None, None, None)
    assert found[D(2024, 1, 8), "App"] == (M("0.00"), None, None, 100.0, None, None)


def test_every_charge_has_one_verdict(spark, tmp_path):
    charges = [(1, "a", D(2024, 1, 5)), (2, "a", D(2024, 1, 5)), (3, "a", D(2024, 1, 4)), (4, None, D(2024, 1, 5)), (5, "?", D(2024, 3, 5))]
    tx = spark.createDataFrame([(i, c, d, "Pro", M("10.00"), "s") for i, c, d in charges], schemas.BILLING_TRANSACTIONS)
    subscribers = spark.createDataFrame([("a", D(2023, 12, 4), "NO", "Email", "Pro", M("8.00"))], schemas.SUBSCRIBERS)
    assert {r.transaction_id: r.verdict for r in billing.judged_charges(tx, subscribers).collect()} == {
        1: "duplicated", 2: "duplicated", 3: "recognised", 4: "unmatched", 5: "unmatched"}
    tx.write.parquet(str(tmp_path / "in/billing_transactions.parquet"))
    subscribers.write.parquet(str(tmp_path / "in/subscribers.parquet"))
    for _ in range(2):  # a second run replaces the first
        months = retention.billing_reconciliation(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        found = {r.month: [float(x) for x in tuple(r)[1:]] for r in months.collect()}
        assert found == {D(2023, 12, 1): [0, 0, 0, 0, 8, 8, 0], D(2024, 1, 1): [40, 10, 20, 10, 8, 0, 2], D(2024, 3, 1): [10, 10, 0, 0, 0, 0, 0]}
        assert spark.read.parquet(str(tmp_path / "out/charges/verdict=duplicated")).count() == 2
        assert [r.month for r in spark.read.parquet(str(tmp_path / "out/rebill")).collect()] == [D(2023, 12, 1)]


def test_versions_are_the_same_in_one_load_or_many(spark):
    rows = [("s", "x", 1, 1), ("s", "x", 2, 2), ("s", None, 3, 3), ("s", None, 4, 4), ("s", "x", 4, 5), ("t", None, 2, 6), ("t", None, 9, 7), ("u", "y", 5, 8)]
    feed = spark.createDataFrame([(k, v, TS(2024, 1, day), seq) for k, v, day, seq in rows], "k string, v string, at timestamp_ntz, seq long")
    versions = lambda part, known=None: history.new_versions(part, "k", "at", "seq", known)
    once = versions(feed)
    found = [(r.k, r.version, r.v, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.with_ends(once, "k").orderBy("k", "version").collect()]
    assert found == [("s", 1, "x", 1, 3), ("s", 2, None, 3, 4), ("s", 3, "x", 4, None), ("t", 1, None, 2, None), ("u", 1, "y", 5, None)]
    known = versions(feed.where("false"))
    for day in range(1, 10):  # a day at a time, most of them without changes
        known = known.unionByName(versions(feed.where(F.dayofmonth("at") == day), known)).checkpoint()
    assert known.exceptAll(once).count() == 0 and known.count() == once.count()


def test_the_stage_to_blame(spark):
    stages = [("Late", 6, 2), ("Late", 2, 6), ("Late", 5, 3), ("Late", 9, 9), ("On-time", 1, 1), ("Failed", 1, 3)]
    rows = [tuple({"warehouse_id": "W", "carrier": "DHL", "status": s, "processing_days": M(p), "transit_days": M(t), "total_days": M(p + t)}.get(f.name)
                  for f in schemas.SHIPMENTS.fields) for s, p, t in stages]
    (row,) = operations.late_shipment_causes(spark.createDataFrame(rows, schemas.SHIPMENTS)).collect()
    # Both stages take 4 days on average: 4 + 2, 2 + 4, 4 + 3 or 5 + 4, and 4 + 9.
    assert tuple(row) == ("W", "DHL", 6, 4, 2, 1, 0, 1)
