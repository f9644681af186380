"""Hand-computed cases of revenue movements, totals with distinct customers, repairs, comparisons and breach spells."""

import datetime as dt
from decimal import Decimal as M

from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fill_calendar
from ledgerlens.operators import operations, quality, reconcile, repair, retention, sales
from ledgerlens.plans import marts
from ledgerlens.sources import schemas
from ledgerlens.sources.csv import read_csv, write_csv

D, TS = dt.date, dt.datetime


def test_movements_add_up_over_gaps(spark):
    paid = [("a", 1, "10.00"), ("a", 2, "15.00"), ("a", 5, "12.00"), ("b", 1, "20.00"), ("b", 2, "5.00"), ("c", 5, "7.00")]
    charges = spark.createDataFrame([(i, c, D(2024, m, 28), "Pro", M(x), "s") for i, (c, m, x) in enumerate(paid)],
                                    schemas.BILLING_TRANSACTIONS)
    rows = {r.month.month: [float(x) for x in r[1:8]] + [r[8]] for r in retention.mrr_movements(charges).collect()}
    assert rows == {  # opening, new, reactivated, expansion, contraction, churned, closing, retention
        1: [0, 30, 0, 0, 0, 0, 30, None], 2: [30, 0, 0, 5, 15, 0, 20, 66.67], 3: [20, 0, 0, 0, 0, 20, 0, 0.0],
        4: [0, 0, 0, 0, 0, 0, 0, None], 5: [0, 7, 12, 0, 0, 0, 19, None]}
    assert retention.mrr_movements(charges.where("false")).collect() == []


def test_cube_counts_a_customer_once_per_total(spark):
    fact = [("o1", D(2024, 1, 3), "c1", "Web", None), ("o1", D(2024, 1, 3), "c1", "Web", None), ("o2", D(2024, 2, 3), "c1", "App", None),
            ("o3", D(2024, 2, 9), "c1", "Web", None), ("o4", D(2024, 2, 9), "c2", "Web", "EU")]
    rows = spark.createDataFrame([(*r, M("2.00"), M("1.00")) for r in fact], "order_id string, order_date date, customer_id string, "
                                 "channel string, region string, gross_revenue decimal(21,2), gross_profit decimal(22,2)")
    found = {(r.month and r.month.month, "-" if r.all_regions else r.region, r.channel): (r.orders, r.active_customers)
             for r in sales.sales_kpi_cube(rows).collect()}
    assert found[None, "-", None] == (4, 2)
    assert found[None, None, None] == (3, 1)  # customers without a region
    assert found[None, "-", "Web"] == (3, 2) and found[2, "-", None] == (3, 2) and found[2, "-", "Web"] == (2, 2)
    assert len(found) == 20


def test_calendar_by_month_with_keys(spark):
    series = spark.createDataFrame([("a", D(2024, 1, 1), 2), (None, D(2024, 3, 1), 5), (None, D(2024, 3, 1), 1)], "k string, m date, v int")
    rows = {(r.k, r.m.month): r.v for r in fill_calendar(series, "m", ["v"], keys=["k"], grain="month").collect()}
    assert rows == {("a", 1): 2, ("a", 2): 0, ("a", 3): 0, (None, 1): 0, (None, 2): 0, (None, 3): 6}
    assert fill_calendar(series.where("false"), "m", ["v"]).collect() == []


def feed_row(seq, shipment, **values):
    row = {"shipment_id": shipment, "order_id": "WO", "order_date": D(2024, 3, 1), "ship_date": TS(2024, 3, 3, 12), "delivery_date": None,
           "warehouse_id": "W1", "warehouse_city": "Oslo", "carrier": "DHL", "processing_days": M("2.00"), "shipping_cost": M("5.00"),
           "status": "Late", "ingest_seq": seq}
    return tuple((row | values).get(f.name) for f in schemas.SHIPMENT_FEED.fields)


def test_repairs(spark):
    feed = spark.createDataFrame([
        feed_row(1, "sound"), feed_row(2, "sound", shipping_cost=M("-1.00")),
        feed_row(3, "all four", warehouse_city=None, order_date=None, shipping_cost=M("-5.00"), carrier=" ups "),
        feed_row(4, "before noon", order_date=None, ship_date=TS(2024, 3, 3, 11, 59)), feed_row(5, "other carrier", carrier="Dhl Express"),
        feed_row(6, "no city", warehouse_id="W9", warehouse_city=None), feed_row(7, "early", delivery_date=TS(2024, 2, 1))],
        schemas.SHIPMENT_FEED)
    curated = spark.createDataFrame([feed_row(0, str(i), warehouse_city=c)[:15] for i, c in enumerate(["Rome", "Bern", "Bern", "Rome", None, None, None])],
                                    schemas.SHIPMENTS)
    rows = {r.shipment_id: r for r in repair.repair_shipments(feed, curated).collect()}
    assert {k: (r.repairs, r.reason) for k, r in rows.items()} == {
        "sound": (0, None), "all four": (4, None), "before noon": (1, None), "other carrier": (0, "unknown_carrier"),
        "no city": (0, "missing_field"), "early": (0, "bad_date_order")}
    fixed = rows["all four"]
    assert (fixed.warehouse_city, fixed.order_date, fixed.shipping_cost, fixed.carrier) == ("Bern", D(2024, 3, 2), M("5.00"), "UPS")
    assert rows["before noon"].order_date == D(2024, 3, 1)


def test_comparison_of_tables(spark):
    make = lambda rows: spark.createDataFrame(rows, "id string, a string, b int")
    left, right = make([("1", "x", 1), ("2", None, 1), ("3", None, 2), ("4", "x", 0)]), make([("1", "X", 1), ("2", None, None), ("3", "y", 2), ("5", "x", 0)])
    compared = reconcile.compare_tables(left, right, "id", ["a", "b"])
    assert {r.id: [tuple(d) for d in r.differences] for r in compared.collect()} == {
        "1": [("a", "x", "X")], "2": [("b", "1", None)], "3": [("a", None, "y")], "4": [], "5": []}
    summary = lambda c: {r.check: (r.compared, r.mismatches) for r in reconcile.comparison_summary(c, ["a", "b"], "l", "r").collect()}
    assert summary(compared) == {"missing_in_r": (4, 1), "missing_in_l": (4, 1), "a": (3, 2), "b": (3, 1)}
    assert all(n == 0 for _, n in summary(reconcile.compare_tables(left, left, "id", ["a", "b"])).values())


def test_breach_spells(spark):
    days = {1: "L", 2: "L", 3: "L", 4: "L", 5: "L", 9: "L", 10: "OOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOOO", 12: "LL", 13: "L"}
    rows = [("W", "DHL", TS(2024, 1, day, 5), {"L": "Late", "O": "On-time"}[s]) for day, all_of in days.items() for s in all_of]
    ships = spark.createDataFrame(rows, "warehouse_id string, carrier string, ship_date timestamp_ntz, status string")
    found = sorted(tuple(r)[2:] for r in operations.sla_breach_spells(ships).collect())
    # Day 10 is at 61 of 67 (91.04 %), day 12 at 61 of 69 (88.41 %), day 13 at 61 of 70 (87.14 %).
    assert found == [(D(2024, 1, 5), D(2024, 1, 9), 2, 0.0, False), (D(2024, 1, 12), D(2024, 1, 13), 2, 87.14, True)]


def test_constraints_follow_the_schemas(spark):
    empty = {t: spark.createDataFrame([], schemas.TABLE_SCHEMAS[t]) for t in schemas.PRIMARY_KEYS}
    tables = empty | {
        "subscribers": spark.createDataFrame([("S" * 17, None, "NL" * 5, "é" * 32, "Pro", M(1))] * 2, schemas.SUBSCRIBERS),
        "billing_transactions": spark.createDataFrame([(1, None, None, "P" * 17, None, "x" * 33), (2, "S", D(2024, 1, 1), "", M(1), "")],
                                                      schemas.BILLING_TRANSACTIONS)}
    rows = {(r["table"], r["constraint"]): r["violations"] for r in quality.check_constraints(tables, schemas.PRIMARY_KEYS).collect()}
    assert {k: n for k, n in rows.items() if n} == {
        ("subscribers", "pk"): 1, ("subscribers", "not_null_signup_date"): 2, ("subscribers", "length_customer_id"): 2,
        ("subscribers", "length_country"): 2, ("billing_transactions", "fk_customer_id"): 1, ("billing_transactions", "not_null_transaction_date"): 1,
        ("billing_transactions", "not_null_amount"): 1, ("billing_transactions", "length_plan"): 1, ("billing_transactions", "length_type"): 1}
    assert ("shipments", "not_null_delivery_date") not in rows and ("order_lines", "not_null_order_id") not in rows
    assert ("shipments", "not_null_order_id") in rows and ("sales_orders", "length_order_id") in rows


def test_csv_keeps_texts_of_control_characters(spark, tmp_path):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["\u0001", "\u0001\u0001", "", None, "a\u0001"])], "i int, t string")
    write_csv(texts, str(tmp_path / "t"))
    assert sorted(read_csv(spark, str(tmp_path / "t"), texts.schema).collect(), key=str) == sorted(texts.collect(), key=str)


def test_publishing_again_replaces_the_first_publication(spark, tmp_path):
    from conftest import data_root
    folder = f"{data_root()}/sf0.001"
    for job in (marts.sales_marts_publish, marts.customer_marts_publish, marts.operations_marts_publish):
        first, again = job(spark, folder, str(tmp_path)).collect(), job(spark, folder, str(tmp_path)).collect()
        assert sorted(first) == sorted(again) and len(again) == 8
        for dataset, rows in again:
            assert spark.read.parquet(str(tmp_path / dataset)).count() == rows
