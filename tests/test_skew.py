"""Hot keys holding a third of all rows give the same results as a brute-force computation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.operators import quality, sales
from ledgerlens.sources import schemas


def test_rank_spreads_a_hot_tie_over_partitions(spark):
    rows = [(i, 7 if i % 3 == 0 else i, f"c{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v int, cust string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the tiny test data in many partitions, as large data would be
    try:
        ranked = global_rank(df, [F.col("v").asc(), F.col("cust").asc()])
        expected = sorted(rows, key=lambda r: (r[1], r[2]))
        got = {r.cust: r.rank for r in ranked.collect()}
        assert all(got[cust] == pos + 1 for pos, (_, _, cust) in enumerate(expected))
        hot = ranked.where(F.col("v") == 7).select(F.spark_partition_id().alias("p")).distinct().count()
        assert hot > 1  # the tied value is not held by one task
    finally:
        spark.conf.set(key, before)


def test_hot_customer_and_hot_sku(spark):
    products = spark.createDataFrame([("HOT", "Hot", "A", Decimal("1.00"), Decimal("3.00")),
                                      ("P2", "Other", "B", Decimal("2.00"), Decimal("5.00"))], schemas.PRODUCTS)
    customers = spark.createDataFrame([("RESELLER", None, "X", "Europe", "Enterprise"),
                                       ("C1", None, "Y", "APAC", "Consumer")], schemas.SHOP_CUSTOMERS)
    orders_rows, line_rows = [], []
    for i in range(900):
        cust = "RESELLER" if i % 3 == 0 else ("C1" if i % 3 == 1 else "GHOST")
        orders_rows.append((f"O{i}", dt.date(2024, 1, 1 + i % 28), cust, "Web", "Completed" if i % 10 else "Returned"))
        line_rows.append((2 * i, f"O{i}", "HOT" if i % 3 == 0 else "P2", 1 + i % 4))
        line_rows.append((2 * i + 1, f"O{i}", "HOT", 2))
    orders = spark.createDataFrame(orders_rows + orders_rows[:50], schemas.SALES_ORDERS)
    lines = spark.createDataFrame(line_rows + line_rows[:100], schemas.ORDER_LINES)
    fact = sales.sales_fact(lines, orders, products, customers)
    price = {"HOT": Decimal("3.00"), "P2": Decimal("5.00")}
    cust_of = {o[0]: o[2] for o in orders_rows}
    expected = {}
    for _, oid, pid, qty in line_rows:
        c = cust_of[oid]
        if c != "GHOST":
            expected[c] = expected.get(c, Decimal(0)) + qty * price[pid]
    got = {r.customer_id: r.revenue for r in sales.top_customers(fact, k=5, basis="net").collect()}
    assert got == expected


def test_hot_shipment_copies_keep_only_the_first(spark):
    base = ("W", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 4), "WH-1", "Paris", "Europe")
    tail = ("Line", Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), Decimal("9.00"), "On-time")
    rows = [("HOT",) + base + ("DHL",) + tail + (seq, dt.datetime(2024, 1, 3)) for seq in range(1, 301)]
    rows += [(f"S{seq}",) + base + ("UPS",) + tail + (1000 + seq, dt.datetime(2024, 1, 3)) for seq in range(600)]
    feed = spark.createDataFrame(rows, schemas.SHIPMENT_FEED).repartition(9)
    kept = quality.clean_shipments(feed)
    assert kept.count() == 601
    assert kept.where("shipment_id = 'HOT'").select("ingest_seq").first().ingest_seq == 1
    assert quality.shipment_quarantine(feed).where("reason = 'duplicate'").count() == 299
