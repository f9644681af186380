"""Typed loading binds by name; the CSV sink round-trips awkward values exactly."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from conftest import data_root
from ledgerlens.sources import schemas
from ledgerlens.sources.csv import multiset_comparison, read_csv, write_csv
from ledgerlens.sources.tables import load_tables, read_table, register_tables, table_profile, write_table


def test_csv_round_trip_keeps_nulls_blanks_quotes_and_newlines(spark):
    # Made-up product names chosen to stress CSV quoting; not real catalogue entries.
    rows = [("P1", "  padded name  ", "Home", Decimal("1.10"), Decimal("2.00")),
            ("P2", 'say "hi", then leave', "Home", Decimal("0.00"), Decimal("-3.50")),
            ("P3", "two\nlines", "Café & Crème", Decimal("9.99"), Decimal("12.30")),
            ("P4", "", None, None, Decimal("1.00")),
            ("P5", None, "Beauty", Decimal("1.00"), None),
            ("P5", None, "Beauty", Decimal("1.00"), None)]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/products"
    write_csv(df, path)
    write_csv(df, path)  # a rerun replaces the earlier output
    back = read_csv(spark, path, schemas.PRODUCTS)
    report = multiset_comparison(df, back).first()
    assert (report.rows_written, report.rows_read_back, report.equal) == (6, 6, True)
    assert back.where("product_name = ''").count() == 1 and back.where("product_name IS NULL").count() == 2


def test_csv_round_trip_of_timestamps_with_microseconds(spark):
    feed = load_tables(spark, os.path.join(data_root(), "sf0.001"), ["shipment_feed"])["shipment_feed"]
    extra = spark.createDataFrame([(None,) * 3 + (dt.datetime(2024, 1, 2, 3, 4, 5, 678901),) + (None,) * 11
                                   + (999999, dt.datetime(2024, 1, 3))], schemas.SHIPMENT_FEED)
    df = feed.unionByName(extra)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/feed"
    write_csv(df, path)
    assert multiset_comparison(df, read_csv(spark, path, schemas.SHIPMENT_FEED)).first().equal


def test_csv_columns_bind_by_name(spark):
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/funnel"
    reordered = spark.createDataFrame([(5, "Web", dt.date(2024, 1, 1), 40, 10, 20)],
                                      "purchases int, channel string, date date, sessions int, checkout int, add_to_cart int")
    write_csv(reordered, path)
    row = read_csv(spark, path, schemas.DAILY_FUNNEL).first()
    assert (row.sessions, row.add_to_cart, row.checkout, row.purchases) == (40, 20, 10, 5)


def test_registered_tables_answer_sql(spark):
    tables = load_tables(spark, os.path.join(data_root(), "odd"))
    register_tables(tables)
    assert spark.sql("SELECT count(*) AS n FROM sales_orders").first().n == tables["sales_orders"].count()
    profile = {r.table: r for r in table_profile(tables).collect()}
    assert profile["products"].min_date is None and profile["shipment_feed"].columns == 17


def test_read_table_from_csv_folder(spark):
    tables = load_tables(spark, os.path.join(data_root(), "odd"), ["sales_orders", "shipment_feed"])
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}")
        back = read_table(spark, folder, name, fmt="csv")
        assert back.schema == df.schema
        assert multiset_comparison(df, back).first().equal


def test_write_table_round_trips_both_formats(spark):
    orders = load_tables(spark, os.path.join(data_root(), "odd"), ["sales_orders"])["sales_orders"]
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    write_table(orders, folder, "sales_orders")
    assert multiset_comparison(orders, read_table(spark, folder, "sales_orders")).first().equal
    write_table(orders, folder, "sales_orders", fmt="csv")
    assert multiset_comparison(orders, read_table(spark, folder, "sales_orders", fmt="csv")).first().equal


def test_comparison_of_rows_shuffles_none_and_sees_every_difference(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "a string, b string, n int")
    rows = [("x", None, 1), ("x", None, 1), (None, "y", 2), ("", "z", None)]
    equal = lambda *other: multiset_comparison(frame(*rows), frame(*other)).first().equal
    assert "hashpartitioning" not in multiset_comparison(frame(*rows), frame(*rows))._jdf.queryExecution().executedPlan().toString()
    assert equal(*reversed(rows)) and not equal(*rows[1:])
    assert not equal((None, "x", 1), *rows[1:])  # a value in the other column
    assert not equal(rows[0], rows[2], *rows[2:])  # another row repeated
    assert not equal(*rows[:3], (None, "z", None))  # NULL for an empty text
    assert multiset_comparison(frame(*rows).limit(0), frame(*rows).limit(0)).first().equal
