"""The stored sales fact: a reload changes its own month only, a full run leaves nothing of earlier ones."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlens.plans import sales
from ledgerlens.sources.csv import multiset_comparison
from ledgerlens.sources.tables import table_path

NOV, DEC = dt.date(2024, 11, 1), dt.date(2024, 12, 1)


@pytest.fixture
def landing(tmp_path):
    """A copy of the smallest sales tables that a test may change."""
    for name in ("order_lines", "sales_orders", "products", "shop_customers"):
        shutil.copy(table_path(f"{data_root()}/sf0.001", name), tmp_path)
    return tmp_path


def change_orders(spark, folder, change):
    orders = change(spark.read.parquet(table_path(f"{data_root()}/sf0.001", "sales_orders")))
    path = folder / "sales_orders.parquet"
    if path.is_file():
        path.unlink()
    orders.write.mode("overwrite").parquet(str(path))


def files(path, month=None):
    return {(str(f), f.stat().st_mtime_ns) for f in Path(path).glob(f"month={month or '*'}/part-*")}


def same_rows(left, right):
    return multiset_comparison(left, right).first().equal


def test_reload_drops_cancelled_lines_and_leaves_other_months(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    sales.store_sales_fact(spark, str(landing), store)
    others = files(store) - files(store, DEC)
    change_orders(spark, landing, lambda o: o.withColumn("status", F.when(F.col("order_date") < "2024-12-15", F.col("status")).otherwise("Cancelled")))
    for _ in range(2):  # a second reload changes nothing
        sales.reload_sales_month(spark, str(landing), store, DEC)
        stored = sales.stored_sales_fact(spark, store)
        assert files(store) - files(store, DEC) == others
        assert stored.select(F.max("order_date")).first()[0] < dt.date(2024, 12, 15)
        assert same_rows(stored.drop("month"), sales.sales_fact(spark, str(landing)))


def test_month_without_any_line_left(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    sales.store_sales_fact(spark, str(landing), store)
    change_orders(spark, landing, lambda o: o.where(F.col("order_date") < "2024-12-01"))
    sales.reload_sales_month(spark, str(landing), store, DEC)
    assert sales.stored_sales_fact(spark, store).where(F.col("month") == F.lit(DEC)).isEmpty()
    assert same_rows(sales.stored_sales_fact(spark, store).drop("month"), sales.sales_fact(spark, str(landing)))


def test_full_run_replaces_all_months(spark, landing, tmp_path):
    store = str(tmp_path / "store")
    before = sales.sales_fact_refresh(spark, str(landing), store).collect()
    assert sorted(sales.sales_fact_refresh(spark, str(landing), store).collect()) == sorted(before)
    change_orders(spark, landing, lambda o: o.where(F.trunc("order_date", "month") == F.lit(NOV)))
    assert [r.month for r in sales.sales_fact_refresh(spark, str(landing), store).collect()] == [NOV]
    change_orders(spark, landing, lambda o: o.where("false"))
    assert sales.sales_fact_refresh(spark, str(landing), store).collect() == []
