import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["products", "daily_funnel", "shop_customers", "sales_orders", "order_lines", "subscribers",
          "billing_transactions", "shipments", "shipment_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def duck():
    """One DuckDB connection per data folder, with every landing table registered as a view."""
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for table in TABLES:
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
