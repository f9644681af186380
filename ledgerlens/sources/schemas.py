"""Declared schemas of the nine landing tables.

Columns are bound by name. Every column is nullable at read time: the feeds are dirty, and the
data-quality jobs report the violations instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_I = T.IntegerType()
_L = T.LongType()


def _money(precision: int = 10) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_CUSTOMERS = _struct(("customer_id", _S), ("signup_date", _D), ("country", _S), ("region", _S),
                         ("segment", _S))
PRODUCTS = _struct(("product_id", _S), ("product_name", _S), ("category", _S),
                   ("unit_cost", _money()), ("unit_price", _money()))
SALES_ORDERS = _struct(("order_id", _S), ("order_date", _D), ("customer_id", _S), ("channel", _S),
                       ("status", _S))
ORDER_LINES = _struct(("order_item_id", _L), ("order_id", _S), ("product_id", _S), ("quantity", _I))
DAILY_FUNNEL = _struct(("date", _D), ("channel", _S), ("sessions", _I), ("add_to_cart", _I),
                       ("checkout", _I), ("purchases", _I))
SUBSCRIBERS = _struct(("customer_id", _S), ("signup_date", _D), ("country", _S), ("acq_channel", _S),
                      ("plan", _S), ("monthly_price", _money()))
BILLING_TRANSACTIONS = _struct(("transaction_id", _L), ("customer_id", _S), ("transaction_date", _D),
                               ("plan", _S), ("amount", _money()), ("type", _S))
_SHIPMENT_FIELDS = (
    ("shipment_id", _S), ("order_id", _S), ("order_date", _D), ("ship_date", _TS),
    ("delivery_date", _TS), ("warehouse_id", _S), ("warehouse_city", _S), ("region", _S),
    ("carrier", _S), ("product_line", _S), ("processing_days", _money(8)),
    ("transit_days", _money(8)), ("total_days", _money(8)), ("shipping_cost", _money()),
    ("status", _S),
)
SHIPMENTS = _struct(*_SHIPMENT_FIELDS)
SALES_FACT = _struct(("order_item_id", _L), ("order_id", _S), ("order_date", _D), ("customer_id", _S), ("channel", _S),
                     ("status", _S), ("product_id", _S), ("category", _S), ("quantity", _I), ("gross_revenue", _money(21)),
                     ("cost", _money(21)), ("gross_profit", _money(22)), ("country", _S), ("region", _S), ("segment", _S))
SHIPMENT_FEED = _struct(*_SHIPMENT_FIELDS, ("ingest_seq", _L), ("load_timestamp", _TS))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": SHOP_CUSTOMERS,
    "products": PRODUCTS,
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "daily_funnel": DAILY_FUNNEL,
    "subscribers": SUBSCRIBERS,
    "billing_transactions": BILLING_TRANSACTIONS,
    "shipments": SHIPMENTS,
    "shipment_feed": SHIPMENT_FEED,
}

# The column holding each table's business date, used by the table profile.
DATE_COLUMNS: dict[str, str | None] = {
    "shop_customers": "signup_date",
    "products": None,
    "sales_orders": "order_date",
    "order_lines": None,
    "daily_funnel": "date",
    "subscribers": "signup_date",
    "billing_transactions": "transaction_date",
    "shipments": "order_date",
    "shipment_feed": "order_date",
}

# Declared keys: single-column primary keys, except the funnel's (date, channel).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_customers": ("customer_id",),
    "products": ("product_id",),
    "sales_orders": ("order_id",),
    "order_lines": ("order_item_id",),
    "daily_funnel": ("date", "channel"),
    "subscribers": ("customer_id",),
    "billing_transactions": ("transaction_id",),
    "shipments": ("shipment_id",),
}
