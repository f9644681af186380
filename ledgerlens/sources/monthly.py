"""Tables stored by month: replaced as a whole, or one month at a time while the others' files stay as they are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.metrics import month_start
from ledgerlens.functions.ranking import materialize


def gather_months(df: DataFrame, date: str) -> DataFrame:
    """``df`` with the calendar month of ``date`` as column ``month`` and the rows of a month together.

    A very large month is still dealt to several tasks.
    """
    return df.withColumn("month", month_start(date)).hint("rebalance", F.col("month"))


def write_months(gathered: DataFrame, path: str) -> None:
    """Store rows that went through ``gather_months`` under ``path``, divided by month; months of earlier runs go.

    As the rows of a month are together, each month has few files. Columns that follow from others are best added
    between the two steps, so that they are not moved.
    """
    (gathered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path))


def replace_month(rows: DataFrame, path: str, month: dt.date) -> None:
    """Replace one month of a table stored by ``write_months``, also if no rows are left for it.

    Only the month's own folder is written. ``rows`` are worked out before the old ones go, so a failure among the
    inputs leaves the stored month as it was.
    """
    ready = materialize(rows)
    ready.write.mode("overwrite").parquet(f"{path}/month={month.isoformat()}")


def read_months(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table with its ``month`` column; a filter on it reads only those months."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.DateType())])).parquet(path)
