"""Billing control: what subscribers should have paid against what was posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import month_start

MONEY = "decimal(38,2)"
RECOGNISED, DUPLICATED, UNMATCHED = "recognised", "duplicated", "unmatched"


def judged_charges(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Every charge with its ``month`` and ``verdict``.

    ``unmatched``: no subscriber has its customer id. ``recognised``: the earliest charge of a subscriber's month, ties
    by smallest id. ``duplicated``: the subscriber's other charges of that month. Charges without a customer id take no
    part in any join or window, so they do not gather in one task.
    """
    ids = subscribers.select("customer_id")
    charges = tx.withColumn("month", month_start("transaction_date"))
    named = charges.where(F.col("customer_id").isNotNull())
    order = Window.partitionBy("customer_id", "month").orderBy("transaction_date", "transaction_id")
    matched = (named.join(ids, "customer_id", "left_semi").withColumn("_place", F.row_number().over(order))
               .withColumn("verdict", F.when(F.col("_place") == 1, RECOGNISED).otherwise(DUPLICATED)).drop("_place"))
    nameless = charges.where(F.col("customer_id").isNull()).unionByName(named.join(ids, "customer_id", "left_anti"))
    return matched.unionByName(nameless.withColumn("verdict", F.lit(UNMATCHED)))


def billing_reconciliation(judged: DataFrame, schedule: DataFrame, missed: DataFrame) -> DataFrame:
    """Money per month: posted charges by verdict, scheduled and missed ones, and what is left as extras.

    ``judged`` comes from ``judged_charges``; ``schedule`` and ``missed`` from the functions of those names. A month has
    a row if it has a charge or a scheduled one.
    """
    sums = lambda rows, kind: rows.groupBy("month", kind.alias("kind")).agg(F.sum("amount").alias("amount"))
    parts = (sums(judged, F.col("verdict"))
             .unionByName(sums(schedule.withColumn("month", month_start("transaction_date")), F.lit("scheduled")))
             .unionByName(sums(missed, F.lit("missed"))))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast(MONEY).alias(kind)
    kinds = [UNMATCHED, DUPLICATED, RECOGNISED, "scheduled", "missed"]
    months = parts.groupBy("month").agg(*(of(kind) for kind in kinds))
    posted = F.col(UNMATCHED) + F.col(DUPLICATED) + F.col(RECOGNISED)
    extras = F.col(RECOGNISED) - F.col("scheduled") + F.col("missed")
    return months.select("month", posted.cast(MONEY).alias("posted"), *kinds, extras.cast(MONEY).alias("extras"))
