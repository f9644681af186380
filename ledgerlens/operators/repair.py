"""Repairing the raw shipment feed: values that can be derived are filled in or corrected instead of dropping the row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.quality import KNOWN_CARRIERS, failed_rule, first_copy_flag

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def usual_city(shipments: DataFrame) -> DataFrame:
    """The city that ``shipments`` names most often for each warehouse_id, ties by name: one row per warehouse."""
    counts = (shipments.where("warehouse_city is not null").groupBy("warehouse_id", "warehouse_city")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("warehouse_id").agg(F.min(F.struct(-F.col("n"), "warehouse_city"))["warehouse_city"].alias("usual_city"))


def likely_order_date() -> Column:
    """The date whose midnight is nearest to the start of processing; at noon the later one."""
    half_days_back = F.make_dt_interval(secs=(F.col("processing_days") * 86400 - 43200).cast("decimal(18,6)"))
    return (F.col("ship_date") - half_days_back).cast("date")


def known_spelling(carriers: Sequence[str]) -> Column:
    """The known carrier that differs only by the case of A to Z or by spaces around it; NULL if there is none."""
    plain = F.translate(F.trim("carrier"), _UPPER, _LOWER)
    return F.coalesce(*(F.when(plain == name.translate(str.maketrans(_UPPER, _LOWER)), name) for name in carriers))


def repair_shipments(feed: DataFrame, shipments: DataFrame, carriers: Sequence[str] = tuple(KNOWN_CARRIERS)) -> DataFrame:
    """The first copy of each shipment, repaired, with ``repairs`` (columns changed) and ``reason``.

    A missing city is taken from the warehouse's other shipments, a missing order date from the ship time and the
    processing days; a negative cost loses its sign and a carrier gets its known spelling. What cannot be derived stays
    as it is. ``reason`` is the cleaning rule that the repaired row still breaks, NULL if it is sound.
    """
    first = first_copy_flag(feed).where("_first").join(usual_city(shipments), "warehouse_id", "left")
    repaired = {"warehouse_city": F.coalesce("warehouse_city", "usual_city"),
                "order_date": F.coalesce("order_date", likely_order_date()),
                "shipping_cost": F.abs("shipping_cost").cast(feed.schema["shipping_cost"].dataType),
                "carrier": F.coalesce(F.when(F.col("carrier").isin(*carriers), F.col("carrier")), known_spelling(carriers), "carrier")}
    changed = sum(((~value.eqNullSafe(F.col(name))).cast("int") for name, value in repaired.items()), F.lit(0))
    return (first.select(*(repaired.get(c, F.col(c)).alias(c) for c in feed.columns), changed.alias("repairs"))
            .withColumn("reason", failed_rule(carriers)))
