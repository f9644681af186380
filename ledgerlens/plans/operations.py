"""Fulfilment jobs over the curated shipments (and the raw feed for recomputed status)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import operations
from ledgerlens.operators.sales import kpi_long
from ledgerlens.plans.common import tables


def _ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "shipments")[0]


def classify_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage lengths and SLA status recomputed for every raw feed row."""
    (feed,) = tables(spark, data_dir, "shipment_feed")
    return operations.classify_shipments(feed, sla_days=7)


def operations_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fulfilment headline KPIs."""
    return operations.operations_headline(_ships(spark, data_dir))


def warehouse_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse scorecard."""
    return operations.warehouse_sla(_ships(spark, data_dir))


def warehouse_sla_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse on-time rates in red / amber / green bands."""
    card = operations.sla_bands(operations.warehouse_sla(_ships(spark, data_dir)), target=90, floor=80)
    return card.select("warehouse_id", "warehouse_city", "shipments", "on_time_pct", "band", "meets_target")


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier scorecard, total cost per on-time delivery."""
    return operations.carrier_scorecard(_ships(spark, data_dir), cost_basis="total")


def carrier_scorecard_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier scorecard, mean cost per on-time delivery."""
    return operations.carrier_scorecard(_ships(spark, data_dir), cost_basis="average")


def daily_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time rate with a rolling 30-observed-day rate."""
    return operations.daily_sla_trend(_ships(spark, data_dir), days=30, frame="rows")


def daily_sla_trend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time rate with a rolling 30-calendar-day rate."""
    return operations.daily_sla_trend(_ships(spark, data_dir), days=30, frame="days")


def bottleneck_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage statistics with the population deviation."""
    return operations.bottleneck_stages(_ships(spark, data_dir), ddof=0)


def bottleneck_stages_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage statistics with the sample deviation."""
    return operations.bottleneck_stages(_ships(spark, data_dir), ddof=1)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based lead-time median and 95th percentile per carrier."""
    return operations.approx_lead_time_quantiles(_ships(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status cross-tab by product line."""
    return operations.status_mix(_ships(spark, data_dir), by="product_line")


def on_time_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network on-time rate with each warehouse left out."""
    return operations.on_time_excluding(_ships(spark, data_dir), by="warehouse_id")


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate and share per warehouse and carrier."""
    return operations.failure_hotspots(_ships(spark, data_dir))


def failure_hotspots_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate and share of failures per warehouse and product line."""
    return operations.failure_hotspots(_ships(spark, data_dir), by=("warehouse_id", "product_line"))


def lead_time_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time spread per region."""
    return operations.lead_time_variability(_ships(spark, data_dir), by="region")


def weekly_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly on-time rate against the 90% target."""
    return operations.weekly_on_time(_ships(spark, data_dir), target=90)


def operations_kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fulfilment headline KPIs as (metric, value) rows."""
    return kpi_long(operations.operations_headline(_ships(spark, data_dir)))


def sla_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a warehouse and carrier together stayed below the 90% on-time target."""
    return operations.sla_breach_spells(_ships(spark, data_dir), days=30, target=90)


def late_shipment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries by the stage to blame, per warehouse and carrier, against the 7-day promise."""
    return operations.late_shipment_causes(_ships(spark, data_dir), promise_days=7)


def carrier_switch_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and benefit of every carrier switch at every warehouse, at 40 per failed shipment."""
    return operations.carrier_switch_cases(_ships(spark, data_dir), failure_cost=40)
