"""Fulfilment operations: SLA status, scorecards, rolling trends and stage bottlenecks.

Rates divide by every shipment in the group, failed ones included. Stored durations are used as
delivered by the upstream system, except in ``classify_shipments``, which recomputes them from the
timestamps. Means of 2-place decimals are exact (sum / count, rounded once).

Scale notes. Every scorecard is one partial aggregation over a handful of groups (warehouses,
carriers, regions, days), so a site handling a third of the volume is combined map-side. The only
unpartitioned windows run over one row per ship date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import count_where, pct, ratio_money, round_half_up, round_ratio
from ledgerlens.functions.ranking import materialize

ON_TIME, LATE, FAILED = "On-time", "Late", "Failed"
MICROS_PER_DAY = 86_400_000_000


def _mean(col: str) -> Column:
    return round_ratio(F.sum(col), F.count(col))


def _micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def classify_shipments(feed: DataFrame, sla_days: int = 7) -> DataFrame:
    """Recompute stage lengths (fractional days, 2 places) and SLA status from the timestamps.

    Failed when undelivered; Late when the unrounded total exceeds ``sla_days``; else On-time.
    The order date counts as midnight. Negative lengths are kept.
    """
    ordered = F.col("order_date").cast("timestamp_ntz")
    proc = _micros_between(ordered, F.col("ship_date"))
    trans = _micros_between(F.col("ship_date"), F.col("delivery_date"))
    total = _micros_between(ordered, F.col("delivery_date"))
    status = (F.when(F.col("delivery_date").isNull(), FAILED)
              .when(total > sla_days * MICROS_PER_DAY, LATE)
              .when(total.isNotNull(), ON_TIME))
    return feed.select("ingest_seq", "shipment_id",
                       round_ratio(proc, F.lit(MICROS_PER_DAY)).alias("processing_days"),
                       round_ratio(trans, F.lit(MICROS_PER_DAY)).alias("transit_days"),
                       round_ratio(total, F.lit(MICROS_PER_DAY)).alias("total_days"),
                       status.alias("status"))


def _status_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("shipments"),
            count_where(F.col("status") == ON_TIME).alias("_on_time"),
            count_where(F.col("status") == LATE).alias("_late"),
            count_where(F.col("status") == FAILED).alias("_failed")]


def operations_headline(shipments: DataFrame) -> DataFrame:
    """Shipment count, status shares and mean lead, processing, transit and cost."""
    agg = shipments.agg(*_status_counts(), *[F.sum(c).alias(f"_s_{c}") for c in
                                             ("total_days", "processing_days", "transit_days", "shipping_cost")])
    return agg.select(
        "shipments", pct("_on_time", "shipments").alias("on_time_pct"), pct("_late", "shipments").alias("late_pct"),
        pct("_failed", "shipments").alias("failed_pct"),
        round_ratio("_s_total_days", "shipments").alias("avg_lead_time_days"),
        round_ratio("_s_processing_days", "shipments").alias("avg_processing_days"),
        round_ratio("_s_transit_days", "shipments").alias("avg_transit_days"),
        round_ratio("_s_shipping_cost", "shipments").alias("avg_shipping_cost"))


def warehouse_sla(shipments: DataFrame) -> DataFrame:
    """Warehouse scorecard: volume, on-time rate, mean stage lengths and cost; worst first."""
    return (shipments.groupBy("warehouse_id", "warehouse_city")
            .agg(F.count(F.lit(1)).alias("shipments"), count_where(F.col("status") == ON_TIME).alias("_on_time"),
                 _mean("processing_days").alias("avg_processing_days"),
                 _mean("transit_days").alias("avg_transit_days"),
                 _mean("total_days").alias("avg_lead_time"), _mean("shipping_cost").alias("avg_cost"))
            .select("warehouse_id", "warehouse_city", "shipments", pct("_on_time", "shipments").alias("on_time_pct"),
                    "avg_processing_days", "avg_transit_days", "avg_lead_time", "avg_cost")
            .orderBy(F.col("on_time_pct").asc(), F.col("warehouse_id").asc()))


def sla_bands(scorecard: DataFrame, target: float = 90, floor: float = 80, rate: str = "on_time_pct") -> DataFrame:
    """Add a red / amber / green band against ``floor`` and ``target`` and whether the target is met."""
    r = F.col(rate)
    return scorecard.withColumns({
        "band": F.when(r < floor, "red").when(r < target, "amber").when(r.isNotNull(), "green"),
        "meets_target": r >= target,
    })


def carrier_scorecard(shipments: DataFrame, cost_basis: str = "total") -> DataFrame:
    """Carrier scorecard, best first, with cost per on-time delivery.

    ``cost_basis='total'`` divides the carrier's total cost by its on-time count; ``'average'``
    divides the (unrounded) mean cost by it instead.
    """
    agg = shipments.groupBy("carrier").agg(
        *_status_counts(), _mean("transit_days").alias("avg_transit_days"),
        _mean("shipping_cost").alias("avg_cost"), F.sum("shipping_cost").alias("_cost"))
    if cost_basis == "total":
        per_on_time = round_ratio("_cost", "_on_time")
    elif cost_basis == "average":
        per_on_time = round_ratio("_cost", F.col("shipments") * F.col("_on_time"))
    else:
        raise ValueError(f"cost_basis must be 'total' or 'average', not {cost_basis!r}")
    return (agg.select("carrier", "shipments", pct("_on_time", "shipments").alias("on_time_pct"),
                       pct("_failed", "shipments").alias("failed_pct"), "avg_transit_days", "avg_cost",
                       per_on_time.alias("cost_per_on_time_delivery"))
            .orderBy(F.col("on_time_pct").desc(), F.col("carrier").asc()))


def daily_sla_trend(shipments: DataFrame, days: int = 30, frame: str = "rows", min_periods: int = 1) -> DataFrame:
    """Daily on-time rate and a rolling rate as a ratio of sums (never a mean of daily rates).

    ``frame='rows'`` rolls over the last ``days`` observed ship days; ``'days'`` over calendar days. The
    rolling rate is NULL until the frame holds ``min_periods`` observed days.
    """
    daily = (shipments.groupBy(F.col("ship_date").cast("date").alias("ship_date"))
             .agg(F.count(F.lit(1)).alias("shipments"), count_where(F.col("status") == ON_TIME).alias("_on_time")))
    if frame == "rows":
        window = Window.orderBy("ship_date").rowsBetween(-(days - 1), 0)
    elif frame == "days":
        window = Window.orderBy(F.unix_date("ship_date")).rangeBetween(-(days - 1), 0)
    else:
        raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")
    return daily.select("ship_date", "shipments", pct("_on_time", "shipments").alias("on_time_pct"),
                        F.when(F.count(F.lit(1)).over(window) >= min_periods,
                               pct(F.sum("_on_time").over(window), F.sum("shipments").over(window)))
                        .alias(f"rolling_{days}d_on_time_pct"))


def bottleneck_stages(shipments: DataFrame, ddof: int = 0, p: float = 0.95) -> DataFrame:
    """Mean, standard deviation and interpolated percentile of processing and transit days.

    One aggregation pass computes both stages; the result is reshaped to one row per stage.
    ``ddof=0`` gives the population deviation, ``1`` the sample deviation.
    """
    stddev = {0: F.stddev_pop, 1: F.stddev_samp}[ddof]
    stages = {"Processing": "processing_days", "Transit": "transit_days"}
    aggs = []
    for stage, col in stages.items():
        aggs += [_mean(col).alias(f"{stage}_avg"), round_half_up(stddev(col)).alias(f"{stage}_std"),
                 round_half_up(F.round(F.percentile(col, p), 8)).alias(f"{stage}_p")]
    wide = shipments.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(f"{stage}_avg").alias("avg_days"),
                              F.col(f"{stage}_std").alias("stddev_days"), F.col(f"{stage}_p").alias("p95_days"))
                     for stage in stages])
    return wide.select(F.inline(rows))


def approx_lead_time_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier, sketch-based median and 95th percentile of stored lead time.

    ``percentile_approx`` returns stored values whose rank is within ``n / accuracy`` of the exact
    rank, in bounded memory per group.
    """
    return shipments.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("total_days", [0.5, 0.95], accuracy).alias("_q")).select(
        "carrier", "shipments", F.col("_q")[0].cast("double").alias("p50_days"),
        F.col("_q")[1].cast("double").alias("p95_days"))


def status_mix(shipments: DataFrame, by: str = "product_line") -> DataFrame:
    """Zero-filled status counts per group with each status's share of the group."""
    counts = shipments.groupBy(by).agg(*_status_counts())
    return counts.select(by, F.col("_on_time").alias("on_time"), F.col("_late").alias("late"),
                         F.col("_failed").alias("failed"), pct("_on_time", "shipments").alias("on_time_share"),
                         pct("_late", "shipments").alias("late_share"), pct("_failed", "shipments").alias("failed_share"))


def on_time_excluding(shipments: DataFrame, by: str = "warehouse_id") -> DataFrame:
    """Each site's on-time rate, the network's rate without it, and the overall rate."""
    per = shipments.groupBy(by).agg(F.count(F.lit(1)).alias("n"), count_where(F.col("status") == ON_TIME).alias("k"))
    everything = Window.partitionBy()  # over one row per site
    tot_n, tot_k = F.sum("n").over(everything), F.sum("k").over(everything)
    return per.select(by, pct("k", "n").alias("on_time_pct"), pct(tot_k - F.col("k"), tot_n - F.col("n"))
                      .alias("on_time_pct_without"), pct(tot_k, tot_n).alias("overall_on_time_pct"))


def failure_hotspots(shipments: DataFrame, by: tuple[str, str] = ("warehouse_id", "carrier")) -> DataFrame:
    """Failure rate and share of all failures per pair of attributes (warehouse and carrier by default)."""
    per = shipments.groupBy(*by).agg(
        F.count(F.lit(1)).alias("shipments"), count_where(F.col("status") == FAILED).alias("failed"))
    total_failed = F.sum("failed").over(Window.partitionBy())  # over the pairs
    return per.select(*by, "shipments", "failed",
                      pct("failed", "shipments").alias("failure_rate_pct"),
                      pct("failed", total_failed).alias("share_of_failures_pct"))


def lead_time_variability(shipments: DataFrame, by: str = "region") -> DataFrame:
    """Mean and sample standard deviation of stored total days per group."""
    return shipments.groupBy(by).agg(F.count(F.lit(1)).alias("shipments"),
                                     _mean("total_days").alias("avg_total_days"),
                                     round_half_up(F.stddev_samp("total_days")).alias("stddev_total_days"))


def weekly_on_time(shipments: DataFrame, target: float = 90) -> DataFrame:
    """Weekly (Monday-start) on-time rate and whether it meets ``target``."""
    week = F.trunc(F.col("ship_date").cast("date"), "week")
    per = shipments.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("shipments"),
                                                    count_where(F.col("status") == ON_TIME).alias("_k"))
    return per.select("week", "shipments", pct("_k", "shipments").alias("on_time_pct")).withColumn(
        "meets_target", F.col("on_time_pct") >= target)


def sla_breach_spells(shipments: DataFrame, days: int = 30, target: int = 90, min_days: int = 5) -> DataFrame:
    """Unbroken runs of ship days on which a warehouse and carrier together were below the on-time target.

    The rate of a ship day covers it and the pair's ``days - 1`` ship days before it, and starts with the ``min_days``-th
    one. It is compared with ``target`` as counts, so no rounding decides. Days without shipments do not end a spell.
    Windows run over one row per pair and day.
    """
    pair = ["warehouse_id", "carrier"]
    daily = (shipments.groupBy(*pair, F.col("ship_date").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("status") == ON_TIME).alias("_good")))
    by_day = Window.partitionBy(*pair).orderBy("day")
    recent = by_day.rowsBetween(-(days - 1), 0)
    rated = daily.select(*pair, "day", F.row_number().over(by_day).alias("_i"), F.sum("_n").over(recent).alias("_n"),
                         F.sum("_good").over(recent).alias("_good"), F.max("day").over(Window.partitionBy(*pair)).alias("_latest"))
    below = rated.where((F.col("_i") >= min_days) & (100 * F.col("_good") < target * F.col("_n")))
    # Successive ship days have successive numbers, so within a spell the number less the place in it is the same.
    spell = F.col("_i") - F.row_number().over(by_day)
    return (below.withColumn("_spell", spell).groupBy(*pair, "_spell")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("ship_days"),
                 F.min(pct("_good", "_n")).alias("lowest_pct"), (F.max("day") == F.max("_latest")).alias("ongoing")).drop("_spell"))


def late_shipment_causes(shipments: DataFrame, promise_days: int = 7) -> DataFrame:
    """Whether late deliveries come from slow processing or slow transit, per warehouse and carrier.

    A stage is to blame if the shipment would have kept the promise with that stage at its mean over all shipments.
    """
    mean = lambda c: ratio_money(F.sum(c), F.count(c)).alias(c)
    usual = shipments.select(F.struct(mean("processing_days"), mean("transit_days"))).scalar()
    late = F.col("status") == LATE
    kept = lambda stage: F.col("total_days") - F.col(stage) + F.col(f"_usual.{stage}") <= promise_days
    processing, transit = kept("processing_days"), kept("transit_days")
    return (shipments.withColumn("_usual", usual).groupBy("warehouse_id", "carrier")
            .agg(F.count(F.lit(1)).alias("shipments"), count_where(late).alias("late"),
                 count_where(late & processing & ~transit).alias("processing_only"),
                 count_where(late & transit & ~processing).alias("transit_only"),
                 count_where(late & processing & transit).alias("either"),
                 count_where(late & ~processing & ~transit).alias("neither")))


def carrier_switch_cases(shipments: DataFrame, failure_cost: float = 40) -> DataFrame:
    """What moving a warehouse's shipments from one carrier to another would cost and save.

    The moved shipments are taken to do as well as the new carrier's own at that warehouse; ``failure_cost`` is the
    damage of one failed shipment. Values are not rounded.
    """
    share = lambda status: F.count_if(F.col("status") == status) / F.count(F.lit(1))
    carriers = materialize(shipments.groupBy("warehouse_id", "carrier").agg(  # one row per carrier at a warehouse
        F.count(F.lit(1)).alias("shipments"), (F.sum("shipping_cost").cast("double") / F.count("shipping_cost")).alias("cost"),
        share(ON_TIME).alias("on_time"), share(FAILED).alias("failed")))
    now = carriers.withColumnRenamed("carrier", "from_carrier")
    then = carriers.select("warehouse_id", F.col("carrier").alias("to_carrier"),
                           *(F.col(c).alias(f"_{c}") for c in ("cost", "on_time", "failed")))
    moved = F.col("shipments")
    return (now.join(then, "warehouse_id").where("from_carrier <> to_carrier")
            .select("warehouse_id", "from_carrier", "to_carrier", "shipments",
                    (moved * (F.col("_cost") - F.col("cost"))).alias("extra_cost"),
                    (moved * (F.col("_on_time") - F.col("on_time"))).alias("extra_on_time"),
                    (moved * (F.col("failed") - F.col("_failed"))).alias("failures_avoided"))
            .withColumn("net_saving", failure_cost * F.col("failures_avoided") - F.col("extra_cost")))
