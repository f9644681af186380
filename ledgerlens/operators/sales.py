"""Sales performance: line pricing, the net sales fact, KPIs, trends, rankings and funnels.

"Net" means every order whose status is not ``Cancelled``: returned orders still count as revenue.
Repeated order or line rows are exact copies of one record and count once.

Scale notes. ``products`` is a small catalogue, so joins against it are planned as broadcast hash
joins by Spark's size threshold (no shuffle of the line table, and no skew from a hot SKU). The line
table is shuffled once, on ``order_id``, to meet its orders; de-duplication of lines reuses that
partitioning, whose number of partitions follows the rows, so that a task's memory does not grow with the tables. Aggregates are partial (map-side) before any shuffle, so a hot customer or product
never lands whole in one task. Windows without ``partitionBy`` appear only on day- or month-grain
aggregates, whose size is bounded by the calendar, or on one row per region or segment; customer
rankings use the distributed global rank.
"""

from __future__ import annotations

from decimal import Decimal

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fill_calendar
from ledgerlens.functions.metrics import count_where, month_start, pct, round_ratio
from ledgerlens.functions.partitioning import deal
from ledgerlens.functions.ranking import global_rank, materialize

CANCELLED = "Cancelled"
COMPLETED = "Completed"
RETURNED = "Returned"
MONEY = "decimal(38,2)"

FACT_COLUMNS = ["order_item_id", "order_id", "order_date", "customer_id", "channel", "status",
                "product_id", "category", "quantity", "gross_revenue", "cost", "gross_profit",
                "country", "region", "segment"]


def _money_sum(col: str | F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; repeated order rows are exact copies."""
    return orders.dropDuplicates(["order_id"])


def _priced(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a catalogue product, priced; copies not yet removed. Unknown or NULL products drop."""
    catalogue = products.select("product_id", "category", "unit_price", "unit_cost")
    priced = lines.join(catalogue, "product_id", "inner")
    return priced.withColumns({
        "gross_revenue": F.col("quantity") * F.col("unit_price"),
        "cost": F.col("quantity") * F.col("unit_cost"),
    }).withColumn("gross_profit", F.col("gross_revenue") - F.col("cost"))


def line_economics(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price every distinct order line from the catalogue: revenue, cost and gross profit.

    Repeated rows of one ``order_item_id`` are whole-row copies and are removed as such.

    Money stays exact: ``quantity * unit_price`` is ``decimal(21,2)``. Non-positive quantities are
    kept and give zero or negative money.
    """
    return (_priced(lines.distinct(), products)
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost",
                    "gross_revenue", "cost", "gross_profit"))


def _lines_of_orders(lines: DataFrame, order_rows: DataFrame,
                     unique: Callable[[DataFrame], DataFrame] = DataFrame.distinct) -> DataFrame:
    """Distinct lines joined to ``order_rows``, of which ``unique`` removes copies; not yet priced.

    Both are dealt by ``order_id`` first. Copies of a line or an order share it, so they are removed where they are,
    while rows are still narrow, and the join moves nothing again.
    """
    rows = lines.count()
    raw = deal(lines.select("order_item_id", "order_id", "product_id", "quantity"), "order_id", rows).distinct()
    return raw.join(unique(deal(order_rows, "order_id", rows)), "order_id", "inner")


def net_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, *, since: str | None = None,
              until: str | None = None, regions: Sequence[str] | None = None,
              channels: Sequence[str] | None = None) -> DataFrame:
    """Lines of non-cancelled orders of known customers, with the attributes of both but no prices.

    Orders meet customers first (orders are a third of the line count), so the line table is
    shuffled only once, on ``order_id``. The optional filters (first and last order date, customer
    regions, order channels) act before any join.
    """
    for wanted, value in ((F.col("order_date") >= since, since), (F.col("order_date") <= until, until),
                          (F.col("channel").isin(*channels or ()), channels)):
        orders = orders if value is None else orders.where(wanted)
    customers = customers if regions is None else customers.where(F.col("region").isin(*regions))
    net_orders = (orders.where(F.col("status") != CANCELLED)
                  .join(customers.select("customer_id", "country", "region", "segment"), "customer_id", "inner")
                  .select("order_id", "order_date", "customer_id", "channel", "status", "country", "region", "segment"))
    return _lines_of_orders(lines, net_orders, unique_orders)


def priced_fact(net: DataFrame, products: DataFrame) -> DataFrame:
    """The net sales fact from its ``net_lines``. It is much wider than they are, so move them before, not after."""
    return _priced(net, products).select(*FACT_COLUMNS)


def sales_fact(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, **filters) -> DataFrame:
    """The net sales fact: priced lines of non-cancelled orders of known customers, with attributes.

    ``filters`` are those of ``net_lines``.
    """
    return priced_fact(net_lines(lines, orders, customers, **filters), products)


def revenue_margin(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, gross profit and margin over lines of existing non-cancelled orders."""
    net_ids = orders.where(F.col("status") != CANCELLED).select("order_id")
    priced = _priced(_lines_of_orders(lines, net_ids), products)
    totals = priced.agg(_money_sum("gross_revenue").alias("net_revenue"),
                        _money_sum("gross_profit").alias("gross_profit"))
    return totals.withColumn("gross_margin_pct", pct("gross_profit", "net_revenue"))


def average_order_value(lines: DataFrame, orders: DataFrame, products: DataFrame,
                        basis: str = "completed") -> DataFrame:
    """Mean revenue per order with at least one priced line.

    ``basis='completed'`` averages Completed orders; ``'net'`` every order that is not Cancelled.
    """
    if basis == "completed":
        keep = F.col("status") == COMPLETED
    elif basis == "net":
        keep = F.col("status") != CANCELLED
    else:
        raise ValueError(f"basis must be 'completed' or 'net', not {basis!r}")
    ids = orders.where(keep).select("order_id")
    per_order = (_priced(_lines_of_orders(lines, ids), products)
                 .groupBy("order_id").agg(F.sum("gross_revenue").alias("revenue")))
    totals = per_order.agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    return totals.select(round_ratio("revenue", "orders").alias("aov"), "orders")


def return_rate(orders: DataFrame) -> DataFrame:
    """Share of all distinct orders, cancelled included, whose status is Returned."""
    counts = orders.select("order_id", "status").distinct().agg(F.count(F.lit(1)).alias("orders"),
                                       count_where(F.col("status") == RETURNED).alias("returned_orders"))
    return counts.withColumn("return_rate_pct", pct("returned_orders", "orders"))


def active_customers(orders: DataFrame, days: int = 90) -> DataFrame:
    """Distinct customers with a Completed order in the ``days`` up to the latest order date.

    The latest date is taken over all statuses and enters the plan as a scalar subquery.
    """
    as_of = orders.select(F.max("order_date")).scalar()
    tagged = orders.select("customer_id", "status", "order_date", as_of.alias("_as_of"))
    recent = (F.col("status") == COMPLETED) & (F.col("order_date") >= F.date_sub("_as_of", days))
    return tagged.agg(F.max("_as_of").alias("as_of"),
                      F.count_distinct(F.when(recent, F.col("customer_id"))).alias("active_customers_90d"))


def buyer_totals(fact: DataFrame) -> DataFrame:
    """Revenue, profit and orders per customer of the fact, with the customer's attributes.

    An order has one customer, so its orders counted per customer can be added up. Revenue and profit keep their names:
    what only sums them per customer or attribute takes these rows as well as the fact.
    """
    return fact.groupBy("customer_id", "country", "region", "segment").agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.sum("gross_profit").alias("gross_profit"),
        F.count_distinct("order_id").alias("orders"))


def product_months(fact: DataFrame) -> DataFrame:
    """Revenue, profit and units per product and month, for what only sums them; ``order_date`` is the month's first day."""
    return fact.groupBy(month_start("order_date").alias("order_date"), "product_id", "category").agg(
        *(F.sum(c).alias(c) for c in ("gross_revenue", "gross_profit", "quantity")))


def sales_headline(fact: DataFrame, orders: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """Seven headline KPIs in one row. ``buyers`` are the ``buyer_totals`` of the fact, if they are at hand."""
    buyers = buyer_totals(fact) if buyers is None else buyers
    kpis = buyers.agg(_money_sum("gross_revenue").alias("net_revenue"),
                      _money_sum("gross_profit").alias("gross_profit"),
                      F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                      F.count_distinct("customer_id").alias("active_customers"))
    rate = return_rate(orders).select("return_rate_pct").scalar()
    return kpis.select("net_revenue", "gross_profit",
                       pct("gross_profit", "net_revenue").alias("gross_margin_pct"),
                       round_ratio("net_revenue", "orders").alias("aov"),
                       "orders", "active_customers", rate.alias("return_rate_pct"))


def kpi_long(kpis: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Turn a one-row KPI frame into (metric, value) rows, values as doubles."""
    names = metrics or kpis.columns
    wide = kpis.select([F.col(c).cast("double").alias(c) for c in names])
    return wide.unpivot([], names, "metric", "value")


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and profit per calendar month, with growth over the previous observed month."""
    monthly = fact.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("gross_revenue").cast(MONEY).alias("revenue"), F.sum("gross_profit").cast(MONEY).alias("gross_profit"))
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (monthly.withColumn("prev_month_revenue", prev)
            .withColumn("mom_growth_pct",
                        pct(F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue")))


def yoy_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same calendar month one year earlier (a left self-join)."""
    # One row per month, read by both sides of the self-join: checkpointed so the fact is built once.
    monthly = materialize(fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
                          .agg(F.sum("gross_revenue").cast(MONEY).alias("revenue")))
    earlier = monthly.select((F.col("year") + 1).alias("year"), "month",
                             F.col("revenue").alias("prev_year_revenue"))
    return (monthly.join(earlier, ["year", "month"], "left")
            .withColumn("yoy_growth_pct",
                        pct(F.col("revenue") - F.col("prev_year_revenue"), "prev_year_revenue"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "revenue", "prev_year_revenue",
                    "yoy_growth_pct"))


def trailing_revenue(fact: DataFrame, days: int = 30, frame: str = "rows") -> DataFrame:
    """Daily revenue with a trailing sum over the last ``days`` observed sales days, or calendar days.

    ``frame`` is ``'rows'`` for observed days and ``'days'`` for calendar days.
    """
    daily = fact.groupBy("order_date").agg(F.sum("gross_revenue").cast(MONEY).alias("revenue"))
    window = {"rows": Window.orderBy("order_date").rowsBetween(-(days - 1), 0),
              "days": Window.orderBy(F.unix_date("order_date")).rangeBetween(-(days - 1), 0)}[frame]
    return daily.withColumn(f"revenue_trailing_{days}d", F.sum("revenue").over(window).cast(MONEY))


def category_performance(fact: DataFrame) -> DataFrame:
    """Revenue, profit, margin and units per product category."""
    return (fact.groupBy("category").agg(F.sum("gross_revenue").cast(MONEY).alias("revenue"),
                                         F.sum("gross_profit").cast(MONEY).alias("gross_profit"),
                                         F.sum("quantity").cast("bigint").alias("units_sold"))
            .select("category", "revenue", "gross_profit", pct("gross_profit", "revenue").alias("margin_pct"),
                    "units_sold"))


def top_products(fact: DataFrame, products: DataFrame, k: int = 10, by: str = "product_id") -> DataFrame:
    """The ``k`` best-selling products, with each one's rank inside its category.

    ``by='product_id'`` ranks catalogue entries; ``by='name'`` merges products that share an exact
    (name, category) pair. The rank window is partitioned by category over the per-product
    aggregate, whose size is bounded by the catalogue.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("gross_revenue").alias("revenue"),
                                                F.sum("quantity").alias("units_sold"))
    named = per_product.join(products.select("product_id", "product_name", "category"), "product_id")
    if by == "product_id":
        keys, tie = ["product_id", "product_name", "category"], "product_id"
        grouped = named
        final_order = [F.col("revenue").desc(), F.col("product_id").asc()]
    elif by == "name":
        keys, tie = ["product_name", "category"], "product_name"
        grouped = named.groupBy("product_name", "category").agg(F.sum("revenue").alias("revenue"),
                                                                 F.sum("units_sold").alias("units_sold"))
        final_order = [F.col("revenue").desc(), F.col("product_name").asc(), F.col("category").asc()]
    else:
        raise ValueError(f"by must be 'product_id' or 'name', not {by!r}")
    in_category = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col(tie).asc())
    ranked = grouped.withColumn("rank_in_category", F.row_number().over(in_category).cast("int"))
    return (ranked.orderBy(*final_order).limit(k)
            .select(*keys, F.col("revenue").cast(MONEY).alias("revenue"),
                    F.col("units_sold").cast("bigint").alias("units_sold"), "rank_in_category"))


def region_share(fact: DataFrame, by: str = "region") -> DataFrame:
    """Revenue, distinct buyers and share of total revenue per customer region."""
    grouped = fact.groupBy(by).agg(F.sum("gross_revenue").cast(MONEY).alias("revenue"),
                                   F.count_distinct("customer_id").alias("active_customers"))
    total = F.sum("revenue").over(Window.partitionBy())  # over a handful of region rows
    return grouped.withColumn("share_of_total_pct", pct("revenue", total))


def top_customers(fact: DataFrame, k: int = 20, basis: str = "completed", buyers: DataFrame | None = None) -> DataFrame:
    """The ``k`` customers with the highest revenue and their share (4 places) of the whole total.

    ``basis='completed'`` counts Completed orders only; ``'net'`` all fact rows. The share's
    denominator is the total before the limit, computed once as a scalar subquery. ``buyers`` are the
    ``buyer_totals`` of the rows that count, if they are at hand.

    A scalar subquery is bound to a column before an expression uses it several times, so it is
    planned (and run) once rather than once per reference.
    """
    if basis == "completed":
        rows = fact.where(F.col("status") == COMPLETED)
    elif basis == "net":
        rows = fact
    else:
        raise ValueError(f"basis must be 'completed' or 'net', not {basis!r}")
    # The per-customer aggregate feeds both the top k and the total: checkpointed once, so the
    # fact is built once, and the total is a cheap pass over one row per customer.
    found, count = (rows, F.count_distinct("order_id")) if buyers is None else (buyers, F.sum("orders"))
    per_customer = materialize(found.groupBy("customer_id", "country", "segment").agg(
        F.sum("gross_revenue").cast(MONEY).alias("revenue"), count.alias("orders")))
    total = per_customer.select(F.sum("revenue")).scalar()
    return (per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
            .withColumn("_total", total)
            .withColumn("share_of_total_pct", pct("revenue", "_total", scale=4)).drop("_total"))


def pareto_share(fact: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of revenue earned by the top ``floor(customers * fraction)`` customers.

    Customers are ranked by revenue (ties by id) with the distributed global rank, never by a
    single-partition window.
    """
    per_customer = fact.groupBy("customer_id").agg(F.sum("gross_revenue").alias("revenue"))
    ranked = global_rank(per_customer, [F.col("revenue").desc(), F.col("customer_id").asc()])
    frac = F.lit(Decimal(str(fraction)))
    totals = ranked.agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("total"))
    top_n = F.floor(F.col("customers") * frac).cast("bigint")
    with_top = totals.select("customers", top_n.alias("top_customers"), "total")
    top_sum = ranked.where(F.col("rank") <= with_top.select("top_customers").scalar()).select(
        F.coalesce(F.sum("revenue"), F.lit(0))).scalar()
    return (with_top.withColumn("_top_sum", top_sum)
            .select("customers", "top_customers", pct("_top_sum", "total").alias("share_pct")))


def daily_purchases(orders: DataFrame) -> DataFrame:
    """Distinct orders per day and sales channel, every status included."""
    return (orders.select(F.col("order_date").alias("date"), "channel", "order_id").distinct()
            .groupBy("date", "channel").agg(F.count(F.lit(1)).alias("purchases")))


FUNNEL_STAGES = ["sessions", "add_to_cart", "checkout", "purchases"]


def _funnel_totals(funnel: DataFrame) -> DataFrame:
    daily = funnel.dropDuplicates(["date", "channel"])  # repeated (date, channel) rows are copies
    return daily.groupBy("channel").agg(*[F.sum(s).cast("bigint").alias(s) for s in FUNNEL_STAGES])


def channel_funnel(funnel: DataFrame) -> DataFrame:
    """Step rates and overall conversion per channel, each a ratio of summed daily counts."""
    return _funnel_totals(funnel).select(
        "channel", *FUNNEL_STAGES,
        pct("add_to_cart", "sessions").alias("atc_rate_pct"),
        pct("checkout", "add_to_cart").alias("checkout_rate_pct"),
        pct("purchases", "checkout").alias("purchase_rate_pct"),
        pct("purchases", "sessions").alias("overall_conv_pct"))


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Long-form funnel: each stage's total per channel and its share of sessions."""
    totals = _funnel_totals(funnel)
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_index"), F.lit(s).alias("stage"),
                                F.col(s).alias("value"))
                       for i, s in enumerate(FUNNEL_STAGES)])
    long = totals.select("channel", "sessions", F.inline(stages))
    return long.select("channel", F.col("stage_index").cast("int"), "stage", "value",
                       pct("value", "sessions").alias("pct_of_initial"))


def seasonal_share(fact: DataFrame, months: tuple[int, ...] = (11, 12)) -> DataFrame:
    """Revenue of the chosen calendar months and their share of each year's revenue."""
    in_season = F.month("order_date").isin(list(months))
    yearly = fact.groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.sum("gross_revenue").cast(MONEY).alias("revenue"),
        _money_sum(F.when(in_season, F.col("gross_revenue"))).alias("season_revenue"))
    return yearly.withColumn("season_share_pct", pct("season_revenue", "revenue"))


def trailing_quarter_lift(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the mean of the up to three observed months before it.

    The lift uses the exact mean: ``100 * (revenue * n - sum) / sum`` over the prior rows.
    """
    prior = Window.orderBy("month").rowsBetween(-3, -1)
    framed = monthly.select("month", "revenue",
                            F.sum("revenue").over(prior).alias("_sum"),
                            F.count("revenue").over(prior).alias("_n"))
    return framed.select(
        "month", "revenue",
        F.when(F.col("_n") > 0, round_ratio("_sum", "_n")).alias("prior_3m_avg"),
        F.when(F.col("_n") > 0, pct(F.col("revenue") * F.col("_n") - F.col("_sum"), "_sum")).alias("lift_pct"))


def mix_index(fact: DataFrame, by: str = "segment") -> DataFrame:
    """Revenue share against customer share per group (segment, category, ...); above 1 over-earns.

    A customer who buys in several groups counts in each, but once in the total.
    """
    everything = Window.partitionBy()  # over the handful of group rows
    total = lambda c: F.max(F.when(F.col("_all") == 1, F.col(c))).over(everything)
    grouped = (fact.rollup(by).agg(F.sum("gross_revenue").alias("revenue"), F.grouping(by).alias("_all"),
                                   F.count_distinct("customer_id").alias("customers"))
               .withColumns({"_revenue": total("revenue"), "_customers": total("customers")}).where("_all = 0"))
    tot_rev, tot_cust = F.col("_revenue"), F.col("_customers")
    return grouped.select(
        by, pct("revenue", tot_rev).alias("revenue_share_pct"),
        pct("customers", tot_cust).alias("customer_share_pct"),
        F.when(tot_rev != 0, round_ratio(F.col("revenue") * tot_cust, F.col("customers") * tot_rev))
        .alias("mix_index"))


def return_rate_by(lines: DataFrame, orders: DataFrame, products: DataFrame, by: str = "category") -> DataFrame:
    """Returned share of the distinct orders with lines, per category, product_id or month of the order."""
    month = [month_start("order_date").alias("month")] if by == "month" else []
    order_rows = orders.select("order_id", "status", *month)
    joined = _priced(_lines_of_orders(lines, order_rows), products)
    per_order = joined.select(by, "order_id", "status").distinct()
    return (per_order.groupBy(by).agg(F.count(F.lit(1)).alias("orders"),
                                      count_where(F.col("status") == RETURNED).alias("returned_orders"))
            .withColumn("return_rate_pct", pct("returned_orders", "orders")))


def fill_calendar_daily_revenue(fact: DataFrame) -> DataFrame:
    """Gap-free daily revenue and order counts from the first to the last sales day."""
    daily = fact.groupBy(F.col("order_date").alias("date")).agg(
        F.sum("gross_revenue").cast(MONEY).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    return fill_calendar(daily, "date", ["revenue", "orders"])


def product_demand_calendar(fact: DataFrame, days: int = 30) -> DataFrame:
    """Daily units and revenue of every product, days without sales included, with sums over the last ``days`` days.

    Every product has the dates of the whole fact, so the rows before a date are its calendar days.
    """
    daily = fact.groupBy("product_id", F.col("order_date").alias("date")).agg(
        F.sum("quantity").alias("units"), F.sum("gross_revenue").cast(MONEY).alias("revenue"))
    window = Window.partitionBy("product_id").orderBy("date").rowsBetween(-(days - 1), 0)
    return fill_calendar(daily, "date", ["units", "revenue"], keys=["product_id"]).withColumns({
        f"units_{days}d": F.sum("units").over(window), f"revenue_{days}d": F.sum("revenue").over(window).cast(MONEY)})


def sales_kpi_cube(fact: DataFrame) -> DataFrame:
    """Headline KPIs for every month, region and channel, and for all months, regions and channels together.

    Distinct counts do not add up, so a plain cube would shuffle every line once per kind of total. Here lines become
    one row per customer, month and channel. An order lies in one of these rows and a customer in one region, so both
    can be counted once: the customer in its first row of each month, of each channel and of all. These counts do add
    up, and the cube is taken over one row per month, region and channel.
    """
    rows = (fact.groupBy("order_id", "customer_id", "region", "channel", month_start("order_date").alias("month"))
            .agg(F.sum("gross_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
            .groupBy("customer_id", "region", "channel", "month")
            .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.count(F.lit(1)).alias("orders")))
    place = F.struct("month", "channel")
    first_of = lambda *by: (place == F.min(place).over(Window.partitionBy("customer_id", *by))).cast("int")
    cells = (rows.withColumns({"_all": first_of(), "_month": first_of("month"), "_channel": first_of("channel")})
             .groupBy("month", "region", "channel")
             .agg(*(F.sum(c).alias(c) for c in ("revenue", "profit", "orders", "_all", "_month", "_channel")),
                  F.count(F.lit(1)).alias("_both")))
    everything = {f"all_{c}s": F.grouping(c) == 1 for c in ("month", "region", "channel")}
    sums = cells.cube("month", "region", "channel").agg(
        *(flag.alias(name) for name, flag in everything.items()), _money_sum("revenue").alias("net_revenue"),
        _money_sum("profit").alias("gross_profit"), F.sum("orders").alias("orders"),
        *(F.sum(c).alias(c) for c in ("_all", "_month", "_channel", "_both")))
    customers = (F.when(F.col("all_months") & F.col("all_channels"), F.col("_all"))
                 .when(F.col("all_months"), F.col("_channel")).when(F.col("all_channels"), F.col("_month")).otherwise(F.col("_both")))
    return sums.select("month", "region", "channel", *everything, "net_revenue", "gross_profit",
                       pct("gross_profit", "net_revenue").alias("gross_margin_pct"),
                       round_ratio("net_revenue", "orders").alias("aov"), "orders", customers.alias("active_customers"))


def sales_integrity(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Six integrity counts over stored rows, repeats included.

    NULL keys are counted directly and never join: in a join all NULL keys would hash to one
    partition. Only non-NULL keys meet the parent keys, through anti joins; the product lookup is
    against the (broadcast) catalogue; every other rule is a conditional count.
    """
    cust_keys = customers.select("customer_id").distinct()
    orphan_customers = orders.where(F.col("customer_id").isNotNull()).join(cust_keys, "customer_id", "left_anti")
    order_checks = orders.agg(
        count_where(F.col("customer_id").isNull()).alias("_null_customer"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_order_id")
    ).withColumn("_orphans", orphan_customers.select(F.count(F.lit(1))).scalar()).select(
        (F.col("_null_customer") + F.col("_orphans")).alias("orphan_customer"), "duplicate_order_id")
    prod = products.select("product_id", "unit_price", F.lit(True).alias("_known_product"))
    order_keys = orders.select("order_id").distinct()
    orphan_lines = lines.where(F.col("order_id").isNotNull()).join(order_keys, "order_id", "left_anti")
    line_checks = (lines.join(prod, "product_id", "left")
                   .agg(count_where(F.col("_known_product").isNull()).alias("orphan_product"),
                        count_where(F.col("order_id").isNull()).alias("_null_order"),
                        count_where(F.col("quantity") <= 0).alias("non_positive_quantity"),
                        count_where(F.col("_known_product") & (F.col("quantity") * F.col("unit_price") < 0))
                        .alias("negative_revenue"))
                   .withColumn("_orphans", orphan_lines.select(F.count(F.lit(1))).scalar())
                   .select("orphan_product", (F.col("_null_order") + F.col("_orphans")).alias("orphan_order"),
                           "non_positive_quantity", "negative_revenue"))
    order_part = order_checks.select([F.col(c).cast("bigint").alias(c) for c in order_checks.columns])
    line_part = line_checks.select([F.col(c).cast("bigint").alias(c) for c in line_checks.columns])
    return (order_part.unpivot([], order_part.columns, "check", "violations")
            .unionByName(line_part.unpivot([], line_part.columns, "check", "violations")))
