"""Trading reviews: what sold, came back and earned per week, month, category and product.

Every function takes the net sales fact or the landing tables and leaves one small table: weeks, months, categories or
products. Only ``product_pairs`` can grow with the square of the catalogue, which does not grow with sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import count_where, month_start, pct, ratio_money, round_ratio
from ledgerlens.functions.partitioning import deal
from ledgerlens.functions.ranking import materialize
from ledgerlens.operators.sales import MONEY, RETURNED


def weekly_trading_review(fact: DataFrame, orders: DataFrame, funnel: DataFrame) -> DataFrame:
    """Revenue, margin, order value, returns and conversion per week and channel, and per week over all channels.

    Growth compares with the same channel 52 weeks earlier. The three sources are counted apart and put under each
    other, so that a week with only orders or only visits has a row too.
    """
    week = lambda date: F.trunc(date, "week").alias("week")
    sold = (fact.groupBy("order_id", week("order_date"), "channel")
            .agg(F.sum("gross_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
            .groupBy("week", "channel").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
                                            F.count(F.lit(1)).alias("sales")))
    placed = (orders.select("order_id", week("order_date"), "channel", "status").distinct().groupBy("week", "channel")
              .agg(F.count(F.lit(1)).alias("orders"), count_where(F.col("status") == RETURNED).alias("returned")))
    visits = (funnel.dropDuplicates(["date", "channel"]).groupBy(week("date"), "channel")
              .agg(F.sum("sessions").alias("sessions"), F.sum("purchases").alias("purchases")))
    cells = sold.unionByName(placed, allowMissingColumns=True).unionByName(visits, allowMissingColumns=True)
    measures = [c for c in cells.columns if c not in ("week", "channel")]
    both = F.explode(F.array("channel", F.lit(None).cast("string"))).alias("channel")  # its own row and the total
    weeks = (cells.select("week", both, *measures).groupBy("week", "channel").agg(*(F.sum(c).alias(c) for c in measures))
             .withColumn("net_revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)))
    year_before = Window.partitionBy("channel").orderBy(F.unix_date("week")).rangeBetween(-364, -364)
    return (weeks.withColumn("_prior", F.sum("net_revenue").over(year_before).cast(MONEY))
            .select("week", "channel", "net_revenue", pct("profit", "revenue").alias("gross_margin_pct"),
                    round_ratio("revenue", "sales").alias("aov"), pct("returned", "orders").alias("return_rate_pct"),
                    pct("purchases", "sessions").alias("conversion_pct"),
                    pct(F.col("net_revenue") - F.col("_prior"), "_prior").alias("yoy_growth_pct")))


def returns_monitor(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Returned share of each month's orders, of those with a category and of those with a product.

    An order counts once in each category and product it has. Lines and orders are dealt by ``order_id``, and removing
    repeats keeps that partitioning, so lines move once.
    """
    rows = lines.count()
    months = deal(orders.select("order_id", month_start("order_date").alias("month"), "status"), "order_id", rows).distinct()
    items = deal(lines.select("order_id", "product_id").where("order_id is not null"), "order_id", rows).join(products.select("product_id", "category"), "product_id")
    level = lambda name, item: F.struct(F.lit(name).alias("level"), item.cast("string").alias("item"))
    levels = F.array(level("all", F.lit(None)), level("category", F.col("category")), level("product", F.col("product_id")))
    counted = (months.join(items, "order_id", "left").select("order_id", "month", "status", F.inline(levels))
               .where("level = 'all' OR item IS NOT NULL").distinct())
    return (counted.groupBy("month", "level", "item")
            .agg(F.count(F.lit(1)).alias("orders"), count_where(F.col("status") == RETURNED).alias("returned_orders"))
            .withColumn("return_rate_pct", pct("returned_orders", "orders")))


def category_assortment(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of products, revenue and buyers; categories without sales are kept."""
    sold = (fact.groupBy("category", "customer_id").agg(F.sum("gross_revenue").alias("revenue"))
            .rollup("category").agg(F.sum("revenue").alias("revenue"), F.count_distinct("customer_id").alias("customers"),
                                    F.grouping("category").alias("_all")))
    sold = materialize(sold)  # one row per category and one for all
    total = sold.where("_all = 1").select(F.struct("revenue", "customers")).scalar()
    everything = Window.partitionBy()  # over the handful of categories
    ranges = products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    rows = (ranges.join(sold.where("_all = 0").drop("_all"), "category", "left").withColumn("_total", total)
            .withColumns({"revenue": F.coalesce("revenue", F.lit(0)).cast(MONEY), "customers": F.coalesce("customers", F.lit(0)),
                          "_products": F.sum("products").over(everything)}))
    all_revenue, all_customers = F.col("_total.revenue").cast(MONEY), F.col("_total.customers")
    return rows.select(
        "category", "products", pct("products", "_products").alias("product_share_pct"), "revenue",
        pct("revenue", all_revenue).alias("revenue_share_pct"), round_ratio("revenue", "products").alias("revenue_per_product"),
        pct("customers", all_customers).alias("customer_share_pct"),
        round_ratio(F.col("revenue") * all_customers, F.col("customers") * all_revenue).alias("mix_index"))


def profit_growth_drivers(fact: DataFrame) -> DataFrame:
    """Each product's change in yearly gross profit, split into overall volume and the rest, which is mix.

    Volume is what the product would have added had its profit grown like the units of all products together.
    """
    yearly = materialize(fact.groupBy(F.year("order_date").alias("year"), "product_id", "category")
                         .agg(F.sum("gross_profit").cast(MONEY).alias("profit"), F.sum("quantity").alias("units")))
    units = yearly.groupBy("year").agg(F.sum("units").alias("_units"))
    years = units.join(units.select((F.col("year") + 1).alias("year"), F.col("_units").alias("_before")), "year")
    none = F.lit(0).cast(MONEY)
    part = lambda year, prior, profit: F.struct(year.alias("year"), prior.alias("prior_profit"), profit.alias("profit"))
    both = F.array(part(F.col("year"), none, F.col("profit")), part(F.col("year") + 1, F.col("profit"), none))
    rows = (yearly.select("product_id", "category", F.inline(both)).groupBy("year", "product_id", "category")
            .agg(*(F.sum(c).cast(MONEY).alias(c) for c in ("prior_profit", "profit"))).join(years, "year"))
    volume = ratio_money(F.col("prior_profit") * (F.col("_units") - F.col("_before")), "_before")
    return (rows.withColumn("volume_effect", volume)
            .select("year", "product_id", "category", "prior_profit", "profit", "volume_effect",
                    (F.col("profit") - F.col("prior_profit") - F.col("volume_effect")).cast(MONEY).alias("mix_effect")))


def product_pairs(fact: DataFrame) -> DataFrame:
    """Products found in the same orders, how often, and how much more often than by chance (``lift``).

    Each order becomes one sorted list of its products. A product is paired with itself too, which counts its orders,
    so that one pass over the orders gives every number. Equal pairs are added up before they are shuffled.
    """
    baskets = fact.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("_items"))
    rest = F.slice("_items", F.col("_at") + 1, F.size("_items"))  # the product itself and those after it
    counts = (baskets.select("_items", F.posexplode("_items").alias("_at", "product_a"))
              .select("_at", "product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b")
              .agg(F.count(F.lit(1)).alias("_orders"),
                   F.count_if((F.col("_at") == 0) & (F.col("product_a") == F.col("product_b"))).alias("_baskets")))
    counts = materialize(counts)
    single = counts.where("product_a = product_b")
    orders_of = lambda side: single.select(f"product_{side}", F.col("_orders").alias(f"orders_{side}"))
    every = counts.select(F.sum("_baskets")).scalar()
    both = F.col("orders_both")
    return (counts.where("product_a <> product_b").select("product_a", "product_b", F.col("_orders").alias("orders_both"))
            .join(orders_of("a"), "product_a").join(orders_of("b"), "product_b").withColumn("_every", every)
            .select("product_a", "product_b", "orders_a", "orders_b", "orders_both", (100 * both / F.col("orders_a")).alias("attach_a_pct"),
                    (100 * both / F.col("orders_b")).alias("attach_b_pct"),
                    (both.cast("double") * F.col("_every") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
