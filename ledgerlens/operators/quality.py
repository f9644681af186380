"""Data quality of the raw shipment feed, its cleaning, and declared-constraint checks.

One rule list drives every check. Row rules are conditional counts inside a single aggregation,
so all of them cost one scan. Duplicate rules need the rows per ``shipment_id``: that is a grouped
count (combined map-side, so a hot key never sits whole in one task), and "is this the first copy"
is a join against each key's smallest ``ingest_seq`` rather than a window over the key's rows.

Three scoring profiles are offered, as the score is reported in three ways:

* ``sql``: six scored rules, duplicate *keys*, a NULL carrier passes, 3 places;
* ``dashboard``: extra duplicate *rows*, a NULL carrier fails, unrounded;
* ``notebook``: as dashboard plus missing delivery date as a seventh rule, 2 places.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import count_where, pct

# The five carriers the business contracts with, compared exactly (case and blanks matter).
KNOWN_CARRIERS = ["DHL", "FedEx", "UPS", "USPS", "Local"]
SHIPMENT_STATUSES = ["On-time", "Late", "Failed"]
MAX_PLAUSIBLE_DAYS = 30


def missing_order_date() -> Column:
    return F.col("order_date").isNull()


def missing_warehouse_city() -> Column:
    return F.col("warehouse_city").isNull()


def missing_delivery_date() -> Column:
    return F.col("delivery_date").isNull()


def bad_date_order() -> Column:
    """Delivered before the order date taken as midnight; NULL on either side is no violation."""
    return F.coalesce(F.col("delivery_date") < F.col("order_date").cast("timestamp_ntz"), F.lit(False))


def negative_cost() -> Column:
    return F.coalesce(F.col("shipping_cost") < 0, F.lit(False))


def unknown_carrier(null_fails: bool, carriers: Sequence[str] = tuple(KNOWN_CARRIERS)) -> Column:
    known = F.col("carrier").isin(*carriers)
    return F.coalesce(~known, F.lit(null_fails))


def extreme_lead_time(max_days: int = MAX_PLAUSIBLE_DAYS) -> Column:
    return F.coalesce(F.col("total_days") > max_days, F.lit(False))


def late_arrival(hours: int = 24) -> Column:
    """Loaded more than ``hours`` after the shipment left; rows without a ship time are not late."""
    limit = F.col("ship_date") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return F.coalesce(F.col("load_timestamp") > limit, F.lit(False))


def _key_counts(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Duplicate keys and extra duplicate rows per ``keys[:-1]`` group (the last key is the record id)."""
    per_key = feed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*keys[:-1]).agg(count_where(F.col("_n") > 1).alias("duplicate_keys"),
                                           F.sum(F.col("_n") - 1).alias("extra_duplicate_rows"))


def dq_completeness(feed: DataFrame) -> DataFrame:
    """NULL counts and the share of rows missing order date or city (each row once, 3 places)."""
    agg = feed.agg(F.count(F.lit(1)).alias("rows_total"),
                   count_where(missing_order_date()).alias("missing_order_date"),
                   count_where(missing_warehouse_city()).alias("missing_warehouse_city"),
                   count_where(missing_delivery_date()).alias("missing_delivery_date"),
                   count_where(missing_order_date() | missing_warehouse_city()).alias("_critical"))
    return agg.select(F.lit("completeness").alias("check_name"), "rows_total", "missing_order_date",
                      "missing_warehouse_city", "missing_delivery_date",
                      pct("_critical", "rows_total", 3).alias("critical_null_rate_pct"))


def dq_uniqueness(feed: DataFrame, key: str = "shipment_id") -> DataFrame:
    """Keys seen more than once and the extra rows they cause (NULL keys form one group)."""
    keys = _key_counts(feed, [key])
    return keys.select(F.lit("uniqueness").alias("check_name"),
                       feed.select(F.count(F.lit(1))).scalar().alias("rows_total"), "duplicate_keys",
                       F.coalesce("extra_duplicate_rows", F.lit(0)).cast("bigint").alias("extra_duplicate_rows"))


def dq_validity(feed: DataFrame, max_days: int = MAX_PLAUSIBLE_DAYS) -> DataFrame:
    """Delivery before order, negative cost and implausible stored lead time."""
    return feed.agg(F.lit("validity").alias("check_name"), count_where(bad_date_order()).alias("bad_date_order"),
                    count_where(negative_cost()).alias("negative_cost"),
                    count_where(extreme_lead_time(max_days)).alias("extreme_lead_time"))


def dq_referential(feed: DataFrame, allowed: Sequence[str] = tuple(KNOWN_CARRIERS)) -> DataFrame:
    """Rows whose non-NULL carrier is not one of the ``allowed`` ones, compared exactly."""
    return feed.agg(F.lit("referential").alias("check_name"),
                    count_where(~F.col("carrier").isin(*allowed)).alias("unknown_carrier_rows"))


def dq_freshness(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Share of rows loaded more than ``hours`` after shipping (3 places)."""
    agg = feed.agg(F.count(F.lit(1)).alias("_rows"), count_where(late_arrival(hours)).alias("late_rows"))
    return agg.select(F.lit("freshness").alias("check_name"), "late_rows",
                      pct("late_rows", "_rows", 3).alias("late_arrival_pct"))


def dq_freshness_by(feed: DataFrame, by: str = "carrier", hours: int = 24) -> DataFrame:
    """Late-loaded rows and their share per group of the feed (NULL is its own group), 3 places."""
    return (feed.groupBy(by).agg(F.count(F.lit(1)).alias("rows_total"), count_where(late_arrival(hours)).alias("late_rows"))
            .withColumn("late_arrival_pct", pct("late_rows", "rows_total", 3)))


PROFILES = {
    # profile: (columns in order, NULL carrier fails, duplicate count column, score places)
    "sql": (["rows_total", "missing_order_date", "missing_warehouse_city", "missing_delivery_date",
             "bad_date_order", "negative_cost", "unknown_carrier_rows", "duplicate_keys"], False,
            "duplicate_keys", 3),
    "dashboard": (["rows_total", "missing_order_date", "missing_warehouse_city", "bad_date_order",
                   "negative_cost", "unknown_carrier_rows", "extra_duplicate_rows"], True,
                  "extra_duplicate_rows", None),
    "notebook": (["rows_total", "missing_order_date", "missing_warehouse_city", "missing_delivery_date",
                  "bad_date_order", "negative_cost", "unknown_carrier_rows", "extra_duplicate_rows"], True,
                 "extra_duplicate_rows", 2),
}
SCORED = {
    "sql": ["missing_order_date", "missing_warehouse_city", "bad_date_order", "negative_cost",
            "unknown_carrier_rows", "duplicate_keys"],
    "dashboard": ["missing_order_date", "missing_warehouse_city", "bad_date_order", "negative_cost",
                  "unknown_carrier_rows", "extra_duplicate_rows"],
    "notebook": ["missing_order_date", "missing_warehouse_city", "missing_delivery_date", "bad_date_order",
                 "negative_cost", "unknown_carrier_rows", "extra_duplicate_rows"],
}


ROW_RULES = {
    "missing_order_date": missing_order_date, "missing_warehouse_city": missing_warehouse_city,
    "missing_delivery_date": missing_delivery_date, "bad_date_order": bad_date_order, "negative_cost": negative_cost,
    "unknown_carrier_rows": lambda: unknown_carrier(null_fails=False),
    "unknown_or_no_carrier_rows": lambda: unknown_carrier(null_fails=True),
}


def rule_counts(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and violations of every rule, per group of ``by``: what all scorecards are made from.

    Rows are counted per shipment first and then summed, so one scan gives the row rules and the duplicates.
    """
    per_key = feed.groupBy(*by, "shipment_id").agg(
        F.count(F.lit(1)).alias("rows_total"), *(count_where(rule()).alias(name) for name, rule in ROW_RULES.items()))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_key.groupBy(*by).agg(
        *(total(c).alias(c) for c in ("rows_total", *ROW_RULES)), count_where(F.col("rows_total") > 1).alias("duplicate_keys"),
        total(F.col("rows_total") - 1).alias("extra_duplicate_rows"))


def _score(profile: str) -> Column:
    """``100 - 100 * violations / rows``; violations (not rows) are summed, so it can go below 0."""
    _, _, _, places = PROFILES[profile]
    violations = sum((F.col(c) for c in SCORED[profile]), F.lit(0))
    if places is None:
        return F.when(F.col("rows_total") > 0, F.lit(100.0) - F.lit(100.0) * violations / F.col("rows_total"))
    return pct(F.col("rows_total") - violations, "rows_total", places)


def dq_scorecard(feed: DataFrame, profile: str = "sql", counts: DataFrame | None = None) -> DataFrame:
    """One-row scorecard of the feed under a scoring profile (``sql``, ``dashboard``, ``notebook``).

    ``counts`` are the feed's ``rule_counts`` if they are at hand, for several scorecards from one count.
    """
    columns, null_fails, _, _ = PROFILES[profile]
    counts = rule_counts(feed) if counts is None else counts
    if null_fails:
        counts = counts.withColumn("unknown_carrier_rows", F.col("unknown_or_no_carrier_rows"))
    return counts.select(*columns, _score(profile).alias("dq_score_pct"))


RULE_NAMES = {
    "missing_order_date": "missing_order_date",
    "missing_warehouse_city": "missing_warehouse_city",
    "missing_delivery_date": "missing_delivery_date",
    "bad_date_order": "bad_date_order",
    "negative_cost": "negative_cost",
    "unknown_carrier_rows": "unknown_carrier",
    "extra_duplicate_rows": "duplicate_rows",
}


def dq_rule_breakdown(feed: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The seven notebook-profile rule counts in long form with their share of rows."""
    card = dq_scorecard(feed, "notebook", counts)
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(col).cast("bigint").alias("count"))
                      for col, name in RULE_NAMES.items()])
    return card.select("rows_total", F.inline(rules)).select(
        "rule", "count", pct("count", "rows_total").alias("pct_of_rows"))


def dq_score_band(feed: DataFrame, threshold: float = 95, floor: float = 90, counts: DataFrame | None = None) -> DataFrame:
    """The SQL-profile score in a gauge band (red below ``floor``, amber below ``threshold``)."""
    score = F.col("dq_score_pct")
    return dq_scorecard(feed, "sql", counts).select(
        "dq_score_pct", F.when(score < floor, "red").when(score < threshold, "amber")
        .when(score.isNotNull(), "green").alias("band"), (score >= threshold).alias("passes"))


def first_copy_flag(feed: DataFrame, key: str = "shipment_id", order: str = "ingest_seq") -> DataFrame:
    """Add ``_first``: whether the row is the earliest (by ``order``) of its ``key``.

    The earliest position per key is a grouped ``min`` (combined map-side); joining it back is an
    equi-join that adaptive execution splits if one key is very hot.
    """
    first = feed.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_first_seq"))
    joined = feed.join(first, feed[key].eqNullSafe(first["_key"]), "left")
    return joined.select(*feed.columns, (F.col(order) == F.col("_first_seq")).alias("_first"))


def dq_rule_impact(feed: DataFrame) -> DataFrame:
    """Per dashboard rule: failing rows and the score if that rule alone were fixed; plus rows
    failing any rule."""
    flagged = first_copy_flag(feed)
    rules = {"missing_order_date": missing_order_date(), "missing_warehouse_city": missing_warehouse_city(),
             "bad_date_order": bad_date_order(), "negative_cost": negative_cost(),
             "unknown_carrier": unknown_carrier(null_fails=True), "duplicate_rows": ~F.col("_first")}
    any_rule = F.lit(False)
    for cond in rules.values():
        any_rule = any_rule | cond
    counts = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                         *[count_where(cond).alias(name) for name, cond in rules.items()],
                         count_where(any_rule).alias("any_rule"))
    total = sum((F.col(n) for n in rules), F.lit(0))
    per_rule = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations"),
                                  pct(F.col("_rows") - (total - F.col(n)), "_rows", 3).alias("score_if_fixed"))
                         for n in rules],
                       F.struct(F.lit("any_rule").alias("rule"), F.col("any_rule").alias("violations"),
                                F.lit(None).cast("double").alias("score_if_fixed")))
    return counts.select(F.inline(per_rule))


def daily_dq_alerts(feed: DataFrame, threshold: float = 95) -> DataFrame:
    """SQL-profile score per ship date (duplicate keys counted within the day), flagged below
    ``threshold``."""
    dated = feed.where(F.col("ship_date").isNotNull()).withColumn("ship_date", F.col("ship_date").cast("date"))
    return rule_counts(dated, ["ship_date"]).select("ship_date", "rows_total", _score("sql").alias("dq_score_pct")).withColumn(
        "alert", F.col("dq_score_pct") < threshold)


def failed_rule(carriers: Sequence[str] = tuple(KNOWN_CARRIERS)) -> Column:
    """The first cleaning rule that a row breaks by itself, copies aside; NULL if it is sound."""
    return (F.when(missing_order_date() | missing_warehouse_city(), "missing_field")
            .when(negative_cost(), "negative_cost")
            .when(unknown_carrier(True, carriers), "unknown_carrier")
            .when(bad_date_order(), "bad_date_order"))


def rejection_reason(feed: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: the first cleaning step that rejects the row, NULL when the row is kept.

    Steps, in order: a later copy of a shipment ('duplicate', even when the first copy is itself
    rejected); missing order date or city ('missing_field'); negative cost; unknown or NULL carrier;
    delivery before the order date. ``seen`` (one row per ``shipment_id``) lists shipments whose
    first copy arrived earlier, as in incremental cleaning: every row of those is a duplicate.
    """
    flagged = first_copy_flag(feed)
    if seen is not None:
        marks = seen.select("shipment_id", F.lit(True).alias("_seen"))
        flagged = (flagged.join(marks, "shipment_id", "left")
                   .select(*flagged.columns, F.col("_seen"))
                   .withColumn("_first", F.col("_first") & F.col("_seen").isNull()).drop("_seen"))
    reason = F.when(~F.col("_first"), "duplicate").otherwise(failed_rule())
    return flagged.withColumn("reason", reason).drop("_first")


def clean_shipments(feed: DataFrame) -> DataFrame:
    """One trusted row per shipment: the rows ``rejection_reason`` keeps, columns unchanged."""
    return rejection_reason(feed).where(F.col("reason").isNull()).select(*feed.columns)


def shipment_quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed rows with the first rule that rejected them."""
    return rejection_reason(feed).where(F.col("reason").isNotNull()).select("ingest_seq", "shipment_id", "reason")


def cleaning_summary(feed: DataFrame) -> DataFrame:
    """Rows in, rows kept and the share dropped, from one pass over the reasons."""
    counts = rejection_reason(feed).agg(F.count(F.lit(1)).alias("raw_rows"),
                                        count_where(F.col("reason").isNull()).alias("clean_rows"))
    return counts.select("raw_rows", "clean_rows",
                         pct(F.col("raw_rows") - F.col("clean_rows"), "raw_rows").alias("dropped_pct"))


# Declared references as (child, column, parent), by the parent's key; columns that may be NULL; value domains.
FOREIGN_KEYS = [("sales_orders", "customer_id", "shop_customers"), ("order_lines", "order_id", "sales_orders"),
                ("order_lines", "product_id", "products"), ("billing_transactions", "customer_id", "subscribers")]
OPTIONAL = {("shipments", "delivery_date")}
DOMAINS = {("shipments", "status"): SHIPMENT_STATUSES}


def length_limit(table: str, column: str) -> int:
    """The declared length of a text column: ids and codes are short, names of things and places long."""
    if (table, column) == ("subscribers", "country"):
        return 8
    if column.endswith("_id") or column in ("status", "plan"):
        return 16
    return 64 if column in ("product_name", "warehouse_city", "country") else 32


def check_constraints(tables: dict[str, DataFrame], primary_keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Violations of declared keys, references, not-null, length and domain constraints.

    One row per (table, constraint), zero counts included. Which columns must be filled and how long texts may be
    follows from each table's schema. All constraints within a table are conditional counts in one aggregation; each
    reference is an anti join against the parent's keys.
    """
    parts = []

    def add(table: str, frame: DataFrame) -> None:
        parts.append(frame.unpivot([], frame.columns, "constraint", "violations")
                     .select(F.lit(table).alias("table"), "constraint", "violations"))

    for table, key in primary_keys.items():
        df = tables[table]
        references = {column for child, column, _ in FOREIGN_KEYS if child == table}
        checks = [(F.count(F.lit(1)) - F.count_distinct(*key)).alias("pk")]
        checks += [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in df.columns
                   if c not in {*key, *references} and (table, c) not in OPTIONAL]
        checks += [count_where(F.char_length(c) > length_limit(table, c)).alias(f"length_{c}")
                   for c, kind in df.dtypes if kind == "string"]
        checks += [count_where(~F.col(c).isin(values)).alias(f"{c}_domain") for (t, c), values in DOMAINS.items() if t == table]
        add(table, df.agg(*checks))
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col(primary_keys[parent][0]).alias(column)).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
        add(child, orphans.agg(F.count(F.lit(1)).alias(f"fk_{column}")))
    return reduce(DataFrame.unionByName, parts)
