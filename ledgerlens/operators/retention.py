"""Subscription retention: enrichment, schedules, cohorts, churn, lifetime value and RFM.

"As of" is always the latest transaction date in the data, never the wall clock. A charge belongs to
a subscriber only on an exact ``customer_id`` match; orphan and NULL customers drop out wherever a
subscriber attribute is needed, and stay in the pure billing views (MRR, churn, RFM).

Scale notes. Charges are dealt by customer, in partitions that follow their number, and reduced to one
row per (customer, month) before anything else, so per-customer windows see at most one row per month of
history and a task's memory does not grow with the table. Customer
rankings use the distributed global rank; only month-grain frames use unpartitioned windows.
Means of ratios are summed as 18-place decimals, so rounding happens once, on a near-exact value.
Scalars (the as-of date, totals, counts) enter the plan as scalar subqueries bound to a column
first, so each is computed once however often an expression refers to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fill_calendar
from ledgerlens.functions.metrics import month_diff, month_start, pct, round_ratio
from ledgerlens.functions.partitioning import deal
from ledgerlens.functions.ranking import bin_by_rank, global_rank, materialize, ntile_ends, quantile_ends

MONEY = "decimal(38,2)"
FINE = "decimal(38,18)"


def _fine_ratio(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` as an 18-place decimal (for means of ratios); NULL on a zero denominator."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, (n.cast(FINE) * factor / d.cast("decimal(20,0)")).cast(FINE))


def _known(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("customer_id").isNotNull())


def by_customer(tx: DataFrame) -> DataFrame:
    """Charges with a customer, those of one customer together; grouping them by customer moves nothing again."""
    return deal(_known(tx), "customer_id", tx.count())


def _of_subscribers(tx: DataFrame, subscribers: DataFrame, how: str) -> DataFrame:
    """Charges joined to their subscribers, both dealt by customer.

    Subscribers compress so well that Spark would take millions of them for a small table and send all to every task.
    Merging keeps what a task holds apart from their number.
    """
    rows = tx.count()
    return deal(_known(tx), "customer_id", rows).join(
        deal(subscribers, "customer_id", rows).hint("merge"), "customer_id", how)


def matched_charges(tx: DataFrame, subscribers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Charges whose ``customer_id`` equals a subscriber's, with the subscriber ``columns`` attached."""
    cols = ["customer_id"] + [c for c in (columns or []) if c != "customer_id"]
    charges = tx.drop(*[c for c in cols[1:] if c in tx.columns])  # subscriber attributes win
    return _of_subscribers(charges, subscribers.select(*cols), "inner")


def enrich_transactions(tx: DataFrame, subscribers: DataFrame, how: str = "inner") -> DataFrame:
    """Charges with activity month, signup cohort, acquisition channel and the subscriber's plan."""
    subs = subscribers.select("customer_id", month_start("signup_date").alias("cohort_month"), "acq_channel",
                              F.col("plan").alias("customer_plan"))
    joined = tx.join(subs, "customer_id", how)
    return joined.select("transaction_id", "customer_id", "transaction_date", "plan", "amount", "type",
                         month_start("transaction_date").alias("month"), "cohort_month", "acq_channel",
                         "customer_plan")


def billing_schedule(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Expected monthly charges from signup through the month of each subscriber's last charge.

    Charge m falls on ``signup + m months`` (clamped to the end of a shorter month); dates after the
    latest charge in the table are dropped; subscribers who never paid get no rows.
    """
    latest = tx.select(F.max("transaction_date")).scalar()
    attrs = ["signup_date", "plan", "monthly_price"]
    last = (matched_charges(tx, subscribers, attrs).groupBy("customer_id", *attrs)
            .agg(F.max("transaction_date").alias("last_tx")))
    n = month_diff("last_tx", "signup_date") + 1
    months = last.where(n >= 1).select(
        "customer_id", "signup_date", "plan", "monthly_price", F.explode(F.sequence(F.lit(0), n - 1)).alias("m"))
    return (months.select("customer_id", F.add_months("signup_date", F.col("m")).alias("transaction_date"),
                          "plan", F.col("monthly_price").alias("amount"))
            .where(F.col("transaction_date") <= latest))


def missed_charges(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Scheduled months, inside each subscriber's paying span, in which no charge posted."""
    schedule = billing_schedule(tx, subscribers).withColumn("month", month_start("transaction_date"))
    paid = _known(tx).select("customer_id", month_start("transaction_date").alias("month")).distinct()
    return (schedule.join(paid, ["customer_id", "month"], "left_anti")
            .select("customer_id", "month", "transaction_date", "amount"))


def customer_ltv(tx: DataFrame, subscribers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per paying subscriber: lifetime value (sum of charges) plus subscriber ``columns``."""
    cols = columns or []
    return (matched_charges(tx, subscribers, cols).groupBy("customer_id", *cols)
            .agg(F.sum("amount").alias("ltv")))


def exact_median(values: DataFrame, value_col: str, tie_col: str) -> Column:
    """Exact median of ``value_col`` as a scalar column (mean of the two middle values when even).

    Uses the distributed global rank, so no single task holds every distinct value.
    """
    ranked = global_rank(values.select(value_col, tie_col), [F.col(value_col).asc(), F.col(tie_col).asc()])
    n = ranked.select(F.count(F.lit(1))).scalar()
    counted = ranked.withColumn("_n", n)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = counted.where((F.col("rank") == lo) | (F.col("rank") == hi))
    return middle.select(round_ratio(F.sum(value_col), F.count(F.lit(1)))).scalar()


def subscription_headline(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Customers, revenue, mean and median LTV, and the last month's MRR and payers."""
    matched = matched_charges(tx, subscribers)
    ltv = materialize(matched.groupBy("customer_id").agg(F.sum("amount").alias("ltv")))  # read three times
    last_month = month_start(tx.select(F.max("transaction_date")).scalar())
    last = matched.where(month_start("transaction_date") == last_month).select(F.struct(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("mrr"),
        F.count_distinct("customer_id").alias("active")))
    totals = ltv.agg(F.coalesce(F.sum("ltv"), F.lit(0)).cast(MONEY).alias("total_revenue"),
                     round_ratio(F.sum("ltv"), F.count(F.lit(1))).alias("avg_ltv"))
    customers = subscribers.select(F.count(F.lit(1))).scalar()
    median = exact_median(ltv, "ltv", "customer_id")
    bound = totals.withColumns({"_customers": customers, "_median": median, "_last": last.scalar()})
    return bound.select(F.col("_customers").alias("customers"), "total_revenue", "avg_ltv",
                        F.col("_median").alias("median_ltv"), F.col("_last.mrr").alias("mrr_last_month"),
                        F.col("_last.active").alias("active_last_month"))


def mrr_trend(tx: DataFrame) -> DataFrame:
    """Revenue and distinct payers per calendar month (orphans included)."""
    paid = (by_customer(tx.select("customer_id", "transaction_date", "amount"))
            .groupBy("customer_id", month_start("transaction_date").alias("month")).agg(F.sum("amount").alias("amount")))
    return paid.groupBy("month").agg(F.sum("amount").cast(MONEY).alias("mrr"), F.count(F.lit(1)).alias("active"))


def approx_monthly_payers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payers per month with HyperLogLog++ (relative standard error ``rsd``)."""
    return (_known(tx).groupBy(month_start("transaction_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_estimate")))


def approx_median_ltv(tx: DataFrame, subscribers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact payer count and a sketch-based median LTV (rank error at most payers / ``accuracy``)."""
    ltv = customer_ltv(tx, subscribers)
    return ltv.agg(F.count(F.lit(1)).alias("payers"),
                   F.percentile_approx("ltv", 0.5, accuracy).cast("double").alias("median_ltv_estimate"))


def _cohorts(tx: DataFrame, subscribers: DataFrame, cohort_by: str) -> tuple[DataFrame, DataFrame | None]:
    """(activity, sizes): distinct (customer, cohort_month, month) and subscribers per cohort (sizes
    are None for first-payment cohorts, whose sizes are their month-0 cells)."""
    charges = matched_charges(tx.select("customer_id", "transaction_date"), subscribers, ["signup_date"])
    if cohort_by == "signup":
        activity = charges.select("customer_id", month_start("signup_date").alias("cohort_month"),
                                  month_start("transaction_date").alias("month")).distinct()
        sizes = subscribers.groupBy(month_start("signup_date").alias("cohort_month")).agg(
            F.count(F.lit(1)).alias("cohort_size"))
    elif cohort_by == "first_payment":
        active = charges.select("customer_id", month_start("transaction_date").alias("month")).distinct()
        first = Window.partitionBy("customer_id")  # at most one row per month of a customer's history
        activity = active.withColumn("cohort_month", F.min("month").over(first))
        sizes = None  # the month-0 cells, taken in cohort_retention
    else:
        raise ValueError(f"cohort_by must be 'signup' or 'first_payment', not {cohort_by!r}")
    return activity, sizes


def cohort_retention(tx: DataFrame, subscribers: DataFrame, cohort_by: str = "signup") -> DataFrame:
    """Distinct payers per (cohort, months since cohort start) and their share of the cohort.

    For first-payment cohorts every member pays in month 0, so the cohort sizes are the month-0
    cells: the small cell table is checkpointed and read twice instead of the activity rows.
    """
    activity, sizes = _cohorts(tx, subscribers, cohort_by)
    cells = (activity.groupBy("cohort_month", month_diff("month", "cohort_month").alias("month_index"))
             .agg(F.count(F.lit(1)).alias("customers")))
    if cohort_by == "first_payment":
        cells = materialize(cells)
        sizes = cells.where(F.col("month_index") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", "month_index", "customers", "cohort_size",
                    pct("customers", "cohort_size").alias("retention_pct")))


def cohort_matrix(retention: DataFrame, last: int = 18, max_index: int = 12) -> DataFrame:
    """Retention of the ``last`` latest cohorts pivoted to columns m0..m``max_index``."""
    retention = materialize(retention)  # one row per (cohort, month index), read twice
    latest = retention.select("cohort_month").distinct().orderBy(F.col("cohort_month").desc()).limit(last)
    cells = retention.join(latest, "cohort_month", "left_semi")
    wide = (cells.groupBy("cohort_month").pivot("month_index", list(range(max_index + 1)))
            .agg(F.first("retention_pct")))
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m{k}")
                                         for k in range(max_index + 1)])


def retention_curve(tx: DataFrame, subscribers: DataFrame, max_index: int = 18,
                    fill_zero: bool = False) -> DataFrame:
    """Unweighted mean retention per month since signup over cohorts old enough to measure it.

    With ``fill_zero`` every old-enough signup cohort counts, at 0 where nobody paid; otherwise
    only cohorts with payers at that index are averaged.
    """
    as_of = month_start(tx.select(F.max("transaction_date")).scalar())
    # The cells are small (one row per cohort and month index) and are filtered on the as-of month;
    # checkpointing them with that month as a column keeps the scalar from being re-planned in
    # every pushed-down filter.
    cells = materialize(cohort_retention(tx, subscribers, "signup").withColumn("_as_of", as_of))
    if fill_zero:
        sizes = materialize(subscribers.groupBy(month_start("signup_date").alias("cohort_month"))
                            .agg(F.count(F.lit(1)).alias("cohort_size")).withColumn("_as_of", as_of))
        age = month_diff("_as_of", "cohort_month")
        grid = sizes.where((F.col("cohort_size") > 0) & (age >= 0)).select(
            "cohort_month", "cohort_size",
            F.explode(F.sequence(F.lit(0), F.least(age, F.lit(max_index)))).alias("month_index"))
        measured = grid.join(cells.select("cohort_month", "month_index", "customers"),
                             ["cohort_month", "month_index"], "left")
        ratio = _fine_ratio(F.coalesce("customers", F.lit(0)), "cohort_size", 100)
    else:
        measured = cells.where(
            (F.col("month_index") >= 0) & (F.col("month_index") <= max_index)
            & (month_diff("_as_of", "cohort_month") >= F.col("month_index")))
        ratio = _fine_ratio("customers", "cohort_size", 100)
    return (measured.groupBy("month_index")
            .agg(F.sum(ratio).alias("_sum"), F.count(F.lit(1)).alias("cohorts"))
            .select("month_index", F.round(F.col("_sum") / F.col("cohorts"), 2).cast("double").alias("avg_retention"),
                    "cohorts"))


def _active_months(tx: DataFrame) -> DataFrame:
    return by_customer(tx.select("customer_id", "transaction_date")).select(
        "customer_id", month_start("transaction_date").alias("month")).distinct()


def monthly_churn(tx: DataFrame, include_open_month: bool = False) -> DataFrame:
    """Customers who paid in calendar month M-1 but not in M, over those who paid in M-1.

    Each customer's next active month comes from ``lead`` over that customer's months; a gap means
    churn. The month after the data ends is dropped unless ``include_open_month``.
    """
    months = _active_months(tx)
    nxt = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    churn_month = F.add_months("month", 1)
    flagged = months.select(churn_month.alias("churn_month"),
                            (nxt.isNull() | (nxt != churn_month)).alias("_gone"))
    counts = (flagged.groupBy("churn_month")
              .agg(F.count_if("_gone").alias("churned_customers"), F.count(F.lit(1)).alias("active_in_prev_month")))
    if not include_open_month:
        last = month_start(_known(tx).select(F.max("transaction_date")).scalar())
        counts = counts.where(F.col("churn_month") <= last)
    return counts.withColumn("churn_rate_pct", pct("churned_customers", "active_in_prev_month"))


def trailing_churn(churn: DataFrame, months: int = 12) -> DataFrame:
    """Plain mean of the latest ``months`` unrounded monthly churn rates (percent)."""
    recent = churn.orderBy(F.col("churn_month").desc()).limit(months)
    return recent.agg(F.sum(_fine_ratio("churned_customers", "active_in_prev_month", 100)).alias("_sum"),
                      F.count(F.lit(1)).alias("months")).select(
        F.round(F.col("_sum") / F.col("months"), 2).cast("double").alias("avg_churn_pct"), "months")


def expected_lifetime(churn: DataFrame, months: int = 12) -> DataFrame:
    """Expected lifetime in months: one over the mean of the latest monthly churn ratios."""
    recent = churn.orderBy(F.col("churn_month").desc()).limit(months)
    mean = recent.agg((F.sum(_fine_ratio("churned_customers", "active_in_prev_month")) / F.count(F.lit(1)))
                      .alias("_rate"))
    return mean.select(F.col("_rate").cast("double").alias("avg_churn_rate"),
                       F.when(F.col("_rate") != 0, F.round(F.lit(1).cast("decimal(1,0)") / F.col("_rate").cast("decimal(19,18)"), 2))
                       .cast("double").alias("expected_lifetime_months"))


def customer_summary(tx: DataFrame, subscribers: DataFrame, active_days: int = 60) -> DataFrame:
    """One row per paying subscriber: span, counts, revenue, lifespan and Active/Churned status."""
    as_of = tx.select(F.max("transaction_date")).scalar()
    per = (matched_charges(tx, subscribers, ["plan", "acq_channel", "country"])
           .groupBy("customer_id", "plan", "acq_channel", "country")
           .agg(F.min("transaction_date").alias("first_tx"), F.max("transaction_date").alias("last_tx"),
                F.count(F.lit(1)).alias("tx_count"), F.sum("amount").cast(MONEY).alias("total_revenue")))
    return per.select(
        "customer_id", "plan", "acq_channel", "country", "first_tx", "last_tx", "tx_count", "total_revenue",
        round_ratio("total_revenue", "tx_count").alias("avg_tx_value"),
        month_diff("last_tx", "first_tx").alias("lifespan_months"),
        F.when(F.col("last_tx") >= F.date_sub(as_of, active_days), "Active").otherwise("Churned").alias("status"))


def ltv_by(tx: DataFrame, subscribers: DataFrame, by: str = "acq_channel") -> DataFrame:
    """Paying subscribers, mean LTV and total LTV per subscriber attribute (NULL is its own group)."""
    ltv = customer_ltv(tx, subscribers, [by])
    return ltv.groupBy(by).agg(F.count(F.lit(1)).alias("customers"),
                               round_ratio(F.sum("ltv"), F.count(F.lit(1))).alias("avg_ltv"),
                               F.sum("ltv").cast(MONEY).alias("total_revenue"))


def ltv_index(tx: DataFrame, subscribers: DataFrame, by: str = "acq_channel") -> DataFrame:
    """Each group's mean LTV against the overall mean and against the lowest group mean.

    Ratios of means are taken exactly: (s_g / n_g) / (S / N) = s_g N / (n_g S).
    """
    ltv = materialize(customer_ltv(tx, subscribers, [by]))  # read for the groups and the two totals
    groups = (ltv.groupBy(by).agg(F.sum("ltv").alias("s"), F.count(F.lit(1)).alias("n"))
              .withColumns({"_total_s": ltv.select(F.sum("ltv")).scalar(),
                            "_total_n": ltv.select(F.count(F.lit(1))).scalar()}))
    total_s, total_n = F.col("_total_s"), F.col("_total_n")
    lowest = Window.orderBy(_fine_ratio("s", "n").asc()).rowsBetween(Window.unboundedPreceding,
                                                                      Window.unboundedFollowing)  # few groups
    low_s, low_n = F.first("s").over(lowest), F.first("n").over(lowest)
    return groups.select(by, round_ratio("s", "n").alias("avg_ltv"),
                         round_ratio(F.col("s") * total_n, F.col("n") * total_s).alias("vs_overall"),
                         round_ratio(F.col("s") * low_n, F.col("n") * low_s).alias("vs_lowest"))


def rfm_values(tx: DataFrame) -> DataFrame:
    """Recency (days since last charge, to the table's latest date), frequency and monetary value."""
    as_of = tx.select(F.max("transaction_date")).scalar()
    return (_known(tx).groupBy("customer_id")
            .agg(F.max("transaction_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("amount").cast(MONEY).alias("monetary"))
            .select("customer_id", F.datediff(as_of, "_last").cast("int").alias("recency"), "frequency", "monetary"))


def _best_first(column: str) -> Column:
    """Sorts the highest value first, ties by customer id."""
    return F.struct((-F.col(column)).alias("value"), "customer_id")


def rfm_scores_ntile(tx: DataFrame) -> DataFrame:
    """R, F and M each cut into three equal-count tiles (``NTILE(3)``), 1 best, ties by customer id."""
    values = materialize(rfm_values(tx))
    ends = ntile_ends(values.count(), 3)
    return values.select("*", bin_by_rank(values, F.struct("recency", "customer_id"), ends).alias("r_score"),
                         bin_by_rank(values, _best_first("frequency"), ends).alias("f_score"),
                         bin_by_rank(values, _best_first("monetary"), ends).alias("m_score"))


def rfm_scores_quantile(tx: DataFrame) -> DataFrame:
    """Quantile-cut RFM scores: recency by its interpolated terciles (ties stay together), frequency
    and monetary by equal-width bins of their ascending rank, so the highest values score 1."""
    values = materialize(rfm_values(tx))
    ends = quantile_ends(values.count(), 3)
    cuts = values.select(F.percentile("recency", [1.0 / 3.0, 2.0 / 3.0])).scalar()
    r_score = F.when(F.col("recency") <= F.col("_cuts")[0], 1).when(F.col("recency") <= F.col("_cuts")[1], 2).otherwise(3)
    from_top = lambda column: (4 - bin_by_rank(values, F.struct(column, "customer_id"), ends)).alias(f"{column[0]}_score")
    return (values.withColumn("_cuts", cuts)
            .select(*values.columns, r_score.alias("r_score"), from_top("frequency"), from_top("monetary")))


def at_risk_save_list(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Lapsed subscribers who used to pay often (``At Risk``), highest spender first, with what a caller needs to know.

    ``priority`` is the place on the list. Customers unknown among ``subscribers`` stay on it without attributes.
    """
    lapsed = scores.where("r_score = 3 AND f_score = 1").select("customer_id", "recency", "frequency", "monetary")
    ranked = global_rank(lapsed, [F.col("monetary").desc(), F.col("customer_id").asc()], "priority")
    return (ranked.join(subscribers.select("customer_id", "plan", "acq_channel", "country"), "customer_id", "left")
            .select("customer_id", "priority", "recency", "frequency", "monetary", "plan", "acq_channel", "country"))


def rfm_segments(scores: DataFrame, rules: str = "sql") -> DataFrame:
    """Customers per segment; first matching rule wins.

    ``rules='sql'`` makes r=1 with f>=2 Promising; ``'notebook'`` uses f<=2 instead.
    """
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    if rules == "sql":
        promising = (r == 1) & (f >= 2)
    elif rules == "notebook":
        promising = (r == 1) & (f <= 2)
    else:
        raise ValueError(f"rules must be 'sql' or 'notebook', not {rules!r}")
    segment = (F.when((r == 1) & (f == 1) & (m == 1), "Champions").when(promising, "Promising")
               .when((r == 3) & (f == 1), "At Risk").when(r == 3, "Lost").otherwise("Loyal"))
    return scores.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("customers"))


def new_vs_returning(tx: DataFrame) -> DataFrame:
    """Per month, distinct payers split into new (first ever payment that month) and returning."""
    months = _active_months(tx)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_new", F.col("month") == first)
    counts = flagged.groupBy("month").agg(F.count_if("_new").alias("new_customers"),
                                          F.count(F.lit(1)).alias("active_customers"))
    return counts.select("month", "new_customers",
                         (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
                         "active_customers")


def clean_transactions(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Charges of known subscribers, one per customer and month: the earliest, ties by smallest id.

    The pick is a ``min`` over a struct led by (date, id) inside a grouped aggregation, which keeps one
    row per group.
    """
    cols = ["transaction_id", "customer_id", "transaction_date", "plan", "amount", "type"]
    known = _of_subscribers(tx, subscribers.select("customer_id"), "left_semi")
    best = (known.groupBy("customer_id", month_start("transaction_date").alias("_month"))
            .agg(F.min(F.struct("transaction_date", "transaction_id", "plan", "amount", "type")).alias("_row")))
    return best.select("_row.transaction_id", "customer_id", "_row.transaction_date", "_row.plan", "_row.amount",
                       "_row.type").select(*cols)


def mrr_movements(charges: DataFrame) -> DataFrame:
    """Each month's change in recurring revenue by its causes, from one charge per subscriber and month.

    ``charges`` are those of ``clean_transactions``. A charge counts twice: in its own month as revenue that is new,
    back after a break, grown or shrunk, and in the month after as revenue to start from, lost if no charge follows.
    Both are summed in one pass. Months without charges have rows too.
    """
    history = Window.partitionBy("customer_id").orderBy("month")  # at most one row per month of a subscriber
    amount, following = F.col("amount"), F.add_months("month", 1)
    rows = charges.select("customer_id", month_start("transaction_date").alias("month"), "amount").select(
        "month", "amount", F.lag("month").over(history).alias("_before"), F.lead("month").over(history).alias("_after"),
        (amount - F.lag("amount").over(history)).alias("_change"))
    goes_on = F.col("_before") == F.add_months("month", -1)
    causes = {"new_mrr": F.when(F.col("_before").isNull(), amount), "reactivated_mrr": F.when(~goes_on, amount),
              "expansion_mrr": F.when(goes_on & (F.col("_change") > 0), F.col("_change")),
              "contraction_mrr": F.when(goes_on & (F.col("_change") < 0), -F.col("_change")), "closing_mrr": amount}
    later = {"opening_mrr": amount, "churned_mrr": F.when(F.col("_after").isNull() | (F.col("_after") != following), amount)}
    names = ["opening_mrr", *list(causes)[:-1], "churned_mrr", "closing_mrr"]
    part = lambda month, found: F.struct(month.alias("month"), *(
        F.coalesce(found.get(n, F.lit(0)), F.lit(0)).cast("decimal(12,2)").alias(n) for n in names))
    both = F.explode(F.array(part(F.col("month"), causes), part(following, later)))
    sums = (rows.select("month", both.alias("m")).groupBy("m.month")
            .agg(*(F.sum(f"m.{n}").cast(MONEY).alias(n) for n in names), F.bool_or(F.col("m.month") == F.col("month")).alias("_charged")))
    sums = materialize(sums)  # one row per month
    last = sums.where("_charged").select(F.max("month")).scalar()
    months = fill_calendar(sums.withColumn("_last", last).where("month <= _last"), "month", names, grain="month")
    kept = F.col("opening_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return months.withColumn("net_retention_pct", pct(kept, "opening_mrr"))


def ltv_payback_curve(tx: DataFrame, subscribers: DataFrame, by: str = "acq_channel", months: int = 24) -> DataFrame:
    """Revenue per acquired subscriber by months since signup, for 0 to ``months`` and each group of subscribers.

    At k months only those count who signed up at least k months before the latest charge, paying or not: the
    denominator shrinks as k grows. Charges and signups are first summed per signup month, which leaves a small table
    to spread over k.
    """
    signup = month_start("signup_date")
    as_of = tx.select(F.max("transaction_date")).scalar()
    sizes = subscribers.groupBy(by, signup.alias("_signup")).agg(F.count(F.lit(1)).alias("_subscribers")).select(
        by, "_signup", F.lit(0).alias("_from"), "_subscribers", F.lit(0).cast(MONEY).alias("_revenue"))
    paid = (matched_charges(tx, subscribers, [by, "signup_date"])
            .groupBy(by, signup.alias("_signup"), F.greatest(month_diff("transaction_date", "signup_date"), F.lit(0)).alias("_from"))
            .agg(F.sum("amount").cast(MONEY).alias("_revenue"))
            .select(by, "_signup", "_from", F.lit(0).cast("bigint").alias("_subscribers"), "_revenue"))
    cells = materialize(sizes.unionByName(paid).withColumn("_as_of", as_of))
    until = F.least(month_diff("_as_of", "_signup"), F.lit(months))
    return (cells.where(F.col("_from") <= until)
            .select(by, F.explode(F.sequence("_from", until)).alias("month_index"), "_subscribers", "_revenue")
            .groupBy(by, "month_index").agg(F.sum("_subscribers").alias("subscribers"), F.sum("_revenue").alias("_revenue"))
            .select(by, "month_index", "subscribers", round_ratio("_revenue", "subscribers").alias("revenue_per_subscriber")))
