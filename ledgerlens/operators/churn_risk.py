"""The chance that a paying subscriber stops next month, learned from who stopped before.

Subscriber months are put into cells: plan, how many months were paid so far, whether a month was skipped, whether an
add-on is paid. A cell's chance is its share of subscribers who stopped, drawn towards the share of its plan, and that
towards the share of all. How strongly is decided by trial: each strength predicts the last month whose outcome is
known from the months before it, and the best one there is used for the month to be scored. So scores stay close to
what really happened per plan, and a month is never scored with anything that came after it.

Only counts per month and cell are learned from, a table of fixed size however many subscribers there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.metrics import month_start
from ledgerlens.functions.ranking import materialize
from ledgerlens.operators.retention import matched_charges

CELL = ["plan", "paid_months", "skipped", "addon"]
#: Months of outcomes that are learned from, and the strengths that are tried, in subscriber months.
LEARNED_MONTHS = 24
STRENGTHS = (50.0, 500.0, 5000.0, 50000.0)


def subscriber_months(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per subscriber and month with charges: customer_id, month, the cell columns and ``churned``.

    ``paid_months`` counts in steps that double (1, 2-3, 4-7, ...). ``churned`` tells whether the next month has no
    charge, which says nothing yet in the latest month of all. Repeated charges in a month count once.
    """
    charges = tx.select("customer_id", "transaction_date", "type")
    months = (matched_charges(charges, subscribers, ["plan"]).groupBy("customer_id", "plan", month_start("transaction_date").alias("month"))
              .agg(F.coalesce(F.bool_or(F.col("type").contains("addon")), F.lit(False)).alias("addon")))
    history = Window.partitionBy("customer_id").orderBy("month")  # at most one row per month of a subscriber
    earlier, later = F.lag("month").over(history), F.lead("month").over(history)
    return months.select(
        "customer_id", "month", "plan", F.floor(F.log2(F.row_number().over(history))).cast("int").alias("paid_months"),
        F.coalesce(earlier != F.add_months("month", -1), F.lit(False)).alias("skipped"), "addon",
        F.coalesce(later != F.add_months("month", 1), F.lit(True)).alias("churned"))


def cell_chances(cells: DataFrame, month: dt.date, strengths: Sequence[float]) -> DataFrame:
    """The chance of each cell of ``month``, from outcomes known by then: the cell columns, strength, chance, n, gone.

    ``n`` and ``gone`` are the subscribers of the cell in ``month`` itself and how many of them stopped.
    """
    known = (F.col("month") < F.lit(month)) & (F.col("month") >= F.add_months(F.lit(month), -LEARNED_MONTHS))
    now = F.col("month") == F.lit(month)
    total = lambda rows, c: F.coalesce(F.sum(F.when(rows, F.col(c))), F.lit(0))
    counts = (cells.where(known | now).groupBy(*CELL)
              .agg(total(known, "n").alias("_n"), total(known, "gone").alias("_gone"), total(now, "n").alias("n"), total(now, "gone").alias("gone"))
              .withColumn("strength", F.explode(F.array(*map(F.lit, strengths)))))
    share = lambda gone, n, wider: (gone + F.col("strength") * wider) / (n + F.col("strength"))
    within = lambda c, *by: F.sum(c).over(Window.partitionBy("strength", *by))  # over a few hundred cells
    overall = F.try_divide(within("_gone"), within("_n"))
    return (counts.withColumn("_overall", overall)
            .withColumn("_plan", share(within("_gone", "plan"), within("_n", "plan"), F.col("_overall")))
            .select(*CELL, "strength", share(F.col("_gone"), F.col("_n"), F.col("_plan")).alias("chance"), "n", "gone"))


def log_loss(chance: Column, n: Column, gone: Column) -> Column:
    """How badly a chance fits ``n`` subscribers of whom ``gone`` stopped, summed over rows; lower is better."""
    safe = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    return -F.sum(gone * F.log(safe) + (n - gone) * F.log(1 - safe))


def best_strength(cells: DataFrame, month: dt.date) -> float:
    """The strength whose chances fit ``month`` best, learned from the months before it; the middle one if none fits."""
    judged = (cell_chances(cells, month, STRENGTHS).where("n > 0").groupBy("strength")
              .agg(log_loss(F.col("chance"), F.col("n"), F.col("gone")).alias("loss")).where("loss is not null"))
    best = judged.orderBy("loss", "strength").first()
    return best["strength"] if best else STRENGTHS[len(STRENGTHS) // 2]


def churn_risk_scores(tx: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``churned`` and ``churn_probability`` per subscriber charged in the latest month or in the one before.

    The outcome of the latest month is unknown (NULL). The earlier month is scored as it would have been then, so its
    scores can be held against what happened. Probabilities are NULL if there are no earlier outcomes.
    """
    history = materialize(subscriber_months(tx, subscribers))
    cells = materialize(history.groupBy("month", *CELL).agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("gone")))
    latest = F.max("month")
    two_before, before, last = cells.select(F.add_months(latest, -2), F.add_months(latest, -1), latest).first()
    if last is None:
        return history.select("customer_id", "month", "churned", F.lit(None).cast("double").alias("churn_probability"))

    def scored(month: dt.date, judged: dt.date) -> DataFrame:
        chances = cell_chances(cells, month, [best_strength(cells, judged)]).alias("c")
        same_cell = [F.col(f"h.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CELL]
        return history.where(F.col("month") == F.lit(month)).alias("h").join(chances, same_cell).select(
            "customer_id", "month", F.when(F.col("month") < F.lit(last), F.col("churned")).alias("churned"),
            F.col("chance").alias("churn_probability"))

    return scored(before, two_before).unionByName(scored(last, before))


def judge_scores(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Scores against outcomes, per month and plan: subscribers, the share that stopped and the mean probability."""
    return (scores.where("churned is not null").join(subscribers.select("customer_id", "plan"), "customer_id")
            .groupBy("month", "plan").agg(F.count(F.lit(1)).alias("subscribers"), F.avg(F.col("churned").cast("double")).alias("churned_share"),
                                          F.avg("churn_probability").alias("mean_probability")))
