"""Churn chances: close to what happened on a month held back, and blind to what came after it."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerlens.operators import churn_risk
from ledgerlens.sources.schemas import BILLING_TRANSACTIONS, SUBSCRIBERS
from ledgerlens.sources.tables import read_table

MONTHS = [dt.date(2024, m, 1) for m in range(1, 13)]


def subscriptions(spark, leaving, n=1500):
    """Made-up subscribers of two plans who stop each month with the given chances."""
    rng, subs, charges = random.Random(7), [], []
    for i in range(n):
        plan = ["Pro", "Starter"][i % 2]
        subs.append((f"S{i}", MONTHS[0], "NL", None, plan, None))
        for month in MONTHS[rng.randrange(6):]:
            charges.append((len(charges), f"S{i}", month.replace(day=9), plan, None, "subscription"))
            if rng.random() < leaving[plan]:
                break
    charges.append((-1, "nobody", dt.date(2025, 3, 1), "Pro", None, "subscription"))
    return spark.createDataFrame(charges, BILLING_TRANSACTIONS), spark.createDataFrame(subs, SUBSCRIBERS)


def test_chances_follow_each_plan(spark):
    tx, subs = subscriptions(spark, {"Pro": 0.05, "Starter": 0.3})
    scores = churn_risk.churn_risk_scores(tx, subs).join(subs.select("customer_id", "plan"), "customer_id")
    found = {(r.month, r.plan): r for r in scores.groupBy("month", "plan").agg(
        F.avg("churn_probability").alias("p"), F.count("churned").alias("known")).collect()}
    assert {month for month, _ in found} == {MONTHS[-2], MONTHS[-1]}  # the unknown customer's later charge does not count
    for month in MONTHS[-2:]:
        assert abs(found[month, "Pro"].p - 0.05) < 0.02 and abs(found[month, "Starter"].p - 0.3) < 0.05
    assert found[MONTHS[-1], "Pro"].known == 0 and found[MONTHS[-2], "Pro"].known > 0


def test_held_out_month_is_scored_without_later_charges(spark):
    tx, subs = subscriptions(spark, {"Pro": 0.1, "Starter": 0.2}, n=300)
    november = lambda t: sorted(churn_risk.churn_risk_scores(t, subs).where(F.col("month") == F.lit(MONTHS[-2]))
                                .select("customer_id", "churn_probability").collect())
    # One charge of December is left, so that November stays the month before the latest.
    kept_open = tx.where((F.col("transaction_date") < F.lit(MONTHS[-1])) | F.col("customer_id").isin(
        [r.customer_id for r in tx.where(F.col("transaction_date") >= F.lit(MONTHS[-1])).limit(1).collect()]))
    assert november(tx) == november(kept_open)


def test_without_outcomes(spark):
    tx, subs = subscriptions(spark, {"Pro": 0.1, "Starter": 0.2}, n=20)
    first = churn_risk.churn_risk_scores(tx.where(F.month("transaction_date") == 1), subs).collect()
    assert first and all(r.churned is None and r.churn_probability is None for r in first)
    assert churn_risk.churn_risk_scores(tx.where("false"), subs).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibration_on_the_held_out_month(spark, folder):
    tx, subs = (read_table(spark, f"{data_root()}/{folder}", t) for t in ("billing_transactions", "subscribers"))
    scores = churn_risk.churn_risk_scores(tx, subs)
    judged = churn_risk.judge_scores(scores, subs).collect()
    assert len(judged) >= 4
    for r in judged:
        assert abs(r.churned_share - r.mean_probability) <= 0.01 + 1 / math.sqrt(r.subscribers), r
