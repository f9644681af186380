"""Subscription jobs: each reads billing charges (and subscribers) under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.ranking import materialize
from ledgerlens.operators import billing, churn_risk, retention
from ledgerlens.operators.sales import kpi_long
from ledgerlens.plans.common import tables
from ledgerlens.session import output_path


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tx, subs = tables(spark, data_dir, "billing_transactions", "subscribers")
    return tx, subs


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "billing_transactions")[0]


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges with month, signup cohort, channel and subscriber plan."""
    return retention.enrich_transactions(*_both(spark, data_dir), how="inner")


def billing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly charges per paying subscriber."""
    return retention.billing_schedule(*_both(spark, data_dir))


def missed_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled months without a posted charge."""
    return retention.missed_charges(*_both(spark, data_dir))


def subscription_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription KPI tiles."""
    return retention.subscription_headline(*_both(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue and payers."""
    return retention.mrr_trend(_tx(spark, data_dir))


def approx_monthly_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct payers per month."""
    return retention.approx_monthly_payers(_tx(spark, data_dir))


def approx_median_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median lifetime value."""
    return retention.approx_median_ltv(*_both(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-cohort retention cells."""
    return retention.cohort_retention(*_both(spark, data_dir), cohort_by="signup")


def cohort_retention_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-payment-cohort retention cells."""
    return retention.cohort_retention(*_both(spark, data_dir), cohort_by="first_payment")


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention matrix of the 18 latest signup cohorts, months 0 to 12."""
    cells = retention.cohort_retention(*_both(spark, data_dir), cohort_by="signup")
    return retention.cohort_matrix(cells, last=18, max_index=12)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average retention curve over measured cohorts."""
    return retention.retention_curve(*_both(spark, data_dir), max_index=18, fill_zero=False)


def retention_curve_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average retention curve counting empty old-enough cohorts as zero."""
    return retention.retention_curve(*_both(spark, data_dir), max_index=18, fill_zero=True)


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month churn, closed months only."""
    return retention.monthly_churn(_tx(spark, data_dir), include_open_month=False)


def monthly_churn_open_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month churn including the month after the data ends."""
    return retention.monthly_churn(_tx(spark, data_dir), include_open_month=True)


def trailing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean churn over the last twelve months."""
    return retention.trailing_churn(retention.monthly_churn(_tx(spark, data_dir)), months=12)


def expected_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lifetime in months from the trailing churn ratio."""
    return retention.expected_lifetime(retention.monthly_churn(_tx(spark, data_dir)), months=12)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per paying subscriber."""
    return retention.customer_summary(*_both(spark, data_dir), active_days=60)


def ltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per acquisition channel."""
    return retention.ltv_by(*_both(spark, data_dir), by="acq_channel")


def ltv_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per subscriber plan."""
    return retention.ltv_by(*_both(spark, data_dir), by="plan").select("plan", "customers", "avg_ltv")


def ltv_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel LTV against the overall and the lowest channel mean."""
    return retention.ltv_index(*_both(spark, data_dir), by="acq_channel")


def rfm_scores_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-count RFM tiles."""
    return retention.rfm_scores_ntile(_tx(spark, data_dir))


def rfm_scores_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-cut RFM scores."""
    return retention.rfm_scores_quantile(_tx(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from equal-count tiles under the SQL rules."""
    return retention.rfm_segments(retention.rfm_scores_ntile(_tx(spark, data_dir)), rules="sql")


def rfm_segments_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments from quantile scores under the 'notebook' rules (r=1 with f<=2 is Promising)."""
    return retention.rfm_segments(retention.rfm_scores_quantile(_tx(spark, data_dir)), rules="notebook")


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning payers per month."""
    return retention.new_vs_returning(_tx(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One charge per known subscriber and month."""
    return retention.clean_transactions(*_both(spark, data_dir))


def subscription_kpi_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscription headline KPIs as (metric, value) rows."""
    return kpi_long(retention.subscription_headline(*_both(spark, data_dir)))


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in recurring revenue by its causes."""
    return retention.mrr_movements(retention.clean_transactions(*_both(spark, data_dir)))


def ltv_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per acquired subscriber by channel and months since signup, 0 to 24."""
    return retention.ltv_payback_curve(*_both(spark, data_dir), months=24)


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned chance of every paying subscriber not to pay next month, for the latest month and the one before."""
    return churn_risk.churn_risk_scores(*_both(spark, data_dir))


def at_risk_save_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call list of At Risk subscribers, highest spender first."""
    tx, subscribers = _both(spark, data_dir)
    return retention.at_risk_save_list(retention.rfm_scores_quantile(tx), subscribers)


def billing_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile scheduled with posted charges per month, and write the lists to act on.

    ``charges`` holds every posted charge, divided by verdict: refund those under ``verdict=duplicated``, trace those
    under ``verdict=unmatched``. ``rebill`` holds the missed charges. Earlier output is replaced.
    """
    tx, subscribers = _both(spark, data_dir)
    out = out_dir or output_path(spark, "billing-reconciliation")
    judged, missed = billing.judged_charges(tx, subscribers), retention.missed_charges(tx, subscribers)
    (judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("verdict").parquet(f"{out}/charges"))
    missed.write.mode("overwrite").parquet(f"{out}/rebill")
    stored = lambda df, name: spark.read.schema(df.schema).parquet(f"{out}/{name}")
    # Read now: the next run replaces the files.
    return materialize(billing.billing_reconciliation(stored(judged, "charges"), retention.billing_schedule(tx, subscribers),
                                                      stored(missed, "rebill")))
