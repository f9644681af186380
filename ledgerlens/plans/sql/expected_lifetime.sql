-- Expected lifetime as one over the mean of the twelve latest monthly churn ratios.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS mon
           FROM billing_transactions WHERE customer_id IS NOT NULL),
x AS (
  SELECT CAST(a.mon + INTERVAL 1 MONTH AS DATE) AS churn_month, b.customer_id IS NULL AS gone
  FROM a LEFT JOIN a b ON b.customer_id = a.customer_id AND b.mon = CAST(a.mon + INTERVAL 1 MONTH AS DATE)),
c AS (SELECT churn_month, count(*) FILTER (WHERE gone) AS churned_customers, count(*) AS active_in_prev_month
      FROM x GROUP BY churn_month),
closed AS (SELECT * FROM c WHERE churn_month <= (SELECT max(mon) FROM a) ORDER BY churn_month DESC LIMIT 12),
r AS (SELECT avg(1.0 * churned_customers / active_in_prev_month) AS rate FROM closed)
SELECT rate AS avg_churn_rate, CASE WHEN rate <> 0 THEN round(1.0 / rate, 2) END AS expected_lifetime_months FROM r
