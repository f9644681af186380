-- Paid in the previous calendar month, not in this one; closed months only.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS mon
           FROM billing_transactions WHERE customer_id IS NOT NULL),
x AS (
  SELECT CAST(a.mon + INTERVAL 1 MONTH AS DATE) AS churn_month, b.customer_id IS NULL AS gone
  FROM a LEFT JOIN a b ON b.customer_id = a.customer_id AND b.mon = CAST(a.mon + INTERVAL 1 MONTH AS DATE)),
c AS (SELECT churn_month, count(*) FILTER (WHERE gone) AS churned_customers, count(*) AS active_in_prev_month
      FROM x GROUP BY churn_month)
SELECT churn_month, churned_customers, active_in_prev_month,
       CAST((20000 * churned_customers + active_in_prev_month) // (2 * active_in_prev_month) AS DOUBLE) / 100 AS churn_rate_pct
FROM c WHERE churn_month <= (SELECT max(mon) FROM a)
