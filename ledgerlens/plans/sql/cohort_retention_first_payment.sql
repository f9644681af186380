-- Retention with cohorts defined by the month of each subscriber's first charge.
WITH act AS (
  SELECT DISTINCT t.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS mon
  FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id),
f AS (SELECT customer_id, min(mon) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
cells AS (
  SELECT f.cohort_month,
         CAST((year(a.mon) - year(f.cohort_month)) * 12 + month(a.mon) - month(f.cohort_month) AS INTEGER) AS month_index,
         count(*) AS customers
  FROM act a JOIN f ON a.customer_id = f.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.month_index, c.customers, z.cohort_size,
       CAST((20000 * c.customers + z.cohort_size) // (2 * z.cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM cells c JOIN sizes z ON c.cohort_month = z.cohort_month
