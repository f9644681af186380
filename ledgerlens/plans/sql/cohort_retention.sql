-- Distinct payers per signup cohort and months since signup, as a share of the cohort.
WITH s AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM subscribers),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM s GROUP BY cohort_month),
act AS (
  SELECT DISTINCT t.customer_id, s.cohort_month, CAST(date_trunc('month', t.transaction_date) AS DATE) AS mon
  FROM billing_transactions t JOIN s ON t.customer_id = s.customer_id),
cells AS (
  SELECT cohort_month, CAST((year(mon) - year(cohort_month)) * 12 + month(mon) - month(cohort_month) AS INTEGER) AS month_index,
         count(*) AS customers
  FROM act GROUP BY 1, 2),
ret AS (
  SELECT c.cohort_month, c.month_index, c.customers, z.cohort_size,
         CAST((20000 * c.customers + z.cohort_size) // (2 * z.cohort_size) AS DOUBLE) / 100 AS retention_pct
  FROM cells c JOIN sizes z ON c.cohort_month = z.cohort_month)
SELECT * FROM ret
