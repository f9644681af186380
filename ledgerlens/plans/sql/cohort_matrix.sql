-- Retention of the 18 latest signup cohorts at months 0 to 12.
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
  FROM cells c JOIN sizes z ON c.cohort_month = z.cohort_month),
latest AS (SELECT DISTINCT cohort_month FROM ret ORDER BY cohort_month DESC LIMIT 18)
SELECT r.cohort_month,
  max(CASE WHEN month_index = 0 THEN retention_pct END) AS m0, max(CASE WHEN month_index = 1 THEN retention_pct END) AS m1,
  max(CASE WHEN month_index = 2 THEN retention_pct END) AS m2, max(CASE WHEN month_index = 3 THEN retention_pct END) AS m3,
  max(CASE WHEN month_index = 4 THEN retention_pct END) AS m4, max(CASE WHEN month_index = 5 THEN retention_pct END) AS m5,
  max(CASE WHEN month_index = 6 THEN retention_pct END) AS m6, max(CASE WHEN month_index = 7 THEN retention_pct END) AS m7,
  max(CASE WHEN month_index = 8 THEN retention_pct END) AS m8, max(CASE WHEN month_index = 9 THEN retention_pct END) AS m9,
  max(CASE WHEN month_index = 10 THEN retention_pct END) AS m10, max(CASE WHEN month_index = 11 THEN retention_pct END) AS m11,
  max(CASE WHEN month_index = 12 THEN retention_pct END) AS m12
FROM ret r JOIN latest l ON r.cohort_month = l.cohort_month
GROUP BY r.cohort_month
