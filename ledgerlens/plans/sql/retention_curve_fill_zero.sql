-- Mean retention per month index over every old-enough signup cohort, empty cells as zero.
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
ref AS (SELECT CAST(date_trunc('month', max(transaction_date)) AS DATE) AS a FROM billing_transactions),
aged AS (
  SELECT z.cohort_month, z.cohort_size,
         (year(ref.a) - year(z.cohort_month)) * 12 + month(ref.a) - month(z.cohort_month) AS age
  FROM sizes z, ref WHERE z.cohort_size > 0),
grid AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, least(age, 18) + 1)) AS INTEGER) AS month_index FROM aged WHERE age >= 0)
SELECT g.month_index, round(avg(100.0 * coalesce(r.customers, 0) / g.cohort_size), 2) AS avg_retention,
       count(*) AS cohorts
FROM grid g LEFT JOIN ret r ON r.cohort_month = g.cohort_month AND r.month_index = g.month_index
GROUP BY g.month_index
