-- Subscription KPI tiles; the median is the mean of the middle one or two lifetime values.
WITH m AS (SELECT t.* FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id),
ltv AS (SELECT customer_id, sum(amount) AS ltv FROM m GROUP BY customer_id),
r AS (SELECT ltv, row_number() OVER (ORDER BY ltv, customer_id) AS rn, count(*) OVER () AS n FROM ltv),
med AS (SELECT CAST(sum(ltv) * 100 AS HUGEINT) AS s, count(*) AS c FROM r WHERE rn = (n + 1) // 2 OR rn = n // 2 + 1),
tot AS (SELECT CAST(sum(ltv) * 100 AS HUGEINT) AS s, count(*) AS c FROM ltv),
lm AS (SELECT date_trunc('month', max(transaction_date)) AS mon FROM billing_transactions),
last AS (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS mrr, count(DISTINCT customer_id) AS act
         FROM m, lm WHERE date_trunc('month', m.transaction_date) = lm.mon)
SELECT (SELECT count(*) FROM subscribers) AS customers,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM m) AS total_revenue,
       CASE WHEN tot.c > 0 THEN CAST(sign(tot.s) * ((2 * abs(tot.s) + tot.c) // (2 * tot.c)) AS DOUBLE) / 100 END AS avg_ltv,
       CASE WHEN med.c > 0 THEN CAST(sign(med.s) * ((2 * abs(med.s) + med.c) // (2 * med.c)) AS DOUBLE) / 100 END AS median_ltv,
       last.mrr AS mrr_last_month, last.act AS active_last_month
FROM tot, med, last
