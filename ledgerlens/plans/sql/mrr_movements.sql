-- Each calendar month's change in recurring revenue, comparing every subscriber's month with the month before.
WITH k AS (
  SELECT t.*, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
         row_number() OVER (PARTITION BY t.customer_id, date_trunc('month', t.transaction_date)
                            ORDER BY t.transaction_date, t.transaction_id) AS rn
  FROM billing_transactions t WHERE t.customer_id IN (SELECT customer_id FROM subscribers)),
c AS (SELECT customer_id, month, amount, min(month) OVER (PARTITION BY customer_id) AS first_month FROM k WHERE rn = 1),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
pairs AS (
  SELECT m.month, coalesce(a.amount, 0) AS before, coalesce(b.amount, 0) AS now, a.amount IS NOT NULL AS was,
         b.amount IS NOT NULL AS is_now, b.first_month = m.month AS first
  FROM months m
  JOIN (SELECT DISTINCT customer_id FROM c) s ON true
  LEFT JOIN c a ON a.customer_id = s.customer_id AND a.month = m.month - INTERVAL 1 MONTH
  LEFT JOIN c b ON b.customer_id = s.customer_id AND b.month = m.month),
t AS (
  SELECT month, sum(before) AS opening_mrr, coalesce(sum(now) FILTER (first), 0) AS new_mrr,
         coalesce(sum(now) FILTER (is_now AND NOT was AND NOT first), 0) AS reactivated_mrr,
         coalesce(sum(now - before) FILTER (was AND is_now AND now > before), 0) AS expansion_mrr,
         coalesce(sum(before - now) FILTER (was AND is_now AND now < before), 0) AS contraction_mrr,
         coalesce(sum(before) FILTER (was AND NOT is_now), 0) AS churned_mrr, sum(now) AS closing_mrr
  FROM pairs GROUP BY month)
SELECT *, CASE WHEN opening_mrr <> 0 THEN
  CAST((20000 * CAST((opening_mrr + expansion_mrr - contraction_mrr - churned_mrr) * 100 AS HUGEINT) + CAST(opening_mrr * 100 AS HUGEINT))
       // (2 * CAST(opening_mrr * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS net_retention_pct
FROM t
