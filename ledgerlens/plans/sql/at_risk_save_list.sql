-- At Risk subscribers (recency score 3, frequency score 1), highest spender first.
WITH ref AS (SELECT max(transaction_date) AS d FROM billing_transactions),
v AS (
  SELECT customer_id, CAST(date_diff('day', max(transaction_date), (SELECT d FROM ref)) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(38,2)) AS monetary
  FROM billing_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id),
q AS (SELECT quantile_cont(recency, 1.0 / 3) AS q1, quantile_cont(recency, 2.0 / 3) AS q2, count(*) AS n FROM v),
rk AS (
  SELECT v.*, row_number() OVER (ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM v),
scores AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(CASE WHEN recency <= q.q1 THEN 1 WHEN recency <= q.q2 THEN 2 ELSE 3 END AS INTEGER) AS r_score,
         CAST(4 - CASE WHEN q.n = 1 THEN 1 ELSE greatest(1, ceil(3.0 * (fr - 1) / (q.n - 1))) END AS INTEGER) AS f_score,
         CAST(4 - CASE WHEN q.n = 1 THEN 1 ELSE greatest(1, ceil(3.0 * (mr - 1) / (q.n - 1))) END AS INTEGER) AS m_score
  FROM rk, q)
SELECT c.customer_id, row_number() OVER (ORDER BY monetary DESC, c.customer_id) AS priority, recency, frequency, monetary, plan, acq_channel, country
FROM scores c LEFT JOIN subscribers s ON s.customer_id = c.customer_id WHERE r_score = 3 AND f_score = 1
