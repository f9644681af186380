-- Posted, recognised, scheduled and missed money per month.
WITH last AS (
  SELECT t.customer_id, max(t.transaction_date) AS last_tx
  FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id GROUP BY t.customer_id),
mx AS (SELECT max(transaction_date) AS latest FROM billing_transactions),
x AS (
  SELECT s.customer_id, s.signup_date, s.plan, s.monthly_price,
         (year(l.last_tx) - year(s.signup_date)) * 12 + month(l.last_tx) - month(s.signup_date) + 1 AS n
  FROM subscribers s JOIN last l ON s.customer_id = l.customer_id),
g AS (SELECT customer_id, signup_date, plan, monthly_price, unnest(range(0, n)) AS m FROM x WHERE n >= 1),
sched AS (
  SELECT customer_id, CAST(signup_date + to_months(CAST(m AS INTEGER)) AS DATE) AS transaction_date, plan,
         monthly_price AS amount
  FROM g, mx WHERE CAST(signup_date + to_months(CAST(m AS INTEGER)) AS DATE) <= mx.latest),
paid AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS mon
         FROM billing_transactions WHERE customer_id IS NOT NULL),
t AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, amount,
         CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM subscribers) THEN 'unmatched'
              WHEN row_number() OVER (PARTITION BY customer_id, date_trunc('month', transaction_date) ORDER BY transaction_date, transaction_id) = 1
              THEN 'recognised' ELSE 'duplicated' END AS kind
  FROM billing_transactions),
s AS (
  SELECT CAST(date_trunc('month', s.transaction_date) AS DATE) AS month, amount, p.customer_id IS NULL AS missed
  FROM sched s LEFT JOIN paid p ON p.customer_id = s.customer_id AND p.mon = CAST(date_trunc('month', s.transaction_date) AS DATE)),
a AS (SELECT month, amount, kind FROM t UNION ALL SELECT month, amount, 'scheduled' FROM s UNION ALL SELECT month, amount, 'missed' FROM s WHERE missed),
m AS (
  SELECT month, coalesce(sum(amount) FILTER (WHERE kind IN ('unmatched', 'duplicated', 'recognised')), 0) AS posted,
         coalesce(sum(amount) FILTER (WHERE kind = 'unmatched'), 0) AS unmatched, coalesce(sum(amount) FILTER (WHERE kind = 'duplicated'), 0) AS duplicated,
         coalesce(sum(amount) FILTER (WHERE kind = 'recognised'), 0) AS recognised, coalesce(sum(amount) FILTER (WHERE kind = 'scheduled'), 0) AS scheduled,
         coalesce(sum(amount) FILTER (WHERE kind = 'missed'), 0) AS missed
  FROM a GROUP BY month)
SELECT *, recognised - (scheduled - missed) AS extras FROM m
