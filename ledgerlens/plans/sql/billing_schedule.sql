-- Monthly charges expected from signup through the month of the last charge.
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
  FROM g, mx WHERE CAST(signup_date + to_months(CAST(m AS INTEGER)) AS DATE) <= mx.latest)
SELECT * FROM sched
