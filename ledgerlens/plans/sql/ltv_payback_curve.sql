-- Revenue per subscriber old enough to judge, by months since signup and acquisition channel.
WITH a AS (SELECT max(transaction_date) AS as_of FROM billing_transactions),
s AS (
  SELECT customer_id, acq_channel, signup_date, datediff('month', signup_date, as_of) AS age FROM subscribers, a),
k AS (SELECT unnest(range(0, 25)) AS month_index),
n AS (SELECT acq_channel, month_index, count(*) AS subscribers FROM s JOIN k ON age >= month_index GROUP BY ALL),
r AS (
  SELECT s.acq_channel, month_index, sum(t.amount) AS revenue
  FROM s JOIN k ON age >= month_index
  JOIN billing_transactions t ON t.customer_id = s.customer_id AND datediff('month', s.signup_date, t.transaction_date) <= month_index
  GROUP BY ALL)
SELECT n.acq_channel, CAST(n.month_index AS INTEGER) AS month_index, subscribers,
       CAST((2 * CAST(coalesce(revenue, 0) * 100 AS HUGEINT) + subscribers) // (2 * subscribers) AS DOUBLE) / 100 AS revenue_per_subscriber
FROM n LEFT JOIN r ON r.acq_channel IS NOT DISTINCT FROM n.acq_channel AND r.month_index = n.month_index
