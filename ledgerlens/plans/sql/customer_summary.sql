-- One row per paying subscriber with span, counts, revenue and status.
WITH ref AS (SELECT max(transaction_date) AS d FROM billing_transactions),
g AS (
  SELECT s.customer_id, s.plan, s.acq_channel, s.country, min(t.transaction_date) AS first_tx,
         max(t.transaction_date) AS last_tx, count(*) AS tx_count, CAST(sum(t.amount) AS DECIMAL(38,2)) AS total_revenue
  FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id
  GROUP BY s.customer_id, s.plan, s.acq_channel, s.country)
SELECT customer_id, plan, acq_channel, country, first_tx, last_tx, tx_count, total_revenue,
       CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + tx_count) // (2 * tx_count)) AS DOUBLE) / 100 AS avg_tx_value,
       CAST((year(last_tx) - year(first_tx)) * 12 + month(last_tx) - month(first_tx) AS INTEGER) AS lifespan_months,
       CASE WHEN last_tx >= ref.d - INTERVAL 60 DAY THEN 'Active' ELSE 'Churned' END AS status
FROM g, ref
