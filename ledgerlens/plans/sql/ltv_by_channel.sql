-- Paying subscribers and mean lifetime value per subscriber acq_channel.
WITH ltv AS (
  SELECT s.customer_id, s.acq_channel, sum(t.amount) AS ltv
  FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id
  GROUP BY s.customer_id, s.acq_channel)
SELECT acq_channel, count(*) AS customers,
       CAST(sign(sum(ltv)) * ((2 * abs(CAST(sum(ltv) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_ltv, CAST(sum(ltv) AS DECIMAL(38,2)) AS total_revenue
FROM ltv GROUP BY acq_channel
