-- Paying subscribers and mean lifetime value per subscriber plan.
WITH ltv AS (
  SELECT s.customer_id, s.plan, sum(t.amount) AS ltv
  FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id
  GROUP BY s.customer_id, s.plan)
SELECT plan, count(*) AS customers,
       CAST(sign(sum(ltv)) * ((2 * abs(CAST(sum(ltv) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_ltv
FROM ltv GROUP BY plan
