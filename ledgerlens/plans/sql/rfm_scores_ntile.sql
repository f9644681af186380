-- Recency, frequency and monetary value with NTILE(3) scores, 1 best.
WITH ref AS (SELECT max(transaction_date) AS d FROM billing_transactions),
v AS (
  SELECT customer_id, CAST(date_diff('day', max(transaction_date), (SELECT d FROM ref)) AS INTEGER) AS recency,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(38,2)) AS monetary
  FROM billing_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id),
scores AS (
  SELECT customer_id, recency, frequency, monetary,
         CAST(ntile(3) OVER (ORDER BY recency, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(3) OVER (ORDER BY frequency DESC, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(3) OVER (ORDER BY monetary DESC, customer_id) AS INTEGER) AS m_score
  FROM v)
SELECT * FROM scores
