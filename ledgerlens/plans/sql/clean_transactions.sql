-- Earliest charge per known subscriber and month, ties by smallest transaction id.
WITH k AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.customer_id, date_trunc('month', t.transaction_date)
                                 ORDER BY t.transaction_date, t.transaction_id) AS rn
  FROM billing_transactions t WHERE t.customer_id IN (SELECT customer_id FROM subscribers))
SELECT transaction_id, customer_id, transaction_date, plan, amount, type FROM k WHERE rn = 1
