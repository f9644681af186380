-- Distinct payers per month split by whether the month holds their first ever charge.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS mon
           FROM billing_transactions WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(mon) AS first_mon FROM a GROUP BY customer_id)
SELECT a.mon AS month, count(*) FILTER (WHERE a.mon = f.first_mon) AS new_customers,
       count(*) FILTER (WHERE a.mon <> f.first_mon) AS returning_customers, count(*) AS active_customers
FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY a.mon
