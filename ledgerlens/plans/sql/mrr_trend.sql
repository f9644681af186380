-- Revenue and distinct payers per month over charges with a customer.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS mrr,
       count(DISTINCT customer_id) AS active
FROM billing_transactions WHERE customer_id IS NOT NULL GROUP BY 1
