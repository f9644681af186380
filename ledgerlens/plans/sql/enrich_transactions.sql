-- Charges of known subscribers with month, signup cohort, channel and subscriber plan.
SELECT t.transaction_id, t.customer_id, t.transaction_date, t.plan, t.amount, t.type,
       CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       CAST(date_trunc('month', s.signup_date) AS DATE) AS cohort_month,
       s.acq_channel, s.plan AS customer_plan
FROM billing_transactions t JOIN subscribers s ON t.customer_id = s.customer_id
