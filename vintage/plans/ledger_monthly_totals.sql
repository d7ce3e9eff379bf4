-- Payments, distinct accounts and revenue per calendar month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       count(DISTINCT account_id) AS accounts, sum(payment_usd) AS revenue
FROM cur WHERE payment_date IS NOT NULL GROUP BY 1
