-- Total payments per account and calendar month of the current ledger.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       sum(payment_usd) AS monthly_usd, count(*) AS payments
FROM cur WHERE account_id IS NOT NULL GROUP BY 1, 2
