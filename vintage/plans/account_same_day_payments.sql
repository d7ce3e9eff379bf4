-- Accounts with two or more current payments on one day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT account_id, payment_date, count(*) AS payments, sum(payment_usd) AS total_usd
FROM cur WHERE account_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
