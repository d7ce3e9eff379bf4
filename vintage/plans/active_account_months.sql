-- Non-zero account-months with the account's cohort month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
am AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m,
           sum(payment_usd) AS s, count(*) AS n
    FROM cur WHERE account_id IS NOT NULL GROUP BY 1, 2
),
fm AS (SELECT account_id, min(m) AS f FROM am GROUP BY 1)
SELECT a.account_id, a.m AS payment_month, a.s AS monthly_usd, fm.f AS first_payment_month
FROM am a JOIN fm ON a.account_id = fm.account_id
WHERE fm.f IS NOT NULL AND a.s <> 0
