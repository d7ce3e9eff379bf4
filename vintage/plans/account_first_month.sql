-- Cohort month and first non-zero month per account.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
am AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m,
           sum(payment_usd) AS s, count(*) AS n
    FROM cur WHERE account_id IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, min(m) AS first_payment_month,
       min(m) FILTER (WHERE s IS NOT NULL AND s <> 0) AS first_active_month
FROM am GROUP BY 1 HAVING min(m) IS NOT NULL
