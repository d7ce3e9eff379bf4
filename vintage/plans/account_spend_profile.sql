-- Lifetime total, month count, average and tier per account.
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
tiers AS (
    SELECT account_id, sum(s) AS total, count(m) AS months,
           CASE WHEN sum(s) IS NULL OR count(m) = 0 THEN 'large'
                WHEN sum(s) / count(m) < 1000 THEN 'small'
                WHEN sum(s) / count(m) < 4000 THEN 'medium'
                ELSE 'large' END AS tier
    FROM am GROUP BY 1
)
SELECT account_id, total AS total_usd, months AS month_count,
       CASE WHEN months = 0 THEN NULL ELSE CAST(total AS DOUBLE) / months END AS avg_monthly_usd,
       tier
FROM tiers
