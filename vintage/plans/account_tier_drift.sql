-- Accounts whose tier differs between the ledger loaded before 2024-07-01 and the whole ledger.
WITH then_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'
),
now_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
am_then AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(payment_usd) AS s
    FROM then_ranked WHERE rn = 1 AND account_id IS NOT NULL GROUP BY 1, 2
),
am_now AS (
    SELECT account_id, CAST(date_trunc('month', payment_date) AS DATE) AS m, sum(payment_usd) AS s
    FROM now_ranked WHERE rn = 1 AND account_id IS NOT NULL GROUP BY 1, 2
),
t_then AS (
    SELECT account_id,
           CASE WHEN sum(s) IS NULL OR count(m) = 0 THEN 'large'
                WHEN sum(s) / count(m) < 1000 THEN 'small'
                WHEN sum(s) / count(m) < 4000 THEN 'medium' ELSE 'large' END AS tier
    FROM am_then GROUP BY 1
),
t_now AS (
    SELECT account_id,
           CASE WHEN sum(s) IS NULL OR count(m) = 0 THEN 'large'
                WHEN sum(s) / count(m) < 1000 THEN 'small'
                WHEN sum(s) / count(m) < 4000 THEN 'medium' ELSE 'large' END AS tier
    FROM am_now GROUP BY 1
)
SELECT a.account_id, a.tier AS tier_then, b.tier AS tier_now
FROM t_then a JOIN t_now b ON a.account_id = b.account_id
WHERE a.tier <> b.tier
