-- Current payments loaded 7 or more days after their payment date, per payment month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS late_payments,
       sum(payment_usd) AS late_usd,
       CAST(max(floor(epoch(loaded_at - CAST(payment_date AS TIMESTAMP)) / 86400)) AS BIGINT) AS max_delay_days
FROM cur
WHERE payment_date IS NOT NULL AND loaded_at >= CAST(payment_date AS TIMESTAMP) + INTERVAL 7 DAY
GROUP BY 1
