-- Deliveries per month of load time, and how many of them are the latest version of their payment.
WITH ranked AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS folder,
           row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
)
SELECT folder, count(*) AS rows_before, count(*) FILTER (WHERE rn = 1) AS rows_after FROM ranked GROUP BY folder
