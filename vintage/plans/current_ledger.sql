-- The current ledger: per payment_id the delivery with the latest loaded_at.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT payment_id, account_id, payment_usd, payment_date, loaded_at, memo FROM cur
