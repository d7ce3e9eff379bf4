-- One row per current payment and failed check.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT payment_id, 'null_account' AS reason FROM cur WHERE account_id IS NULL
UNION ALL SELECT payment_id, 'null_date' FROM cur WHERE payment_date IS NULL
UNION ALL SELECT payment_id, 'null_amount' FROM cur WHERE payment_usd IS NULL
