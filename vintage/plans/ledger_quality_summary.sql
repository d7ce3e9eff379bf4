-- Raw and current row counts by data-quality condition.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) AS rn
    FROM payment_ledger
),
cur AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
d AS (SELECT DISTINCT * FROM payment_ledger)
SELECT 'raw_rows' AS "check", (SELECT count(*) FROM payment_ledger) AS rows
UNION ALL SELECT 'exact_repeats', (SELECT count(*) FROM payment_ledger) - (SELECT count(*) FROM d)
UNION ALL SELECT 'superseded', (SELECT count(*) FROM d) - (SELECT count(*) FROM cur)
UNION ALL SELECT 'current_rows', (SELECT count(*) FROM cur)
UNION ALL SELECT 'null_account', (SELECT count(*) FROM cur WHERE account_id IS NULL)
UNION ALL SELECT 'null_date', (SELECT count(*) FROM cur WHERE payment_date IS NULL)
UNION ALL SELECT 'null_amount', (SELECT count(*) FROM cur WHERE payment_usd IS NULL)
UNION ALL SELECT 'zero_amount', (SELECT count(*) FROM cur WHERE payment_usd = 0)
UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM cur WHERE payment_usd < 0)
UNION ALL SELECT 'late', (SELECT count(*) FROM cur WHERE payment_date IS NOT NULL
                          AND loaded_at >= CAST(payment_date AS TIMESTAMP) + INTERVAL 7 DAY)
